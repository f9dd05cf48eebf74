"""Delivered bars: de-duplication, newest delivery per key, merges and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.schemas import BAR_COLUMNS, BAR_KEY


def dedup_rows(df: DataFrame, columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """Whole-row de-duplication over ``columns`` (NULLs compare equal)."""
    return df.select(*columns).distinct()


def latest_per_key(
    df: DataFrame,
    key: list[str] = BAR_KEY,
    order: list[str] = ("received_at", "file_name", "nav"),
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    NULLs in an order column rank lowest.  This is a hash aggregate of a
    struct ``max``, so repeated deliveries of a hot key are combined on the
    map side before the shuffle instead of being sorted in one window.  The
    remaining columns break any tie deterministically.
    """
    order = list(order)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*key).agg(F.max(packed).alias("best")).select(*key, *[F.col(f"best.{c}").alias(c) for c in columns])


def overlay(base: DataFrame, incoming: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """Rows of ``incoming`` replace rows of ``base`` with the same key; others stay.

    Both frames must have the same columns.  The anti join ships only the
    incoming keys; Spark broadcasts them when their measured size allows.
    """
    cols = base.columns
    kept = base.join(incoming.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(incoming.select(*cols))
