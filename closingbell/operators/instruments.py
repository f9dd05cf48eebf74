"""Instrument list operators: one row per key from several listings, upserts, tags.

Per-code choices are hash aggregates of a struct ``min``/``max``: rows of a
code are combined on the map side before the shuffle, so a code repeated in
many files never piles up in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.operators.deliveries import overlay
from closingbell.schemas import INSTRUMENT_COLUMNS, INSTRUMENT_KEY

# Priority of the bse sources when one code is listed by several of them.
BSE_SOURCE_PRIORITY = ("bse_scrip", "bse_daily", "bse_listing")


def _pick(df: DataFrame, key: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` tuple (NULL-aware by construction)."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    return df.groupBy(*key).agg(F.min(packed).alias("p")).select(
        *key, *[F.col(f"p.{c}").alias(c) for c in columns if c not in key]
    )


def prefer_series(listing: DataFrame) -> DataFrame:
    """One row per (market, code): greatest type first (EQ, then BZ, then BE), NULL last.

    Ties go to the smallest name, isin, then category (NULL last).  The
    greatest type per key is an aggregate; the tie-break is a second one.
    """
    rows = listing.select(*INSTRUMENT_COLUMNS).distinct()
    best_type = rows.groupBy(*INSTRUMENT_KEY).agg(F.max("type").alias("best_type"))
    best = rows.join(best_type, INSTRUMENT_KEY).where(F.col("type").eqNullSafe(F.col("best_type")))
    order = [F.col("name").isNull(), F.col("name"), F.col("isin").isNull(), F.col("isin"),
             F.col("category").isNull(), F.col("category")]
    return _pick(best, INSTRUMENT_KEY, order, INSTRUMENT_COLUMNS).select(*INSTRUMENT_COLUMNS)


def clean_bse_listing(listing: DataFrame) -> DataFrame:
    """Name: ``&amp;`` to ``&``, a trailing ``-$`` removed, then trimmed; type: spaces removed."""
    name = F.trim(F.regexp_replace(F.replace(F.col("name"), F.lit("&amp;"), F.lit("&")), r"-\$$", ""))
    return listing.withColumn("name", name).withColumn("type", F.replace(F.col("type"), F.lit(" "), F.lit("")))


def merge_bse_instruments(scrip: DataFrame, daily: DataFrame, listing: DataFrame) -> DataFrame:
    """One bse row per code, names and types cleaned: the whole row from scrip, else daily, else listing."""
    return first_listed(*[clean_bse_listing(rows.select(*INSTRUMENT_COLUMNS)) for rows in (scrip, daily, listing)])


def first_listed(scrip: DataFrame, daily: DataFrame, listing: DataFrame) -> DataFrame:
    """The bse row of each code from the first source that lists it, with that ``source``."""
    tagged = None
    for rank, (source, df) in enumerate(zip(BSE_SOURCE_PRIORITY, (scrip, daily, listing))):
        part = df.select(*INSTRUMENT_COLUMNS, F.lit(source).alias("source"), F.lit(rank).alias("priority"))
        tagged = part if tagged is None else tagged.unionByName(part)
    order = [
        F.col("priority"),
        F.col("name").isNull(), F.col("name"),
        F.col("isin").isNull(), F.col("isin"),
        F.col("type").isNull(), F.col("type"),
        F.col("category").isNull(), F.col("category"),
    ]
    return _pick(tagged, ["code"], order, INSTRUMENT_COLUMNS + ["source"]).select(*INSTRUMENT_COLUMNS, "source")


def code_union(*frames: DataFrame) -> DataFrame:
    """Distinct codes over all frames."""
    out = None
    for f in frames:
        part = f.select("code")
        out = part if out is None else out.union(part)
    return out.distinct()


def fund_instruments(listing: DataFrame, scheme_type: str = "Open Ended") -> DataFrame:
    """Fund rows of one scheme type, one per code; an empty ISIN becomes the code."""
    funds = listing.where(F.col("type") == scheme_type).withColumn(
        "isin", F.when(F.col("isin").isNull() | (F.col("isin") == ""), F.col("code")).otherwise(F.col("isin"))
    )
    order = [F.col("name").isNull(), F.col("name"), F.col("isin").isNull(), F.col("isin"),
             F.col("category").isNull(), F.col("category")]
    return _pick(funds, INSTRUMENT_KEY, order, INSTRUMENT_COLUMNS).select(*INSTRUMENT_COLUMNS)


def tag_derivatives(instruments: DataFrame, codes: DataFrame, market: str = "nse", tag: str = "FNO") -> DataFrame:
    """Category ``tag`` on ``market`` rows whose code has listed derivatives."""
    listed = codes.select("code").distinct().withColumn("_listed", F.lit(True))
    joined = instruments.join(listed, "code", "left")
    hit = (F.col("market") == market) & F.col("_listed").eqNullSafe(F.lit(True))
    return joined.withColumn("category", F.when(hit, F.lit(tag)).otherwise(F.col("category"))).select(
        *INSTRUMENT_COLUMNS
    )


def upsert_instruments(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming keys replace name, isin, type and category; other rows stay."""
    return overlay(target.select(*INSTRUMENT_COLUMNS), incoming.select(*INSTRUMENT_COLUMNS), INSTRUMENT_KEY)
