"""Helpers shared by the corpus operators: tables, tokens, broadcasts and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.sinks.staging import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_bytes(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` plus the text as UTF-8 bytes (null: empty), ready for Arrow batches."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("content")
    return documents.select(*columns, content)


def slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of ``content`` each; a longer text is a part of its own."""
    ends = pc.cumulative_sum(pc.binary_length(batch.column("content")).cast(pa.int64())).to_numpy()
    start = 0
    while start < len(batch):
        upto = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))
        upto = max(upto, start + 1)
        yield batch.slice(start, upto - start)
        start = upto


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast if the staged table ``df`` has at most ``rows`` rows.

    Larger tables are returned as they are, and the join shuffles.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` holds pairs ``a, b``.  Returns ``id, component_id`` for every id
    in a link to another one.  Each round hangs larger neighbours on the
    smallest neighbour, then smaller neighbours on the smallest of them, until
    every component is a star; the number of rounds grows with the logarithm
    of the longest chain.  Rounds are staged in the shared work folder.
    """
    edges = stage(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"
    )
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
        )
        edges = stage(small.select("e.*").where("u != v").distinct(), "links")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots)


def _summary(edges: DataFrame) -> tuple:
    """Count and hash sum of a table of links; equal for equal tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
