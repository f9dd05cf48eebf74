"""Exact token totals for every context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.shared import table
from closingbell.llm.tokenizer import encoding, share_ranks
from closingbell.sinks.staging import stage

SPAN = 1024  # lengths summed together before the running totals


def length_histogram(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``n_tokens, documents``: how many documents encode to each length.

    ``ranks`` is the tokenizer's rank file.  Null and empty texts have length 0.
    """
    shared = share_ranks(documents.sparkSession, ranks)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_ordinary
        for batch in batches:
            lengths = [len(encode(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    texts = documents.select(F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(measured, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit would keep, for every length that occurs.

    Suffix sums over the histogram give, per ``context_limit``: ``documents``
    of that length, ``longer_documents`` and ``longer_tokens`` beyond it,
    ``truncated_tokens`` (the corpus total if every document is cut at the
    limit), ``total_tokens`` uncut, and ``quantile``, the share of documents
    that fit.  An empty histogram gives no rows.  Between two lengths that
    occur, totals are linear: see :func:`truncated_total`.
    """
    lengths = stage(histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN)), "lengths")
    tokens = F.col("n_tokens") * F.col("documents")
    # Spans are summed first, so that no task has to sort the whole histogram.
    beyond = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        lengths.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
        .select("span", F.coalesce(F.sum("d").over(beyond), F.lit(0)).alias("later_documents"), F.coalesce(F.sum("t").over(beyond), F.lit(0)).alias("later_tokens"))
    )
    within = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    totals = lengths.agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("total_tokens")).first()
    return (
        lengths.join(spans, "span")
        .withColumn("longer_documents", F.coalesce(F.sum("documents").over(within), F.lit(0)) + F.col("later_documents"))
        .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(within), F.lit(0)) + F.col("later_tokens"))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "documents",
            "longer_documents",
            "longer_tokens",
            (F.lit(totals.total_tokens) - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"),
            F.lit(totals.total_tokens).alias("total_tokens"),
            (1 - F.col("longer_documents") / F.lit(totals.all_documents)).alias("quantile"),
        )
    )


def truncated_total(limits: DataFrame, context_limit: int) -> int:
    """Corpus tokens if every document is cut at ``context_limit``, which need not occur as a length."""
    below = limits.where(F.col("context_limit") <= context_limit).orderBy(F.desc("context_limit")).first()
    if below:
        return below.truncated_tokens + (context_limit - below.context_limit) * below.longer_documents
    shortest = limits.orderBy("context_limit").first()
    return context_limit * (shortest.documents + shortest.longer_documents) if shortest else 0


def tokens_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return context_limits(length_histogram(table(spark, data_dir, "documents")))
