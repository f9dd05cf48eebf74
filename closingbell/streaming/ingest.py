"""Streaming daily ingest: vendor line files are parsed once, as they arrive.

Each micro-batch of raw lines runs the daily batch: normalise (index feed
first), merge the raw archive, replace the calendar, fill gaps and merge
real and filled bars into the processed archive and the store.  Merges are
by key, so a batch replayed after a restart rewrites the same rows; side
outputs go to per-batch folders that a replay overwrites.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closingbell.plans.feeds import run_daily_batch


def ingest_batch(batch: DataFrame, batch_id: int, listings: DataFrame, root: str) -> None:
    """One micro-batch of raw lines through the daily batch."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_daily_batch(batch.sparkSession, batch, listings, root, batch_id=batch_id)
    finally:
        batch.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    listings: DataFrame,
    root: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Run the daily batch over each set of newly arrived line files under ``source_dir``.

    ``root`` must hold the store (``root/store``), as started by
    :func:`closingbell.plans.feeds.seed_store`.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, listings, root))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
