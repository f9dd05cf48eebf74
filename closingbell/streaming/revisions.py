"""Streaming upsert of delivered bars: the store always holds the newest delivery per key.

Deliveries are files of quote rows (the ``quotes`` columns).  Each
micro-batch quarantines rows without a NAV and merges the rest into the
store, which keeps each bar's delivery stamp (``received_at``,
``file_name``).  A stored bar is replaced only by a delivery with a greater
stamp, so late rows for old dates are applied, a batch replayed after a
restart changes nothing, and the result does not depend on how deliveries
are split into batches.  State lives in the store, not in the state store,
because a revision changes rows already written; no watermark is used, so
nothing is ever dropped for lateness.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closingbell.operators.deliveries import latest_per_key
from closingbell.schemas import BAR_COLUMNS, BAR_KEY
from closingbell.sinks import archive

STAMP = ["received_at", "file_name"]
STORE_COLUMNS = BAR_COLUMNS + STAMP
ORDER = ["received_at", "file_name", "nav"]


def newest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per key, the row with the greatest delivery stamp (stored seed rows have none)."""
    return latest_per_key(
        current.unionByName(incoming), key=BAR_KEY, order=ORDER, columns=STORE_COLUMNS[3:]
    ).select(*STORE_COLUMNS)


def seed_store(bars: DataFrame, store_path: str) -> None:
    """Start a store from existing bars, which rank below every delivery."""
    seeded = bars.select(*BAR_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("received_at"),
                         F.lit(None).cast("string").alias("file_name"))
    archive.write_archive(seeded, store_path, columns=STORE_COLUMNS, parts=archive.MONTHLY)


def apply_deliveries(batch: DataFrame, batch_id: int, store_path: str, quarantine_path: str) -> None:
    """One micro-batch: quarantine NULL NAVs, merge the newest deliveries."""
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch.where(F.col("nav").isNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        delivered = batch.where(F.col("nav").isNotNull()).select(*STORE_COLUMNS)
        latest = latest_per_key(delivered, key=BAR_KEY, order=ORDER, columns=STORE_COLUMNS[3:]).select(*STORE_COLUMNS)
        archive.merge_into_archive(
            spark, store_path, latest, columns=STORE_COLUMNS, combine=newest, parts=archive.MONTHLY
        )
    finally:
        batch.unpersist()


def start_revision_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    store_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply delivery files as they arrive in ``source_dir``, each exactly once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, batch_id: apply_deliveries(df, batch_id, store_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The revision store's bars."""
    return archive.read_archive(spark, store_path, STORE_COLUMNS, archive.MONTHLY).select(*BAR_COLUMNS)
