"""Monthly summaries of all instruments, kept up to date as bars arrive and are revised.

Under one folder lie the bars (``store``, newest delivery wins), the scale
jumps of fund prices found so far (``jumps``), the trading days they were found
with (``days``) and the summaries (``summary``).  An update reads only bars of
months that it can change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators import gaps, quality
from closingbell.plans import inputs
from closingbell.plans.bars import UPSERT_BARS_SQL
from closingbell.plans.cleaning import REPAIR_SCALE_JUMPS_SQL
from closingbell.schemas import BAR_KEY
from closingbell.session import scratch_path
from closingbell.sinks import archive
from closingbell.sinks.staging import at_once, stage
from closingbell.sinks.versions import read_version, version_name, write_version
from closingbell.streaming import revisions

MEASURES = ["open", "high", "low", "close", "min_nav", "max_nav", "volume", "bars", "last_date"]


def month(date: str) -> Column:
    return F.trunc(date, "month")


def summarise(bars: DataFrame) -> DataFrame:
    """One row per instrument and month; ``trade_date`` is the first of the month."""
    first, last = F.min(F.struct("trade_date", "open")), F.max(F.struct("trade_date", "nav"))
    return bars.groupBy("market", "code", month("trade_date").alias("month")).agg(
        first["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), last["nav"].alias("close"),
        F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav"), F.sum("volume").alias("volume"),
        F.count("*").alias("bars"), last["trade_date"].alias("last_date"),
    ).withColumnRenamed("month", "trade_date")


def start_summaries(bars: DataFrame, root: str) -> None:
    """Start a store of bars with their summaries."""
    spark = bars.sparkSession
    revisions.seed_store(bars, f"{root}/store")
    store = revisions.read_store(spark, f"{root}/store")
    days = write_version(cal.index_dates(store), f"{root}/days", "")
    jumps = write_version(quality.detect_scale_jumps(store, days).select(*quality.JUMP), f"{root}/jumps", "")
    rows = summarise(quality.repair_scale_jumps(quality.drop_zero_nav(store).kept, jumps))
    archive.write_archive(rows, f"{root}/summary", columns=BAR_KEY + MEASURES)


def update_summaries(spark: SparkSession, root: str, deliveries: DataFrame, batch_id: int) -> None:
    """Apply delivered bars to the store and renew the summaries that they change.

    Deliveries may be split into batches in any way.  A batch that stopped is
    repeated with the same ``batch_id``; ids rise.
    """
    run = version_name(batch_id)
    revisions.apply_deliveries(deliveries, batch_id, f"{root}/store", f"{root}/quarantine")
    store = revisions.read_store(spark, f"{root}/store")
    changed = stage(deliveries.where("nav is not null").select(*BAR_KEY).distinct(), "changed")
    known, known_days = (read_version(spark, f"{root}/{name}", before=run) for name in ("jumps", "days"))
    days = stage(known_days.union(cal.index_dates(changed)).distinct(), "days")
    jumps = stage(quality.renew_scale_jumps(store, days, changed, known, known_days), "jumps")

    # A new or vanished jump changes all later prices of its fund.
    shifted = jumps.exceptAll(known).union(known.exceptAll(jumps)).groupBy("market", "code").agg(F.min("prev_date").alias("since"))
    later = store.join(shifted, ["market", "code"]).where("trade_date > since").select(*BAR_KEY)
    months = stage(changed.union(later).select("market", "code", month("trade_date").alias("trade_date")).distinct(), "months")
    concerned = (
        store.where(gaps.dated_within(gaps.market_ranges(months), upto_hi=False))
        .join(months.withColumnRenamed("trade_date", "month"), ["market", "code"]).where(month("trade_date") == F.col("month")).drop("month")
    )
    rows = summarise(quality.repair_scale_jumps(quality.drop_zero_nav(concerned).kept, jumps))
    # A month that lost its last bar keeps a row without bars, which takes the place of the old one.
    renewed = months.join(rows, BAR_KEY, "left").withColumn("bars", F.coalesce("bars", F.lit(0)))
    archive.merge_into_archive(spark, f"{root}/summary", renewed, columns=BAR_KEY + MEASURES)
    at_once(lambda: write_version(jumps, f"{root}/jumps", run), lambda: write_version(days, f"{root}/days", run))


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """All summaries: ``market, code, month`` and their measures."""
    rows = archive.read_archive(spark, f"{root}/summary", BAR_KEY + MEASURES).where("bars > 0")
    return rows.select("market", "code", F.col("trade_date").alias("month"), *MEASURES)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of the stored bars, updated with all deliveries."""
    root = scratch_path(spark, "summaries")
    start_summaries(inputs.price_history(spark, data_dir), root)
    update_summaries(spark, root, inputs.quotes(spark, data_dir), 1)
    return read_summaries(spark, root)


# A DuckDB statement over the stored tables that states what the job returns.

MONTHLY_SUMMARY_SQL = f"""
WITH upserted AS ({UPSERT_BARS_SQL}),
price_history AS (SELECT * FROM upserted),
repaired AS ({REPAIR_SCALE_JUMPS_SQL})
SELECT market, code, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       arg_min_null(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max_null(nav, trade_date) AS close,
       min(nav) AS min_nav, max(nav) AS max_nav, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars, max(trade_date) AS last_date
FROM repaired GROUP BY ALL
"""
