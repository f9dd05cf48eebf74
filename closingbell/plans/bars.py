"""Bar jobs: deliveries, archive merges, store upserts, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators import gaps as gap_ops
from closingbell.operators.deliveries import dedup_rows, latest_per_key
from closingbell.plans import inputs
from closingbell.schemas import BAR_COLUMNS
from closingbell.session import scratch_path
from closingbell.sinks import archive
from closingbell.sinks.staging import stage


def dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bars without whole-row repeats."""
    return dedup_rows(inputs.quotes(spark, data_dir))


def latest_delivery_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivery of each bar key, with its arrival time."""
    cols = BAR_COLUMNS[3:] + ["received_at"]
    return latest_per_key(inputs.quotes(spark, data_dir), columns=cols).select(*BAR_COLUMNS, "received_at")


def _latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(inputs.quotes(spark, data_dir), columns=BAR_COLUMNS[3:]).select(*BAR_COLUMNS)


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest deliveries into raw and processed yearly archives.

    The stored bars are the archive so far and stay as they are; only the
    market-year partitions the increment touches are written.  Returns the
    merged raw archive.
    """
    root = scratch_path(spark, "archive")
    inc = stage(_latest_deliveries(spark, data_dir), "increment")
    return archive.merge_beside(inputs.price_history(spark, data_dir), inc, [f"{root}/raw", f"{root}/processed"])


def bootstrap_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run of a market: raw is the increment, processed its trading-day rows."""
    root = scratch_path(spark, "archive")
    inc = _latest_deliveries(spark, data_dir)
    days = cal.index_dates(inputs.quotes(spark, data_dir))
    archive.write_archive(inc, f"{root}/raw")
    archive.write_archive(cal.keep_trading_days(inc, days), f"{root}/processed")
    return (
        archive.read_archive(spark, f"{root}/raw")
        .select(F.lit("raw").alias("layer"), *BAR_COLUMNS)
        .unionByName(archive.read_archive(spark, f"{root}/processed").select(F.lit("processed").alias("layer"), *BAR_COLUMNS))
    )


def write_yearly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars written as a market/year archive and read back."""
    path = scratch_path(spark, "archive")
    archive.write_archive(inputs.price_history(spark, data_dir), path)
    return archive.read_archive(spark, path)


def upsert_store(spark: SparkSession, store_path: str, increment: DataFrame, quarantine_path: str) -> None:
    """Load job: bulk-load markets the store lacks, upsert the others.

    The store is partitioned by market, year and month.

    Deliveries without a NAV are quarantined, then the newest delivery per
    key overwrites all six measures of the stored bar, NULLs included.
    """
    increment.where(F.col("nav").isNull()).write.mode("append").parquet(quarantine_path)
    latest = latest_per_key(increment.where(F.col("nav").isNotNull()), columns=BAR_COLUMNS[3:]).select(*BAR_COLUMNS)
    store = archive.MONTHLY
    if not archive.archive_exists(spark, store_path):
        archive.write_archive(latest, store_path, parts=store)
        return
    # At most one row per market, collected before the store's files change.
    stored = archive.read_archive(spark, store_path, parts=store)
    present = [r["market"] for r in cal.market_has_rows(spark, stored).where("has_rows").collect()]
    has_rows = F.col("market").isin(*present) if present else F.lit(False)
    archive.write_archive(latest.where(~has_rows), store_path, mode="append", parts=store)
    archive.merge_into_archive(spark, store_path, latest.where(has_rows), parts=store)


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars after upserting the newest non-NULL deliveries.

    Only the months that the deliveries touch are written; a market without
    stored bars is loaded as it comes.  Deliveries without a NAV are
    quarantined.
    """
    root = scratch_path(spark, "store")
    quotes = inputs.quotes(spark, data_dir)
    quotes.where(F.col("nav").isNull()).write.parquet(f"{root}/quarantine")
    valued = quotes.where(F.col("nav").isNotNull())
    latest = stage(latest_per_key(valued, columns=BAR_COLUMNS[3:]).select(*BAR_COLUMNS), "increment")
    return archive.merge_beside(inputs.price_history(spark, data_dir), latest, [f"{root}/bars"], archive.MONTHLY)


def expected_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells each delivered instrument should have: its market's trading days across the increment's range."""
    d = inputs.daily_inputs(spark, data_dir)
    return gap_ops.expected_grid(d.increment, d.days)


def _gaps(d: inputs.DailyInputs) -> DataFrame:
    keys = ["market", "code", "trade_date"]
    present = d.store.select(*keys).unionByName(d.increment.select(*keys))
    return gap_ops.find_gaps(gap_ops.expected_grid(d.increment, d.days), present)


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with no bar in the store or the increment."""
    return _gaps(inputs.daily_inputs(spark, data_dir))


def bars_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history (store overlaid with the increment) of instruments that have a gap."""
    d = inputs.daily_inputs(spark, data_dir)
    return gap_ops.bars_with_gaps(d.bars, stage(_gaps(d), "gaps"))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill job: rows for missing trading days, carried forward from the previous bar.

    The filled rows are written as a side output and merged into a processed
    archive that holds the stored bars overlaid with the increment.
    """
    d = inputs.daily_inputs(spark, data_dir)
    fills = stage(gap_ops.fill_gaps(d.bars, stage(_gaps(d), "gaps")), "filled")
    processed = scratch_path(spark, "processed")
    archive.write_archive(d.bars, processed)
    archive.merge_into_archive(spark, processed, fills)
    return fills


def history_with_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar plus a flagged filled row for each missing trading day."""
    d = inputs.daily_inputs(spark, data_dir)
    fills = stage(gap_ops.fill_gaps(d.bars, stage(_gaps(d), "gaps")), "filled")
    return gap_ops.with_fills(d.bars, fills)



# DuckDB statements over the stored tables that state what each job returns.

BAR_SELECT = "market, code, trade_date, open, high, low, nav, volume, adjclose"

_NEWEST_FIRST = (
    "received_at DESC, file_name DESC, nav DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, "
    "low DESC NULLS LAST, volume DESC NULLS LAST, adjclose DESC NULLS LAST"
)


def _latest_sql(source: str, extra: str = "") -> str:
    return f"""SELECT {BAR_SELECT}{extra} FROM (
  SELECT *, row_number() OVER (PARTITION BY market, code, trade_date ORDER BY {_NEWEST_FIRST}) AS rn FROM {source}
) WHERE rn = 1"""


def _overlay_sql(inc: str, base: str) -> str:
    return f"""SELECT {BAR_SELECT} FROM {inc}
UNION ALL
SELECT {BAR_SELECT} FROM {base} b WHERE NOT EXISTS (
  SELECT 1 FROM {inc} i WHERE i.market = b.market AND i.code = b.code AND i.trade_date = b.trade_date)"""


TRADING_DAYS_CTE = """td AS (
  SELECT DISTINCT trade_date FROM (
    SELECT market, trade_date FROM price_history UNION ALL SELECT market, trade_date FROM quotes
  ) u WHERE market = 'idx' AND trade_date IS NOT NULL
)"""

INCREMENT_CTE = f"""{TRADING_DAYS_CTE},
inc_all AS (SELECT * FROM quotes WHERE nav IS NOT NULL AND trade_date IN (SELECT trade_date FROM td)),
inc AS ({_latest_sql('inc_all')}),
bars AS ({_overlay_sql('inc', 'price_history')}),
grid_inc AS (SELECT * FROM inc_all WHERE market <> 'idx'),
rng AS (SELECT market, min(trade_date) AS lo, max(trade_date) AS hi FROM grid_inc GROUP BY market),
grid AS (
  SELECT g.market, g.code, td.trade_date
  FROM (SELECT DISTINCT market, code FROM grid_inc) g JOIN rng ON rng.market = g.market
  JOIN td ON td.trade_date BETWEEN rng.lo AND rng.hi
),
gaps AS (
  SELECT * FROM grid c WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT market, code, trade_date FROM price_history UNION ALL SELECT market, code, trade_date FROM inc_all) b
    WHERE b.market = c.market AND b.code = c.code AND b.trade_date = c.trade_date)
),
fills AS (
  SELECT g.market, g.code, g.trade_date, b.open, b.high, b.low, b.nav, CAST(0 AS BIGINT) AS volume, b.adjclose
  FROM gaps g ASOF JOIN bars b ON g.market = b.market AND g.code = b.code AND g.trade_date > b.trade_date
)"""

DEDUP_DELIVERIES_SQL = f"SELECT DISTINCT {BAR_SELECT} FROM quotes"

LATEST_DELIVERY_PER_KEY_SQL = _latest_sql("quotes", ", received_at")

MERGE_ARCHIVE_SQL = f"""
WITH inc AS ({_latest_sql('quotes')})
{_overlay_sql('inc', 'price_history')}
"""

BOOTSTRAP_ARCHIVE_SQL = f"""
WITH inc AS ({_latest_sql('quotes')}),
td AS (SELECT DISTINCT trade_date FROM quotes WHERE market = 'idx')
SELECT 'raw' AS layer, {BAR_SELECT} FROM inc
UNION ALL
SELECT 'processed', {BAR_SELECT} FROM inc WHERE trade_date IN (SELECT trade_date FROM td)
"""

WRITE_YEARLY_ARCHIVE_SQL = f"SELECT {BAR_SELECT}, CAST(year(trade_date) AS INTEGER) AS year FROM price_history"

UPSERT_BARS_SQL = f"""
WITH inc AS ({_latest_sql('(SELECT * FROM quotes WHERE nav IS NOT NULL)')})
{_overlay_sql('inc', 'price_history')}
"""

EXPECTED_GRID_SQL = f"WITH {INCREMENT_CTE} SELECT market, code, trade_date FROM grid"

FIND_GAPS_SQL = f"WITH {INCREMENT_CTE} SELECT market, code, trade_date FROM gaps"

BARS_WITH_GAPS_SQL = f"""WITH {INCREMENT_CTE}
SELECT {BAR_SELECT} FROM bars WHERE (market, code) IN (SELECT market, code FROM gaps)"""

FILL_GAPS_SQL = f"WITH {INCREMENT_CTE} SELECT {BAR_SELECT} FROM fills"

HISTORY_WITH_FILLS_SQL = f"""WITH {INCREMENT_CTE}
SELECT {BAR_SELECT}, false AS is_filled FROM bars
UNION ALL
SELECT {BAR_SELECT}, true FROM fills"""
