"""Jobs for back-tests and comparisons: bars as once known, and fund scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import calendar as cal
from closingbell.operators import funds, quality, versions
from closingbell.plans import inputs
from closingbell.plans.cleaning import REPAIR_SCALE_JUMPS_SQL
from closingbell.schemas import BAR_COLUMNS
from closingbell.session import scratch_path
from closingbell.sinks.staging import stage

LOG_COLUMNS = [*BAR_COLUMNS, "file_name", "received_at"]


def log_deliveries(deliveries: DataFrame, root: str) -> None:
    """Add delivered bars to the log under ``root``, in batches of any kind; a repeated batch changes nothing."""
    deliveries.where("nav IS NOT NULL").select(*LOG_COLUMNS).write.mode("append").partitionBy("market").parquet(f"{root}/deliveries")


def logged_versions(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Every version of each bar, from the ``stored`` ones and all deliveries logged under ``root``."""
    return versions.bar_versions(stored, spark.read.parquet(f"{root}/deliveries").select(*LOG_COLUMNS))


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar with the time in which it was the latest, written as a table for ``versions.known_at``."""
    found = versions.bar_versions(inputs.price_history(spark, data_dir), inputs.quotes(spark, data_dir))
    path = scratch_path(spark, "bar-versions")
    found.write.partitionBy("market").parquet(path)
    return spark.read.parquet(path).select(*found.columns)


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds by return, fluctuation and deepest fall at repaired prices, ranked in their category."""
    bars = inputs.price_history(spark, data_dir).select(*BAR_COLUMNS)
    days = stage(cal.index_dates(bars), "trading-days")
    navs = quality.drop_zero_nav(bars.where("market = 'mf'")).kept
    repaired = quality.repair_scale_jumps(navs, quality.detect_scale_jumps(navs, days))
    return funds.scorecard(inputs.instrument_master(spark, data_dir).where("market = 'mf'"), repaired, days)


# DuckDB statements over the stored tables that state what each job returns.

_VALUES = "open, high, low, nav, volume, adjclose"

BAR_VERSIONS_SQL = f"""
WITH arrived AS (
  SELECT * FROM quotes WHERE nav IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, code, trade_date, received_at ORDER BY file_name DESC NULLS LAST, nav DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, adjclose DESC NULLS LAST) = 1
),
offered AS (
  SELECT market, code, trade_date, {_VALUES}, CAST(NULL AS TIMESTAMP) AS valid_from FROM price_history
  UNION ALL SELECT market, code, trade_date, {_VALUES}, received_at FROM arrived
),
started AS (
  SELECT * FROM offered WINDOW of_bar AS (PARTITION BY market, code, trade_date ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER of_bar = 1
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER of_bar" for c in _VALUES.split(", "))}
)
SELECT *, lead(valid_from) OVER (PARTITION BY market, code, trade_date ORDER BY valid_from NULLS FIRST) AS valid_to FROM started
"""

FUND_SCORECARD_SQL = f"""
WITH repaired AS ({REPAIR_SCALE_JUMPS_SQL}),
days AS (SELECT DISTINCT trade_date FROM price_history WHERE market = 'idx'),
live AS (SELECT min(trade_date) AS since FROM (SELECT trade_date FROM days ORDER BY trade_date DESC LIMIT 10)),
limits AS (SELECT CAST(max(trade_date) - INTERVAL 3 MONTH AS DATE) AS d3, CAST(max(trade_date) - INTERVAL 12 MONTH AS DATE) AS d12 FROM days),
navs AS (SELECT code, trade_date, nav FROM repaired WHERE market = 'mf' AND nav IS NOT NULL AND trade_date IN (SELECT trade_date FROM days)),
year AS (
  SELECT code, CAST(nav AS DOUBLE) / lag(nav) OVER (PARTITION BY code ORDER BY trade_date) - 1 AS change,
         1 - CAST(nav AS DOUBLE) / max(nav) OVER (PARTITION BY code ORDER BY trade_date) AS fall
  FROM navs, limits WHERE trade_date > d12
),
risk AS (SELECT code, stddev_samp(change) * sqrt(252) AS volatility_1y, greatest(max(fall), 0.0) AS max_fall_1y FROM year GROUP BY code),
latest AS (
  SELECT code, arg_max(nav, trade_date) AS nav, arg_max(nav, trade_date) FILTER (trade_date <= d3) AS nav3,
         arg_max(nav, trade_date) FILTER (trade_date <= d12) AS nav12
  FROM navs, limits GROUP BY code HAVING max(trade_date) >= (SELECT since FROM live)
),
scored AS (
  SELECT code, name, category, l.nav, CAST(l.nav AS DOUBLE) / nav3 - 1 AS ret_3m, CAST(l.nav AS DOUBLE) / nav12 - 1 AS ret_1y, volatility_1y, max_fall_1y
  FROM (SELECT DISTINCT code, name, isin, type, category FROM instrument_master WHERE market = 'mf') JOIN latest l USING (code) JOIN risk USING (code)
)
SELECT *, CASE WHEN ret_1y IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM scored o
       WHERE o.category IS NOT DISTINCT FROM s.category AND o.ret_1y > s.ret_1y) AS INTEGER) END AS category_rank
FROM scored s
"""
