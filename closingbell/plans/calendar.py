"""Calendar and download-planning jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.plans import inputs
from closingbell.session import scratch_path
from closingbell.sinks.versions import replace_table
from closingbell.sources.feeds import feed_file_dates
from closingbell.sources.tables import read_table

AS_OF = dt.date(2025, 1, 2)
LOOKBACK_DAYS = 3
STALE_DAYS = 10


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar (every day with its trading-day age) from stored and delivered index dates."""
    return cal.trading_calendar(inputs.trading_days(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Calendar days from the first to the last index date with trading-day age.

    Replaces the calendar table at ``target`` (default: a new one) as a whole.
    """
    return replace_table(build_calendar(spark, data_dir).coalesce(1), target or scratch_path(spark, "calendar"))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first stored index date to the last delivered one."""
    stored = inputs.price_history(spark, data_dir).select("market", "trade_date", F.lit(True).alias("stored"))
    delivered = inputs.quotes(spark, data_dir).select("market", "trade_date", F.lit(False).alias("stored"))
    bounds = (
        stored.unionByName(delivered)
        .where(F.col("market") == "idx")
        .agg(
            F.min(F.when(F.col("stored"), F.col("trade_date"))).alias("lo"),
            F.max(F.when(~F.col("stored"), F.col("trade_date"))).alias("hi"),
        )
    )
    return cal.date_spine("lo", "hi", bounds)


def last_trading_days(spark: SparkSession, data_dir: str, n: int = STALE_DAYS) -> DataFrame:
    """The latest ``n`` trading days with their age."""
    return cal.last_trading_days(inputs.trading_days(spark, data_dir), n)


def keep_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund deliveries dated on trading days, repeats kept."""
    funds = inputs.quotes(spark, data_dir).where(F.col("market") == "mf")
    return cal.keep_trading_days(funds, inputs.trading_days(spark, data_dir))


def common_increment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the delivered dates that are trading days."""
    return cal.common_dates(inputs.quotes(spark, data_dir), inputs.trading_days(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last stored date and year per market."""
    return cal.date_bounds(inputs.price_history(spark, data_dir))


def market_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the store holds bars of each market (bulk load or upsert)."""
    return cal.market_has_rows(spark, inputs.price_history(spark, data_dir))


def attach_trading_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars on trading days with their trading-day age."""
    bars = inputs.price_history(spark, data_dir)
    days = cal.index_dates(bars)
    return cal.attach_seq(bars, days).select(*bars.columns, "seq")


def delivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything stored or delivered, as bars."""
    cols = ["market", "code", "trade_date"]
    return inputs.price_history(spark, data_dir).select(*cols).unionByName(inputs.quotes(spark, data_dir).select(*cols))


def resume_dates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per market, the date from which the next run fetches files again."""
    return cal.resume_dates(spark, delivered_bars(spark, data_dir), as_of, LOOKBACK_DAYS)


def expected_daily_files(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily files each market should deliver between its resume date and ``as_of``."""
    resume = resume_dates(spark, data_dir, as_of)
    return cal.expected_daily_files(
        resume, inputs.trading_days(spark, data_dir), inputs.instrument_master(spark, data_dir), as_of
    )


def expected_range_files(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 1, 2), end: dt.date = AS_OF
) -> DataFrame:
    """Fund NAV range requests: every fund house with each half-year chunk of the span."""
    return cal.expected_range_files(read_table(spark, data_dir, "fund_houses"), start, end)


def missing_files(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 12, 16),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Expected daily index and exchange files that were never received."""
    bounds = spark.createDataFrame([(start, end)], "lo date, hi date")
    days = inputs.trading_days(spark, data_dir)
    idx = cal.date_spine("lo", "hi", bounds).select(F.lit("idx").alias("market"), F.col("cal_date").alias("file_date"))
    exchange_days = days.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    equity = exchange_days.select(
        F.explode(F.array(F.lit("nse"), F.lit("bse"))).alias("market"), F.col("trade_date").alias("file_date")
    )
    received = feed_file_dates(read_table(spark, data_dir, "feed_lines"))
    return cal.missing_files(idx.unionByName(equity), received)


# DuckDB statements over the stored tables that state what each job returns.

TRADING_DAYS_CTE = """td AS (
  SELECT DISTINCT trade_date FROM (
    SELECT market, trade_date FROM price_history UNION ALL SELECT market, trade_date FROM quotes
  ) u WHERE market = 'idx' AND trade_date IS NOT NULL
)"""

TRADING_CALENDAR_SQL = f"""
WITH {TRADING_DAYS_CTE},
r AS (SELECT trade_date, CAST(dense_rank() OVER (ORDER BY trade_date DESC) AS INTEGER) AS seq FROM td),
s AS (SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS cal_date FROM td)
SELECT s.cal_date, r.seq FROM s LEFT JOIN r ON r.trade_date = s.cal_date
"""

DATE_SPINE_SQL = """
SELECT CAST(unnest(generate_series(
  (SELECT min(trade_date) FROM price_history WHERE market = 'idx'),
  (SELECT max(trade_date) FROM quotes WHERE market = 'idx'),
  INTERVAL 1 DAY)) AS DATE) AS cal_date
"""

LAST_TRADING_DAYS_SQL = f"""
WITH {TRADING_DAYS_CTE},
r AS (SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date DESC) AS INTEGER) AS seq FROM td)
SELECT trade_date, seq FROM r WHERE seq <= 10
"""

KEEP_TRADING_DAYS_SQL = f"""
WITH {TRADING_DAYS_CTE}
SELECT * FROM quotes WHERE market = 'mf' AND trade_date IN (SELECT trade_date FROM td)
"""

COMMON_INCREMENT_DATES_SQL = f"""
WITH {TRADING_DAYS_CTE}
SELECT DISTINCT market, trade_date FROM quotes WHERE trade_date IN (SELECT trade_date FROM td)
"""

DATE_BOUNDS_SQL = """
SELECT market, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CAST(year(min(trade_date)) AS INTEGER) AS first_year, CAST(year(max(trade_date)) AS INTEGER) AS last_year
FROM price_history GROUP BY market
"""

MARKET_HAS_ROWS_SQL = """
SELECT m.market, EXISTS (SELECT 1 FROM price_history p WHERE p.market = m.market) AS has_rows
FROM (VALUES ('idx'), ('nse'), ('bse'), ('mf')) m(market)
"""

ATTACH_TRADING_AGE_SQL = """
WITH td AS (SELECT DISTINCT trade_date FROM price_history WHERE market = 'idx'),
r AS (SELECT trade_date, CAST(dense_rank() OVER (ORDER BY trade_date DESC) AS INTEGER) AS seq FROM td)
SELECT p.market, p.code, p.trade_date, p.open, p.high, p.low, p.nav, p.volume, p.adjclose, r.seq
FROM price_history p JOIN r ON r.trade_date = p.trade_date
"""

RESUME_DATES_SQL = """
WITH u AS (SELECT market, trade_date FROM price_history UNION ALL SELECT market, trade_date FROM quotes),
m AS (SELECT * FROM (VALUES ('idx'), ('nse'), ('bse'), ('mf')) t(market))
SELECT m.market, COALESCE(
  (SELECT max(trade_date) FROM u WHERE u.market = m.market AND year(u.trade_date) = 2025) - 3,
  (SELECT max(trade_date) FROM u WHERE u.market = m.market AND year(u.trade_date) = 2024) - 3,
  DATE '2014-01-01') AS from_date
FROM m
"""

EXPECTED_DAILY_FILES_SQL = f"""
WITH r AS ({RESUME_DATES_SQL}), {TRADING_DAYS_CTE}
SELECT 'idx' AS market, CAST(unnest(generate_series(from_date, DATE '2025-01-02', INTERVAL 1 DAY)) AS DATE) AS file_date,
       CAST(NULL AS VARCHAR) AS code
FROM r WHERE market = 'idx'
UNION ALL
SELECT r.market, td.trade_date, CAST(NULL AS VARCHAR)
FROM r JOIN td ON td.trade_date BETWEEN r.from_date AND DATE '2025-01-02'
WHERE r.market IN ('nse', 'bse') AND DATE '2025-01-02' - r.from_date <= 183
UNION ALL
SELECT DISTINCT i.market, CAST(NULL AS DATE), i.code
FROM instrument_master i JOIN r ON r.market = i.market
WHERE r.market IN ('nse', 'bse') AND DATE '2025-01-02' - r.from_date > 183
"""

EXPECTED_RANGE_FILES_SQL = """
WITH c AS (
  SELECT CAST(s AS DATE) AS s
  FROM unnest(generate_series(DATE '2023-01-01', DATE '2025-01-02', INTERVAL 6 MONTH)) t(s)
)
SELECT f.house_id, greatest(c.s, DATE '2023-01-02') AS chunk_start,
       least(CAST(c.s + INTERVAL 6 MONTH AS DATE) - 1, DATE '2025-01-02') AS chunk_end
FROM fund_houses f, c
"""

MISSING_FILES_SQL = f"""
WITH {TRADING_DAYS_CTE},
expected AS (
  SELECT 'idx' AS market,
         CAST(unnest(generate_series(DATE '2024-12-16', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS file_date
  UNION ALL
  SELECT m.market, td.trade_date FROM (VALUES ('nse'), ('bse')) m(market), td
  WHERE td.trade_date BETWEEN DATE '2024-12-16' AND DATE '2024-12-31'
),
received AS (
  SELECT DISTINCT feed AS market, CAST(CASE feed
    WHEN 'idx' THEN try_strptime(regexp_extract(file_name, 'ind_close_all_([0-9]{{8}})', 1), '%d%m%Y')
    WHEN 'nse' THEN try_strptime(regexp_extract(file_name, 'cm([0-9]{{2}}[A-Za-z]{{3}}[0-9]{{4}})', 1), '%d%b%Y')
    WHEN 'bse' THEN try_strptime(regexp_extract(file_name, 'EQ([0-9]{{6}})', 1), '%d%m%y') END AS DATE) AS file_date
  FROM feed_lines WHERE feed IN ('idx', 'nse', 'bse')
)
SELECT market, file_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM received r WHERE r.market = e.market AND r.file_date = e.file_date)
"""
