"""Trading calendar operators.

Trading days are the dates of index bars.  Every frame derived from them is
bounded by the number of calendar days in the stored span (a few thousand
rows for decades of history), which is what makes the broadcasts and the
single-partition rank windows in this module safe at any data volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.schemas import MARKETS


def index_dates(*bar_frames: DataFrame, market: str = "idx") -> DataFrame:
    """Distinct ``trade_date`` of the index rows of the given bar frames."""
    frames = [f.where(F.col("market") == market).select("trade_date") for f in bar_frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("trade_date").isNotNull()).distinct()


CALENDAR_SCHEMA = "cal_date date, seq int"


def rank_trading_days(days: DataFrame) -> DataFrame:
    """Add ``seq``: 1 on the latest trading day, 2 on the one before, and so on.

    A global rank needs one partition; the input is one row per trading day,
    so it stays small however large the bar store grows.
    """
    w = Window.orderBy(F.col("trade_date").desc())
    return days.select("trade_date", F.dense_rank().over(w).cast("int").alias("seq"))


def trading_calendar(days: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last trading day.

    ``seq`` is the trading-day age (1 = latest) and NULL on non-trading days.
    """
    ranked = rank_trading_days(days)
    spine = days.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("cal_date")
    )
    return spine.join(
        F.broadcast(ranked.withColumnRenamed("trade_date", "cal_date")), "cal_date", "left"
    ).select("cal_date", "seq")


def date_spine(lo: Column | str, hi: Column | str, bounds: DataFrame) -> DataFrame:
    """Every calendar day from ``lo`` to ``hi`` (both columns of one-row ``bounds``)."""
    return bounds.select(F.explode(F.sequence(F.col(lo) if isinstance(lo, str) else lo,
                                              F.col(hi) if isinstance(hi, str) else hi)).alias("cal_date"))


def last_trading_days(days: DataFrame, n: int) -> DataFrame:
    """The latest ``n`` trading days with their ``seq``."""
    return rank_trading_days(days).where(F.col("seq") <= n)


def keep_trading_days(df: DataFrame, days: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Rows of ``df`` dated on a trading day (broadcast semi join on the calendar)."""
    return df.join(F.broadcast(days.select(F.col("trade_date").alias(date_col))), date_col, "left_semi").select(
        *df.columns
    )


def attach_seq(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Inner join that adds each bar's trading-day age; other days are dropped."""
    return bars.join(F.broadcast(rank_trading_days(days)), "trade_date", "inner")


def common_dates(df: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct (market, trade_date) of ``df`` that are trading days."""
    return keep_trading_days(df.select("market", "trade_date").distinct(), days)


def date_bounds(bars: DataFrame) -> DataFrame:
    """First and last date and year per market."""
    return (
        bars.groupBy("market")
        .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
        .select(
            "market",
            "first_date",
            "last_date",
            F.year("first_date").alias("first_year"),
            F.year("last_date").alias("last_year"),
        )
    )


def markets_frame(spark: SparkSession, markets: Iterable[str] = MARKETS) -> DataFrame:
    """One row per market."""
    return spark.createDataFrame([(m,) for m in markets], "market string")


def market_has_rows(spark: SparkSession, bars: DataFrame, markets: Iterable[str] = MARKETS) -> DataFrame:
    """Whether ``bars`` holds at least one row of each market.

    Each market is an existence probe: a filter pushed to the scan plus
    ``limit(1)``, so tasks stop at their first match instead of counting.
    """
    markets = list(markets)
    probes = None
    for m in markets:
        probe = bars.where(F.col("market") == m).select(F.lit(m).alias("market")).limit(1)
        probes = probe if probes is None else probes.unionByName(probe)
    found = probes.withColumn("found", F.lit(True))
    return (
        markets_frame(spark, markets)
        .join(F.broadcast(found), "market", "left")
        .select("market", F.coalesce("found", F.lit(False)).alias("has_rows"))
    )


def resume_dates(
    spark: SparkSession,
    bars: DataFrame,
    as_of: dt.date,
    lookback_days: int = 3,
    history_years: int = 11,
    markets: Iterable[str] = MARKETS,
) -> DataFrame:
    """Per market, the date from which the next run fetches files again.

    The latest stored date in the year of ``as_of`` (else the year before)
    minus the lookback; failing both, 1 January ``history_years`` back.  Only
    the two latest years are scanned, so the filter prunes the store.
    """
    year = as_of.year
    recent = bars.where(F.col("trade_date") >= F.lit(dt.date(year - 1, 1, 1))).where(
        F.col("trade_date") <= F.lit(dt.date(year, 12, 31))
    )
    latest = recent.groupBy("market").agg(
        F.max(F.when(F.year("trade_date") == year, F.col("trade_date"))).alias("this_year"),
        F.max(F.when(F.year("trade_date") == year - 1, F.col("trade_date"))).alias("last_year"),
    )
    return (
        markets_frame(spark, markets)
        .join(latest, "market", "left")
        .select(
            "market",
            F.coalesce(
                F.date_sub(F.coalesce("this_year", "last_year"), lookback_days),
                F.lit(dt.date(year - history_years, 1, 1)),
            ).alias("from_date"),
        )
    )


def expected_daily_files(
    resume: DataFrame,
    days: DataFrame,
    instruments: DataFrame,
    as_of: dt.date,
    max_span_days: int = 183,
) -> DataFrame:
    """The daily files each market should deliver from its resume date to ``as_of``.

    ``idx`` publishes one file per calendar day.  ``nse`` and ``bse`` publish
    one per trading day; past ``max_span_days`` the plan switches to one
    history request per listed code (NULL ``file_date``).  Funds use range
    files and get no rows here.
    """
    as_of_col = F.lit(as_of)
    idx = resume.where(F.col("market") == "idx").select(
        "market",
        F.explode(F.sequence("from_date", as_of_col)).alias("file_date"),
        F.lit(None).cast("string").alias("code"),
    )
    equity = resume.where(F.col("market").isin("nse", "bse")).withColumn(
        "long_span", F.datediff(as_of_col, F.col("from_date")) > max_span_days
    )
    daily = (
        equity.where(~F.col("long_span"))
        .select("market", F.explode(F.sequence("from_date", as_of_col)).alias("trade_date"))
        .join(F.broadcast(days.select("trade_date")), "trade_date", "left_semi")
        .select("market", F.col("trade_date").alias("file_date"), F.lit(None).cast("string").alias("code"))
    )
    per_code = (
        instruments.select("market", "code")
        .distinct()
        .join(F.broadcast(equity.where(F.col("long_span")).select("market")), "market", "left_semi")
        .select("market", F.lit(None).cast("date").alias("file_date"), "code")
    )
    return idx.unionByName(daily).unionByName(per_code)


def half_year_chunks(start: Column, end: Column, months: int = 6) -> Column:
    """Array of (chunk_start, chunk_end) covering [start, end].

    One chunk if ``end`` is at most ``months`` after ``start``; otherwise the
    calendar half-years that meet the span, clipped to it.
    """
    first = F.make_date(F.year(start), F.when(F.month(start) <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))
    starts = F.sequence(first, end, F.expr(f"INTERVAL {months} MONTHS"))
    clipped = F.transform(
        starts,
        lambda s: F.struct(
            F.greatest(s, start).alias("chunk_start"),
            F.least(F.date_sub(F.add_months(s, months), 1), end).alias("chunk_end"),
        ),
    )
    single = F.array(F.struct(start.alias("chunk_start"), end.alias("chunk_end")))
    return F.when(end <= F.add_months(start, months), single).otherwise(clipped)


def expected_range_files(fund_houses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fund NAV range requests: each fund house with each half-year chunk.

    Chunks are generated per row from the span, so no join is needed.
    """
    return fund_houses.select(
        "house_id", F.explode(half_year_chunks(F.lit(start), F.lit(end))).alias("c")
    ).select("house_id", "c.chunk_start", "c.chunk_end")


def missing_files(expected: DataFrame, received: DataFrame) -> DataFrame:
    """Expected (market, file_date) with no received file."""
    return expected.join(received, ["market", "file_date"], "left_anti")
