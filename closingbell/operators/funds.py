"""Return, fluctuation and deepest fall of funds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.calendar import keep_trading_days, last_trading_days
from closingbell.schemas import INSTRUMENT_KEY

DAYS_A_YEAR = 252  # trading days by which daily fluctuation is scaled to a year


def _growth(now: Column | str, before: Column | str) -> Column:
    return F.try_divide(F.col(now).cast("double"), F.col(before).cast("double")) - 1


def scorecard(funds: DataFrame, bars: DataFrame, days: DataFrame, live_days: int = 10) -> DataFrame:
    """Compare ``funds`` that have a NAV in the last ``live_days`` trading days.

    Returns are measured up to the last trading day, from the latest NAV on or
    before the same day 3 and 12 months earlier.  ``volatility_1y`` is the
    yearly standard deviation of daily changes and ``max_fall_1y`` the deepest
    fall below an earlier high, both within the last 12 months.  Funds rank by
    their yearly return within their category; those without one have no rank.
    """
    recent = last_trading_days(days, live_days).agg(F.min("trade_date"), F.max("trade_date")).first()
    live_since, as_of = (F.lit(day).cast("date") for day in recent)
    day, quarter_ago, year_ago = F.col("trade_date"), F.add_months(as_of, -3), F.add_months(as_of, -12)
    upto = lambda limit: F.max_by("nav", F.when(day <= limit, day))
    in_year = F.when(day > year_ago, F.col("nav"))
    so_far = Window.partitionBy(*INSTRUMENT_KEY).orderBy("trade_date")
    navs = keep_trading_days(bars.where("nav IS NOT NULL").select(*INSTRUMENT_KEY, "trade_date", "nav"), days)
    measured = (
        navs.withColumn("in_year", in_year).withColumn("before", F.lag("in_year").over(so_far)).withColumn("high", F.max("in_year").over(so_far))
        .groupBy(*INSTRUMENT_KEY).agg(
            F.max("trade_date").alias("last_date"), F.max_by("nav", "trade_date").alias("nav"),
            upto(quarter_ago).alias("quarter"), upto(year_ago).alias("year"),
            (F.stddev_samp(_growth("in_year", "before")) * math.sqrt(DAYS_A_YEAR)).alias("volatility_1y"),
            F.greatest(F.max(-_growth("in_year", "high")), F.lit(0.0)).alias("max_fall_1y"),
        )
        .where(F.col("last_date") >= live_since)
    )
    rank = F.rank().over(Window.partitionBy("market", "category").orderBy(F.desc_nulls_last("ret_1y")))
    return (
        funds.join(measured, INSTRUMENT_KEY)
        .withColumn("ret_3m", _growth("nav", "quarter")).withColumn("ret_1y", _growth("nav", "year"))
        .withColumn("category_rank", F.when(F.col("ret_1y").isNotNull(), rank))
        .select("code", "name", "category", "nav", "ret_3m", "ret_1y", "volatility_1y", "max_fall_1y", "category_rank")
    )
