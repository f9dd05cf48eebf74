"""Shared inputs of the jobs: the stored tables and what is derived from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators.deliveries import latest_per_key, overlay
from closingbell.schemas import BAR_COLUMNS, INSTRUMENT_COLUMNS
from closingbell.sinks.staging import stage
from closingbell.sources.tables import read_table


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars."""
    return read_table(spark, data_dir, "price_history")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered bars, in arrival order."""
    return read_table(spark, data_dir, "quotes")


def instrument_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument list, one row per (market, code); repeated rows collapse."""
    return read_table(spark, data_dir, "instrument_master").select(*INSTRUMENT_COLUMNS).distinct()


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days: index dates of the store and of the deliveries, staged."""
    return stage(cal.index_dates(price_history(spark, data_dir), quotes(spark, data_dir)), "trading-days")


class DailyInputs(NamedTuple):
    """What a daily gap job reads: the store, trading days and the increment."""

    store: DataFrame
    days: DataFrame
    increment: DataFrame
    latest: DataFrame

    @property
    def bars(self) -> DataFrame:
        """The store with the newest delivered bar in place of each stored bar."""
        return overlay(self.store, self.latest)


def daily_inputs(spark: SparkSession, data_dir: str) -> DailyInputs:
    """Stage the trading days, the increment (deliveries with a NAV on trading
    days, repeats kept) and its newest delivery per key, once per job."""
    days = trading_days(spark, data_dir)
    q = quotes(spark, data_dir).where(F.col("nav").isNotNull())
    inc = stage(cal.keep_trading_days(q, days), "increment")
    latest = stage(latest_per_key(inc, columns=BAR_COLUMNS[3:]).select(*BAR_COLUMNS), "latest-increment")
    return DailyInputs(price_history(spark, data_dir).select(*BAR_COLUMNS), days, inc, latest)
