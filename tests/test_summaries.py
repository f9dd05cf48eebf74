"""Kept monthly summaries equal those of all bars at once, however deliveries are split."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from closingbell.plans import inputs, summaries
from closingbell.schemas import BAR_SCHEMA
from closingbell.session import scratch_path
from pyspark.sql import functions as F
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_summary_of_all_deliveries(spark, folder):
    assert_same(summaries.monthly_summary(spark, sf_dir(folder)), duck(sf_dir(folder)), summaries.MONTHLY_SUMMARY_SQL)


def test_batches_in_any_order_and_a_repeat(spark):
    folder = sf_dir("sf0.01")
    root = scratch_path(spark, "summaries")
    summaries.start_summaries(inputs.price_history(spark, folder), root)
    quotes = inputs.quotes(spark, folder)
    part = F.pmod(F.xxhash64("market", "trade_date"), F.lit(2))
    for batch, share in ((1, 1), (2, 0), (2, 0)):
        summaries.update_summaries(spark, root, quotes.where(part == share), batch)
    assert_same(summaries.read_summaries(spark, root), duck(folder), summaries.MONTHLY_SUMMARY_SQL)


def test_revised_fund_price_changes_later_months(spark):
    """A made-up fund whose price jumps tenfold in January, until that jump is revised away."""
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    rows = [(market, "F" if market == "mf" else "I", day, None, None, None, Decimal(nav), None, None)
            for market in ("mf", "idx") for day, nav in zip(days, (10, 100, 100, 100))]
    root = scratch_path(spark, "summaries")
    summaries.start_summaries(spark.createDataFrame(rows, BAR_SCHEMA), root)
    closes = lambda: [r.close for r in summaries.read_summaries(spark, root).where("market = 'mf'").orderBy("month").collect()]
    assert closes() == [10, 10, 10]
    quote = spark.createDataFrame([("mf", "F", days[0], None, None, None, Decimal(99), None, None)], BAR_SCHEMA)
    stamped = quote.withColumns({"received_at": F.lit("2024-03-02").cast("timestamp_ntz"), "file_name": F.lit("f")})
    summaries.update_summaries(spark, root, stamped, 1)
    assert closes() == [100, 100, 100]
    summaries.update_summaries(spark, root, stamped.withColumn("nav", F.lit(0).cast("decimal(12,4)")).withColumn("received_at", F.lit("2024-03-03").cast("timestamp_ntz")), 2)
    assert closes() == [100, 100, 100]
