"""Account values worked out by hand on invented trades and prices."""

from __future__ import annotations

import datetime as dt

from closingbell.operators import valuation
from closingbell.operators.valuation import value_by_day

MON, TUE, WED, THU = (dt.date(2024, 1, day) for day in (1, 2, 4, 5))  # the 3rd is not a trading day
CLOSED = dt.date(2024, 1, 3)


def test_oversold_units_closed_days_and_missing_prices(spark):
    trades = spark.createDataFrame(
        [(1, "nse", "A", "Sell", 5, MON), (1, "nse", "A", "Buy", 3, TUE), (1, "nse", "B", "Buy", 1, CLOSED), (2, "nse", "A", "Buy", 2, THU)],
        "account_id long, market string, code string, action string, qty int, trade_date date",
    ).selectExpr("account_id", "market", "code", "action", "cast(qty as decimal(18,4)) qty", "trade_date")
    bars = spark.createDataFrame(
        [("nse", "A", MON, 10), ("nse", "A", CLOSED, 20), ("nse", "B", THU, 7)], "market string, code string, trade_date date, nav int"
    ).selectExpr("market", "code", "trade_date", "cast(nav as decimal(12,4)) nav")
    days = spark.createDataFrame([(day,) for day in (MON, TUE, WED, THU)], "trade_date date")
    got = sorted(tuple(row) for row in value_by_day(trades, bars, days).collect())
    assert got == [(1, MON, 0.0, 0), (1, TUE, 30.0, 0), (1, WED, 60.0, 1), (1, THU, 67.0, 0), (2, THU, 40.0, 0)]


def test_accounts_are_summed_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(valuation, "CELLS", 2)  # a block per account
    trades = spark.createDataFrame(
        [(account, "nse", code, "Buy", account, day) for account in range(1, 10) for code, day in (("A", MON), ("B", WED))],
        "account_id long, market string, code string, action string, qty int, trade_date date",
    ).withColumn("qty", valuation.F.col("qty").cast("decimal(18,4)"))
    bars = spark.createDataFrame([("nse", "A", MON, 10), ("nse", "B", MON, 1), ("nse", "B", WED, 2)], "market string, code string, trade_date date, nav int")
    days = spark.createDataFrame([(day,) for day in (MON, TUE, WED)], "trade_date date")
    got = sorted(tuple(row) for row in value_by_day(trades, bars, days).collect())
    assert got == [(n, day, float(n * price), 0) for n in range(1, 10) for day, price in ((MON, 10), (TUE, 10), (WED, 12))]
