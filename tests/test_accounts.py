"""Account returns, holdings at risk and history files against plain versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from closingbell.operators import backfill as fill
from closingbell.operators import valuation
from closingbell.operators.accounts import annual_returns, loss_risk, yearly_rate
from closingbell.plans import accounts, backfill, cleaning, portfolio
from tests.conftest import assert_same, data_root, duck, sf_dir

JOBS = [(accounts.account_loss_risk, accounts.ACCOUNT_LOSS_RISK_SQL), (backfill.backfill_history, backfill.BACKFILL_HISTORY_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=["risk", "history"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_returns_against_plain_accounts(spark):
    con = duck(sf_dir())
    as_of = con.sql("SELECT max(trade_date) FROM price_history WHERE market = 'idx'").fetchall()[0][0]
    navs = {(m, c): float(nav) for m, c, nav in con.sql(f"SELECT market, code, arg_max(nav, trade_date) FROM ({cleaning.REPAIR_SCALE_JUMPS_SQL}) WHERE nav IS NOT NULL AND trade_date <= '{as_of}' GROUP BY ALL").fetchall()}
    trades = con.sql(f"""SELECT b.account_id, l.market, l.code, b.trade_date, b.action, b.qty, CASE WHEN b.price = 0 THEN 10 ELSE b.price END
        FROM trade_book b JOIN ({portfolio.RESOLVE_TRADE_CODE_SQL}) l USING (txn_id)
        WHERE b.qty > 0 AND b.trade_date <= '{as_of}' AND b.action IN ('Buy', 'Sell') ORDER BY b.trade_date, b.action, b.txn_id""").fetchall()
    units, paid, received, flows = defaultdict(float), defaultdict(float), defaultdict(float), defaultdict(lambda: defaultdict(float))
    for account, market, code, day, action, qty, price in trades:
        if (market, code) in navs:
            held = (account, market, code)
            moved = float(qty) if action == "Buy" else -min(float(qty), units[held])
            units[held] += moved
            (paid if moved > 0 else received)[account] += abs(moved) * float(price)
            flows[account][(day - as_of).days] -= moved * float(price)
    value = defaultdict(float)
    for (account, *instrument), n in units.items():
        value[account] += n * navs[tuple(instrument)]
    got = {r.account_id: r for r in accounts.account_annual_return(spark, sf_dir()).collect()}
    assert set(got) == set(paid)
    for account, row in got.items():
        assert np.allclose([row.invested, row.received, row.value], [paid[account], received[account], value[account]])
        flows[account][0] += value[account]
        days, amounts = np.array(list(flows[account])), np.array(list(flows[account].values()))
        worth = lambda rate: (1 + rate) ** (-days / 365) @ amounts
        assert abs(worth(row.annual_return)) < 1e-6 * paid[account]
        nearer = [np.sign(worth(r)) for r in np.linspace(-min(abs(row.annual_return), 0.999), abs(row.annual_return), 201)[1:-1]]
        assert len(set(nearer)) == 1


def test_yearly_rate():
    rate = lambda *flows: yearly_rate(*np.array(flows, float).T)
    assert np.isclose(rate((0, -100), (365, 110)), 0.1) and np.isclose(rate((5, -100), (370, 40)), -0.6)
    assert rate((0, -100), (3, 100)) == 0
    # 10 % and 50 % both fit.
    assert np.isclose(rate((0, -100), (365, 260), (730, -165)), 0.1)
    assert rate((0, -100)) is None and rate((0, -100), (9, -5)) is None and rate((0, 0), (1, 0)) is None
    assert np.isclose(rate((0, -100), (1, 101)), 1.01**365 - 1)


def test_risk_of_few_days(spark):
    trades = spark.createDataFrame([(1, "nse", "A", "Buy", 2, dt.date(2024, 1, 1))], "account_id long, market string, code string, action string, qty int, trade_date date").withColumn("qty", accounts.F.col("qty").cast("decimal(18,4)"))
    prices = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)], [10, 8]
    bars = spark.createDataFrame([("nse", "A", d, p) for d, p in zip(*prices)], "market string, code string, trade_date date, nav int").selectExpr("market", "code", "trade_date", "cast(nav as decimal(12,4)) nav")
    days = bars.select("trade_date")
    assert [tuple(r) for r in loss_risk(trades, bars, days).collect()] == [(1, 16, pytest.approx(3.2), pytest.approx(3.2), prices[0][1])]
    first = days.where("trade_date = '2024-01-01'")
    assert [tuple(r) for r in loss_risk(trades, bars, first).collect()] == [(1, 20, None, None, None)]
    priced = trades.selectExpr("*", "1L txn_id", "cast(10 as decimal(12,4)) price")
    assert annual_returns(priced, bars, prices[0][0]).first().annual_return is None


def test_risk_of_accounts_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(valuation, "CELLS", 2)  # a block per account
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    trades = spark.createDataFrame([(n, "nse", code, "Buy", n, first) for n in range(1, 8) for code in "ABC"], "account_id long, market string, code string, action string, qty int, trade_date date").withColumn("qty", accounts.F.col("qty").cast("decimal(18,4)"))
    bars = spark.createDataFrame([("nse", "A", first, 10), ("nse", "A", second, 8), ("nse", "B", second, 5)], "market string, code string, trade_date date, nav int")
    got = sorted(tuple(r) for r in loss_risk(trades, bars, bars.select("trade_date").distinct()).collect())
    assert got == [(n, 13 * n, pytest.approx(1.6 * n), pytest.approx(1.6 * n), second) for n in range(1, 8)]


def test_real_bars_come_before_carried_ones(spark):
    day = lambda n: dt.date(2024, 1, n)
    bars = lambda *rows: spark.createDataFrame([("nse", code, day(n), nav) for code, n, nav in rows], "market string, code string, trade_date date, nav int").selectExpr(
        "market", "code", "trade_date", "nav open", "nav high", "nav low", "nav", "9L volume", "nav adjclose")
    days = spark.createDataFrame([(day(n),) for n in range(1, 8)], "trade_date date")
    store, files = bars(("A", 1, 10), ("A", 4, 14), ("B", 2, 5), ("C", 2, 7)), bars(("A", 2, 12), ("A", 4, 99), ("B", 6, 6), ("D", 4, 8))
    got = sorted((r.code, r.trade_date.day, r.nav, r.volume, r.origin) for r in fill.backfill(store, files, days).collect())
    carried = lambda code, nav, *days: [(code, n, nav, 0, "carried") for n in days]
    assert got == sorted([
        ("A", 2, 12, 9, "history"), *carried("A", 12, 3), ("A", 4, 14, 9, "store"), *carried("A", 14, 5, 6),
        ("B", 2, 5, 9, "store"), *carried("B", 5, 3, 4, 5), ("B", 6, 6, 9, "history"), ("D", 4, 8, 9, "history"), *carried("D", 8, 5, 6),
    ])


def test_trades_of_an_account_are_shuffled_once_by_holding(spark):
    day = dt.date(2024, 1, 1)
    trades = spark.createDataFrame([(n, 1, "nse", "A", "Buy", 2, 10, day) for n in range(3)], "txn_id long, account_id long, market string, code string, action string, qty int, price int, trade_date date")
    trades = trades.withColumn("qty", accounts.F.col("qty").cast("decimal(18,4)")).withColumn("price", accounts.F.col("price").cast("decimal(12,4)"))
    bars = spark.createDataFrame([("nse", "A", day, 10)], "market string, code string, trade_date date, nav int")
    plan = annual_returns(trades, bars, day)._jdf.queryExecution().executedPlan().toString()
    # By holding, then summed by account and day, then by account.
    assert plan.count("Exchange hashpartitioning") == 3
