"""Bar versions and fund scorecards: laws, and cases worked out by hand on invented prices."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from closingbell.operators import funds, versions
from closingbell.plans import bars, inputs, research
from closingbell.schemas import BAR_COLUMNS
from tests.conftest import assert_same, data_root, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", [(research.bar_versions, research.BAR_VERSIONS_SQL), (research.fund_scorecard, research.FUND_SCORECARD_SQL)], ids=["versions", "scorecard"])
def test_job_matches_sql(spark, job, sql, folder):
    if (folder, job) == ("sf0.1", research.bar_versions):
        pytest.skip("the larger tables only add fund jumps")
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_versions_from_any_batches_and_as_known_at_any_time(spark, tmp_path):
    stored, quotes = inputs.price_history(spark, sf_dir("sf0.001")), inputs.quotes(spark, sf_dir("sf0.001"))
    whole = versions.bar_versions(stored, quotes).cache()
    for part in (1, 0, 2, 1):  # the second batch comes again
        research.log_deliveries(quotes.where(f"pmod(hash(*), 3) = {part}"), str(tmp_path))
    logged = research.logged_versions(spark, str(tmp_path), stored)
    assert logged.exceptAll(whole).isEmpty() and whole.exceptAll(logged).isEmpty()

    now = whole.where("valid_to IS NULL").select(*BAR_COLUMNS)
    upserted = bars.upsert_bars(spark, sf_dir("sf0.001")).select(*BAR_COLUMNS)
    assert now.exceptAll(upserted).isEmpty() and upserted.exceptAll(now).isEmpty()

    first, last = quotes.selectExpr("min(received_at)", "max(received_at)").first()
    moment = first + (last - first) / 2
    then = versions.known_at(whole, moment)
    early = versions.bar_versions(stored, quotes.where(quotes["received_at"] <= moment)).where("valid_to IS NULL").select(*BAR_COLUMNS)
    assert then.exceptAll(early).isEmpty() and early.exceptAll(then).isEmpty()


def test_scorecard_of_short_and_idle_funds(spark):
    dates = [dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2023, 11, 29), dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    days = spark.createDataFrame([(d,) for d in dates], "trade_date date")
    navs = {"A": [10, 8, 16, 12, 15], "B": [None] * 4 + [5], "C": [20, None, None, None, None]}
    rows = [("mf", code, d, nav) for code, values in navs.items() for d, nav in zip(dates, values)]
    prices = spark.createDataFrame(rows, "market string, code string, trade_date date, nav int").selectExpr("market", "code", "trade_date", "cast(nav as decimal(12,4)) nav")
    master = spark.createDataFrame([("mf", c, c, None) for c in "ABC"], "market string, code string, name string, category string")
    got = {r.code: r for r in funds.scorecard(master, prices, days, live_days=2).collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a.ret_1y, a.ret_3m, a.max_fall_1y, a.category_rank) == (0.5, 15 / 16 - 1, 0.25, 1) and a.volatility_1y > 0
    assert (b.ret_1y, b.ret_3m, b.volatility_1y, b.max_fall_1y, b.category_rank) == (None, None, None, 0.0, None)
