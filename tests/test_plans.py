"""Physical plan checks and archive maintenance laws."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closingbell.plans import bars, calendar, cleaning, feeds, instruments, portfolio
from closingbell.session import scratch_path
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    bars.history_with_fills, bars.latest_delivery_per_key, bars.expected_grid, bars.find_gaps,
    calendar.trading_calendar, calendar.resume_dates, calendar.expected_daily_files, calendar.missing_files,
    cleaning.repair_scale_jumps, cleaning.removal_audit, feeds.parse_offset_feed, feeds.keep_known_fund_codes,
    instruments.merge_bse_instruments, instruments.tag_fno_instruments, portfolio.resolve_trade_code,
    portfolio.fifo_lot_returns,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_pairwise_joins_in_the_plan(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES + PAIRWISE_NODES if n in plan]


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_canonical_export_is_sorted_across_files(spark):
    from closingbell.sinks.text import export_csv

    data = os.path.join(data_root(), "sf0.01")
    path = scratch_path(spark, "export-sorted")
    export_csv(spark.read.parquet(os.path.join(data, "price_history.parquet")), path)
    local = path.replace("file:", "")
    lines = []
    for name in sorted(n for n in os.listdir(local) if n.startswith("part-")):
        with open(os.path.join(local, name)) as fh:
            lines += fh.read().splitlines()
    keys = [(f[0], f[1], f[2]) for f in (line.split(",") for line in lines)]
    assert len(lines) == spark.read.parquet(os.path.join(data, "price_history.parquet")).count()
    assert keys == sorted(keys)


def test_command_line_runs_a_job(spark, tmp_path):
    from closingbell.__main__ import jobs, main

    assert {"history_with_fills", "fifo_lot_returns", "daily_ingest_batch"} <= set(jobs())
    out = str(tmp_path / "calendar")
    main(["trading_calendar", os.path.join(data_root(), "sf0.001"), out, "--master", "local[2]"])
    assert spark.read.parquet(out).where("seq = 1").count() == 1


def test_newest_delivery_ignores_input_order_and_partitioning(spark):
    from closingbell.operators.deliveries import latest_per_key

    quotes = spark.read.parquet(os.path.join(data_root(), "odd", "quotes.parquet"))
    shuffled = quotes.repartition(13).orderBy(F.rand(7))
    one = sorted(map(tuple, latest_per_key(quotes).collect()), key=str)
    two = sorted(map(tuple, latest_per_key(shuffled).collect()), key=str)
    assert one == two


def test_filled_history_keys_are_unique_and_real_bars_unchanged(spark):
    data = os.path.join(data_root(), "sf0.01")
    history = bars.history_with_fills(spark, data)
    assert history.groupBy("market", "code", "trade_date").count().where("count > 1").count() == 0
    stored = spark.read.parquet(os.path.join(data, "price_history.parquet"))
    real = history.where(~F.col("is_filled")).drop("is_filled")
    # Every stored bar is still there unless a delivery replaced its key.
    missing = stored.join(real, ["market", "code", "trade_date"], "left_anti")
    assert missing.count() == 0
