"""Cells expected run by run are those expected of all deliveries at once."""

from __future__ import annotations

import datetime as dt
import random

from closingbell.operators import gaps

KEY = "market string, code string, trade_date date"


def test_runs_expect_every_cell_once_and_only_new_ones(spark):
    rng = random.Random(9)
    start = dt.date(2024, 1, 1)
    bars = [(rng.choice(["nse", "bse", "idx"]), rng.choice("ABCDE"), start + dt.timedelta(rng.randrange(20))) for _ in range(60)]
    opened = sorted({start + dt.timedelta(rng.randrange(20)) for _ in range(14)})
    frame = lambda rows: spark.createDataFrame(rows, KEY)
    calendar = lambda days: spark.createDataFrame([(day,) for day in days], "trade_date date")
    state, seen = spark.createDataFrame([], gaps.DELIVERED_SCHEMA), []
    # Half of the trading days become known only in the last two runs.
    for part, days in ((bars[:20], opened[::2]), (bars[20:40], opened[::2]), (bars[40:], opened), (bars[:5], opened)):
        after, cells = gaps.Delivered.of(state).add(frame(part), calendar(days))
        seen.append([tuple(r) for r in cells.collect()])
        state = spark.createDataFrame(after.table().collect(), gaps.DELIVERED_SCHEMA)
    assert seen[-1] == []
    want = {tuple(r) for r in gaps.expected_grid(frame(bars), calendar(opened)).collect()}
    found = [cell for run in seen for cell in run]
    assert len(found) == len(set(found)) and set(found) == want
