"""Gap filling on random made-up stores against a plain as-of simulation."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from closingbell.operators import gaps
from closingbell.operators.deliveries import overlay
from closingbell.schemas import BAR_SCHEMA

START = dt.date(2024, 1, 1)


def random_case(seed: int):
    rng = random.Random(seed)
    days = sorted({START + dt.timedelta(days=d) for d in range(120) if rng.random() < 0.7})
    split = len(days) * 3 // 4
    store, inc = {}, {}
    for market in ("nse", "mf"):
        for n in range(25):
            code = f"{market}{n}"
            history = [d for d in days[:split] if rng.random() < rng.choice([0.1, 0.5, 0.95])]
            if rng.random() < 0.2:
                history = history[:3]  # idle for a long time before the increment
            for d in history:
                store[(market, code, d)] = Decimal(rng.randint(1, 999))
            for d in days[split:]:
                if rng.random() < 0.6:
                    inc[(market, code, d)] = Decimal(rng.randint(1, 999))
    return days, store, inc


def rows(values):
    return [(m, c, d, None, v, v, v, 1, v) for (m, c, d), v in values.items()]


def simulate(days, store, inc):
    bars = {**store, **inc}
    out = {}
    for market in {k[0] for k in inc}:
        inc_days = [k[2] for k in inc if k[0] == market and k[2] in days]
        lo, hi = min(inc_days), max(inc_days)
        for code in {k[1] for k in inc if k[0] == market}:
            for d in (x for x in days if lo <= x <= hi):
                if (market, code, d) in bars:
                    continue
                earlier = [k[2] for k in bars if k[0] == market and k[1] == code and k[2] < d]
                if earlier:
                    out[(market, code, d)] = bars[(market, code, max(earlier))]
    return out


@pytest.mark.parametrize("seed,lookback", [(1, 0), (2, 3), (3, 31)])
def test_fill_matches_simulation(spark, seed, lookback):
    days, store, inc = random_case(seed)
    s = spark.createDataFrame(rows(store), BAR_SCHEMA)
    i = spark.createDataFrame(rows(inc), BAR_SCHEMA)
    d = spark.createDataFrame([(x,) for x in days], "trade_date date")
    grid_gaps = gaps.find_gaps(gaps.expected_grid(i, d), s.unionByName(i))
    got = {(r["market"], r["code"], r["trade_date"]): r["nav"] for r in gaps.fill_gaps(overlay(s, i), grid_gaps, lookback).collect()}
    want = simulate(days, store, inc)
    assert want and got == want
