"""FIFO lot matching against hand-worked cases and a plain queue simulation."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from closingbell.operators.portfolio import match_lots_fifo, open_lots
from tests.conftest import data_root

SCHEMA = "txn_id long, account_id long, code string, action string, qty decimal(18,4), price decimal(12,4), trade_date date"


def _d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def hand_trades():
    rows = [
        # X: two lots, two sales across them.
        (1, 1, "X", "Buy", 10, 100, 2), (2, 1, "X", "Buy", 5, 110, 5),
        (3, 1, "X", "Sell", 12, 121, 8), (4, 1, "X", "Sell", 3, 99, 9),
        # Y: the first sale oversells by 3 units.
        (5, 1, "Y", "Buy", 5, 100, 2), (6, 1, "Y", "Sell", 8, 110, 3),
        (7, 1, "Y", "Buy", 5, 200, 10), (8, 1, "Y", "Sell", 5, 220, 11),
        # Z: a lot bought the same day as the sale is eligible.
        (10, 1, "Z", "Sell", 1, 55, 4), (9, 1, "Z", "Buy", 1, 50, 4),
        # W: zero quantities are ignored; a zero buy price gives no return.
        (11, 1, "W", "Buy", 0, 10, 1), (12, 1, "W", "Buy", 2, 0, 2), (13, 1, "W", "Sell", 0, 10, 3),
        (14, 1, "W", "Sell", 2, 5, 4),
    ]
    return [(t, a, c, act, Decimal(q), Decimal(p), _d(day)) for t, a, c, act, q, p, day in rows]


def _matches(df):
    return sorted(
        (r["code"], r["sell_date"].day, float(r["qty"]), None if r["return_pct"] is None else round(r["return_pct"], 6))
        for r in df.collect()
    )


def test_hand_worked_cases(spark):
    trades = spark.createDataFrame(hand_trades(), SCHEMA)
    got = match_lots_fifo(trades)
    assert _matches(got.matches) == sorted([
        ("X", 8, 10.0, 21.0), ("X", 8, 2.0, 10.0), ("X", 9, 3.0, -10.0),
        ("Y", 3, 5.0, 10.0), ("Y", 11, 5.0, 10.0),
        ("Z", 4, 1.0, 10.0),
        ("W", 4, 2.0, None),
    ])
    uncovered = {r["sell_txn_id"]: float(r["uncovered_qty"]) for r in got.sales.collect() if r["uncovered_qty"] > 0}
    assert uncovered == {6: 3.0}
    halted = match_lots_fifo(trades, halt=True)
    assert [m for m in _matches(halted.matches) if m[0] == "Y"] == [("Y", 3, 5.0, 10.0)]


def queue_fifo(rows):
    """Plain simulation: per key, walk trades in (date, txn) order with a queue of lots."""
    by_key = defaultdict(list)
    for r in rows:
        if r["qty"] is None or r["qty"] == 0 or r["action"] not in ("Buy", "Sell"):
            continue
        by_key[(r["account_id"], r["code"])].append(r)
    pairs, uncovered, still_open = [], {}, {}
    for key, trades in by_key.items():
        trades.sort(key=lambda r: (r["trade_date"], r["txn_id"]))
        buys = [r for r in trades if r["action"] == "Buy"]
        queue, nxt = deque(), 0
        for s in (r for r in trades if r["action"] == "Sell"):
            while nxt < len(buys) and buys[nxt]["trade_date"] <= s["trade_date"]:
                queue.append([buys[nxt], buys[nxt]["qty"]])
                nxt += 1
            need = s["qty"]
            while need > 0 and queue:
                lot = queue[0]
                take = min(need, lot[1])
                pairs.append((s["txn_id"], lot[0]["txn_id"], float(take)))
                lot[1] -= take
                need -= take
                if lot[1] == 0:
                    queue.popleft()
            if need > 0:
                uncovered[s["txn_id"]] = float(need)
        for lot, left in queue:
            if left > 0:
                still_open[lot["txn_id"]] = float(left)
        for lot in buys[nxt:]:
            still_open[lot["txn_id"]] = float(lot["qty"])
    return sorted(pairs), uncovered, still_open


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_queue_simulation(spark, folder):
    book = spark.read.parquet(os.path.join(data_root(), folder, "trade_book.parquet"))
    want_pairs, want_uncovered, want_open = queue_fifo([r.asDict() for r in book.collect()])
    got = match_lots_fifo(book)
    got_pairs = sorted((r["sell_txn_id"], r["buy_txn_id"], float(r["qty"])) for r in got.matches.collect())
    got_uncovered = {r["sell_txn_id"]: float(r["uncovered_qty"]) for r in got.sales.collect() if r["uncovered_qty"] > 0}
    assert got_pairs == want_pairs
    assert got_uncovered == want_uncovered
    assert {r["buy_txn_id"]: float(r["open_qty"]) for r in open_lots(book).collect()} == want_open


def test_quantity_is_conserved(spark):
    book = spark.read.parquet(os.path.join(data_root(), "odd", "trade_book.parquet"))
    got = match_lots_fifo(book)
    matched = defaultdict(Decimal)
    for r in got.matches.collect():
        matched[r["sell_txn_id"]] += r["qty"]
    for r in got.sales.collect():
        assert matched[r["sell_txn_id"]] + r["uncovered_qty"] == r["sold_qty"]


def test_small_blocks_give_the_same_pairs(spark):
    """Many range blocks split each account and stock; the carry must join them up."""
    book = spark.read.parquet(os.path.join(data_root(), "sf0.001", "trade_book.parquet"))
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    try:
        many = sorted((r["sell_txn_id"], r["buy_txn_id"], float(r["qty"])) for r in match_lots_fifo(book).matches.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert many == queue_fifo([r.asDict() for r in book.collect()])[0]


def random_book(seed: int, keys: int = 120):
    """Made-up trade rows: many small keys plus one hot key, with the awkward cases mixed in."""
    import random

    rng = random.Random(seed)
    rows, txn = [], 0
    for k in range(keys + 1):
        hot = k == keys
        n = 1500 if hot else rng.randint(1, 25)
        for _ in range(n):
            txn += rng.randint(1, 3)
            action = "Sell" if rng.random() < 0.45 else "Buy"
            qty = Decimal(rng.choice([0, 1, 2, 5, 10])) if rng.random() < 0.8 else Decimal(str(round(rng.uniform(0, 7), 4)))
            price = Decimal(0) if rng.random() < 0.03 else Decimal(str(round(rng.uniform(1, 500), 2)))
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40 if not hot else 200))
            rows.append((txn, 1 if hot else k % 7, f"C{k}", action, qty, price, day))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_books_match_queue_simulation(spark, seed):
    rows = random_book(seed)
    book = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = match_lots_fifo(book)
        pairs = sorted((r["sell_txn_id"], r["buy_txn_id"], float(r["qty"])) for r in got.matches.collect())
        uncovered = {r["sell_txn_id"]: float(r["uncovered_qty"]) for r in got.sales.collect() if r["uncovered_qty"] > 0}
        still_open = {r["buy_txn_id"]: float(r["open_qty"]) for r in open_lots(book).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    names = ["txn_id", "account_id", "code", "action", "qty", "price", "trade_date"]
    want_pairs, want_uncovered, want_open = queue_fifo([dict(zip(names, r)) for r in rows])
    assert pairs == want_pairs
    assert uncovered == want_uncovered
    assert still_open == want_open


def test_trades_are_shuffled_once(spark):
    book = spark.createDataFrame(random_book(5), SCHEMA)
    plan = match_lots_fifo(book).matches._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
