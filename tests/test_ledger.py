"""A kept trade book gives the same lots and restated gains as all trades at once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from closingbell.operators import portfolio

SCHEMA = "txn_id long, account_id long, code string, action string, qty decimal(18,4), price decimal(12,4), trade_date date, booked_at timestamp_ntz"


def invented_trades(late: bool) -> list[tuple]:
    """Made-up trades of four stocks, one of them with most rows; a third are booked up to 20 days late if ``late``."""
    rng, rows = random.Random(11), []
    for txn in range(900):
        day = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(90))
        booked = day + dt.timedelta(rng.randrange(20) if late and rng.random() < 0.3 else 0)
        rows.append((txn, 1, rng.choice("AAAAABCD"), rng.choice(["Buy", "Sell", "Sell", "Split"]) if txn % 50 else "Buy",
                     rng.choice([0, 1, 2.5, 40]), rng.choice([0, 7.1, 9]), day, dt.datetime.combine(booked, dt.time(rng.randrange(24)))))
    return [tuple(str(v) if i in (4, 5) else v for i, v in enumerate(row)) for row in rows]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA.replace("decimal(18,4)", "string").replace("decimal(12,4)", "string")).selectExpr(
        "txn_id", "account_id", "code", "action", "cast(qty as decimal(18,4)) qty", "cast(price as decimal(12,4)) price", "trade_date", "booked_at"
    )


def test_changed_stocks_are_matched_again(spark):
    before = frame(spark, invented_trades(late=False)).where("qty > 0")
    # A removed trade, a corrected one and a renamed stock.
    after = before.where("txn_id != 33").selectExpr(
        "txn_id", "account_id", "if(code = 'D', 'E', code) code", "action", "cast(if(txn_id = 77, 3, qty) as decimal(18,4)) qty", "price", "trade_date", "booked_at"
    )
    keys = ["account_id", "code"]
    changed = portfolio.changed_stocks(before, after, keys)
    assert {"D", "E"} <= {r.code for r in changed.collect()} < set("ABCDE")
    found = portfolio.rematch(after, portfolio.match_lots_fifo(before).matches, changed)
    assert sorted(found.collect()) == sorted(portfolio.match_lots_fifo(after).matches.collect())
