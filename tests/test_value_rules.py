"""Hand-worked rows for rules on numbers, quotes and file order; all lines are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from closingbell.functions.text import csv_fields
from closingbell.operators.quality import repair_scale_jumps
from closingbell.schemas import BAR_SCHEMA
from closingbell.sinks.text import export_csv, read_canonical
from closingbell.sources import feeds, trades
from closingbell.sources.files import read_feed_files
from pyspark.sql import functions as F


def lines(spark, feed, *texts):
    rows = [(i, feed, "file", i, text, dt.datetime(2025, 1, 1)) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no int, line string, received_at timestamp_ntz")


def test_a_nav_is_compared_before_it_is_rounded(spark):
    navs = ["0.99996", "1.00004", "0.95", "1,000.5", "N.A."]
    given = lines(spark, "mf", *[f"10000{i};Fund;{n};;;02-Jan-2025\r" for i, n in enumerate(navs)])
    kept = lambda least: {r.code: r.nav for r in feeds.parse_fund_nav_feed(given, least).rows.collect()}
    assert kept(1) == {"100001": Decimal("1.0000"), "100003": Decimal("1000.5000")}
    assert set(kept(0)) == {"100000", "100001", "100002", "100003"}
    assert set(kept(0.97)) == {"100000", "100001", "100003"}


def test_many_repairs_give_zero_not_null(spark):
    day = lambda n: dt.date(2024, 1, n)
    price = Decimal("50.0000")
    bars = spark.createDataFrame([("mf", "1", day(n), None, None, None, price, None, None) for n in range(1, 10)], BAR_SCHEMA)
    jumps = spark.createDataFrame([("mf", "1", day(n), 1000) for n in range(1, 9)], "market string, code string, prev_date date, factor long")
    got = [r.nav for r in repair_scale_jumps(bars, jumps).orderBy("trade_date").collect()]
    assert got == [price, Decimal("0.0500"), Decimal("0.0001"), *[Decimal("0.0000")] * 6]


def test_doubled_quotes_and_late_fields(spark):
    row = spark.createDataFrame([('a,"say ""hi"", now",c',)], "t string").select(csv_fields("t", 3).alias("r")).first().r
    assert tuple(row) == ("a", 'say "hi", now', "c")
    given = lines(
        spark, "upstox", '02/01/2025,NSE CM,AAA,"The ""A"" Co, Ltd",x,EQ,x,x,x,B,5,10.50', ",,,,,,,,,,,,", '"","",', ",,,,,,,,,,,,note",
    )
    got = [(r.txn_id, r.code, r.action, r.price) for r in trades.parse_upstox_trades(given).orderBy("txn_id").collect()]
    assert got == [(1, "AAA", "Buy", Decimal("10.5000")), (4, None, None, None)]


def test_codes_with_quotes_survive_canonical_text(spark, tmp_path):
    codes = ['"A', 'B"', '"', "C\\", "007"]
    bars = spark.createDataFrame([("nse", c, dt.date(2025, 1, 2), None, None, None, Decimal("1.5000"), 7, None) for c in codes], BAR_SCHEMA)
    export_csv(bars, f"{tmp_path}/text")
    assert {tuple(r) for r in read_canonical(spark, f"{tmp_path}/text").collect()} == {tuple(r) for r in bars.collect()}


def test_line_ids_follow_files_and_lines(spark, tmp_path):
    for age, name in enumerate(["z", "a", "m"]):
        path = tmp_path / name
        path.write_text("".join(f"{name}{n}\n" for n in range(12)))
        os.utime(path, (1_700_000_000 + age, 1_700_000_000 + age))
    got = read_feed_files(spark, str(tmp_path), "watchlist").orderBy("line_id")
    assert [r.line for r in got.collect()] == [f"{name}{n}" for name in "zam" for n in range(12)]
    assert got.select(F.count_distinct("line_id")).first()[0] == 36


def test_history_lines_with_missing_numbers(spark):
    """The line before counts as the previous one even if numbers between are missing."""
    lines = ["a1704067200,10,1,1,1,5", "0,11,1,1,1,5", "1,12,1,1,1,5"]  # made-up bars of 1 and 2 January 2024
    rows = [("offset", "nse.X.range.out", 3 * i, line) for i, line in enumerate(lines, 1)]
    got = feeds.parse_offset_feed(spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")).collect()
    assert sorted(int(r.nav) for r in got) == [10, 12]
