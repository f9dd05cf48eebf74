"""Hand-worked cases for the operators, on small frames built here.

All codes, names, ISINs and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators import gaps, instruments, portfolio, quality
from closingbell.operators.deliveries import latest_per_key, overlay
from closingbell.schemas import BAR_SCHEMA, INSTRUMENT_COLUMNS
from closingbell.sources import feeds, listings, trades


def D(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def bar(market, code, day, nav, volume=1, open_=None):
    n = None if nav is None else Decimal(str(nav))
    o = None if open_ is None else Decimal(str(open_))
    return (market, code, D(day), o, n, n, n, volume, n)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def days_df(spark, days):
    return spark.createDataFrame([(D(d),) for d in days], "trade_date date")


def test_trading_calendar_ranks_index_days(spark):
    got = {r["cal_date"].day: r["seq"] for r in cal.trading_calendar(days_df(spark, [4, 5, 8, 9, 10])).collect()}
    assert got == {4: 5, 5: 4, 6: None, 7: None, 8: 3, 9: 2, 10: 1}


def test_gap_fill_worked_example(spark):
    days = days_df(spark, [4, 5, 8, 9, 10])
    store = bars_df(spark, [bar("nse", "C", 4, 30)])
    inc = bars_df(spark, [bar("nse", "A", 4, 10, open_=9), bar("nse", "A", 9, 11), bar("nse", "B", 8, 20), bar("nse", "B", 10, 21)])
    history = gaps.gap_filled_history(store, inc, days)
    filled = {(r["code"], r["trade_date"].day): r for r in history.where("is_filled").collect()}
    assert sorted(filled) == [("A", 5), ("A", 8), ("A", 10), ("B", 9)]
    assert filled[("A", 5)]["nav"] == Decimal("10") and filled[("A", 5)]["open"] == Decimal("9")
    assert filled[("A", 10)]["nav"] == Decimal("11") and filled[("A", 10)]["open"] is None
    assert all(r["volume"] == 0 for r in filled.values())
    # Refilling the filled history adds nothing and changes no real bar.
    again = gaps.gap_filled_history(history.drop("is_filled"), inc, days)
    assert again.where("is_filled").count() == 0
    assert again.count() == history.count()


def test_scale_repair_table(spark):
    rows = []
    for code, nxt in [("P", 70), ("Q", 100), ("R", 105), ("S", 1000), ("T", 1)]:
        rows += [bar("mf", code, 8, 10), bar("mf", code, 9, nxt), bar("mf", code, 10, nxt)]
    b = bars_df(spark, rows)
    days = days_df(spark, [8, 9, 10])
    jumps = {r["code"]: r["factor"] for r in quality.detect_scale_jumps(b, days).collect()}
    assert jumps == {"Q": 10, "R": 100, "S": 100}
    fixed = {(r["code"], r["trade_date"].day): r["nav"] for r in quality.repair_scale_jumps(b, quality.detect_scale_jumps(b, days)).collect()}
    assert fixed[("P", 9)] == Decimal("70") and fixed[("Q", 10)] == Decimal("10")
    assert fixed[("R", 9)] == Decimal("1.05") and fixed[("S", 9)] == Decimal("10") and fixed[("T", 9)] == Decimal("1")
    assert fixed[("R", 8)] == Decimal("10")


def master_df(spark, codes, market="nse"):
    return spark.createDataFrame([(market, c, f"{c} Ltd", f"ISIN{c}", "EQ", None) for c in codes], ", ".join(f"{c} string" for c in INSTRUMENT_COLUMNS))


def test_pruning_rules(spark):
    days = days_df(spark, list(range(1, 21)))  # seq 1 is the 20th, seq 5 the 16th, seq 11 the 10th
    b = bars_df(spark, [
        *[bar("nse", "DEAD", d, 5, volume=0) for d in range(1, 17)], bar("nse", "DEAD", 20, 5, volume=9),
        *[bar("nse", "NULLV", d, 5, volume=None) for d in range(1, 21)],
        bar("nse", "OLD10", 11, 5), bar("nse", "OLD11", 10, 5),
    ])
    master = master_df(spark, ["DEAD", "NULLV", "OLD10", "OLD11"])
    zero = {r["code"] for r in quality.prune_zero_volume(master, b, days).removed.collect()}
    assert zero == {"DEAD"}
    stale = {r["code"] for r in quality.prune_stale(master, b, days).removed.collect()}
    assert stale == {"OLD11"}
    as_of = dt.date(2024, 1, 21)
    flat_bars = bars_df(spark, [bar("nse", "F11", 10, 5), bar("nse", "F12", 9, 5)])
    flat = {r["code"] for r in quality.prune_flat_price(master_df(spark, ["F11", "F12"]), flat_bars, as_of).removed.collect()}
    assert flat == {"F11"}
    names = spark.createDataFrame([("mf", "1", "Fund UnClaimed Amount", "I", None, None), ("mf", "2", "Growth", "J", None, None)],
                                  ", ".join(f"{c} string" for c in INSTRUMENT_COLUMNS))
    assert [r["code"] for r in quality.prune_by_name(names).removed.collect()] == ["1"]


def test_instrument_choices(spark):
    schema = ", ".join(f"{c} string" for c in INSTRUMENT_COLUMNS)
    nse = spark.createDataFrame([("nse", "AAA", "Alpha", "I1", t, None) for t in ("BE", "BZ", "EQ")], schema)
    assert [r["type"] for r in instruments.prefer_series(nse).collect()] == ["EQ"]
    daily = spark.createDataFrame([("bse", "500001", "A  B LTD", "I1", "A", "Q")], schema)
    listing = spark.createDataFrame([("bse", "500001", "A &amp; B Ltd-$", "I1", " A ", None), ("bse", "500002", "Beta-$", "I2", " B ", None)], schema)
    scrip = spark.createDataFrame([], schema)
    merged = {r["code"]: (r["source"], r["name"], r["type"]) for r in instruments.merge_bse_instruments(scrip, daily, listing).collect()}
    assert merged == {"500001": ("bse_daily", "A  B LTD", "A"), "500002": ("bse_listing", "Beta", "B")}


def test_trade_identifiers_resolve(spark):
    schema = ", ".join(f"{c} string" for c in INSTRUMENT_COLUMNS)
    master = spark.createDataFrame([("nse", "AAA", "Alpha", "INE000A00001", "EQ", None),
                                    ("bse", "500001", "Alpha", "INE000A00001", "A", None)], schema)
    t = spark.createDataFrame([(1, "upstox", "nse", "500001", None, "Buy", Decimal("10"), Decimal("0"), D(4))],
                              "txn_id long, channel string, market string, code string, isin string, action string, "
                              "qty decimal(18,4), price decimal(12,4), trade_date date")
    r = portfolio.default_zero_price(portfolio.resolve_code(portfolio.resolve_isin(t, master), master)).collect()[0]
    assert (r["isin"], r["code"], r["price"]) == ("INE000A00001", "AAA", Decimal("10.0000"))


def test_upsert_overwrites_with_nulls(spark):
    store = bars_df(spark, [bar("nse", "A", 4, 10, open_=9), bar("nse", "A", 5, 11, open_=10)])
    inc = bars_df(spark, [bar("nse", "A", 5, 12, open_=None)])
    got = {r["trade_date"].day: (r["open"], r["nav"]) for r in overlay(store, inc).collect()}
    assert got == {4: (Decimal("9"), Decimal("10")), 5: (None, Decimal("12"))}


def test_latest_delivery_wins(spark):
    rows = [("nse", "A", D(4), None if n is None else Decimal(n), dt.datetime(2024, 1, 5, h), f) for n, h, f in
            [("1", 1, "a"), ("2", 2, "a"), ("3", 2, "b"), (None, 2, "b")]]
    df = spark.createDataFrame(rows, "market string, code string, trade_date date, nav decimal(12,4), received_at timestamp, file_name string")
    got = latest_per_key(df, columns=["nav"]).collect()
    assert [r["nav"] for r in got] == [Decimal("3")]


def test_half_year_chunks(spark):
    houses = spark.createDataFrame([("7", "mf", "Demo")], "house_id string, market string, name string")
    got = [(r["chunk_start"], r["chunk_end"]) for r in cal.expected_range_files(houses, dt.date(2023, 3, 10), dt.date(2024, 1, 10)).orderBy("chunk_start").collect()]
    assert got == [(dt.date(2023, 3, 10), dt.date(2023, 6, 30)), (dt.date(2023, 7, 1), dt.date(2023, 12, 31)),
                   (dt.date(2024, 1, 1), dt.date(2024, 1, 10))]
    short = cal.expected_range_files(houses, dt.date(2024, 1, 1), dt.date(2024, 3, 1)).collect()
    assert [(r["chunk_start"], r["chunk_end"]) for r in short] == [(dt.date(2024, 1, 1), dt.date(2024, 3, 1))]


def lines_df(spark, feed, file_name, lines):
    rows = [(n, feed, file_name, n, line, dt.datetime(2024, 1, 5)) for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no int, line string, received_at timestamp")


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_vendor_line_layouts(spark):
    r = one(feeds.parse_index_feed(lines_df(spark, "idx", "i.csv", ["Demo 50,04-01-2024,-,-,-,101.50,x,x,-"])).rows)
    assert (r["code"], r["trade_date"], r["open"], r["nav"], r["volume"], r["adjclose"]) == ("DEMO50", D(4), None, Decimal("101.5"), None, Decimal("101.5"))
    fund = feeds.parse_fund_nav_feed(lines_df(spark, "mf", "f.out", [
        "100001;Demo Fund;1,234.5678;x;x;04-Jan-2024\r", "100002;Low;0.95;x;x;04-Jan-2024\r", "100003;NA;N.A.;x;x;04-Jan-2024\r"]))
    r = one(fund.rows)
    assert (r["code"], r["nav"], r["open"]) == ("100001", Decimal("1234.5678"), None)
    assert sorted(x["reason"] for x in fund.rejects.collect()) == ["bad_nav", "bad_nav"]
    nse = feeds.parse_nse_daily_feed(lines_df(spark, "nse", "n.csv", [
        "AAA,EQ,10,12,9,11,11.5,x,100,x,04-JAN-2024", "AAB,BZ,10,12,9,11,11.5,x,100,x,04-JAN-2024"]))
    r = one(nse.rows)
    assert (r["code"], r["nav"], r["adjclose"], r["volume"]) == ("AAA", Decimal("11"), Decimal("11.5"), 100)
    bse_line = "500001,A & B LTD  ,A ,Q,10.00,12.00,9.00,11.00,11.50,x,x,100,x,x,INE000A00001,04-Jan-24"
    r = one(feeds.parse_bse_daily_feed(lines_df(spark, "bse", "b.csv", [bse_line])).rows)
    assert (r["code"], r["trade_date"], r["nav"], r["adjclose"]) == ("500001", D(4), Decimal("11"), Decimal("11.5"))
    r = one(listings.bse_daily_instruments(lines_df(spark, "bse", "b.csv", [bse_line])))
    assert (r["name"], r["isin"], r["type"], r["category"]) == ("A  B LTD", "INE000A00001", "A", "Q")
    offset = feeds.parse_offset_feed(lines_df(spark, "offset", "nse.AAA.range.out", [
        "INTERVAL=86400", "a1704362400,11,12,9,10,100", "1,12,13,10,11,200", "1,99,99,99,99,1", "4,0,0,0,0,0"]))
    got = sorted((r["trade_date"].day, r["nav"], r["open"]) for r in offset.collect())
    assert got == [(4, Decimal("11"), Decimal("10")), (5, Decimal("12"), Decimal("11"))]


def test_listing_and_trade_layouts(spark):
    r = one(listings.parse_fund_house_page(lines_df(spark, "fund_house_page", "p.html", ['<option value="3">Demo Mutual Fund</option>'])))
    assert (r["house_id"], r["name"]) == ("3", "Demo Mutual Fund")
    r = one(listings.parse_fund_scheme_listing(lines_df(spark, "fund_schemes", "s.csv", ['x,100001,x,Open Ended,Growth,"Demo, Fund",x,x,x,\r'])))
    assert (r["code"], r["name"], r["isin"]) == ("100001", "Demo, Fund", "100001")
    r = one(listings.parse_bse_scrip_listing(lines_df(spark, "bse_scrip", "s.txt", ["500001|x|x|Alpha Ltd|x|E|A|x|x|x|x|x|x|x|x|x|x|INE000A00001"])))
    assert (r["code"], r["name"], r["isin"], r["type"]) == ("500001", "Alpha Ltd", "INE000A00001", "A")
    r = one(listings.parse_bse_listof_scrips(lines_df(spark, "bse_listing", "l.csv", ["500001,x,A &amp; B Ltd-$,x, A ,x,INE000A00001"])))
    assert (r["name"], r["type"]) == ("A & B Ltd", "A")
    up = trades.parse_upstox_trades(lines_df(spark, "upstox", "u.txt", [
        "Date,Company,Scrip Code", '04/01/2024,NSE CM,500001,"A, Ltd",x,x,x,x,x,B,10.0000,100.00', ",,,", "04/01/2024,NSE CM,1,x,x,BONUS,x,x,x,B,1,0"]))
    r = one(up)
    assert (r["market"], r["code"], r["isin"], r["action"], r["qty"], r["trade_date"]) == ("nse", "500001", None, "Buy", Decimal("10"), D(4))
    r = one(trades.parse_icici_trades(lines_df(spark, "icici", "i.txt", [
        "Stock Symbol,x", "ALPLTD,x,INE000A00001,Buy,10,100,x,x,x,x,x,x,04-Jan-2024,NSE"])))
    assert (r["market"], r["code"], r["trade_date"]) == ("nse", "ALPLTD", D(4))
    r = one(spark.range(1).select(listings.transliterate(F.lit("Café–Ärger ß ☃")).alias("a")))
    assert r["a"] == "Cafe-Arger ss ?"


def test_gap_fill_seeds_an_instrument_idle_for_a_year(spark):
    days = days_df(spark, [4, 5, 8, 9, 10])
    old = ("nse", "IDLE", dt.date(2023, 1, 2), None, Decimal("7"), Decimal("7"), Decimal("7"), 5, Decimal("7"))
    store = bars_df(spark, [old])
    inc = bars_df(spark, [bar("nse", "A", 4, 10), bar("nse", "A", 10, 11), bar("nse", "IDLE", 9, 8)])
    filled = {(r["code"], r["trade_date"].day): r["nav"] for r in gaps.fill_gaps(
        gaps.gap_filled_history(store, inc, days).where("not is_filled").drop("is_filled"),
        gaps.find_gaps(gaps.expected_grid(inc, days), store.unionByName(inc)),
    ).collect()}
    assert filled == {("A", 5): Decimal("10"), ("A", 8): Decimal("10"), ("A", 9): Decimal("10"),
                      ("IDLE", 4): Decimal("7"), ("IDLE", 5): Decimal("7"), ("IDLE", 8): Decimal("7"),
                      ("IDLE", 10): Decimal("8")}


def test_raw_vendor_files_become_numbered_lines(spark, tmp_path):
    from closingbell.sources.files import read_feed_files

    (tmp_path / "idx.ind_close_all_04012024.csv").write_text("Index Name,Index Date\nDemo 50,04-01-2024,-,-,-,101.50,x,x,-\n")
    (tmp_path / "idx.ind_close_all_05012024.csv").write_text("Index Name,Index Date\r\nDemo 50,05-01-2024,-,-,-,102.00,x,x,7\r\n")
    lines = read_feed_files(spark, str(tmp_path), "idx")
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got[1] == ("idx.ind_close_all_04012024.csv", 2, "Demo 50,04-01-2024,-,-,-,101.50,x,x,-")
    assert [g[1] for g in got] == [1, 2, 1, 2]
    parsed = sorted((r["trade_date"].day, r["nav"]) for r in feeds.parse_index_feed(lines).rows.collect())
    assert parsed == [(4, Decimal("101.5")), (5, Decimal("102"))]


def test_lines_of_a_file_in_many_splits_are_numbered_as_in_one(spark, tmp_path):
    from closingbell.sources.files import read_feed_files

    texts = {"long.csv": [f"line {n}" * (n % 7) for n in range(5000)], "short+1 %.csv": ["a", "", "b\r", ""], "empty.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode().removesuffix(b"\n" if name == "long.csv" else b""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_feed_files(spark, str(tmp_path), "idx").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1))
    assert sorted((r.file_name, r.line_no, r.line) for r in lines) == want


def test_windows_1252_listing_is_decoded_then_transliterated(spark, tmp_path):
    from closingbell.sources.files import read_feed_files

    # Made-up listing line in the Windows-1252 encoding.
    (tmp_path / "nse_equity_list.csv").write_bytes("AAA,Café Ltd’s,EQ,x,x,x,INE000A00001\n".encode("cp1252"))
    lines = read_feed_files(spark, str(tmp_path), "nse_listing", encoding="windows-1252")
    row = one(listings.parse_nse_equity_listing(lines))
    assert row["name"] == "Café Ltd’s"
    ascii_name = one(spark.range(1).select(listings.transliterate(F.lit(row["name"])).alias("a")))["a"]
    assert ascii_name == "Cafe Ltd's"


def test_expected_daily_files_switch_to_codes_past_the_span(spark):
    resume = spark.createDataFrame(
        [("idx", dt.date(2024, 12, 30)), ("nse", dt.date(2024, 1, 1)), ("bse", dt.date(2024, 12, 30)), ("mf", dt.date(2024, 12, 30))],
        "market string, from_date date",
    )
    days = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 12, 31),), (dt.date(2025, 1, 2),)], "trade_date date")
    schema = ", ".join(f"{c} string" for c in INSTRUMENT_COLUMNS)
    master = spark.createDataFrame([("nse", "AAA", "A", "I1", "EQ", None), ("nse", "BBB", "B", "I2", "EQ", None),
                                    ("bse", "500001", "C", "I3", "A", None)], schema)
    got = sorted((r["market"], r["file_date"], r["code"]) for r in
                 cal.expected_daily_files(resume, days, master, dt.date(2025, 1, 2)).collect())
    assert got == sorted([
        ("idx", dt.date(2024, 12, 30), None), ("idx", dt.date(2024, 12, 31), None),
        ("idx", dt.date(2025, 1, 1), None), ("idx", dt.date(2025, 1, 2), None),
        ("bse", dt.date(2024, 12, 30), None), ("bse", dt.date(2024, 12, 31), None), ("bse", dt.date(2025, 1, 2), None),
        ("nse", None, "AAA"), ("nse", None, "BBB"),
    ], key=str)
    # Exactly 183 days is still one file per trading day.
    resume183 = spark.createDataFrame([("bse", dt.date(2025, 1, 2) - dt.timedelta(days=183))], "market string, from_date date")
    rows = cal.expected_daily_files(resume183, days, master, dt.date(2025, 1, 2)).collect()
    assert rows and all(r["code"] is None for r in rows)


def test_resume_dates_fall_back_by_year_then_to_history_start(spark):
    b = bars_df(spark, [
        ("idx", "I", dt.date(2025, 1, 2), None, Decimal(1), Decimal(1), Decimal(1), 1, Decimal(1)),
        ("nse", "A", dt.date(2024, 12, 20), None, Decimal(1), Decimal(1), Decimal(1), 1, Decimal(1)),
        ("bse", "B", dt.date(2022, 5, 5), None, Decimal(1), Decimal(1), Decimal(1), 1, Decimal(1)),
    ])
    got = {r["market"]: r["from_date"] for r in cal.resume_dates(spark, b, dt.date(2025, 1, 2)).collect()}
    assert got == {"idx": dt.date(2024, 12, 30), "nse": dt.date(2024, 12, 17),
                   "bse": dt.date(2014, 1, 1), "mf": dt.date(2014, 1, 1)}
    has = {r["market"]: r["has_rows"] for r in cal.market_has_rows(spark, b).collect()}
    assert has == {"idx": True, "nse": True, "bse": True, "mf": False}
