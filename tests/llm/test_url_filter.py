"""Captures against list entries active when they were fetched."""

from __future__ import annotations

from datetime import datetime

from closingbell.llm.url_filter import filter_captures


def day(n):
    return datetime(2024, 1, n)


def test_entries_active_at_fetch_time(spark):
    changes = [
        ("ads", "Bad.example.", True, day(5)), ("ads", "bad.example", False, day(10)), ("ads", "bad.example", True, day(20)),
        ("spam", "a.bad.example", True, day(8)), ("ads", "bad.example", True, day(5)), ("ads", "both.example", True, day(3)),
        ("ads", "both.example", False, day(3)), (None, "x.example", True, day(1)), ("ads", None, True, day(1)), ("ads", "y.example", True, None),
    ]
    captures = [
        (1, "http://bad.example/x", day(4)), (2, "https://user@BAD.example:80/x", day(5)), (3, "http://bad.example", day(10)),
        (4, "http://a.bad.example?q", day(9)), (5, "http://notbad.example/bad.example", day(9)), (6, "http://bad.example./", day(25)),
        (7, None, day(9)), (8, "bad.example", day(9)), (9, "http://bad.example", None), (10, "http://both.example", day(4)),
        (11, "http://x.example", day(4)), (4, "http://a.bad.example?q", day(9)), (12, "", day(9)),
    ]
    listed = spark.createDataFrame(changes, "list_name string, domain string, listed boolean, changed_at timestamp")
    frame = spark.createDataFrame([(*c, "old") for c in captures], "page_id long, url string, fetched_at timestamp, blocked string")
    got = sorted((r.page_id, [m.list_name for m in r.matches]) for r in filter_captures(frame, listed).collect())
    want = {2: ["ads"], 4: ["ads", "spam"], 6: ["ads"]}
    assert got == sorted((c[0], want.get(c[0], [])) for c in captures)
    assert filter_captures(frame, listed.limit(0)).where("blocked").count() == 0
    assert filter_captures(frame.limit(0), listed).count() == 0
