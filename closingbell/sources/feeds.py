"""Parsers of vendor bar files into typed daily bars.

Input is a frame of raw lines shaped like the ``feed_lines`` table
(``line_id, feed, file_name, line_no, line, received_at``); see
:func:`closingbell.sources.files.read_feed_files` to build one from files.
Each parser returns the parsed bars and the quarantined lines
(``line_id, feed, file_name, line_no, reason``).  Everything is built-in
column expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.text import blank_to_null, field, fields, is_number, parse_date, to_decimal, to_long
from closingbell.operators.scan import BLOCK, Running, prefix_scan
from closingbell.schemas import BAR_COLUMNS, EXACT, REJECT_COLUMNS

SECONDS_PER_DAY = 86400
# Exchange time zone of the per-instrument history files: UTC+05:30.
OFFSET_FEED_ZONE_SECONDS = 5 * 3600 + 30 * 60


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _feed(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed)


def _rejects(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("line_id", "feed", "file_name", "line_no", reason.alias("reason")).select(*REJECT_COLUMNS)


PROVENANCE = ["received_at", "file_name", "line_no"]


def _finish(rows: DataFrame, provenance: bool) -> DataFrame:
    """Distinct bars, or every bar with the line it came from."""
    return rows if provenance else rows.select(*BAR_COLUMNS).distinct()


def _bars(df: DataFrame, market: str, code, trade_date, open_, high, low, nav, volume, adjclose) -> DataFrame:
    return df.select(
        *PROVENANCE,
        F.lit(market).alias("market"),
        code.alias("code"),
        trade_date.alias("trade_date"),
        open_.alias("open"),
        high.alias("high"),
        low.alias("low"),
        nav.alias("nav"),
        volume.alias("volume"),
        adjclose.alias("adjclose"),
    )


def _price(arr: Column, n: int, *sentinels: str) -> Column:
    return to_decimal(blank_to_null(field(arr, n), *sentinels))


def parse_index_feed(lines: DataFrame, provenance: bool = False) -> Parsed:
    """Daily index closing files: f1 name, f2 dd-MM-yyyy, f3-f6 OHLC, f9 volume.

    The code is the name upper-cased with spaces removed; ``-`` or empty is
    NULL; adjclose is the close.  Headers and lines without a valid date or
    close are quarantined.
    """
    f = _feed(lines, "idx").withColumn("f", fields("line", ","))
    f = f.withColumn("d", parse_date(field(F.col("f"), 2), "dd-MM-yyyy")).withColumn(
        "close", _price(F.col("f"), 6, "-")
    )
    header = field(F.col("f"), 1) == "Index Name"
    reason = (
        F.when(header, "header")
        .when(F.col("d").isNull(), "bad_date")
        .when(F.col("close").isNull(), "bad_nav")
    )
    tagged = f.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull())
    arr = F.col("f")
    rows = _bars(
        good,
        "idx",
        F.replace(F.upper(field(arr, 1)), F.lit(" "), F.lit("")),
        F.col("d"),
        _price(arr, 3, "-"),
        _price(arr, 4, "-"),
        _price(arr, 5, "-"),
        F.col("close"),
        to_long(blank_to_null(field(arr, 9), "-")),
        F.col("close"),
    )
    return Parsed(_finish(rows, provenance), _rejects(tagged.where(F.col("reason").isNotNull()), F.col("reason")))


def _fund_records(lines: DataFrame, min_nav: float) -> DataFrame:
    f = _feed(lines, "mf").withColumn("text", F.regexp_replace("line", "\r$", ""))
    f = f.withColumn("f", fields("text", ";"))
    records = f.where((F.size("f") >= 6) & ~field(F.col("f"), 1).eqNullSafe(F.lit("Scheme Code")))
    arr = F.col("f")
    number = F.replace(field(arr, -4), F.lit(","), F.lit(""))
    nav = to_decimal(number)
    # Compared before rounding to the stored decimals: 0.99996 is below 1.
    enough = F.coalesce(to_decimal(number, EXACT) >= F.lit(str(min_nav)).cast(EXACT), F.lit(False)) & nav.isNotNull()
    reason = (
        F.when(~field(arr, 1).rlike("^[0-9]{6}$"), "bad_code")
        .when(parse_date(field(arr, -1), "dd-MMM-yyyy").isNull(), "bad_date")
        .when(~enough, "bad_nav")
    )
    return records.withColumn("nav", nav).withColumn("reason", reason)


def parse_fund_nav_feed(lines: DataFrame, min_nav: float = 1, provenance: bool = False) -> Parsed:
    """Fund NAV files: ``code;name;nav;repurchase;sale;dd-MMM-yyyy``.

    A record has at least six fields and is not the header.  Valid records
    have a six-digit code, a date in the last field and a NAV of at least
    ``min_nav`` in the fourth field from the end (thousands commas removed).
    Invalid records are quarantined with the first rule they fail.
    """
    recs = _fund_records(lines, min_nav)
    good = recs.where(F.col("reason").isNull())
    arr = F.col("f")
    null_price = F.lit(None).cast("decimal(12,4)")
    rows = _bars(
        good,
        "mf",
        field(arr, 1),
        parse_date(field(arr, -1), "dd-MMM-yyyy"),
        null_price,
        null_price,
        null_price,
        F.col("nav"),
        F.lit(None).cast("bigint"),
        null_price,
    )
    return Parsed(_finish(rows, provenance), _rejects(recs.where(F.col("reason").isNotNull()), F.col("reason")))


def parse_nse_daily_feed(lines: DataFrame, series: tuple[str, ...] = ("EQ", "BE"), provenance: bool = False) -> Parsed:
    """nse daily files: f1 code, f2 series, f3-f6 OHLC, f7 last, f9 volume, f11 dd-MMM-yyyy.

    Repeated headers are dropped; only the chosen series count; adjclose is
    the last traded price.
    """
    f = _feed(lines, "nse").withColumn("f", fields("line", ","))
    arr = F.col("f")
    kept = f.where(~field(arr, 1).eqNullSafe(F.lit("SYMBOL")) & field(arr, 2).isin(*series))
    kept = kept.withColumn("d", parse_date(field(arr, 11), "dd-MMM-yyyy")).withColumn("close", _price(arr, 6))
    reason = F.when(F.col("d").isNull(), "bad_date").when(F.col("close").isNull(), "bad_nav")
    tagged = kept.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull())
    rows = _bars(
        good,
        "nse",
        field(arr, 1),
        F.col("d"),
        _price(arr, 3),
        _price(arr, 4),
        _price(arr, 5),
        F.col("close"),
        to_long(blank_to_null(field(arr, 9))),
        _price(arr, 7),
    )
    return Parsed(_finish(rows, provenance), _rejects(tagged.where(F.col("reason").isNotNull()), F.col("reason")))


def bse_data_lines(lines: DataFrame) -> DataFrame:
    """bse daily lines with their fields ``f``, date ``d`` and ``is_bar`` flag."""
    f = _feed(lines, "bse").withColumn("f", fields("line", ","))
    arr = F.col("f")
    f = f.where(~field(arr, 1).eqNullSafe(F.lit("SC_CODE"))).withColumn("d", parse_date(field(arr, 16), "dd-MMM-yy"))
    numeric = F.lit(True)
    for n in (5, 6, 7, 8, 9, 12):
        numeric = numeric & F.coalesce(is_number(field(arr, n)), F.lit(False))
    is_bar = F.coalesce(field(arr, 1).rlike("^[0-9]{6}$"), F.lit(False)) & numeric & F.col("d").isNotNull()
    return f.withColumn("is_bar", is_bar)


def parse_bse_daily_feed(lines: DataFrame, provenance: bool = False) -> Parsed:
    """bse daily files: f1 code, f5-f8 OHLC, f9 last, f12 volume, f16 dd-MMM-yy (century 20)."""
    f = bse_data_lines(lines)
    arr = F.col("f")
    good = f.where("is_bar")
    rows = _bars(
        good,
        "bse",
        field(arr, 1),
        F.col("d"),
        _price(arr, 5),
        _price(arr, 6),
        _price(arr, 7),
        _price(arr, 8),
        to_long(field(arr, 12)),
        _price(arr, 9),
    )
    return Parsed(_finish(rows, provenance), _rejects(f.where(~F.col("is_bar")), F.lit("not_a_bar")))


def parse_offset_feed(lines: DataFrame, zone_seconds: int = OFFSET_FEED_ZONE_SECONDS, numbered: bool = False) -> DataFrame:
    """Per-instrument history files ``<market>.<code>.range.out``.

    ``a<epoch>`` lines set an anchor; a line starting with a digit ``n`` is
    ``anchor + n`` days; other lines keep the previous line's time.  A line
    on the same local date as the line before it is dropped, and then lines
    with a zero close.  Fields: f2 close, f3 high, f4 low, f5 open, f6 volume.

    "Latest anchor" and "latest time" are running maxima of
    ``(line_no, value)`` pairs per file, computed by the blocked prefix scan,
    so a file of any length is split across tasks; so is the previous line,
    whatever numbers are missing between.  State never crosses files.
    ``numbered`` adds the ``line_no`` of each bar.
    """
    f = _feed(lines, "offset").withColumn("f", fields("line", ","))
    arr = F.col("f")
    first = field(arr, 1)
    anchor = F.when(first.startswith("a"), F.substring(first, 2, 1 << 20).try_cast("bigint"))
    f = f.select(
        "file_name", "line_no", "f", anchor.alias("anchor"),
        F.when(anchor.isNotNull(), F.struct(F.col("line_no"), anchor.alias("v"))).alias("anchor_at"),
    )
    f = prefix_scan(f, ["file_name"], ["line_no"], [Running("last_anchor", "max", "anchor_at")], keep_blocks=True)
    own_time = (
        F.when(F.col("anchor").isNotNull(), F.col("anchor"))
        .when(first.rlike("^[0-9]"), F.col("last_anchor.v") + first.try_cast("bigint") * SECONDS_PER_DAY)
    )
    f = f.withColumn("own_at", F.when(own_time.isNotNull(), F.struct(F.col("line_no"), own_time.alias("v"))))
    f = prefix_scan(f, ["file_name"], ["line_no"], [Running("time_at", "max", "own_at")], keep_blocks=True)
    day = F.date_from_unix_date(F.floor((F.col("time_at.v") + zone_seconds) / SECONDS_PER_DAY).cast("int"))
    dated = f.select("file_name", "line_no", "f", BLOCK, day.alias("d")).withColumn("dated_at", F.struct("line_no", "d"))
    dated = prefix_scan(dated, ["file_name"], ["line_no"], [Running("previous", "max", "dated_at", inclusive=False)])
    kept = dated.where(F.col("d").isNotNull() & ~F.col("d").eqNullSafe(F.col("previous.d")))
    close = to_decimal(field(arr, 2))
    kept = kept.where(~close.eqNullSafe(F.lit(0)))
    pattern = r"^([^.]+)\.(.+)\.range\.out$"
    return kept.where(F.col("file_name").rlike(pattern)).select(
        F.regexp_extract("file_name", pattern, 1).alias("market"),
        F.regexp_extract("file_name", pattern, 2).alias("code"),
        F.col("d").alias("trade_date"),
        to_decimal(field(arr, 5)).alias("open"),
        to_decimal(field(arr, 3)).alias("high"),
        to_decimal(field(arr, 4)).alias("low"),
        close.alias("nav"),
        to_long(field(arr, 6)).alias("volume"),
        close.alias("adjclose"),
        "line_no",
    ).select(*BAR_COLUMNS, *(["line_no"] if numbered else []))


# File name patterns of the daily files and the date format inside them.
FILE_DATE_PATTERNS = {
    "idx": (r"ind_close_all_([0-9]{8})", "ddMMyyyy"),
    "nse": (r"cm([0-9]{2}[A-Za-z]{3}[0-9]{4})", "ddMMMyyyy"),
    "bse": (r"EQ([0-9]{6})", "ddMMyy"),
}


def feed_file_dates(lines: DataFrame) -> DataFrame:
    """Distinct (market, file_date) of received daily files, from their names."""
    files = lines.select("feed", "file_name").distinct()
    out = None
    for feed, (pattern, fmt) in FILE_DATE_PATTERNS.items():
        part = files.where(F.col("feed") == feed).select(
            F.lit(feed).alias("market"),
            parse_date(F.regexp_extract("file_name", pattern, 1), fmt).alias("file_date"),
        )
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("file_date").isNotNull()).distinct()
