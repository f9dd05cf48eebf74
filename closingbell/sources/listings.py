"""Parsers of vendor instrument listings into instrument rows.

Input frames are raw lines shaped like ``feed_lines``.  Output rows have the
instrument columns ``market, code, name, isin, type, category``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.text import blank_to_null, csv_fields, field, fields
from closingbell.sources.feeds import bse_data_lines

# Option lines of the fund-house page that are not fund houses.
NON_FUND_OPTIONS = ("Ended Schemes", "Interval Fund", "Hard Copy", "Email", "NavDownMFName", "NavDownType")

# Replacements of the listing-name transliteration: each non-ASCII character
# here maps to the given ASCII text; every other non-ASCII character maps to '?'.
TRANSLITERATION = {"é": "e", "ü": "u", "Ä": "A", "ñ": "n", "ô": "o", "ß": "ss", "’": "'", "–": "-"}


def _instruments(df: DataFrame, market: str, code, name, isin, type_, category) -> DataFrame:
    return df.select(
        F.lit(market).alias("market"),
        code.alias("code"),
        name.alias("name"),
        isin.alias("isin"),
        type_.alias("type"),
        category.alias("category"),
    )


def _feed(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed)


def _null_text() -> Column:
    return F.lit(None).cast("string")


def parse_fund_house_page(lines: DataFrame) -> DataFrame:
    """Fund houses (``market, house_id, name``) from the option lines of the download page."""
    opts = _feed(lines, "fund_house_page").where(F.col("line").contains("<option value="))
    for text in NON_FUND_OPTIONS:
        opts = opts.where(~F.col("line").contains(text))
    raw_id = F.regexp_extract("line", r'<option value=("[^"]*"|\'[^\']*\'|[^ >]*)', 1)
    return opts.select(
        F.lit("mf").alias("market"),
        F.translate(raw_id, "\"'", "").alias("house_id"),
        F.regexp_extract("line", r"<option[^>]*>(.*?)</option>", 1).alias("name"),
    ).distinct()


def parse_fund_scheme_listing(lines: DataFrame, scheme_type: str = "Open Ended") -> DataFrame:
    """Fund schemes of one type; the ISIN falls back to the code when empty."""
    f = _feed(lines, "fund_schemes").withColumn("r", csv_fields(F.translate("line", "\r", ""), 10))
    r = F.col("r")
    kept = f.where(~r.f2.eqNullSafe(F.lit("Code")) & (r.f4 == scheme_type))
    return _instruments(
        kept, "mf", r.f2, r.f6, F.coalesce(blank_to_null(r.f10), r.f2), r.f4, r.f5
    ).distinct()


def parse_nse_equity_listing(lines: DataFrame, series: tuple[str, ...] = ("EQ", "BE", "BZ")) -> DataFrame:
    """nse equity listing rows of the chosen series (one row per code and series)."""
    f = _feed(lines, "nse_listing").withColumn("f", fields("line", ","))
    arr = F.col("f")
    kept = f.where(field(arr, 3).isin(*series))
    return _instruments(kept, "nse", field(arr, 1), field(arr, 2), field(arr, 7), field(arr, 3), _null_text()).distinct()


def parse_bse_scrip_listing(lines: DataFrame) -> DataFrame:
    """Pipe-delimited bse scrip master: equity rows (f6 ``E``)."""
    f = _feed(lines, "bse_scrip").withColumn("f", fields("line", "|"))
    arr = F.col("f")
    kept = f.where(field(arr, 6) == "E")
    return _instruments(kept, "bse", field(arr, 1), field(arr, 4), field(arr, 18), field(arr, 7), _null_text()).distinct()


def parse_bse_listof_scrips(lines: DataFrame) -> DataFrame:
    """bse list of scrips: ``&amp;`` unescaped, literal ``-$`` removed, type without spaces."""
    text = F.replace(F.replace(F.col("line"), F.lit("&amp;"), F.lit("&")), F.lit("-$"), F.lit(""))
    f = _feed(lines, "bse_listing").withColumn("f", fields(text, ","))
    arr = F.col("f")
    kept = f.where(~field(arr, 1).eqNullSafe(F.lit("Security Code")))
    return _instruments(
        kept, "bse", field(arr, 1), field(arr, 3), field(arr, 7), F.replace(field(arr, 5), F.lit(" "), F.lit("")), _null_text()
    ).distinct()


def bse_daily_instruments(lines: DataFrame) -> DataFrame:
    """Instrument attributes from the latest bse daily file (by the date inside it).

    White space before a comma is removed and ``&`` deleted, then the fields
    are read: f1 code, f2 name, f15 isin, f3 group as type, f4 type as category.
    """
    bars = bse_data_lines(lines).where("is_bar")
    latest = bars.agg(F.max("d").alias("d"))
    last_file = bars.join(F.broadcast(latest), "d", "left_semi")
    text = F.replace(F.regexp_replace("line", r"\s+,", ","), F.lit("&"), F.lit(""))
    g = last_file.withColumn("g", fields(text, ","))
    arr = F.col("g")
    return _instruments(g, "bse", field(arr, 1), field(arr, 2), field(arr, 15), field(arr, 3), field(arr, 4)).distinct()


def transliterate(c: Column) -> Column:
    """Plain ASCII by the fixed table; other non-ASCII characters become '?'."""
    out = c
    for src, dst in TRANSLITERATION.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.regexp_replace(out, r"[^\x00-\x7F]", "?")


def latest_snapshot(df: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Rows of the latest file date (a broadcast semi join on one value)."""
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")

