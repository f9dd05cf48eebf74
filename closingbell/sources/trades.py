"""Parsers of broker trade files into typed trades.

Output columns: ``txn_id, channel, market, code, isin, action, qty, price,
trade_date``.  ``txn_id`` is the id of the source line, so repeated lines
stay separate trades and the booking order is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.text import blank_to_null, csv_fields, field, fields, parse_date
from closingbell.schemas import PRICE, QUANTITY, TRADE_COLUMNS

UPSTOX_FIELDS = 12


def _trades(df: DataFrame, channel: Column, market, code, isin, action, qty, price, trade_date) -> DataFrame:
    return df.select(
        F.col("line_id").alias("txn_id"),
        channel.alias("channel"),
        market.alias("market"),
        code.alias("code"),
        isin.alias("isin"),
        action.alias("action"),
        qty.try_cast(QUANTITY).alias("qty"),
        price.try_cast(PRICE).alias("price"),
        trade_date.alias("trade_date"),
    ).select(*TRADE_COLUMNS)


def _getter(arr: Column):
    def get(n: int) -> Column:
        return blank_to_null(field(arr, n))

    return get


def _feed(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed)


def parse_watchlist_trades(lines: DataFrame) -> DataFrame:
    """Watchlist file: the first line of each file is a header."""
    f = _feed(lines, "watchlist").where(F.col("line_no") != 1).withColumn("f", fields("line", ","))
    g = _getter(F.col("f"))
    return _trades(f, g(1), g(2), g(3), g(4), g(6), g(7), g(8), parse_date(g(9), "yyyy-MM-dd"))


def parse_icici_trades(lines: DataFrame) -> DataFrame:
    """First broker: f1 code, f3 isin, f4 action, f5 qty, f6 price, f13 dd-MMM-yyyy, f14 exchange."""
    f = _feed(lines, "icici").withColumn("f", fields("line", ","))
    f = f.where(~field(F.col("f"), 1).eqNullSafe(F.lit("Stock Symbol")))
    g = _getter(F.col("f"))
    return _trades(
        f, F.lit("icici"), F.lower(g(14)), g(1), g(3), g(4), g(5), g(6), parse_date(g(13), "dd-MMM-yyyy")
    )


def parse_upstox_trades(lines: DataFrame) -> DataFrame:
    """Second broker: quote-aware fields; headers, bonus and blank rows are dropped."""
    f = _feed(lines, "upstox").where(~F.col("line").contains("Scrip Code") & ~F.col("line").contains("BONUS"))
    blank = F.col("line").rlike('^[,"]*$')  # no field of the line has content
    f = f.where(~blank).withColumn("r", csv_fields("line", UPSTOX_FIELDS))
    r = F.col("r")
    action = F.when(r.f10 == "B", F.lit("Buy")).when(r.f10 == "S", F.lit("Sell"))
    market = F.lower(F.replace(r.f2, F.lit(" CM"), F.lit("")))
    return _trades(
        f, F.lit("upstox"), market, r.f3, F.lit(None).cast("string"), action, r.f11, r.f12,
        parse_date(r.f1, "dd/MM/yyyy"),
    )
