"""Trade operators: identifier resolution, default prices and FIFO lot matching."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.scan import Running, by_group_size, large_groups
from closingbell.schemas import QUANTITY
from closingbell.sinks.staging import stage

DEFAULT_PRICE = "10.0000"


def resolve_isin(trades: DataFrame, instruments: DataFrame, markets: tuple[str, ...] = ("bse", "nse")) -> DataFrame:
    """Fill a NULL isin from the listed code in ``markets``, in that order.

    The trade's own market plays no part.  The lookup is one row per code,
    built by an aggregate, so the trade side needs a single join.
    """
    listed = instruments.where(F.col("market").isin(*markets))
    lookup = listed.groupBy("code").agg(
        *[F.max(F.when(F.col("market") == m, F.col("isin"))).alias(f"_isin_{m}") for m in markets]
    )
    joined = trades.join(lookup, "code", "left")
    resolved = F.coalesce(F.col("isin"), *[F.col(f"_isin_{m}") for m in markets])
    return joined.withColumn("isin", resolved).select(*trades.columns)


def resolve_code(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Replace the code by the listed code for the trade's (market, isin).

    The trade keeps its code when it is one of the listed codes for that
    ISIN; otherwise the smallest listed code wins; unmatched trades keep
    theirs.
    """
    listed = instruments.select("market", "isin", "code").distinct()
    own = listed.withColumn("_own", F.lit(True))
    smallest = listed.groupBy("market", "isin").agg(F.min("code").alias("_min_code"))
    joined = trades.join(own, ["market", "isin", "code"], "left").join(smallest, ["market", "isin"], "left")
    code = F.when(F.col("_own").eqNullSafe(F.lit(True)), F.col("code")).otherwise(
        F.coalesce(F.col("_min_code"), F.col("code"))
    )
    return joined.withColumn("code", code).select(*trades.columns)


def default_zero_price(trades: DataFrame, price: str = DEFAULT_PRICE) -> DataFrame:
    """Trades recorded at price 0 get the default price."""
    fixed = F.when(F.col("price") == 0, F.lit(price).cast("decimal(12,4)")).otherwise(F.col("price"))
    return trades.withColumn("price", fixed)


class LotMatches(NamedTuple):
    matches: DataFrame
    sales: DataFrame


def _positions(trades: DataFrame, keys: list[str], scan: Callable) -> DataFrame:
    """Lots and sales with their places ``lo`` to ``hi`` in the line of all units bought of a key.

    With trades of a key ordered by (date, sale after buy, txn), ``B`` is
    cumulative bought quantity, ``S`` cumulative sold and ``A`` the units
    bought on or before a sale's date.  A sale consumes ``(C[i-1], C[i]]``
    with ``C[i] = S[i] + least(0, min over k <= i of (A[k] - S[k]))``.
    """
    is_sale = F.col("is_sale") == 1
    order = ["trade_date", "is_sale", "txn_id"]
    zero = F.lit(0).cast(QUANTITY)
    t = trades.where(F.col("qty") != 0).where(F.col("action").isin("Buy", "Sell")).select(
        *keys, "txn_id", "trade_date", "qty", "price", (F.col("action") == "Sell").cast("int").alias("is_sale")
    )
    bought, sold = F.when(is_sale, zero).otherwise(F.col("qty")), F.when(is_sale, F.col("qty")).otherwise(zero)
    t = scan(t, keys, order, [Running("bought", "sum", bought), Running("sold", "sum", sold)], keep_blocks=True)
    slack = F.when(is_sale, F.col("bought") - F.col("sold"))
    t = scan(t, keys, order, [Running("min_slack", "min", slack), Running("min_slack_before", "min", slack, inclusive=False)])
    return t.select(
        *keys, "txn_id", "trade_date", "qty", "price", "is_sale",
        F.when(is_sale, F.col("sold") - F.col("qty") + F.least(zero, "min_slack_before")).otherwise(F.col("bought") - F.col("qty")).alias("lo"),
        F.when(is_sale, F.col("sold") + F.least(zero, "min_slack")).otherwise(F.col("bought")).alias("hi"),
        # Some earlier sale of the key could not be covered in full.
        F.coalesce(F.col("min_slack_before") < 0, F.lit(False)).alias("after_oversell"),
    )


def _pairs(placed: DataFrame, keys: list[str], scan: Callable) -> DataFrame:
    """Each (sale, lot) pair whose places overlap.

    Lots follow each other without gaps and sales do not overlap, so every
    pair begins where its lot or its sale begins.  One pass over all places
    therefore finds it as the latest lot and the latest sale there.
    """
    trade = F.struct("lo", "hi", "txn_id", "trade_date", "price")
    found = scan(
        placed.where("hi > lo").dropna(subset=keys), keys, ["lo", "is_sale", "txn_id"],
        [Running("lot", "max", F.when(F.col("is_sale") == 0, trade)), Running("sale", "max", F.when(F.col("is_sale") == 1, trade))],
    )
    ret = F.when(
        F.col("lot.price") != 0,
        ((F.col("sale.price") - F.col("lot.price")) * 100 / F.col("lot.price")).cast("double"),
    )
    return found.where("lot IS NOT NULL AND sale IS NOT NULL").select(
        *keys,
        F.col("sale.txn_id").alias("sell_txn_id"),
        F.col("lot.txn_id").alias("buy_txn_id"),
        F.col("sale.trade_date").alias("sell_date"),
        F.col("lot.trade_date").alias("buy_date"),
        (F.least("sale.hi", "lot.hi") - F.col("lo")).cast(QUANTITY).alias("qty"),
        ret.alias("return_pct"),
    ).where("qty > 0")


def sale_coverage(trades: DataFrame, keys: list[str] = ("account_id", "code")) -> DataFrame:
    """Per sale its sold units and those that no earlier lot could cover; lots are not matched for this."""
    keys = list(keys)
    return by_group_size(trades, keys, large_groups(trades, keys), lambda part, scan: _coverage(_positions(part, keys, scan), keys))


def sale_proceeds(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Per sale the units that earlier purchases cover and the money they bring, and per purchase the units and money paid.

    Returns ``txn_id, trade_date, is_sale, units, amount``.
    """
    units = (F.col("hi") - F.col("lo")).cast(QUANTITY)
    return by_group_size(trades, keys, large_groups(trades, keys), lambda part, scan: _positions(part, keys, scan).select(
        *keys, "txn_id", "trade_date", "is_sale", units.alias("units"), (units * F.col("price")).alias("amount")
    ))


def _coverage(placed: DataFrame, keys: list[str]) -> DataFrame:
    return placed.where("is_sale = 1").select(
        *keys,
        F.col("txn_id").alias("sell_txn_id"),
        F.col("trade_date").alias("sell_date"),
        F.col("qty").cast(QUANTITY).alias("sold_qty"),
        (F.col("qty") - (F.col("hi") - F.col("lo"))).cast(QUANTITY).alias("uncovered_qty"),
    )


def match_lots_fifo(
    trades: DataFrame, keys: list[str] = ("account_id", "code"), halt: bool = False, since: DataFrame | None = None
) -> LotMatches:
    """Match each sale to the oldest lots bought on or before its date.

    Returns one row per (sale, lot) with the matched quantity and percent
    return, and one row per sale with its uncovered quantity.  Trades are
    shuffled once by key; only keys with too many trades for one task are
    matched in blocks.  ``halt`` drops every sale after a key's first oversold
    sale.  ``since`` names a date per key, before which sales are not matched.
    """
    keys = list(keys)

    def placed(part: DataFrame, scan: Callable) -> DataFrame:
        found = _positions(part, keys, scan)
        if halt:
            found = found.where("is_sale = 0 OR NOT after_oversell")
        if since is not None:
            found = found.join(since.select(*keys, "since"), keys).where("is_sale = 0 OR trade_date >= since").drop("since")
        return found

    large = large_groups(trades, keys)
    return LotMatches(
        by_group_size(trades, keys, large, lambda part, scan: _pairs(placed(part, scan), keys, scan)),
        by_group_size(trades, keys, large, lambda part, scan: _coverage(placed(part, scan), keys)),
    )


def changed_stocks(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose trades differ between two tables, with the date of the first trade that does (``since``)."""
    columns = [*keys, "txn_id", "trade_date", "action", "qty", "price"]
    sides = before.select(*columns, F.lit(1).alias("side")).unionByName(after.select(*columns, F.lit(-1).alias("side")))
    changed = sides.groupBy(*columns).agg(F.sum("side").alias("balance")).where("balance != 0")
    return changed.groupBy(*keys).agg(F.min("trade_date").alias("since"))


def rematch(trades: DataFrame, matches: DataFrame, changed: DataFrame, keys: list[str] = ("account_id", "code")) -> DataFrame:
    """Bring earlier ``matches`` up to date with ``trades`` after those of the ``changed`` keys changed from ``since`` on.

    Sales before that date keep their lots, as do all sales of other keys;
    the result is what matching all ``trades`` again would give.
    """
    keys = list(keys)
    changed = stage(changed, "changed-stocks")
    again = match_lots_fifo(trades.join(changed, keys, "left_semi"), keys, since=changed).matches
    kept = matches.join(changed, keys, "left").where("since IS NULL OR sell_date < since").select(*again.columns)
    return kept.unionByName(again)


def open_lots(trades: DataFrame, keys: list[str] = ("account_id", "code")) -> DataFrame:
    """Units of each buy lot still open after FIFO matching of all sales.

    Sales consume lots as a prefix of the lot order, so a lot's open part is
    what lies beyond the last consumed position of its key: one aggregate per
    key and one join, no per-lot bookkeeping.
    """
    keys = list(keys)
    zero = F.lit(0).cast(QUANTITY)

    def still_open(part: DataFrame, scan: Callable) -> DataFrame:
        placed = _positions(part, keys, scan)
        consumed = placed.where("is_sale = 1").groupBy(*keys).agg(F.max("hi").alias("consumed"))
        left = F.col("hi") - F.greatest(F.col("lo"), F.coalesce(F.col("consumed"), zero))
        return placed.where("is_sale = 0").join(consumed, keys, "left").select(
            *keys, F.col("txn_id").alias("buy_txn_id"), F.col("trade_date").alias("buy_date"), F.col("price").alias("buy_price"), left.cast(QUANTITY).alias("open_qty")
        ).where("open_qty > 0")

    return by_group_size(trades, keys, large_groups(trades, keys), still_open)


VALUE = "decimal(38,8)"


def positions(trades: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Open positions per account and listed instrument, valued at the latest close.

    Identifiers are resolved first (ISIN from the listings, then the listed
    code for the trade's market), so one stock booked under broker, exchange
    or cross-listed codes is one position.  Lots are matched first in, first
    out per (account, market, code); the units left open give the position,
    its cost, and its value at the instrument's latest stored close (a struct
    ``max`` aggregate per instrument, combined on the map side).
    """
    keys = ["account_id", "market", "code"]
    resolved = resolve_code(resolve_isin(trades, instruments), instruments)
    lots = open_lots(resolved, keys)
    held = lots.groupBy(*keys).agg(
        F.sum("open_qty").cast(QUANTITY).alias("open_qty"),
        F.sum((F.col("open_qty") * F.col("buy_price")).cast(VALUE)).cast(VALUE).alias("cost"),
    )
    latest = bars.groupBy("market", "code").agg(F.max(F.struct("trade_date", "nav")).alias("last"))
    return held.join(latest, ["market", "code"], "left").select(
        *keys,
        "open_qty",
        "cost",
        F.col("last.trade_date").alias("close_date"),
        F.col("last.nav").alias("close"),
        (F.col("open_qty") * F.col("last.nav")).cast(VALUE).alias("value"),
    )
