"""What accounts were worth on each trading day.

Trading days are numbered from 1, so that units held and prices become runs
of day numbers.  The prices of an instrument are packed into one array with a
value per trading day, which is bounded by the calendar.

Accounts are dealt into blocks whose sums fit one task.  Each block receives its
accounts, their holdings and once the prices of each instrument they hold, so
what is shuffled does not grow with holdings times days.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSTRUMENT = ["market", "code"]
HOLDING = ["account_id", "market", "code"]
CELLS = 1 << 24  # accounts times days that one task sums at once
SCALE = 10_000  # prices and units have four decimals


def numbered_days(days: DataFrame, first_date: dt.date | None) -> DataFrame:
    """The trading day on which something dated ``on_date`` counts: that day, or the next one.

    Covers all dates from ``first_date`` to the last trading day.
    """
    order = Window.orderBy("trade_date")  # one row per trading day
    ranked = days.select("trade_date", F.row_number().over(order).alias("day"), F.lag("trade_date").over(order).alias("before"))
    begin = F.coalesce(F.date_add("before", 1), F.least(F.lit(first_date).cast("date"), "trade_date"))
    return ranked.select("trade_date", "day", F.explode(F.sequence(begin, F.col("trade_date"))).alias("on_date"))


def daily_units(trades: DataFrame) -> DataFrame:
    """Units held at the end of each day with trades, per account and instrument.

    Sales never take a holding below 0: what earlier sales oversold is the
    lowest point of the running sum so far, and it is added back.
    """
    signed = F.when(F.col("action") == "Buy", F.col("qty")).when(F.col("action") == "Sell", -F.col("qty"))
    net = trades.groupBy(*HOLDING, "trade_date").agg(F.sum(signed).alias("net")).where("net IS NOT NULL")
    so_far = Window.partitionBy(*HOLDING).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = net.withColumn("total", F.sum("net").over(so_far))
    oversold = F.least(F.min("total").over(so_far), F.lit(0))
    return running.select(*HOLDING, "trade_date", (F.col("total") - oversold).alias("units"))


def _runs(df: DataFrame, key: list[str], value: str, numbered: DataFrame, last: int) -> DataFrame:
    """Runs of trading days (``day`` to before ``until``) on which the latest ``value`` holds."""
    dated = df.withColumnRenamed("trade_date", "on_date").join(F.broadcast(numbered), "on_date")
    newest = dated.groupBy(*key, "day").agg(F.max_by(value, "on_date").alias(value))
    following = F.lead("day", 1, last + 1).over(Window.partitionBy(*key).orderBy("day"))
    return newest.withColumn("until", following)


def daily_prices(bars: DataFrame, numbered: DataFrame, last: int) -> DataFrame:
    """Per instrument the latest NAV on every trading day from number ``first_priced`` to ``last``, as array ``prices`` in ten-thousandths."""
    scaled = bars.where("nav IS NOT NULL").select(*INSTRUMENT, "trade_date", (F.col("nav") * SCALE).cast("long").alias("nav"))
    priced = _runs(scaled, INSTRUMENT, "nav", numbered, last)
    run = F.struct("day", "until", "nav")
    return priced.groupBy(*INSTRUMENT).agg(F.min("day").alias("first_priced"), F.array_sort(F.collect_list(run)).alias("runs")).select(
        *INSTRUMENT, "first_priced",
        F.flatten(F.transform("runs", lambda r: F.array_repeat(r["nav"], r["until"] - r["day"]))).alias("prices"),
    )


class DailyValues:
    """Values of a block of accounts on each trading day, summed exactly up to 64 bits and then rounded once."""

    schema = "account_id long, day int, value double, unpriced int"

    def __init__(self, accounts: np.ndarray, first: np.ndarray, days: int):
        self.accounts, self.first, self.days = accounts, first, days
        self.value = np.zeros((len(accounts), days), np.longdouble)
        self.unpriced = np.zeros((len(accounts), days), np.int32)

    def price(self, first: int, prices: np.ndarray) -> None:
        self.priced, self.prices = first, prices.astype(np.longdouble)

    def hold(self, account: int, day: int, until: int, units: float) -> None:
        since = min(max(day, self.priced), until)
        self.unpriced[account, day:since] += 1
        self.value[account, since:until] += units * self.prices[since - self.priced : until - self.priced]

    def results(self) -> Iterator[list]:
        step = max(1, 200_000 // self.days)
        for at in range(0, len(self.accounts), step):
            part = slice(at, at + step)
            account, day = np.nonzero(np.arange(self.days) >= self.first[part, None])
            value = self.value[part][account, day].astype(np.float64) / SCALE**2
            yield [self.accounts[part][account], (day + 1).astype(np.int32), value, self.unpriced[part][account, day]]


def sum_by_account(
    accounts: DataFrame, held: DataFrame, prices: DataFrame, days: int, sums: Callable[[np.ndarray, np.ndarray, int], DailyValues]
) -> DataFrame:
    """Bring the holdings and prices of each block of accounts to one task, which adds them up in ``sums``.

    ``accounts`` has one row per account (``account_id, day``), ``held`` runs
    of ``units`` from ``day`` to before ``until``; ``prices`` are those of :func:`daily_prices`.
    """
    context = accounts.sparkSession.sparkContext
    blocks = max(math.ceil(accounts.count() * days / CELLS), context.defaultParallelism)
    block = F.pmod(F.hash("account_id"), F.lit(blocks)).alias("block")
    held = held.select(block, "*")
    needed = held.select("block", *INSTRUMENT).distinct().join(prices, INSTRUMENT, "left")
    # A block's accounts come first, then each instrument's prices before its holdings.
    rows = (
        accounts.select(block, "account_id", "day", F.lit(0).alias("kind"))
        .unionByName(needed.select("block", *INSTRUMENT, F.col("first_priced").alias("day"), "prices", F.lit(1).alias("kind")), allowMissingColumns=True)
        .unionByName(held.select("block", *HOLDING, "day", "until", F.col("units").cast("double").alias("units"), F.lit(2).alias("kind")), allowMissingColumns=True)
        .repartition(blocks, "block")
        .sortWithinPartitions("block", F.col("kind") > 0, *INSTRUMENT, "kind")
        .select("block", "kind", "account_id", "day", "until", "units", "prices")
    )
    names = [field.split()[0] for field in sums.schema.split(", ")]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places, first, block = None, {}, [], None

        def finished() -> Iterator[pa.RecordBatch]:
            done = current or (sums(np.array(list(places)), np.array(first), days) if places else None)
            for columns in done.results() if done else ():
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("block", "kind", "account_id", "day", "until")]
            units = np.rint(batch.column("units").fill_null(0).to_numpy(zero_copy_only=False) * SCALE)
            for i, (at, kind, account, day, until) in enumerate(zip(*columns)):
                if at != block:
                    yield from finished()
                    current, places, first, block = None, {}, [], at
                if kind == 0:
                    places[account] = len(first)
                    first.append(day - 1)
                    continue
                current = current or sums(np.array(list(places)), np.array(first), days)
                if kind == 1:
                    found = batch.column("prices")[i]
                    current.price(*((day - 1, found.values.to_numpy()) if found.is_valid else (days, np.zeros(0))))
                else:
                    current.hold(places[account], day - 1, until - 1, units[i])
        yield from finished()

    return rows.mapInArrow(summed, sums.schema)


def value_by_day(trades: DataFrame, bars: DataFrame, days: DataFrame) -> DataFrame:
    """Each account's value on every trading day from its first trade on.

    Returns ``account_id, trade_date, value, unpriced``; ``unpriced`` counts
    holdings without a price yet, which add nothing to the value.
    """
    dates = trades.select("trade_date").unionByName(bars.select("trade_date"))
    numbered = numbered_days(days, dates.agg(F.min("trade_date")).first()[0])
    last = days.count()
    held = _runs(daily_units(trades), HOLDING, "units", numbered, last).where("units > 0")
    first_trade = trades.groupBy("account_id").agg(F.min("trade_date").alias("on_date"))
    accounts = first_trade.join(F.broadcast(numbered), "on_date").select("account_id", "day")
    totals = sum_by_account(accounts, held, daily_prices(bars, numbered, last), last, DailyValues)
    dated = numbered.select("day", "trade_date").distinct()
    return totals.join(F.broadcast(dated), "day").select("account_id", "trade_date", "value", "unpriced")
