"""What accounts earned per year, and what their holdings would have lost on bad days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.portfolio import sale_proceeds
from closingbell.operators.valuation import HOLDING, INSTRUMENT, SCALE, daily_prices, daily_units, numbered_days, sum_by_account
from closingbell.sinks.staging import stage

GRID = np.linspace(-1, 1, 801)
STEP = 25  # grid points looked at together
TAIL_PERCENT = 5


def yearly_rate(days: np.ndarray, amounts: np.ndarray) -> float | None:
    """The r above -1 nearest 0 for which amounts, discounted by ``(1 + r) ** (-days / 365)``, sum to 0.

    ``days`` ascend.  None if no r fits or every r does.  The rate per day is
    searched between bounds beyond which the first or the last amount
    outweighs all others, on a grid that is finest around 0, from there
    outwards until no rate further out can be nearer.
    """
    days, amounts = days[amounts != 0], amounts[amounts != 0]
    if len(days) < 2:
        return None
    days = days - days[0]
    total = np.abs(amounts).sum()
    high = np.log(total / abs(amounts[0])) / days[1] + 1e-9
    low = np.log(total / abs(amounts[-1])) / (days[-1] - days[-2]) + 1e-9

    def worth(rate: np.ndarray) -> np.ndarray:
        # Counted from the first day for gains and from the last for losses, so that no power overflows.
        start = np.where(rate < 0, days[-1], 0)
        return np.exp(-np.multiply.outer(rate, days) + (start * rate)[:, None]) @ amounts

    rates = GRID**3 * np.where(GRID < 0, low, high)
    found = None
    with np.errstate(over="ignore"):
        for outwards in (rates[len(GRID) // 2 :], rates[len(GRID) // 2 :: -1]):
            for at in range(0, len(outwards) - 1, STEP):
                if found is not None and abs(np.expm1(365 * outwards[at])) > abs(found):
                    break
                part = outwards[at : at + STEP + 1]
                sign = np.sign(worth(part))
                changes = np.flatnonzero((sign[:-1] * sign[1:] < 0) | (sign[:-1] == 0) | (sign[1:] == 0))
                if len(changes):
                    rate = np.expm1(365 * _root(worth, part[changes[0] : changes[0] + 2], sign[changes[0] : changes[0] + 2]))
                    found = rate if found is None else min(found, rate, key=abs)
                    break
    return found


def _root(worth: Callable[[np.ndarray], np.ndarray], ends: np.ndarray, sign: np.ndarray) -> float:
    """Where ``worth`` changes its sign between two rates, or the first of them at which it is 0."""
    if not sign.all():
        return ends[np.flatnonzero(sign == 0)[0]]
    # Ridder's method: few steps, and the root stays between the ends.
    (a, b), (at_a, at_b) = ends, worth(ends)
    last = np.inf
    for _ in range(80):
        middle = (a + b) / 2
        at_middle = worth(np.array([middle]))[0]
        if at_middle == 0:
            return middle
        scale = np.abs([at_a, at_middle, at_b]).max()
        root = middle + (middle - a) * np.sign(at_a) * (at_middle / scale) / np.sqrt((at_middle / scale) ** 2 - (at_a / scale) * (at_b / scale))
        at_root = worth(np.array([root]))[0]
        if at_root == 0 or abs(root - last) <= 1e-15 * abs(root) or root in (a, b):
            return root
        last = root
        ends = sorted([(a, at_a), (middle, at_middle), (root, at_root), (b, at_b)])
        if a > b:
            ends.reverse()
        (a, at_a), (b, at_b) = next((one, other) for one, other in zip(ends, ends[1:]) if np.sign(one[1]) != np.sign(other[1]))
    return root


def annual_returns(trades: DataFrame, bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Money paid, received and still invested per account, and its yearly return up to ``as_of``.

    Trades after that day, without a positive quantity, or of instruments
    without a NAV by then take no part.  Units that an account sells beyond
    its holding bring no money.  Flows are summed per day before an account's
    return is worked out, so the size of a group is bounded by the calendar.
    """
    until = F.lit(as_of).cast("date")
    latest = bars.where("nav IS NOT NULL").where(F.col("trade_date") <= until).groupBy(*INSTRUMENT).agg(F.max_by("nav", "trade_date").alias("nav"))
    latest = stage(latest, "latest-prices")
    usable = trades.where("qty > 0").where(F.col("action").isin("Buy", "Sell") & (F.col("trade_date") <= until)).join(latest.select(*INSTRUMENT), INSTRUMENT, "left_semi")
    bought = F.col("is_sale") == 0
    daily = (
        sale_proceeds(usable, HOLDING).join(latest, INSTRUMENT)
        .groupBy("account_id", F.col("trade_date").alias("day")).agg(
            F.sum(F.when(bought, -F.col("amount")).otherwise(F.col("amount"))).alias("amount"),
            F.sum(F.when(bought, F.col("amount"))).alias("paid"), F.sum(F.when(~bought, F.col("amount"))).alias("received"),
            F.sum(F.when(bought, F.col("units")).otherwise(-F.col("units")) * F.col("nav")).alias("value"),
        )
    )
    # What is still held counts as sold on the last day, together with that day's trades.
    flow = lambda day, amount: F.struct(F.unix_date(day).alias("day"), amount.cast("double").alias("amount"))
    money = lambda name: F.coalesce(F.col(name).cast("decimal(36,8)"), F.lit(0))
    accounts = daily.groupBy("account_id").agg(
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(name) for c, name in (("paid", "invested"), ("received", "received"), ("value", "value"))],
        F.count("paid").alias("purchases"),
        F.array_sort(F.collect_list(F.when(F.col("day") < until, flow(F.col("day"), F.col("amount"))))).alias("earlier"),
        F.sum(money("value") + F.when(F.col("day") == until, money("amount")).otherwise(0)).alias("last"),
    ).withColumn("flows", F.concat("earlier", F.array(flow(until, F.col("last")))))

    @F.pandas_udf("double")
    def rate(days: pd.Series, amounts: pd.Series) -> pd.Series:
        return pd.Series([yearly_rate(np.asarray(d, float), np.asarray(a, float)) for d, a in zip(days, amounts)], dtype="float64")

    return accounts.where("purchases > 0").select("account_id", "invested", "received", "value", rate("flows.day", "flows.amount").alias("annual_return"))


class Losses:
    """Results of a block of accounts on each trading day, had they had their present holdings."""

    schema = "account_id long, value double, loss_95 double, shortfall_95 double, day int"

    def __init__(self, accounts: np.ndarray, first: np.ndarray, days: int):
        self.accounts = accounts
        self.value = np.zeros(len(accounts), np.longdouble)
        self.priced = np.zeros(len(accounts), bool)
        self.results_by_day = np.zeros((len(accounts), days))

    def price(self, first: int, prices: np.ndarray) -> None:
        self.first, self.prices = first + 1, prices
        before, now = prices[:-1] / SCALE, prices[1:] / SCALE
        self.changes = np.divide(now, before, out=np.ones(len(now)), where=before > 0) - 1

    def hold(self, account: int, day: int, until: int, units: float) -> None:
        if len(self.prices):
            value = np.longdouble(units) * self.prices[-1]
            self.value[account] += value
            self.priced[account] = True
            self.results_by_day[account, self.first :] += float(value) / SCALE**2 * self.changes

    def results(self) -> Iterator[list]:
        accounts, value = self.accounts[self.priced], self.value[self.priced].astype(np.float64) / SCALE**2
        found = self.results_by_day[self.priced, 1:]  # the first trading day has no result
        tail = -(-found.shape[1] * TAIL_PERCENT // 100)
        if not tail or not len(accounts):
            none = [None] * len(accounts)
            yield [accounts, value, pa.array(none, pa.float64()), pa.array(none, pa.float64()), pa.array(none, pa.int32())]
            return
        day = (found.argmin(axis=1) + 2).astype(np.int32)
        found.partition(tail - 1, axis=1)
        yield [accounts, value, -found[:, tail - 1], -found[:, :tail].mean(axis=1), day]


def loss_risk(trades: DataFrame, bars: DataFrame, days: DataFrame) -> DataFrame:
    """What each account's present holdings would have lost on the worst twentieth of all trading days.

    ``loss_95`` is the smallest loss among those days, ``shortfall_95`` their
    mean and ``worst_day`` the worst of them.
    """
    final = days.agg(F.max("trade_date")).first()[0]
    numbered = numbered_days(days, bars.agg(F.min("trade_date")).first()[0])
    last = days.count()
    held = stage(
        daily_units(trades.where(F.col("trade_date") <= F.lit(final))).groupBy(*HOLDING).agg(F.max_by("units", "trade_date").alias("units")).where("units > 0"),
        "held",
    )
    runs = held.select("*", F.lit(1).alias("day"), F.lit(last + 1).alias("until"))
    accounts = held.select("account_id", F.lit(1).alias("day")).distinct()
    found = sum_by_account(accounts, runs, daily_prices(bars, numbered, last), last, Losses)
    dated = numbered.select("day", F.col("trade_date").alias("worst_day")).distinct()
    return found.join(F.broadcast(dated), "day", "left").select("account_id", "value", "loss_95", "shortfall_95", "worst_day")
