"""Gap detection and gap filling on trading days.

Windows here are partitioned by instrument and ordered by date.  A bar key is
unique, so an instrument holds at most one row per calendar day: the window
groups are bounded by the calendar span, not by data volume.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.schemas import BAR_COLUMNS
from closingbell.sinks.staging import hold, stage

FILLED_MEASURES = ["open", "high", "low", "nav", "adjclose"]


def expected_days(delivered: DataFrame, days: DataFrame) -> DataFrame:
    """The trading days of each market from its first to its last delivered one.

    ``delivered`` has ``market, trade_date``.  One row per market and day.
    """
    on_days = delivered.join(F.broadcast(days.select("trade_date")), "trade_date", "left_semi")
    ranges = on_days.groupBy("market").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    spans = ranges.select("market", F.explode(F.sequence("lo", "hi")).alias("trade_date"))
    return spans.join(F.broadcast(days.select("trade_date")), "trade_date", "left_semi").select("market", "trade_date")


def cells(instruments: DataFrame, market_days: DataFrame) -> DataFrame:
    """Each instrument on each day of its market.

    The days of a market are packed into one array (bounded by the calendar)
    and exploded per instrument, so there is no cross join.
    """
    per_market = market_days.groupBy("market").agg(F.array_sort(F.collect_list("trade_date")).alias("days"))
    return instruments.join(F.broadcast(per_market), "market").select("market", "code", F.explode("days").alias("trade_date"))


def expected_grid(increment: DataFrame, days: DataFrame, skip_markets=("idx",)) -> DataFrame:
    """Cells each delivered instrument should have.

    Per market, the range runs from the first to the last trading day among
    the increment's dates.  Each instrument of the increment, also one without
    a bar on a trading day, gets one cell per trading day in its market's range.
    """
    inc = increment.where(~F.col("market").isin(*skip_markets))
    return cells(inc.select("market", "code").distinct(), expected_days(inc, days))


class Delivered(NamedTuple):
    """What has been delivered so far, so that a run looks for gaps only where it has not looked before.

    All three stay small: they grow with the calendar and the number of
    instruments, not with the bars.
    """

    instruments: DataFrame  # market, code
    dates: DataFrame  # market, trade_date of any bar
    expected: DataFrame  # market, trade_date on which all these instruments were looked for

    def add(self, increment: DataFrame, days: DataFrame, skip_markets=("idx",)) -> tuple[Delivered, DataFrame]:
        """The state after an increment, and the cells that were not expected before."""
        inc = increment.where(~F.col("market").isin(*skip_markets))
        new = inc.select("market", "code").distinct().join(self.instruments, ["market", "code"], "left_anti")
        dates = hold(self.dates.union(inc.select("market", "trade_date")).distinct())
        looked_for = self.expected.select("market", "trade_date", F.lit(True).alias("known"))
        both = hold(expected_days(dates, days).join(F.broadcast(looked_for), ["market", "trade_date"], "left"))
        expected, fresh = both.drop("known"), both.where("known is null").drop("known")
        return Delivered(self.instruments.union(new), dates, expected), cells(self.instruments, fresh).union(cells(new, expected))

    def table(self) -> DataFrame:
        """All three as one table, so that they are replaced together."""
        none = F.lit(None)
        rows = [
            self.instruments.select("market", "code", none.cast("date").alias("trade_date"), F.lit(False).alias("expected")),
            self.dates.select("market", none.cast("string").alias("code"), "trade_date", F.lit(False).alias("expected")),
            self.expected.select("market", none.cast("string").alias("code"), "trade_date", F.lit(True).alias("expected")),
        ]
        return rows[0].union(rows[1]).union(rows[2])

    @staticmethod
    def of(table: DataFrame) -> Delivered:
        return Delivered(
            table.where("code is not null").select("market", "code"),
            table.where("code is null and not expected").select("market", "trade_date"),
            table.where("expected").select("market", "trade_date"),
        )


DELIVERED_SCHEMA = "market string, code string, trade_date date, expected boolean"


def _market_bounds(cells: DataFrame) -> DataFrame:
    return cells.groupBy("market").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))


def market_ranges(cells: DataFrame) -> list[tuple[str, dt.date, dt.date]]:
    """First and last date per market of some cells: at most one row per market."""
    return [(r["market"], r["lo"], r["hi"]) for r in _market_bounds(cells).collect()]


def dated_within(ranges, before_days: int = 0, upto_hi: bool = True, below_lo: bool = False) -> Column:
    """Literal date conditions per market, so they reach the Parquet scan."""
    cond = F.lit(False)
    for market, lo, hi in ranges:
        start = lo - dt.timedelta(days=before_days)
        if below_lo:
            c = F.col("trade_date") < F.lit(start)
        else:
            c = F.col("trade_date") >= F.lit(start)
            if upto_hi:
                c = c & (F.col("trade_date") <= F.lit(hi))
        cond = cond | ((F.col("market") == market) & c)
    return cond


def find_gaps(grid: DataFrame, bars: DataFrame) -> DataFrame:
    """Grid cells with no bar.

    Bars are cut to each market's grid range with literal date filters, so
    the scan skips everything outside the range and only bars inside it are
    shuffled for the anti join.
    """
    ranges = market_ranges(grid)
    in_range = bars.select("market", "code", "trade_date").where(dated_within(ranges))
    return grid.join(in_range, ["market", "code", "trade_date"], "left_anti")


def bars_with_gaps(bars: DataFrame, gaps: DataFrame) -> DataFrame:
    """Full history of the instruments that have at least one gap."""
    return bars.join(gaps.select("market", "code").distinct(), ["market", "code"], "left_semi")


def _as_rows(df: DataFrame) -> DataFrame:
    return df.select("market", "code", "trade_date", *FILLED_MEASURES)


def fill_gaps(bars: DataFrame, gaps: DataFrame, lookback_days: int = 31) -> DataFrame:
    """One filled row per gap that has an earlier bar of the same instrument.

    The row copies open, high, low, nav and adjclose from the single latest
    earlier bar (NULLs included) and sets volume to 0.  The whole earlier
    row travels as one struct, so values are never mixed across days.
    Gaps before an instrument's first bar get no row.

    Only bars from ``lookback_days`` before each market's gap range up to its
    end are read (literal date filters reach the scan).  An instrument whose
    first gap precedes all of those bars is seeded exactly by a second,
    aggregate-only pass over its older history; that pass is skipped when no
    instrument needs it.
    """
    ranges = market_ranges(gaps)
    if not ranges:
        return _carry(_as_rows(bars).limit(0), gaps)
    owners = _as_rows(bars_with_gaps(bars, gaps))
    # Read twice: to see who needs a seed, and for the prices.
    recent = stage(owners.where(dated_within(ranges, lookback_days)), "bars-near-gaps")
    first_bar = recent.groupBy("market", "code").agg(F.min("trade_date").alias("first_bar"))
    first_gap = gaps.groupBy("market", "code").agg(F.min("trade_date").alias("first_gap"))
    deep = first_gap.join(first_bar, ["market", "code"], "left").where(
        F.col("first_bar").isNull() | (F.col("first_gap") < F.col("first_bar"))
    ).select("market", "code")
    history = recent
    if not deep.isEmpty():
        seeds = (
            owners.where(dated_within(ranges, lookback_days, below_lo=True))
            .join(deep, ["market", "code"], "left_semi")
            .groupBy("market", "code")
            .agg(F.max(F.struct("trade_date", *FILLED_MEASURES)).alias("s"))
            .select("market", "code", "s.trade_date", *[F.col(f"s.{c}").alias(c) for c in FILLED_MEASURES])
        )
        history = history.unionByName(seeds)
    return _carry(history, gaps)


def _carry(history: DataFrame, gaps: DataFrame) -> DataFrame:
    bars = history.select("market", "code", "trade_date", F.struct(*FILLED_MEASURES).alias("bar"))
    cells = gaps.select("market", "code", "trade_date", F.lit(None).cast(bars.schema["bar"].dataType).alias("bar"))
    w = Window.partitionBy("market", "code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    # A gap cell never shares a date with a bar, so "rows before" is "earlier dates".
    both = bars.unionByName(cells).withColumn("is_gap", F.col("bar").isNull())
    carried = both.withColumn("prev", F.last("bar", ignorenulls=True).over(w))
    return carried.where(F.col("is_gap") & F.col("prev").isNotNull()).select(
        "market",
        "code",
        "trade_date",
        F.col("prev.open").alias("open"),
        F.col("prev.high").alias("high"),
        F.col("prev.low").alias("low"),
        F.col("prev.nav").alias("nav"),
        F.lit(0).cast("bigint").alias("volume"),
        F.col("prev.adjclose").alias("adjclose"),
    )


def with_fills(bars: DataFrame, fills: DataFrame) -> DataFrame:
    """Real bars flagged ``is_filled = false`` plus filled rows flagged true."""
    return bars.select(*BAR_COLUMNS, F.lit(False).alias("is_filled")).unionByName(
        fills.select(*BAR_COLUMNS, F.lit(True).alias("is_filled"))
    )



def gap_filled_history(store: DataFrame, increment: DataFrame, days: DataFrame) -> DataFrame:
    """The store overlaid with an increment plus flagged rows for its gaps.

    ``increment`` holds one bar per key on trading days.  Gaps are the
    trading days of each market's increment range that an instrument of the
    increment has no bar on; each gap after the instrument's first bar is
    carried forward from the latest earlier bar with volume 0.
    """
    from closingbell.operators.deliveries import overlay

    bars = overlay(store.select(*BAR_COLUMNS), increment.select(*BAR_COLUMNS))
    keys = ["market", "code", "trade_date"]
    present = store.select(*keys).unionByName(increment.select(*keys))
    gaps = find_gaps(expected_grid(increment, days), present)
    return with_fills(bars, fill_gaps(bars, gaps))
