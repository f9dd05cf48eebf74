"""Cleaning rules for bars and instruments.

Each rule returns what it keeps and what it removes, so a job can write the
removed rows to an audit table with the rule's reason.  Windows are per
instrument over dates (bounded by the calendar); the calendar joins are
broadcasts of a frame with one row per trading day.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.calendar import attach_seq, rank_trading_days
from closingbell.schemas import INSTRUMENT_COLUMNS, INSTRUMENT_KEY

AUDIT_COLUMNS = ["reason", "market", "code", "trade_date"]


IDLE_SEQ = 5  # volume counts from this trading-day age on
STALE_DAYS = 10  # trading days within which a live instrument has a bar
FLAT_DAYS = 12  # calendar days over which a live price moves


class Split(NamedTuple):
    kept: DataFrame
    removed: DataFrame


def drop_zero_nav(bars: DataFrame) -> Split:
    """Bars whose NAV (the close) is zero are removed, in every market."""
    zero = F.col("nav").eqNullSafe(F.lit(0))
    return Split(bars.where(~zero), bars.where(zero))


def detect_scale_jumps(bars: DataFrame, days: DataFrame, market: str = "mf", threshold: int = 6) -> DataFrame:
    """NAV jumps between adjacent trading days that signal a unit-scale error.

    ``r = (nav - prev_nav) / prev_nav`` is computed in exact decimals; a pair
    with ``r > threshold`` gets ``factor = 10 ** digits(round(r))`` with
    halves rounded away from zero.  Falls never count.
    """
    rows = attach_seq(
        bars.where((F.col("market") == market) & ~F.col("nav").eqNullSafe(F.lit(0))), days
    )
    w = Window.partitionBy("market", "code").orderBy("trade_date")
    paired = (
        rows.withColumn("prev_date", F.lag("trade_date").over(w))
        .withColumn("prev_nav", F.lag("nav").over(w))
        .withColumn("prev_seq", F.lag("seq").over(w))
        .where(F.col("prev_seq") == F.col("seq") + 1)
    )
    ratio = (F.col("nav") - F.col("prev_nav")) / F.col("prev_nav")
    jumps = paired.withColumn("r", ratio).where(F.col("r") > threshold)
    digits = F.length(F.round("r", 0).cast("bigint").cast("string"))
    return jumps.select(
        "market",
        "code",
        "prev_date",
        "trade_date",
        "prev_nav",
        "nav",
        F.col("r").cast("double").alias("ratio"),
        F.pow(F.lit(10), digits).cast("bigint").alias("factor"),
    )


JUMP = ["market", "code", "prev_date", "factor"]
JUMP_SCHEMA = "market string, code string, prev_date date, factor bigint"


def renew_scale_jumps(bars: DataFrame, days: DataFrame, changed: DataFrame, known: DataFrame, known_days: DataFrame, market: str = "mf") -> DataFrame:
    """All scale jumps (columns ``JUMP``) after some bars have ``changed`` and trading days were added.

    A jump lies between two adjacent trading days, so only bars from the
    trading day before the first change on are read; ``known`` tells the rest.
    """
    touched = changed.where(F.col("market") == market).select("trade_date").union(days.join(known_days, "trade_date", "left_anti").select("trade_date"))
    since = touched.agg(F.min("trade_date")).first()[0]
    if since is None:
        return known.select(*JUMP)
    start = days.where(F.col("trade_date") < F.lit(since)).agg(F.max("trade_date")).first()[0] or since
    recent = bars.where((F.col("market") == market) & (F.col("trade_date") >= F.lit(start)))
    return known.select(*JUMP).where(F.col("prev_date") < F.lit(start)).union(detect_scale_jumps(recent, days, market).select(*JUMP))


def repair_scale_jumps(bars: DataFrame, jumps: DataFrame) -> DataFrame:
    """Divide NAVs after each jump by its factor, compounding several jumps.

    A jump applies to the rows of its instrument dated after its
    ``prev_date``.  Jumps become events in the instrument's date order and a
    running sum of their powers of ten gives each row's divisor; there is no
    range join.  The quotient is exact and rounded once to 4 decimals.  All
    columns of ``bars`` are kept.
    """
    markets = jumps.select("market").distinct()
    affected = bars.join(F.broadcast(markets), "market", "left_semi")
    untouched = bars.join(F.broadcast(markets), "market", "left_anti")
    events = jumps.select(
        "market",
        "code",
        F.col("prev_date").alias("trade_date"),
        F.lit(1).alias("kind"),
        (F.length(F.col("factor").cast("string")) - 1).alias("power"),
    )
    rows = affected.select(*bars.columns, F.lit(0).alias("kind"), F.lit(0).alias("power"))
    w = Window.partitionBy("market", "code").orderBy("trade_date", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    both = rows.unionByName(events, allowMissingColumns=True).withColumn("shift", F.sum("power").over(w))
    divisor = F.pow(F.lit(10), F.col("shift")).try_cast("decimal(20,0)")
    repaired = (
        F.when(F.col("shift") == 0, F.col("nav"))
        .when(F.col("nav").isNotNull() & (F.col("shift") > 12), F.lit(0).cast("decimal(12,4)"))  # any price rounds to 0
        .otherwise(F.round(F.col("nav") / divisor, 4).try_cast("decimal(12,4)"))
    )
    fixed = both.where(F.col("kind") == 0).withColumn("nav", repaired).select(*bars.columns)
    return fixed.unionByName(untouched)


def _remove(instruments: DataFrame, matched: DataFrame) -> Split:
    keys = matched.select(*INSTRUMENT_KEY).distinct()
    return Split(
        instruments.join(keys, INSTRUMENT_KEY, "left_anti").select(*INSTRUMENT_COLUMNS),
        instruments.join(keys, INSTRUMENT_KEY, "left_semi").select(*INSTRUMENT_COLUMNS),
    )


def prune_zero_volume(instruments: DataFrame, bars: DataFrame, days: DataFrame, min_seq: int = IDLE_SEQ) -> Split:
    """Non-fund instruments whose volume sums to 0 over trading days with ``seq >= min_seq``.

    A sum over only NULL volumes, or over no rows, does not match.
    """
    old = attach_seq(bars.where(F.col("market") != "mf"), days).where(F.col("seq") >= min_seq)
    matched = old.groupBy(*INSTRUMENT_KEY).agg(F.sum("volume").alias("v")).where(F.col("v") == 0)
    return _remove(instruments, matched)


def prune_stale(instruments: DataFrame, bars: DataFrame, days: DataFrame, recent_days: int = STALE_DAYS) -> Split:
    """Instruments with no bar on the latest ``recent_days`` trading days are removed.

    The first of those days is read from the calendar (one value), so the bar
    scan gets a literal date filter and skips older history.
    """
    first = rank_trading_days(days).where(F.col("seq") <= recent_days).agg(F.min("trade_date")).collect()[0][0]
    if first is not None:
        bars = bars.where(F.col("trade_date") >= F.lit(first))
    recent = attach_seq(bars, days).where(F.col("seq") <= recent_days).select(*INSTRUMENT_KEY).distinct()
    kept = instruments.join(recent, INSTRUMENT_KEY, "left_semi").select(*INSTRUMENT_COLUMNS)
    removed = instruments.join(recent, INSTRUMENT_KEY, "left_anti").select(*INSTRUMENT_COLUMNS)
    return Split(kept, removed)


def prune_flat_price(instruments: DataFrame, bars: DataFrame, as_of: dt.date, calendar_days: int = FLAT_DAYS) -> Split:
    """Instruments whose NAV did not move over bars dated after ``as_of - calendar_days``."""
    since = as_of - dt.timedelta(days=calendar_days)
    recent = bars.where(F.col("trade_date") > F.lit(since))
    matched = (
        recent.groupBy(*INSTRUMENT_KEY)
        .agg(F.max("nav").alias("hi"), F.min("nav").alias("lo"))
        .where(F.col("hi") == F.col("lo"))
    )
    return _remove(instruments, matched)


def prune_by_name(instruments: DataFrame, text: str = "unclaimed") -> Split:
    """Instruments whose name contains ``text`` in any letter case are removed."""
    hit = F.coalesce(F.lower(F.col("name")).contains(text.lower()), F.lit(False))
    return Split(instruments.where(~hit), instruments.where(hit))


def instrument_activity(bars: DataFrame, days: DataFrame, as_of: dt.date, volumes: DataFrame | None = None) -> DataFrame:
    """What all instrument rules need to know, one row per instrument, from one pass over ``bars``.

    ``traded`` is the volume the rule on idle instruments sums (from
    ``volumes`` where given), ``fresh`` whether a recent trading day has a
    bar, ``hi`` and ``lo`` bound the NAVs of the last days before ``as_of``.
    """
    rows = bars.select(*INSTRUMENT_KEY, "trade_date", "nav", F.lit(True).alias("is_bar"), (F.col("volume") if volumes is None else F.lit(None).cast("long")).alias("volume"))
    if volumes is not None:
        rows = rows.unionByName(volumes.select(*INSTRUMENT_KEY, "trade_date", F.lit(None).cast("decimal(12,4)").alias("nav"), F.lit(False).alias("is_bar"), "volume"))
    aged = rows.join(F.broadcast(rank_trading_days(days)), "trade_date", "left")
    late_nav = F.when(F.col("trade_date") > F.lit(as_of - dt.timedelta(days=FLAT_DAYS)), F.col("nav"))
    return aged.groupBy(*INSTRUMENT_KEY).agg(
        F.sum(F.when((F.col("market") != "mf") & (F.col("seq") >= IDLE_SEQ), F.col("volume"))).alias("traded"),
        F.max(F.col("is_bar") & (F.col("seq") <= STALE_DAYS)).alias("fresh"),
        F.max(late_nav).alias("hi"),
        F.min(late_nav).alias("lo"),
    )


def broken_rules(instruments: DataFrame, activity: DataFrame) -> DataFrame:
    """``instruments`` with ``reasons``: the rules that remove each one, in the order in which they apply."""
    rules = {
        "zero_volume": F.col("traded") == 0,
        "stale": ~F.coalesce("fresh", F.lit(False)),
        "flat_price": F.col("hi") == F.col("lo"),
        "unclaimed": F.lower("name").contains("unclaimed"),
    }
    reasons = F.array_compact(F.array(*[F.when(broken, reason) for reason, broken in rules.items()]))
    return instruments.join(activity, INSTRUMENT_KEY, "left").select(*INSTRUMENT_COLUMNS, reasons.alias("reasons"))


def audit_bars(removed: DataFrame, reason: str) -> DataFrame:
    """Audit rows for removed bars."""
    return removed.select(F.lit(reason).alias("reason"), "market", "code", "trade_date")


def audit_instruments(removed: DataFrame, reason: str) -> DataFrame:
    """Audit rows for removed instruments (no date)."""
    return removed.select(
        F.lit(reason).alias("reason"), "market", "code", F.lit(None).cast("date").alias("trade_date")
    )
