"""The nightly run on one kept store: bars, calendar, instrument master and trades.

Everything lives in fixed places under one folder, so each run continues what
earlier runs left:

- ``raw``, ``processed``: archives of all delivered bars, never cleaned
- ``store``: real and filled bars, read cleaned through :func:`clean_bars`
- ``calendar``, ``instruments``, ``trades``, ``returns``: replaced as a whole; ``broker-files`` keeps what trades are made from
- ``files``, ``fund-codes``: vendor files taken in and fund codes listed so far
- ``jumps``, ``volumes``: what cleaning needs to know about older bars
- ``rejects``, ``gaps``, ``changes``, ``audit``: what each run set aside, filled, merged or removed
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators import instruments as ins
from closingbell.operators import quality
from closingbell.operators.portfolio import changed_stocks, rematch
from closingbell.plans import cleaning, feeds, inputs
from closingbell.plans.instruments import listed_instruments, lines_of, listing_choices
from closingbell.plans.portfolio import LISTED, consolidate, match_trades, usable_trades
from closingbell.schemas import BAR_KEY
from closingbell.session import scratch_path
from closingbell.sinks import archive
from closingbell.sinks.archive import folder_names
from closingbell.sinks.staging import at_once, hold, stage
from closingbell.sinks.versions import last_version, read_version, write_version
from closingbell.sources.files import read_feed_files
from closingbell.sources.listings import parse_fund_scheme_listing
from closingbell.sources.tables import read_table

BROKER_FEEDS = ("watchlist", "icici", "upstox")


def clean_bars(spark: SparkSession, root: str, traced: bool = False) -> tuple[DataFrame, DataFrame]:
    """The bars that users read, filled rows flagged, and the removed ones.

    Bars with NAV 0 are left out and fund NAVs after a scale jump are divided
    by its factor.  The stored bars keep their values, so a revision that
    undoes a jump also undoes its repair.  ``traced`` adds the vendor line of
    each price; see :func:`closingbell.plans.feeds.traced_store`.
    """
    store = feeds.traced_store(spark, root) if traced else feeds.read_store(spark, f"{root}/store")
    split = quality.drop_zero_nav(store)
    return quality.repair_scale_jumps(split.kept, read_version(spark, f"{root}/jumps", schema=quality.JUMP_SCHEMA)), split.removed


def renew_checks(spark: SparkSession, root: str, run: str, days: DataFrame) -> DataFrame:
    """Bring what cleaning knows about older bars up to date; returns the merged rows it had not seen.

    ``jumps`` holds the scale jumps of fund prices and ``volumes`` the traded
    volume per instrument and month.  Only months with merged rows or new
    trading days are read again.  Merged rows of earlier runs that stopped are
    made up for.
    """
    store = archive.read_archive(spark, f"{root}/store", feeds.FLAGGED_COLUMNS, archive.MONTHLY, feeds.FLAGGED_SCHEMA)
    bars = quality.drop_zero_nav(store).kept
    last = last_version(spark, f"{root}/jumps", before=run)
    if last is None:
        changes = store.select(*feeds.FLAGGED_COLUMNS)
        jumps = quality.detect_scale_jumps(bars, days).select(*quality.JUMP)
    else:
        names = [name for name in folder_names(spark, f"{root}/changes") if f"batch={last}" < name <= f"batch={run}"]
        changes = spark.read.schema(feeds.FLAGGED_SCHEMA).parquet(*[f"{root}/changes/{name}" for name in names])
        known_days = trading_days(spark, root, dt.date.fromisoformat(last))
        known = spark.read.schema(quality.JUMP_SCHEMA).parquet(f"{root}/jumps/version={last}")
        jumps = quality.renew_scale_jumps(bars, days, changes, known, known_days)
        dates = changes.select("trade_date").union(days.join(known_days, "trade_date", "left_anti"))
        bars = bars.where(archive.partition_filter(archive.touched_partitions(dates, ("year", "month")), ("year", "month")))
    volumes = (
        bars.join(F.broadcast(days), "trade_date", "left_semi")
        .groupBy("market", "code", F.trunc("trade_date", "month").alias("month")).agg(F.sum("volume").alias("volume"))
        .withColumnRenamed("month", "trade_date")
    )
    at_once(
        lambda: archive.merge_into_archive(spark, f"{root}/volumes", volumes, columns=[*BAR_KEY, "volume"]),
        lambda: write_version(jumps, f"{root}/jumps", run),
    )
    return changes


def bars_for_rules(spark: SparkSession, root: str, night: dt.date, days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The recent clean bars, and the volumes of all time, that the rules on instruments need.

    Volumes before the month of the fifth latest trading day come as one sum
    per instrument and month, dated on that day.
    """
    days = [row.trade_date for row in cal.last_trading_days(trading_days(spark, root, night) if days is None else days, quality.STALE_DAYS).orderBy("seq").collect()] or [night]
    fifth = days[min(quality.IDLE_SEQ, len(days)) - 1]
    since = min(days[-1], night - dt.timedelta(days=quality.FLAT_DAYS), fifth.replace(day=1))
    store = feeds.read_store(spark, f"{root}/store").where(F.col("trade_date") >= F.lit(since))
    recent = quality.repair_scale_jumps(quality.drop_zero_nav(store).kept, read_version(spark, f"{root}/jumps", schema=quality.JUMP_SCHEMA))
    recent = stage(recent.select(*BAR_KEY, "nav", "volume"), "recent-bars")
    older = archive.read_archive(spark, f"{root}/volumes", [*BAR_KEY, "volume"]).where(F.col("trade_date") < F.lit(fifth.replace(day=1)))
    volumes = recent.where(F.col("trade_date") >= F.lit(fifth.replace(day=1))).select(*BAR_KEY, "volume")
    return recent, volumes.union(older.select("market", "code", F.lit(fifth).alias("trade_date"), "volume"))


def trading_days(spark: SparkSession, root: str, night: dt.date | None = None) -> DataFrame:
    """The trading days in the calendar of a night, by default of the last one; at most a row per day, kept in the plan."""
    before = night and (night + dt.timedelta(days=1)).isoformat()  # the next night's calendar may be there already
    calendar = read_version(spark, f"{root}/calendar", before=before, schema=cal.CALENDAR_SCHEMA)
    return hold(calendar.where("seq IS NOT NULL").select(F.col("cal_date").alias("trade_date")))


def start_store(bars: DataFrame, master: DataFrame, root: str) -> None:
    """Start a store for nightly runs from existing bars and instruments."""
    at_once(lambda: feeds.seed_store(bars, f"{root}/store"), lambda: write_version(master, f"{root}/instruments", ""))


def run_night(
    spark: SparkSession, root: str, night: dt.date, lines: DataFrame, listings: DataFrame, derivatives: DataFrame
) -> None:
    """Bring the store under ``root`` up to date with the lines and parsed listings received for one night."""
    run_nights([night_steps(spark, root, night, lines, listings, derivatives)])


def night_steps(
    spark: SparkSession, root: str, night: dt.date, lines: DataFrame, listings: DataFrame, derivatives: DataFrame
) -> Iterator[None]:
    """:func:`run_night` in the steps of :func:`update_store`."""
    return update_store(spark, root, night, lines, listing_choices(listings), feeds.open_ended_codes(listings), derivatives)


def run_nights(nights: Iterable[Iterator[None]]) -> None:
    """Run nights on one store, oldest first, each given as its steps (see :func:`update_store`).

    While the changes of a night are prepared, the next one's files are taken
    in and the last one's bars and instruments are checked.  The store itself
    changes only between these, one night after the other.
    """
    nights = iter(nights)
    with ThreadPoolExecutor(2) as pool:
        take_in = lambda: (steps := next(nights, None)) and (next(steps, None), steps)[1]
        current, checked = take_in(), None
        while current:
            following = pool.submit(take_in)
            next(current, None)
            if checked:
                checked.result()
            next(current, None)
            checked = pool.submit(next, current, None)
            current = following.result()
        if checked:
            checked.result()


def run_folder(
    spark: SparkSession, root: str, incoming: str, night: dt.date, derivatives: DataFrame, encoding: str = "utf-8"
) -> None:
    """Take in the vendor files that came into a folder up to one night; see :func:`run_folder_nights`."""
    run_folder_nights(spark, root, incoming, [night], derivatives, encoding)


def run_folder_nights(
    spark: SparkSession, root: str, incoming: str, nights: list[dt.date], derivatives: DataFrame, encoding: str = "utf-8"
) -> None:
    """Take in the vendor files that came into a folder, night by night.

    ``incoming`` holds a folder per feed.  Files that an earlier night took are
    not read again unless they have changed since.  Instruments and open-ended
    fund codes come from the listing files among them.
    """
    known: dict[str, DataFrame] = {}  # from the night before, which may not have ended yet
    run_nights(folder_steps(spark, root, incoming, night, derivatives, encoding, known) for night in nights)


def folder_steps(
    spark: SparkSession, root: str, incoming: str, night: dt.date, derivatives: DataFrame, encoding: str, known: dict[str, DataFrame]
) -> Iterator[None]:
    """One night of :func:`run_folder_nights` in the steps of :func:`update_store`; ``known`` has the files and fund codes of earlier ones, if they are not yet in the store."""
    run = night.isoformat()
    taken, earlier = (known[name] if name in known else read_version(spark, f"{root}/{name}", before=run) for name in ("files", "fund-codes"))
    files = spark.read.format("binaryFile").load(f"{incoming}/*/*").select("path", F.col("modificationTime").alias("received_at"))
    new = files.where(F.to_date("received_at") <= F.lit(night))
    if taken is not None:
        new = new.join(taken, ["path", "received_at"], "left_anti")
    new = stage(new, "new-files")
    # File names of one night; signs with a meaning in path patterns are taken literally.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in new.select("path").collect()]
    if not paths:
        return
    lines = stage(read_feed_files(spark, paths, encoding=encoding, files_before=taken.count() if taken is not None else 0), "vendor-lines")
    feeds_come = {path.split("/")[-2] for path in paths}
    codes = parse_fund_scheme_listing(lines_of(lines, "fund_schemes", feeds_come)).select("code")
    codes, files = at_once(
        lambda: stage((codes if earlier is None else codes.union(earlier)).distinct(), "listed-codes"),
        lambda: stage(new if taken is None else taken.union(new), "taken-files"),
    )
    known |= {"files": files, "fund-codes": codes}
    steps = update_store(spark, root, night, lines, listed_instruments(lines, feeds_come), codes, derivatives)
    yield from steps
    write_version(files, f"{root}/files", run)


def update_store(
    spark: SparkSession, root: str, night: dt.date, lines: DataFrame, instruments: DataFrame, fund_codes: DataFrame, derivatives: DataFrame
) -> Iterator[None]:
    """One night's work on the store under ``root``, in four steps for :func:`run_nights`.

    They take in the files, prepare the changes, merge them, and check bars and
    instruments.  Only the third changes the store.

    Ingests the bars and fills gaps, then refreshes the instrument master with
    ``instruments`` and prunes it, and replaces the trades and their returns if
    broker files came.  Every instrument removed, and every bar left out since the
    last night, is listed in the audit with its reason.  A repeated or restarted night gives the same tables.
    """
    run = night.isoformat()
    intake, instruments = at_once(
        lambda: feeds.take_in_bars(spark, lines, fund_codes, root, run), lambda: stage(instruments, "listed-instruments")
    )
    yield
    prepared = feeds.prepare_changes(spark, intake, root, run)
    yield
    tagged, _ = at_once(
        lambda: refresh_instruments(spark, root, run, lines, instruments, derivatives),
        lambda: feeds.merge_bars(spark, prepared, root, run),
    )
    yield
    days = trading_days(spark, root, night)
    changes = renew_checks(spark, root, run, days)
    bars, volumes = bars_for_rules(spark, root, night, days)
    master, pruned = cleaning.prune_master(tagged, bars, days, night, volumes)
    audit = quality.audit_bars(quality.drop_zero_nav(changes).removed, "zero_nav").unionByName(pruned)
    at_once(
        lambda: audit.write.mode("overwrite").parquet(f"{root}/audit/batch={run}"),
        lambda: write_version(master, f"{root}/instruments", run),
    )


def refresh_instruments(
    spark: SparkSession, root: str, run: str, lines: DataFrame, instruments: DataFrame, derivatives: DataFrame
) -> DataFrame:
    """The last master with fresh instruments and derivative tags, not yet pruned; replaces trades and returns if broker files came."""
    upserted = ins.upsert_instruments(read_version(spark, f"{root}/instruments", before=run), instruments)
    tagged = stage(ins.tag_derivatives(upserted, derivatives), "tagged")
    broker_lines = lines.where(F.col("feed").isin(*BROKER_FEEDS))
    if not broker_lines.isEmpty():
        write_version(broker_lines, f"{root}/broker-files", run)
        # Brokers send their files on different nights; the trades are always made from all of them.
        trades = write_version(consolidate(spark.read.parquet(f"{root}/broker-files"), tagged), f"{root}/trades", run)
        write_version(renew_returns(spark, root, run, trades), f"{root}/returns", run)
    return tagged


def renew_returns(spark: SparkSession, root: str, run: str, trades: DataFrame) -> DataFrame:
    """Returns of all ``trades``; only stocks whose trades changed since the last returns are matched again."""
    last = last_version(spark, f"{root}/returns", before=run)
    if last is None:
        return match_trades(trades).matches
    before, now = usable_trades(spark.read.parquet(f"{root}/trades/version={last}")), usable_trades(trades)
    changed = changed_stocks(before, now, LISTED)
    return rematch(now, spark.read.parquet(f"{root}/returns/version={last}"), changed, LISTED)


def nightly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every night on which files were received, oldest first, on one store; the bars users read afterwards."""
    root = scratch_path(spark, "nightly")
    start_store(inputs.price_history(spark, data_dir), inputs.instrument_master(spark, data_dir), root)
    lines = read_table(spark, data_dir, "feed_lines").withColumn("night", F.to_date("received_at"))
    listings, derivatives = read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "fno_codes")
    nights = sorted(row.night for row in lines.select("night").distinct().collect())
    run_nights(
        night_steps(spark, root, night, lines.where(F.col("night") == F.lit(night)).drop("night"), listings, derivatives)
        for night in nights
    )
    return clean_bars(spark, root)[0]


# A DuckDB statement over the stored tables that states what the runs leave.

_LOADED = f"loaded AS ({feeds.DAILY_INGEST_BATCH_SQL})"

NIGHTLY_UPDATE_SQL = f"""
WITH {_LOADED},
days AS (SELECT trade_date, dense_rank() OVER (ORDER BY trade_date DESC) AS seq
         FROM (SELECT DISTINCT trade_date FROM loaded WHERE market = 'idx')),
kept AS (SELECT * FROM loaded WHERE nav IS NULL OR nav <> 0),
funds AS (SELECT k.*, d.seq FROM kept k JOIN days d USING (trade_date) WHERE k.market = 'mf'),
jumps AS (
  SELECT code, prev_date, length(CAST(CAST(round(r) AS BIGINT) AS VARCHAR)) AS power
  FROM (SELECT cur.code, prev.trade_date AS prev_date, (cur.nav - prev.nav) / prev.nav AS r
        FROM funds cur JOIN funds prev ON prev.code = cur.code AND prev.seq = cur.seq + 1) WHERE r > 6
),
shifts AS (
  SELECT k.code, k.trade_date, sum(j.power) AS power
  FROM kept k JOIN jumps j ON k.market = 'mf' AND j.code = k.code AND j.prev_date < k.trade_date GROUP BY ALL
)
SELECT k.market, k.code, k.trade_date, k.open, k.high, k.low,
       CASE WHEN s.power IS NULL THEN k.nav ELSE CAST(
         CAST((CAST(k.nav * 10000 AS HUGEINT) + CAST(pow(10, s.power) AS HUGEINT) // 2) // CAST(pow(10, s.power) AS HUGEINT)
              AS DECIMAL(18, 0)) / 10000 AS DECIMAL(12, 4)) END AS nav,
       k.volume, k.adjclose, k.is_filled
FROM kept k LEFT JOIN shifts s ON k.market = 'mf' AND s.code = k.code AND s.trade_date = k.trade_date
"""
