"""Feed jobs: parse vendor bar files, quarantine bad lines, build the daily increment."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from closingbell.operators import calendar as cal
from closingbell.operators import gaps as gap_ops
from closingbell.operators.deliveries import latest_per_key, overlay
from closingbell.plans import inputs
from closingbell.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, MEASURES
from closingbell.session import scratch_path
from closingbell.sinks import archive
from closingbell.sinks.staging import at_once, hold, stage, written
from closingbell.sinks.versions import read_version, version_name, write_version
from closingbell.sources import feeds
from closingbell.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _quarantined(spark: SparkSession, parsed: feeds.Parsed, path: str | None = None) -> DataFrame:
    """Write the rejects of a parse and return its rows."""
    parsed.rejects.write.mode("append").parquet(path or scratch_path(spark, "rejects"))
    return parsed.rows


def parse_index_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index files as bars; bad lines quarantined."""
    return _quarantined(spark, feeds.parse_index_feed(_lines(spark, data_dir)))


def parse_fund_nav_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund NAV files as bars, valid records only; invalid ones quarantined."""
    return _quarantined(spark, feeds.parse_fund_nav_feed(_lines(spark, data_dir)))


def fund_nav_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid fund NAV records with the first rule they fail."""
    return feeds.parse_fund_nav_feed(_lines(spark, data_dir)).rejects.select("line_id", "file_name", "line_no", "reason")


def parse_nse_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """nse daily files as bars for series EQ and BE; bad lines quarantined."""
    return _quarantined(spark, feeds.parse_nse_daily_feed(_lines(spark, data_dir)))


def parse_bse_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """bse daily files as bars; lines that are not bars quarantined."""
    return _quarantined(spark, feeds.parse_bse_daily_feed(_lines(spark, data_dir)))


def parse_offset_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-instrument history files (epoch anchors plus day offsets) as bars."""
    return feeds.parse_offset_feed(_lines(spark, data_dir))


def open_ended_codes(listings: DataFrame) -> DataFrame:
    """Codes of open-ended fund schemes in the listings."""
    return (
        listings.where((F.col("source") == "fund_scheme") & (F.col("type") == "Open Ended"))
        .select("code")
        .distinct()
    )


def keep_known(fund_bars: DataFrame, codes: DataFrame) -> DataFrame:
    """Fund bars with one of the listed ``codes``."""
    return fund_bars.join(codes, "code", "left_semi").select(*fund_bars.columns)


def keep_known_fund_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fund NAV bars of listed open-ended schemes only."""
    parsed = feeds.parse_fund_nav_feed(_lines(spark, data_dir)).rows
    return keep_known(parsed, open_ended_codes(read_table(spark, data_dir, "listings")))


def parse_bar_files(lines: DataFrame, provenance: bool = False) -> tuple[DataFrame, DataFrame]:
    """Bars of all received files, any fund on any day, plus every quarantined line."""
    idx = feeds.parse_index_feed(lines, provenance=provenance)
    nse = feeds.parse_nse_daily_feed(lines, provenance=provenance)
    bse = feeds.parse_bse_daily_feed(lines, provenance=provenance)
    mf = feeds.parse_fund_nav_feed(lines, provenance=provenance)
    rows = idx.rows.unionByName(nse.rows).unionByName(bse.rows).unionByName(mf.rows)
    rejects = idx.rejects.unionByName(nse.rejects).unionByName(bse.rejects).unionByName(mf.rejects)
    return rows, rejects


def listed_funds_on_index_days(rows: DataFrame, codes: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` without fund bars of unlisted codes or of days for which no index file came."""
    fund = F.col("market") == "mf"
    return rows.where(~fund).unionByName(cal.keep_trading_days(keep_known(rows.where(fund), codes), days))


def normalise(lines: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All received bar files as one increment, plus every quarantined line.

    The dates of the index feed are the trading days that fund bars must
    fall on.
    """
    rows, rejects = parse_bar_files(lines)
    return listed_funds_on_index_days(rows, open_ended_codes(listings), cal.index_dates(rows)).distinct(), rejects


def normalise_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily normalise job: write the increment per market and the quarantine."""
    root = scratch_path(spark, "increment")
    rows, rejects = normalise(_lines(spark, data_dir), read_table(spark, data_dir, "listings"))
    rejects.write.partitionBy("feed").parquet(f"{root}/rejects")
    rows.write.partitionBy("market").parquet(f"{root}/bars")
    return spark.read.parquet(f"{root}/bars").select(*BAR_COLUMNS)


STAMPED_COLUMNS = BAR_COLUMNS + feeds.PROVENANCE


def latest_lines(rows: DataFrame) -> DataFrame:
    """One bar per key with its origin: the one from the newest line (received_at, file_name, line_no)."""
    return latest_per_key(
        rows.where(F.col("nav").isNotNull()), order=feeds.PROVENANCE, columns=MEASURES + feeds.PROVENANCE
    ).select(*STAMPED_COLUMNS)


def deliver(spark: SparkSession, arrived: DataFrame, path: str, fund_codes: DataFrame, new_codes: DataFrame) -> DataFrame:
    """Merge parsed bars into the raw archive and return the bars that a store needs now.

    The archive keeps the origin of each bar, so the newest delivery of a key
    wins in whatever order files are processed.  An index file can come after
    other files of its day, and a fund's bars before its listing; archived bars
    that had to wait for either are then returned again.
    """
    newest = lambda current, incoming: latest_lines(current.unionByName(incoming))
    archive.merge_into_archive(spark, path, arrived, columns=STAMPED_COLUMNS, combine=newest)
    if not archive.has_rows(spark, path):
        return arrived.select(*BAR_COLUMNS)
    raw = archive.read_archive(spark, path, schema=BAR_SCHEMA)
    years = [r.year for r in archive.with_year(arrived).select("year").distinct().collect()]
    concerned = F.col("year").isin(years)
    if not new_codes.isEmpty():
        concerned = concerned | (F.col("market") == "mf")
    new_days = F.broadcast(cal.index_dates(arrived).withColumn("new_day", F.lit(True)))
    due = (
        raw.where(concerned).select(*BAR_COLUMNS)
        .join(arrived.select(*BAR_KEY).withColumn("new_bar", F.lit(True)), BAR_KEY, "left")
        .join(new_codes.select(F.lit("mf").alias("market"), "code", F.lit(True).alias("new_code")), ["market", "code"], "left")
        .join(new_days, "trade_date", "left").where("new_bar or new_day or new_code")
    )
    return listed_funds_on_index_days(due.select(*BAR_COLUMNS), fund_codes, cal.index_dates(raw))


FLAGGED_COLUMNS = BAR_COLUMNS + ["is_filled"]
FLAGGED_SCHEMA = StructType([*BAR_SCHEMA, StructField("is_filled", BooleanType())])


def seed_store(bars: DataFrame, path: str) -> None:
    """Start a bar store from existing bars, none of them filled."""
    archive.write_archive(
        bars.select(*BAR_COLUMNS, F.lit(False).alias("is_filled")), path, columns=FLAGGED_COLUMNS, parts=archive.MONTHLY
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The bar store with its ``is_filled`` flag."""
    return archive.read_archive(spark, path, FLAGGED_COLUMNS, archive.MONTHLY, FLAGGED_SCHEMA).select(*FLAGGED_COLUMNS)


def merge_and_refill(
    spark: SparkSession, root: str, increment: DataFrame, expected: DataFrame, run: int | str
) -> DataFrame:
    """Merge bars into the processed archive and the store, and fill what they leave open.

    Reads the store from the first day that is changed or expected on.

    ``increment`` holds one real bar per key and ``expected`` the instrument
    days that should have a row.  A day gets a filled row if it has none yet,
    and a filled row is copied anew if an incoming bar of its instrument comes
    before it, so no filled price outlives the bar it came from.  A filled row
    is never a source, and a real bar takes the place of a filled one.  The
    filled rows of this run are also written to ``gaps``, which a repeated run
    writes again, and all merged rows to ``changes``.  Returns the store as merged.
    """
    return merge_changes(spark, root, bars_and_fills(spark, root, increment, expected, run))


def bars_and_fills(
    spark: SparkSession, root: str, increment: DataFrame, expected: DataFrame, run: int | str
) -> DataFrame:
    """The rows that :func:`merge_and_refill` merges, written to ``changes``; the store stays as it is."""
    for layer, parts in ((f"{root}/processed", archive.YEARLY), (f"{root}/store", archive.MONTHLY)):
        archive.finish_merges(spark, layer, parts)
    store = read_store(spark, f"{root}/store")
    bars = overlay(store.where(~F.col("is_filled")).select(*BAR_COLUMNS), increment)
    expected = stage(expected.select(*BAR_KEY), "expected")
    # Only filled rows from the first changed or expected day on can matter.
    changes = gap_ops.market_ranges(increment.select(*BAR_KEY).union(expected))
    filled = store.where(F.col("is_filled") & gap_ops.dated_within(changes, upto_hi=False)).select(*BAR_KEY)
    first_change = increment.groupBy("market", "code").agg(F.min("trade_date").alias("since"))
    outdated = filled.join(first_change, ["market", "code"]).where("trade_date > since").select(*BAR_KEY)
    cells = expected.join(filled, BAR_KEY, "left_anti").unionByName(outdated)
    own = f"{root}/gaps/batch={run}"
    if archive.archive_exists(spark, f"{own}/_SUCCESS"):
        cells = cells.unionByName(spark.read.schema(BAR_SCHEMA).parquet(own).select(*BAR_KEY))
    gaps = stage(gap_ops.find_gaps(stage(cells.distinct(), "cells"), bars), "gaps")
    fills = written(gap_ops.fill_gaps(bars, gaps), own)
    return written(gap_ops.with_fills(increment, fills), f"{root}/changes/batch={run}")


def merge_changes(spark: SparkSession, root: str, flagged: DataFrame) -> DataFrame:
    """Merge flagged bars into the processed archive and the store, which is returned."""
    at_once(
        lambda: archive.merge_into_archive(spark, f"{root}/processed", flagged, columns=FLAGGED_COLUMNS),
        lambda: archive.merge_into_archive(spark, f"{root}/store", flagged, columns=FLAGGED_COLUMNS, parts=archive.MONTHLY),
    )
    return read_store(spark, f"{root}/store")


def run_daily_batch(
    spark: SparkSession, lines: DataFrame, listings: DataFrame, root: str, batch_id: int | str | None = None
) -> DataFrame:
    """The daily batch over a store kept under ``root``; see :func:`ingest_bars`.

    ``listings`` tells which funds are open-ended; the bars of others are left out.
    """
    return ingest_bars(spark, lines, open_ended_codes(listings), root, version_name(batch_id))


class Intake(NamedTuple):
    """What one run brings to the store."""

    increment: DataFrame
    fund_codes: DataFrame


class Changes(NamedTuple):
    """What one run merges into the store, and what later runs build on."""

    rows: DataFrame
    delivered: DataFrame
    fund_codes: DataFrame


def ingest_bars(spark: SparkSession, lines: DataFrame, fund_codes: DataFrame, root: str, run: str) -> DataFrame:
    """Take the received lines into a store kept under ``root`` (see :func:`seed_store`).

    Normalises the lines (index first), replaces the calendar, and merges every
    bar into the raw archive, the processed archive and the store; only fund
    bars must have a listed code and fall on a day with an index file.
    Instruments delivered so far get a filled row, flagged ``is_filled``, on
    each trading day they miss between the first and last delivered one of
    their market.  The quarantined lines and the filled rows are side outputs.
    Returns the store as merged.

    Lines may be split into runs in any way: the store ends up the same.
    A repeated run changes nothing.  Names of runs rise with time.
    """
    return merge_bars(spark, prepare_changes(spark, take_in_bars(spark, lines, fund_codes, root, run), root, run), root, run)


def take_in_bars(spark: SparkSession, lines: DataFrame, fund_codes: DataFrame, root: str, run: str) -> Intake:
    """The first part of :func:`ingest_bars`: parse the lines and archive their bars, without a look at the store."""
    rows, rejects = parse_bar_files(lines, provenance=True)
    # The increment is parsed once and written; every later step reads it.
    _, arrived, fund_codes = at_once(
        lambda: rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch={run}"),
        lambda: written(latest_lines(rows), f"{root}/increment/batch={run}"),
        lambda: stage(fund_codes, "fund-codes"),
    )
    known = read_version(spark, f"{root}/fund-codes", before=run, schema="code string")
    new_codes = fund_codes if known is None else fund_codes.join(known, "code", "left_anti")
    increment = stage(deliver(spark, arrived, f"{root}/raw", fund_codes, new_codes), "increment")
    return Intake(increment, fund_codes)


def prepare_changes(spark: SparkSession, intake: Intake, root: str, run: str) -> Changes:
    """The second part of :func:`ingest_bars`: renew the calendar and find the gaps; the store is read but not changed."""
    increment, fund_codes = intake
    archive.finish_merges(spark, f"{root}/store", archive.MONTHLY)
    days = hold(cal.index_dates(read_store(spark, f"{root}/store").where(~F.col("is_filled")), increment))
    before = read_version(spark, f"{root}/delivered", before=run, schema=gap_ops.DELIVERED_SCHEMA)
    before = spark.createDataFrame([], gap_ops.DELIVERED_SCHEMA) if before is None else before
    delivered, expected = gap_ops.Delivered.of(before).add(increment, days)
    changes, delivered, _ = at_once(
        lambda: bars_and_fills(spark, root, increment, expected, run),
        lambda: stage(delivered.table().repartition("market", "code"), "delivered"),
        lambda: write_version(cal.trading_calendar(days), f"{root}/calendar", run),
    )
    return Changes(changes, delivered, fund_codes)


def merge_bars(spark: SparkSession, changes: Changes, root: str, run: str) -> DataFrame:
    """The last part of :func:`ingest_bars`: merge the bars and filled rows into the store."""
    store = merge_changes(spark, root, changes.rows)
    # What later runs build on is replaced last, so that they make up for a run that stopped and was never repeated.
    at_once(
        lambda: write_version(changes.delivered, f"{root}/delivered", run),
        lambda: write_version(changes.fund_codes, f"{root}/fund-codes", run),
    )
    return store


def traced_store(spark: SparkSession, root: str) -> DataFrame:
    """The store under ``root`` with ``file_name`` and ``line_no`` of the vendor line each price comes from.

    A filled row names the line of the bar it copies; both are NULL for bars
    that were in the store from its start.
    """
    store = read_store(spark, f"{root}/store")
    fund_codes = read_version(spark, f"{root}/fund-codes")
    if fund_codes is None or not archive.has_rows(spark, f"{root}/raw"):
        return store.select("*", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))
    raw = archive.read_archive(spark, f"{root}/raw", BAR_KEY + ["file_name", "line_no"])
    origins = listed_funds_on_index_days(raw.drop("year"), fund_codes, cal.index_dates(raw))
    own = F.struct("file_name", F.col("line_no").cast("bigint").alias("line_no"))
    earlier = Window.partitionBy("market", "code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        store.join(origins, BAR_KEY, "left")
        .withColumn("origin", F.last(F.when(~F.col("is_filled"), own), ignorenulls=True).over(earlier))
        .select(*FLAGGED_COLUMNS, "origin.file_name", "origin.line_no")
    )


def refill_after_revisions(
    spark: SparkSession, root: str, increment: DataFrame, days: DataFrame, run: int | str = "revisions"
) -> DataFrame:
    """Apply revised and late bars to the store under ``root`` and renew its filled rows.

    Returns every filled row of the store, with the NAV it had before
    (``old_nav``, NULL for a new row).
    """
    before = stage(
        read_store(spark, f"{root}/store").where("is_filled").select(*BAR_KEY, F.col("nav").alias("old_nav")), "filled-before"
    )
    store = merge_and_refill(spark, root, increment, gap_ops.expected_grid(increment, days), run)
    return store.where("is_filled").select(*BAR_COLUMNS).join(before, BAR_KEY, "left")


def daily_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole daily batch over a store that starts as the stored bars."""
    root = scratch_path(spark, "daily")
    seed_store(inputs.price_history(spark, data_dir), f"{root}/store")
    return run_daily_batch(spark, _lines(spark, data_dir), read_table(spark, data_dir, "listings"), root)


# DuckDB statements over the stored tables that state what each job returns.

_BARS = "market, code, trade_date, open, high, low, nav, volume, adjclose"
_LINE = "line_id, received_at, file_name, line_no"


def _dec(expr: str) -> str:
    return f"TRY_CAST(nullif(nullif({expr}, '-'), '') AS DECIMAL(12, 4))"


_INDEX_LINES = f"""
  SELECT {_LINE}, 'idx' AS market, replace(upper(f[1]), ' ', '') AS code, d AS trade_date,
         {_dec('f[3]')} AS open, {_dec('f[4]')} AS high, {_dec('f[5]')} AS low, c AS nav,
         TRY_CAST(nullif(nullif(f[9], '-'), '') AS BIGINT) AS volume, c AS adjclose
  FROM (
    SELECT *, CAST(try_strptime(f[2], '%d-%m-%Y') AS DATE) AS d, {_dec('f[6]')} AS c
    FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'idx')
  ) WHERE f[1] IS DISTINCT FROM 'Index Name' AND d IS NOT NULL AND c IS NOT NULL"""

_FUND_RECORDS = """
  SELECT *, CASE WHEN NOT regexp_full_match(f[1], '[0-9]{6}') THEN 'bad_code'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN NOT coalesce(exact >= 1, false) OR nav IS NULL THEN 'bad_nav' END AS reason
  FROM (
    SELECT *, CAST(try_strptime(f[-1], '%d-%b-%Y') AS DATE) AS d,
           TRY_CAST(replace(f[-4], ',', '') AS DECIMAL(12, 4)) AS nav,
           TRY_CAST(replace(f[-4], ',', '') AS DECIMAL(38, 10)) AS exact
    FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ';') AS f FROM feed_lines WHERE feed = 'mf')
    WHERE len(f) >= 6 AND f[1] IS DISTINCT FROM 'Scheme Code'
  )"""

_FUND_LINES = f"""
  SELECT {_LINE}, 'mf' AS market, f[1] AS code, d AS trade_date, CAST(NULL AS DECIMAL(12, 4)) AS open,
         CAST(NULL AS DECIMAL(12, 4)) AS high, CAST(NULL AS DECIMAL(12, 4)) AS low, nav,
         CAST(NULL AS BIGINT) AS volume, CAST(NULL AS DECIMAL(12, 4)) AS adjclose
  FROM ({_FUND_RECORDS}) WHERE reason IS NULL"""

_NSE_LINES = f"""
  SELECT {_LINE}, 'nse' AS market, f[1] AS code, d AS trade_date, {_dec('f[3]')} AS open, {_dec('f[4]')} AS high,
         {_dec('f[5]')} AS low, c AS nav, TRY_CAST(nullif(f[9], '') AS BIGINT) AS volume, {_dec('f[7]')} AS adjclose
  FROM (
    SELECT *, CAST(try_strptime(f[11], '%d-%b-%Y') AS DATE) AS d, {_dec('f[6]')} AS c
    FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'nse')
    WHERE f[1] IS DISTINCT FROM 'SYMBOL' AND f[2] IN ('EQ', 'BE')
  ) WHERE d IS NOT NULL AND c IS NOT NULL"""

_BSE_PARSED = """
  SELECT *, CAST(try_strptime(f[16], '%d-%b-%y') AS DATE) AS d,
         coalesce(regexp_full_match(f[1], '[0-9]{6}'), false)
         AND TRY_CAST(f[5] AS DECIMAL(38, 10)) IS NOT NULL AND TRY_CAST(f[6] AS DECIMAL(38, 10)) IS NOT NULL
         AND TRY_CAST(f[7] AS DECIMAL(38, 10)) IS NOT NULL AND TRY_CAST(f[8] AS DECIMAL(38, 10)) IS NOT NULL
         AND TRY_CAST(f[9] AS DECIMAL(38, 10)) IS NOT NULL AND TRY_CAST(f[12] AS DECIMAL(38, 10)) IS NOT NULL
         AND try_strptime(f[16], '%d-%b-%y') IS NOT NULL AS is_bar
  FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'bse')
  WHERE f[1] IS DISTINCT FROM 'SC_CODE'"""

_BSE_LINES = f"""
  SELECT {_LINE}, 'bse' AS market, f[1] AS code, d AS trade_date, {_dec('f[5]')} AS open, {_dec('f[6]')} AS high,
         {_dec('f[7]')} AS low, {_dec('f[8]')} AS nav, TRY_CAST(f[12] AS BIGINT) AS volume, {_dec('f[9]')} AS adjclose
  FROM ({_BSE_PARSED}) WHERE is_bar"""

_OPEN_ENDED = "SELECT code FROM listings WHERE source = 'fund_scheme' AND type = 'Open Ended'"

PARSE_INDEX_FEED_SQL = f"SELECT DISTINCT {_BARS} FROM ({_INDEX_LINES})"
PARSE_FUND_NAV_FEED_SQL = f"SELECT DISTINCT {_BARS} FROM ({_FUND_LINES})"
PARSE_NSE_DAILY_FEED_SQL = f"SELECT DISTINCT {_BARS} FROM ({_NSE_LINES})"
PARSE_BSE_DAILY_FEED_SQL = f"SELECT DISTINCT {_BARS} FROM ({_BSE_LINES})"

FUND_NAV_REJECTS_SQL = f"SELECT line_id, file_name, line_no, reason FROM ({_FUND_RECORDS}) WHERE reason IS NOT NULL"

KEEP_KNOWN_FUND_CODES_SQL = f"SELECT DISTINCT {_BARS} FROM ({_FUND_LINES}) WHERE code IN ({_OPEN_ENDED})"

NORMALISED_LINES = f"""
  SELECT * FROM ({_INDEX_LINES})
  UNION ALL SELECT * FROM ({_NSE_LINES})
  UNION ALL SELECT * FROM ({_BSE_LINES})
  UNION ALL SELECT * FROM ({_FUND_LINES}) WHERE code IN ({_OPEN_ENDED})
    AND trade_date IN (SELECT trade_date FROM ({_INDEX_LINES}))"""

NORMALISE_INCREMENT_SQL = f"SELECT DISTINCT {_BARS} FROM ({NORMALISED_LINES})"

OFFSET_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'offset'),
a AS (SELECT *, CASE WHEN starts_with(f[1], 'a') THEN TRY_CAST(substr(f[1], 2) AS BIGINT) END AS anchor FROM l),
b AS (SELECT *, last_value(anchor IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_anchor FROM a),
c AS (SELECT *, CASE WHEN anchor IS NOT NULL THEN anchor
                     WHEN regexp_matches(f[1], '^[0-9]') THEN last_anchor + TRY_CAST(f[1] AS BIGINT) * 86400 END AS own
      FROM b),
d AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t FROM c),
e AS (SELECT *, DATE '1970-01-01' + CAST(floor((t + 19800) / 86400) AS INTEGER) AS dd FROM d),
g AS (SELECT *, lag(dd) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_dd FROM e)
SELECT regexp_extract(file_name, '^([^.]+)\\.(.+)\\.range\\.out$', 1) AS market,
       regexp_extract(file_name, '^([^.]+)\\.(.+)\\.range\\.out$', 2) AS code,
       CAST(dd AS DATE) AS trade_date, TRY_CAST(f[5] AS DECIMAL(12, 4)) AS open, TRY_CAST(f[3] AS DECIMAL(12, 4)) AS high,
       TRY_CAST(f[4] AS DECIMAL(12, 4)) AS low, TRY_CAST(f[2] AS DECIMAL(12, 4)) AS nav,
       TRY_CAST(f[6] AS BIGINT) AS volume, TRY_CAST(f[2] AS DECIMAL(12, 4)) AS adjclose, line_no
FROM g
WHERE dd IS NOT NULL AND dd IS DISTINCT FROM prev_dd AND TRY_CAST(f[2] AS DECIMAL(12, 4)) IS DISTINCT FROM 0
  AND regexp_full_match(file_name, '[^.]+\\..+\\.range\\.out')
"""

PARSE_OFFSET_FEED_SQL = f"SELECT {_BARS} FROM ({OFFSET_LINES_SQL})"

DAILY_INGEST_BATCH_SQL = f"""
WITH n AS ({NORMALISED_LINES}),
inc_all AS (
  SELECT {_BARS} FROM (
    SELECT *, row_number() OVER (PARTITION BY market, code, trade_date
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM n WHERE nav IS NOT NULL
  ) WHERE rn = 1
),
td AS (SELECT DISTINCT trade_date FROM (SELECT market, trade_date FROM price_history
                                        UNION ALL SELECT market, trade_date FROM inc_all) WHERE market = 'idx'),
bars AS (
  SELECT {_BARS} FROM inc_all
  UNION ALL
  SELECT {_BARS} FROM price_history b WHERE NOT EXISTS (
    SELECT 1 FROM inc_all i WHERE i.market = b.market AND i.code = b.code AND i.trade_date = b.trade_date)
),
grid_inc AS (SELECT * FROM inc_all WHERE market <> 'idx'),
rng AS (SELECT market, min(trade_date) AS lo, max(trade_date) AS hi FROM grid_inc
        WHERE trade_date IN (SELECT trade_date FROM td) GROUP BY market),
grid AS (
  SELECT g.market, g.code, td.trade_date
  FROM (SELECT DISTINCT market, code FROM grid_inc) g JOIN rng ON rng.market = g.market
  JOIN td ON td.trade_date BETWEEN rng.lo AND rng.hi
),
gaps AS (
  SELECT * FROM grid c WHERE NOT EXISTS (SELECT 1 FROM bars b
    WHERE b.market = c.market AND b.code = c.code AND b.trade_date = c.trade_date)
),
fills AS (
  SELECT g.market, g.code, g.trade_date, b.open, b.high, b.low, b.nav, CAST(0 AS BIGINT) AS volume, b.adjclose
  FROM gaps g ASOF JOIN bars b ON g.market = b.market AND g.code = b.code AND g.trade_date > b.trade_date
)
SELECT {_BARS}, false AS is_filled FROM bars
UNION ALL
SELECT {_BARS}, true FROM fills
"""
