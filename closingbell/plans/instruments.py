"""Instrument jobs: listing parsers, per-code choices, the master refresh."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import instruments as ins
from closingbell.plans import inputs
from closingbell.schemas import INSTRUMENT_COLUMNS
from closingbell.session import scratch_path
from closingbell.sinks import text
from closingbell.sinks.versions import replace_table
from closingbell.sources import listings as src
from closingbell.sources.tables import read_table

BSE_SOURCES = ("bse_scrip", "bse_daily", "bse_listing")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _listings(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").where(F.col("source") == source)


def parse_fund_house_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund houses (id and name) from the saved download page."""
    return src.parse_fund_house_page(_lines(spark, data_dir))


def parse_fund_scheme_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-ended fund schemes as instruments."""
    return src.parse_fund_scheme_listing(_lines(spark, data_dir))


def parse_nse_equity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """nse listing rows of series EQ, BE and BZ as instruments."""
    return src.parse_nse_equity_listing(_lines(spark, data_dir))


def parse_bse_scrip_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity rows of the pipe-delimited bse scrip master as instruments."""
    return src.parse_bse_scrip_listing(_lines(spark, data_dir))


def parse_bse_listof_scrips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bse list of scrips as instruments, text escapes undone."""
    return src.parse_bse_listof_scrips(_lines(spark, data_dir))


def bse_daily_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument attributes from the latest bse daily file."""
    return src.bse_daily_instruments(_lines(spark, data_dir))


def transliterate_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing name with its plain-ASCII form."""
    names = read_table(spark, data_dir, "listings").select("name").distinct()
    return names.select("name", src.transliterate(F.col("name")).alias("ascii_name"))


def prefer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nse listing row per code, preferring EQ over BZ over BE."""
    return ins.prefer_series(_listings(spark, data_dir, "nse_equity"))


def _bse_sources(listings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    bse = listings.where(F.col("market") == "bse")
    scrip = bse.where(F.col("source") == "bse_scrip")
    daily = src.latest_snapshot(bse.where(F.col("source") == "bse_daily"))
    listing = bse.where(F.col("source") == "bse_listing")
    return scrip, daily, listing


def merge_bse_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bse row per code from scrip master, daily file and list by priority."""
    return ins.merge_bse_instruments(*_bse_sources(read_table(spark, data_dir, "listings")))


def bse_code_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bse code found in any bse instrument source."""
    listings = read_table(spark, data_dir, "listings")
    return ins.code_union(*[listings.where(F.col("source") == s) for s in BSE_SOURCES])


def tag_fno_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master with category FNO on nse codes that have listed derivatives."""
    return ins.tag_derivatives(inputs.instrument_master(spark, data_dir), read_table(spark, data_dir, "fno_codes"))


def listing_choices(listings: DataFrame) -> DataFrame:
    """One row per (market, code) from the nse, bse and fund listings."""
    source = F.col("source")
    return (
        ins.prefer_series(listings.where(source == "nse_equity"))
        .unionByName(ins.merge_bse_instruments(*_bse_sources(listings)).select(*INSTRUMENT_COLUMNS))
        .unionByName(ins.fund_instruments(listings.where(source == "fund_scheme")))
    )


def refreshed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master upserted with fresh nse, bse and fund listings, then derivative tags."""
    incoming = listing_choices(read_table(spark, data_dir, "listings"))
    upserted = ins.upsert_instruments(inputs.instrument_master(spark, data_dir), incoming)
    return ins.tag_derivatives(upserted, read_table(spark, data_dir, "fno_codes"))


def refresh_instrument_master(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Instrument job: upsert fresh listings into the master and re-tag derivatives.

    Replaces the master at ``target`` (default: a new one) as a whole.
    """
    return replace_table(refreshed_master(spark, data_dir).select(*INSTRUMENT_COLUMNS), target or scratch_path(spark, "instruments"))


def lines_of(lines: DataFrame, feed: str, feeds: Container[str] | None) -> DataFrame:
    """``lines`` for the parser of one feed; none if only other ``feeds`` came, so that Spark drops its part of the plan."""
    return lines if feeds is None or feed in feeds else lines.limit(0)


def listed_instruments(lines: DataFrame, feeds: Container[str] | None = None) -> DataFrame:
    """One row per (market, code) from raw listing files.

    nse and bse listings are turned into ASCII first.  Empty fields become
    NULL and rows without a code are left out, before one row per code is
    chosen: for nse by series, for bse by source, for funds by name.  ``feeds``
    are those among the lines, if known.
    """
    ascii_feeds = F.col("feed").isin("nse_listing", "bse_listing")
    lines = lines.withColumn("line", F.when(ascii_feeds, src.transliterate(F.col("line"))).otherwise(F.col("line")))

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in INSTRUMENT_COLUMNS]).where("code IS NOT NULL")

    of = lambda feed: lines_of(lines, feed, feeds)
    bse = [src.parse_bse_scrip_listing(of("bse_scrip")), src.bse_daily_instruments(of("bse")), src.parse_bse_listof_scrips(of("bse_listing"))]
    return (
        ins.prefer_series(usable(src.parse_nse_equity_listing(of("nse_listing"))))
        .unionByName(ins.first_listed(*[usable(rows) for rows in bse]).select(*INSTRUMENT_COLUMNS))
        .unionByName(ins.fund_instruments(usable(src.parse_fund_scheme_listing(of("fund_schemes")))))
    )


def master_from_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw vendor listing files to the instrument master.

    Writes the refreshed master and one sorted, fully quoted file per market.
    """
    root = scratch_path(spark, "master")
    upserted = ins.upsert_instruments(inputs.instrument_master(spark, data_dir), listed_instruments(_lines(spark, data_dir)))
    ins.tag_derivatives(upserted, read_table(spark, data_dir, "fno_codes")).write.parquet(f"{root}/instruments")
    master = spark.read.parquet(f"{root}/instruments")
    text.export_instruments(master, f"{root}/export")
    return master


# DuckDB statements over the stored tables that state what each job returns.

_FEED = "SELECT * FROM feed_lines WHERE feed = '{}'"

PARSE_FUND_HOUSE_PAGE_SQL = """
SELECT DISTINCT 'mf' AS market,
  replace(replace(regexp_extract(line, '<option value=("[^"]*"|''[^'']*''|[^ >]*)', 1), '"', ''), '''', '') AS house_id,
  regexp_extract(line, '<option[^>]*>(.*?)</option>', 1) AS name
FROM feed_lines
WHERE feed = 'fund_house_page' AND contains(line, '<option value=')
  AND NOT (contains(line, 'Ended Schemes') OR contains(line, 'Interval Fund') OR contains(line, 'Hard Copy')
           OR contains(line, 'Email') OR contains(line, 'NavDownMFName') OR contains(line, 'NavDownType'))
"""

PARSE_FUND_SCHEME_LISTING_SQL = """
WITH l AS (
  SELECT list_transform(regexp_extract_all(replace(line, chr(13), '') || ',', '("[^"]*"|[^,]*),', 1),
                        lambda x: nullif(replace(x, '"', ''), '')) AS f
  FROM feed_lines WHERE feed = 'fund_schemes'
)
SELECT DISTINCT 'mf' AS market, f[2] AS code, f[6] AS name, coalesce(f[10], f[2]) AS isin, f[4] AS type, f[5] AS category
FROM l WHERE f[2] IS DISTINCT FROM 'Code' AND f[4] = 'Open Ended'
"""

PARSE_NSE_EQUITY_LISTING_SQL = """
WITH l AS (SELECT string_split(line, ',') AS f FROM feed_lines WHERE feed = 'nse_listing')
SELECT DISTINCT 'nse' AS market, f[1] AS code, f[2] AS name, f[7] AS isin, f[3] AS type, CAST(NULL AS VARCHAR) AS category
FROM l WHERE f[3] IN ('EQ', 'BE', 'BZ')
"""

PARSE_BSE_SCRIP_LISTING_SQL = """
WITH l AS (SELECT string_split(line, '|') AS f FROM feed_lines WHERE feed = 'bse_scrip')
SELECT DISTINCT 'bse' AS market, f[1] AS code, f[4] AS name, f[18] AS isin, f[7] AS type, CAST(NULL AS VARCHAR) AS category
FROM l WHERE f[6] = 'E'
"""

PARSE_BSE_LISTOF_SCRIPS_SQL = """
WITH l AS (
  SELECT string_split(replace(replace(line, '&amp;', '&'), '-$', ''), ',') AS f
  FROM feed_lines WHERE feed = 'bse_listing'
)
SELECT DISTINCT 'bse' AS market, f[1] AS code, f[3] AS name, f[7] AS isin, replace(f[5], ' ', '') AS type,
       CAST(NULL AS VARCHAR) AS category
FROM l WHERE f[1] IS DISTINCT FROM 'Security Code'
"""

BSE_DAILY_INSTRUMENTS_SQL = """
WITH l AS (SELECT line, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'bse'),
b AS (
  SELECT line, CAST(try_strptime(f[16], '%d-%b-%y') AS DATE) AS d FROM l
  WHERE f[1] IS DISTINCT FROM 'SC_CODE' AND regexp_full_match(f[1], '[0-9]{6}')
    AND TRY_CAST(f[5] AS DECIMAL(38, 10)) IS NOT NULL AND TRY_CAST(f[6] AS DECIMAL(38, 10)) IS NOT NULL
    AND TRY_CAST(f[7] AS DECIMAL(38, 10)) IS NOT NULL AND TRY_CAST(f[8] AS DECIMAL(38, 10)) IS NOT NULL
    AND TRY_CAST(f[9] AS DECIMAL(38, 10)) IS NOT NULL AND TRY_CAST(f[12] AS DECIMAL(38, 10)) IS NOT NULL
    AND try_strptime(f[16], '%d-%b-%y') IS NOT NULL
),
g AS (
  SELECT string_split(replace(regexp_replace(line, '\\s+,', ',', 'g'), '&', ''), ',') AS f
  FROM b WHERE d = (SELECT max(d) FROM b)
)
SELECT DISTINCT 'bse' AS market, f[1] AS code, f[2] AS name, f[15] AS isin, f[3] AS type, f[4] AS category FROM g
"""

TRANSLITERATE_LISTING_NAMES_SQL = """
SELECT name, regexp_replace(
  replace(replace(replace(replace(replace(replace(replace(replace(name,
    'é', 'e'), 'ü', 'u'), 'Ä', 'A'), 'ñ', 'n'), 'ô', 'o'), 'ß', 'ss'), '’', ''''), '–', '-'),
  '[^\\x00-\\x7F]', '?', 'g') AS ascii_name
FROM (SELECT DISTINCT name FROM listings)
"""

_INSTRUMENTS = "market, code, name, isin, type, category"

_PREFER_SERIES = f"""SELECT {_INSTRUMENTS} FROM (
  SELECT *, row_number() OVER (PARTITION BY market, code
    ORDER BY type DESC NULLS LAST, name ASC NULLS LAST, isin ASC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM listings WHERE source = 'nse_equity'
) WHERE rn = 1"""

PREFER_SERIES_SQL = _PREFER_SERIES

MERGE_BSE_INSTRUMENTS_SQL = f"""
WITH b AS (SELECT * FROM listings WHERE market = 'bse'),
u AS (
  SELECT *, 0 AS pr FROM b WHERE source = 'bse_scrip'
  UNION ALL SELECT *, 1 FROM b WHERE source = 'bse_daily'
    AND file_date = (SELECT max(file_date) FROM b WHERE source = 'bse_daily')
  UNION ALL SELECT *, 2 FROM b WHERE source = 'bse_listing'
),
c AS (
  SELECT market, code, trim(regexp_replace(replace(name, '&amp;', '&'), '-\\$$', '')) AS name, isin,
         replace(type, ' ', '') AS type, category, source, pr FROM u
)
SELECT {_INSTRUMENTS}, source FROM (
  SELECT *, row_number() OVER (PARTITION BY code
    ORDER BY pr, name NULLS LAST, isin NULLS LAST, type NULLS LAST, category NULLS LAST) AS rn FROM c
) WHERE rn = 1
"""

BSE_CODE_UNION_SQL = """
SELECT DISTINCT code FROM listings WHERE source IN ('bse_scrip', 'bse_daily', 'bse_listing')
"""

TAG_FNO_INSTRUMENTS_SQL = """
SELECT market, code, name, isin, type,
       CASE WHEN market = 'nse' AND code IN (SELECT code FROM fno_codes) THEN 'FNO' ELSE category END AS category
FROM (SELECT DISTINCT market, code, name, isin, type, category FROM instrument_master)
"""

REFRESH_INSTRUMENT_MASTER_SQL = f"""
WITH bse AS ({MERGE_BSE_INSTRUMENTS_SQL}),
funds AS (
  SELECT {_INSTRUMENTS} FROM (
    SELECT market, code, name, CASE WHEN isin IS NULL OR isin = '' THEN code ELSE isin END AS isin, type, category,
           row_number() OVER (PARTITION BY market, code ORDER BY name NULLS LAST,
             CASE WHEN isin IS NULL OR isin = '' THEN code ELSE isin END NULLS LAST, category NULLS LAST) AS rn
    FROM listings WHERE source = 'fund_scheme' AND type = 'Open Ended'
  ) WHERE rn = 1
),
incoming AS (
  SELECT * FROM ({_PREFER_SERIES}) UNION ALL SELECT {_INSTRUMENTS} FROM bse UNION ALL SELECT * FROM funds
),
master AS (SELECT DISTINCT {_INSTRUMENTS} FROM instrument_master),
merged AS (
  SELECT * FROM incoming
  UNION ALL
  SELECT * FROM master m WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.market = m.market AND i.code = m.code)
)
SELECT market, code, name, isin, type,
       CASE WHEN market = 'nse' AND code IN (SELECT code FROM fno_codes) THEN 'FNO' ELSE category END AS category
FROM merged
"""

_ASCII_LINES = """
SELECT * REPLACE (CASE WHEN feed IN ('nse_listing', 'bse_listing') THEN regexp_replace(
  replace(replace(replace(replace(replace(replace(replace(replace(line,
    'é', 'e'), 'ü', 'u'), 'Ä', 'A'), 'ñ', 'n'), 'ô', 'o'), 'ß', 'ss'), '’', ''''), '–', '-'),
  '[^\\x00-\\x7F]', '?', 'g') ELSE line END AS line) FROM feed_lines
"""


def _usable(sql: str, priority: int) -> str:
    cells = ", ".join(f"nullif({c}, '') AS {c}" for c in INSTRUMENT_COLUMNS)
    return f"SELECT {cells}, {priority} AS priority FROM ({sql.replace('FROM feed_lines', 'FROM ascii_lines')}) WHERE code <> ''"


MASTER_FROM_LISTING_FILES_SQL = f"""
WITH ascii_lines AS ({_ASCII_LINES}),
listed AS (
  {_usable(PARSE_NSE_EQUITY_LISTING_SQL, 0)}
  UNION ALL {_usable(PARSE_BSE_SCRIP_LISTING_SQL, 0)}
  UNION ALL {_usable(BSE_DAILY_INSTRUMENTS_SQL, 1)}
  UNION ALL {_usable(PARSE_BSE_LISTOF_SCRIPS_SQL, 2)}
  UNION ALL {_usable(PARSE_FUND_SCHEME_LISTING_SQL, 0)}
),
incoming AS (
  SELECT {_INSTRUMENTS} FROM (
    SELECT *, row_number() OVER (PARTITION BY market, code
      ORDER BY priority, CASE WHEN market = 'nse' THEN type END DESC NULLS LAST,
               name NULLS LAST, isin NULLS LAST, type NULLS LAST, category NULLS LAST) AS rn
    FROM listed
  ) WHERE rn = 1
),
merged AS (
  SELECT * FROM incoming
  UNION ALL
  SELECT DISTINCT {_INSTRUMENTS} FROM instrument_master m
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.market = m.market AND i.code = m.code)
)
SELECT market, code, name, isin, type,
       CASE WHEN market = 'nse' AND code IN (SELECT code FROM fno_codes) THEN 'FNO' ELSE category END AS category
FROM merged
"""
