"""Job that closes holes in the stored history with per-instrument history files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import backfill as fill
from closingbell.operators import calendar as cal
from closingbell.operators.deliveries import latest_per_key
from closingbell.plans import inputs
from closingbell.plans.feeds import OFFSET_LINES_SQL, PARSE_INDEX_FEED_SQL
from closingbell.schemas import BAR_COLUMNS, MEASURES
from closingbell.session import scratch_path
from closingbell.sinks import archive
from closingbell.sinks.staging import at_once, stage
from closingbell.sources import feeds
from closingbell.sources.tables import read_table


def backfill_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add real bars of history files to the store, and carried ones where these have none either.

    Under ``root`` (default: a new folder), ``store`` gets the months that
    change, ``raw`` the bars of the files and ``processed`` these and the
    carried ones.  Returns all bars of the instruments concerned in the range
    of the files, with their origin.
    """
    root = root or scratch_path(spark, "backfill")
    store, lines = inputs.price_history(spark, data_dir), read_table(spark, data_dir, "feed_lines")
    days = stage(cal.index_dates(store, feeds.parse_index_feed(lines).rows), "trading-days")
    # A file can come back to a date; its last line then counts.
    parsed = latest_per_key(feeds.parse_offset_feed(lines, numbered=True), order=("line_no",), columns=MEASURES)
    history = stage(cal.keep_trading_days(parsed, days).select(*BAR_COLUMNS), "history-bars")
    found = stage(fill.backfill(store, history, days), "backfilled")
    new = found.where("origin != 'store'")
    at_once(
        lambda: archive.merge_beside(store, new, [f"{root}/store"], archive.MONTHLY),
        lambda: archive.merge_into_archive(spark, f"{root}/raw", history),
        lambda: archive.merge_into_archive(spark, f"{root}/processed", history.join(new, ["market", "code", "trade_date"], "left_anti").unionByName(new.select(*BAR_COLUMNS))),
    )
    return found


# A DuckDB statement over the stored tables that states what the job returns.

BACKFILL_HISTORY_SQL = f"""
WITH days AS (
  SELECT trade_date FROM price_history WHERE market = 'idx' UNION SELECT trade_date FROM ({PARSE_INDEX_FEED_SQL})
),
history AS (
  SELECT market, code, trade_date, open, high, low, nav, volume, adjclose FROM ({OFFSET_LINES_SQL}) WHERE trade_date IN (SELECT trade_date FROM days)
  QUALIFY row_number() OVER (PARTITION BY market, code, trade_date ORDER BY line_no DESC) = 1
),
bars AS (
  SELECT market, code, trade_date, open, high, low, nav, volume, adjclose, 'store' AS origin FROM price_history
  UNION ALL SELECT *, 'history' FROM history ANTI JOIN price_history USING (market, code, trade_date)
),
grid AS (
  SELECT i.market, i.code, d.trade_date
  FROM (SELECT DISTINCT market, code FROM history) i
  JOIN (SELECT market, min(trade_date) AS lo, max(trade_date) AS hi FROM history GROUP BY market) r USING (market)
  JOIN days d ON d.trade_date BETWEEN r.lo AND r.hi
)
SELECT g.market, g.code, g.trade_date, b.open, b.high, b.low, b.nav,
       CASE WHEN b.trade_date = g.trade_date THEN b.volume ELSE 0 END AS volume, b.adjclose,
       CASE WHEN b.trade_date = g.trade_date THEN b.origin ELSE 'carried' END AS origin
FROM grid g ASOF JOIN bars b ON g.market = b.market AND g.code = b.code AND g.trade_date >= b.trade_date
"""
