"""Portfolio jobs: broker trade parsing, identifier resolution and FIFO returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators import portfolio as pf
from closingbell.operators import quality, valuation
from closingbell.plans import inputs
from closingbell.plans.cleaning import REPAIR_SCALE_JUMPS_SQL
from closingbell.session import scratch_path
from closingbell.sinks.staging import stage
from closingbell.sinks.versions import replace_table
from closingbell.sources import trades as src
from closingbell.sources.tables import read_table

LISTED = ["market", "code"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_book")


def parse_watchlist_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist trade file as typed trades."""
    return src.parse_watchlist_trades(_lines(spark, data_dir))


def parse_icici_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first broker's trade file as typed trades."""
    return src.parse_icici_trades(_lines(spark, data_dir))


def parse_upstox_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second broker's trade file as typed trades, bonus and blank rows dropped."""
    return src.parse_upstox_trades(_lines(spark, data_dir))


def consolidate(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """The three broker feeds as one trades table with resolved identifiers."""
    trades = (
        src.parse_watchlist_trades(lines)
        .unionByName(src.parse_icici_trades(lines))
        .unionByName(src.parse_upstox_trades(lines))
    )
    return pf.default_zero_price(pf.resolve_code(pf.resolve_isin(trades, instruments), instruments))


def consolidate_portfolio(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Portfolio job: replace the trades table at ``target`` (default: a new one) as a whole and return it."""
    trades = consolidate(_lines(spark, data_dir), inputs.instrument_master(spark, data_dir))
    return replace_table(trades, target or scratch_path(spark, "trades"))


def resolve_trade_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with missing ISINs filled from the bse, then nse, listing."""
    resolved = pf.resolve_isin(_book(spark, data_dir), inputs.instrument_master(spark, data_dir))
    return resolved.select("txn_id", "market", "code", "isin")


def resolve_trade_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with broker codes replaced by the listed code for their market and ISIN."""
    master = inputs.instrument_master(spark, data_dir)
    resolved = pf.resolve_code(pf.resolve_isin(_book(spark, data_dir), master), master)
    return resolved.select("txn_id", "market", "code", "isin")


def default_zero_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade prices with zero replaced by the default price."""
    return pf.default_zero_price(_book(spark, data_dir)).select("txn_id", "price")


def fifo_lot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (sale, lot) pair matched first-in-first-out, with quantity and return."""
    return pf.match_lots_fifo(_book(spark, data_dir)).matches


def fifo_lot_returns_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIFO pairs, stopping each account and stock at its first oversold sale."""
    return pf.match_lots_fifo(_book(spark, data_dir), halt=True).matches


def fifo_uncovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that sold more units than the open lots could cover."""
    return pf.sale_coverage(_book(spark, data_dir)).where(F.col("uncovered_qty") > 0)


def usable_trades(trades: DataFrame) -> DataFrame:
    """Trades with a market, code, action, date, price and positive quantity."""
    return trades.dropna(subset=["market", "code", "action", "qty", "price", "trade_date"]).where("qty > 0")


def match_trades(trades: DataFrame):
    """Match sales to lots per listed stock; trades that are not usable take no part."""
    return pf.match_lots_fifo(usable_trades(trades), LISTED)


def portfolio_returns(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """From broker files to returns: load all trades, then match sales to lots per listed stock.

    The uncovered units of each sale are written beside the trades table.
    """
    found = match_trades(consolidate_portfolio(spark, data_dir, target))
    found.sales.write.parquet(scratch_path(spark, "sale-coverage"))
    return found.matches


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy lots with units still open after FIFO matching, per account and stock."""
    return pf.open_lots(_book(spark, data_dir))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open positions per account and listed instrument, valued at the latest stored close."""
    return pf.positions(_book(spark, data_dir), inputs.instrument_master(spark, data_dir), inputs.price_history(spark, data_dir))


def portfolio_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account's holdings were worth on every trading day, at repaired prices."""
    bars = inputs.price_history(spark, data_dir)
    days = stage(cal.index_dates(bars), "trading-days")
    prices = quality.repair_scale_jumps(quality.drop_zero_nav(bars).kept, quality.detect_scale_jumps(bars, days))
    master = inputs.instrument_master(spark, data_dir)
    trades = pf.resolve_code(pf.resolve_isin(_book(spark, data_dir), master), master)
    return valuation.value_by_day(trades, prices, days)


# DuckDB statements over the stored tables that state what each job returns.

_TRADE_COLS = "txn_id, channel, market, code, isin, action, qty, price, trade_date"


def _typed(channel: str, market: str, code: str, isin: str, action: str, qty: str, price: str, date: str) -> str:
    return (
        f"line_id AS txn_id, {channel} AS channel, {market} AS market, {code} AS code, {isin} AS isin, "
        f"{action} AS action, TRY_CAST({qty} AS DECIMAL(18, 4)) AS qty, TRY_CAST({price} AS DECIMAL(12, 4)) AS price, "
        f"{date} AS trade_date"
    )


def _f(n: int) -> str:
    return f"nullif(f[{n}], '')"


PARSE_WATCHLIST_TRADES_SQL = f"""
SELECT {_typed(_f(1), _f(2), _f(3), _f(4), _f(6), _f(7), _f(8), f"CAST(try_strptime({_f(9)}, '%Y-%m-%d') AS DATE)")}
FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'watchlist' AND line_no <> 1)
"""

PARSE_ICICI_TRADES_SQL = f"""
SELECT {_typed("'icici'", f"lower({_f(14)})", _f(1), _f(3), _f(4), _f(5), _f(6), f"CAST(try_strptime({_f(13)}, '%d-%b-%Y') AS DATE)")}
FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'icici')
WHERE f[1] IS DISTINCT FROM 'Stock Symbol'
"""

PARSE_UPSTOX_TRADES_SQL = f"""
SELECT {_typed("'upstox'", "lower(replace(f[2], ' CM', ''))", "f[3]", "CAST(NULL AS VARCHAR)",
               "CASE f[10] WHEN 'B' THEN 'Buy' WHEN 'S' THEN 'Sell' END", "f[11]", "f[12]",
               "CAST(try_strptime(f[1], '%d/%m/%Y') AS DATE)")}
FROM (
  SELECT *, list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                           lambda x: nullif(replace(x, '"', ''), '')) AS f
  FROM feed_lines WHERE feed = 'upstox' AND NOT contains(line, 'Scrip Code') AND NOT contains(line, 'BONUS')
)
WHERE len(list_filter(f, lambda x: x IS NOT NULL)) > 0
"""

_MASTER = "m AS (SELECT DISTINCT market, code, name, isin, type, category FROM instrument_master)"


def _resolved(source: str) -> str:
    return f"""r AS (
  SELECT t.* REPLACE (coalesce(t.isin,
      (SELECT max(isin) FROM m WHERE m.market = 'bse' AND m.code = t.code),
      (SELECT max(isin) FROM m WHERE m.market = 'nse' AND m.code = t.code)) AS isin)
  FROM {source} t
),
c AS (
  SELECT r.* REPLACE (CASE
      WHEN EXISTS (SELECT 1 FROM m WHERE m.market = r.market AND m.isin = r.isin AND m.code = r.code) THEN r.code
      ELSE coalesce((SELECT min(code) FROM m WHERE m.market = r.market AND m.isin = r.isin), r.code) END AS code)
  FROM r
)"""


RESOLVE_TRADE_ISIN_SQL = f"WITH {_MASTER}, {_resolved('trade_book')} SELECT txn_id, market, code, isin FROM r"

RESOLVE_TRADE_CODE_SQL = f"WITH {_MASTER}, {_resolved('trade_book')} SELECT txn_id, market, code, isin FROM c"

DEFAULT_ZERO_PRICE_SQL = """
SELECT txn_id, CAST(CASE WHEN price = 0 THEN 10 ELSE price END AS DECIMAL(12, 4)) AS price FROM trade_book
"""

CONSOLIDATE_PORTFOLIO_SQL = f"""
WITH {_MASTER},
u AS (
  {PARSE_WATCHLIST_TRADES_SQL}
  UNION ALL {PARSE_ICICI_TRADES_SQL}
  UNION ALL {PARSE_UPSTOX_TRADES_SQL}
),
{_resolved('u')}
SELECT txn_id, channel, market, code, isin, action, qty,
       CAST(CASE WHEN price = 0 THEN 10 ELSE price END AS DECIMAL(12, 4)) AS price, trade_date
FROM c
"""

def fifo_sql(source: str = "trade_book", keys: tuple[str, ...] = ("account_id", "code")) -> str:
    k = ", ".join(keys)
    return f"""
t AS (
  SELECT {k}, txn_id, trade_date, qty, price, CASE WHEN action = 'Sell' THEN 1 ELSE 0 END AS is_sale
  FROM {source} WHERE qty IS NOT NULL AND qty <> 0 AND action IN ('Buy', 'Sell')
),
cum AS (
  SELECT *, sum(CASE WHEN is_sale = 0 THEN qty ELSE 0 END) OVER w AS bought,
            sum(CASE WHEN is_sale = 1 THEN qty ELSE 0 END) OVER w AS sold
  FROM t
  WINDOW w AS (PARTITION BY {k} ORDER BY trade_date, is_sale, txn_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lots AS (
  SELECT {k}, txn_id AS buy_txn_id, trade_date AS buy_date, price AS buy_price,
         bought - qty AS lo, bought AS hi
  FROM cum WHERE is_sale = 0
),
slack AS (
  SELECT *, min(bought - sold) OVER (PARTITION BY {k} ORDER BY trade_date, txn_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
            min(bought - sold) OVER (PARTITION BY {k} ORDER BY trade_date, txn_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM cum WHERE is_sale = 1
),
sales AS (
  SELECT {k}, txn_id AS sell_txn_id, trade_date AS sell_date, price AS sell_price, qty AS sold_qty,
         sold - qty + least(0, coalesce(mb, 0)) AS used_lo, sold + least(0, m) AS used_hi,
         coalesce(mb < 0, false) AS after_oversell
  FROM slack
)"""


_FIFO_CTE = fifo_sql()


def _pairs(sales: str, keys: tuple[str, str] = ("account_id", "code")) -> str:
    first, second = keys
    return f"""
SELECT s.{first}, s.{second}, s.sell_txn_id, l.buy_txn_id, s.sell_date, l.buy_date,
       CAST(least(s.used_hi, l.hi) - greatest(s.used_lo, l.lo) AS DECIMAL(18, 4)) AS qty,
       CASE WHEN l.buy_price <> 0 THEN CAST((s.sell_price - l.buy_price) * 100 / l.buy_price AS DOUBLE) END AS return_pct
FROM {sales} s JOIN lots l
  ON s.{first} = l.{first} AND s.{second} = l.{second} AND l.hi > s.used_lo AND l.lo < s.used_hi
WHERE least(s.used_hi, l.hi) - greatest(s.used_lo, l.lo) > 0"""


FIFO_LOT_RETURNS_SQL = f"WITH {_FIFO_CTE} {_pairs('sales')}"

PORTFOLIO_RETURNS_SQL = f"""WITH usable AS (
  SELECT * FROM ({CONSOLIDATE_PORTFOLIO_SQL})
  WHERE market IS NOT NULL AND code IS NOT NULL AND action IS NOT NULL AND qty > 0 AND price IS NOT NULL AND trade_date IS NOT NULL
),
{fifo_sql('usable', ('market', 'code'))} {_pairs('sales', ('market', 'code'))}"""

FIFO_LOT_RETURNS_HALT_SQL = f"WITH {_FIFO_CTE} {_pairs('(SELECT * FROM sales WHERE NOT after_oversell)')}"

FIFO_UNCOVERED_SALES_SQL = f"""WITH {_FIFO_CTE}
SELECT account_id, code, sell_txn_id, sell_date, CAST(sold_qty AS DECIMAL(18, 4)) AS sold_qty,
       CAST(sold_qty - (used_hi - used_lo) AS DECIMAL(18, 4)) AS uncovered_qty
FROM sales WHERE sold_qty - (used_hi - used_lo) > 0
"""

OPEN_LOTS_SQL = f"""WITH {_FIFO_CTE},
consumed AS (SELECT account_id, code, max(used_hi) AS consumed FROM sales GROUP BY account_id, code)
SELECT l.account_id, l.code, l.buy_txn_id, l.buy_date, l.buy_price,
       CAST(l.hi - greatest(l.lo, coalesce(c.consumed, 0)) AS DECIMAL(18, 4)) AS open_qty
FROM lots l LEFT JOIN consumed c ON c.account_id = l.account_id AND c.code = l.code
WHERE l.hi - greatest(l.lo, coalesce(c.consumed, 0)) > 0
"""

POSITIONS_SQL = f"""WITH {_MASTER}, {_resolved('trade_book')},
{fifo_sql('c', ('account_id', 'market', 'code'))},
consumed AS (SELECT account_id, market, code, max(used_hi) AS consumed FROM sales GROUP BY account_id, market, code),
open_lots AS (
  SELECT l.account_id, l.market, l.code, l.buy_price, l.hi - greatest(l.lo, coalesce(c.consumed, 0)) AS open_qty
  FROM lots l LEFT JOIN consumed c ON c.account_id = l.account_id AND c.market = l.market AND c.code = l.code
  WHERE l.hi - greatest(l.lo, coalesce(c.consumed, 0)) > 0
),
held AS (
  SELECT account_id, market, code, CAST(sum(open_qty) AS DECIMAL(18, 4)) AS open_qty,
         CAST(sum(CAST(open_qty * buy_price AS DECIMAL(38, 8))) AS DECIMAL(38, 8)) AS cost
  FROM open_lots GROUP BY account_id, market, code
),
latest AS (
  SELECT market, code, trade_date AS close_date, nav AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY market, code ORDER BY trade_date DESC) AS rn FROM price_history
  ) WHERE rn = 1
)
SELECT h.account_id, h.market, h.code, h.open_qty, h.cost, l.close_date, l.close,
       CAST(h.open_qty * l.close AS DECIMAL(38, 8)) AS value
FROM held h LEFT JOIN latest l ON l.market = h.market AND l.code = h.code
"""

PORTFOLIO_VALUE_BY_DAY_SQL = f"""
WITH listed AS ({RESOLVE_TRADE_CODE_SQL}),
prices AS (SELECT market, code, trade_date, nav FROM ({REPAIR_SCALE_JUMPS_SQL})),
days AS (SELECT DISTINCT trade_date AS day FROM price_history WHERE market = 'idx'),
net AS (
  SELECT b.account_id, l.market, l.code, b.trade_date,
         sum(CASE b.action WHEN 'Buy' THEN b.qty WHEN 'Sell' THEN -b.qty END) AS net
  FROM trade_book b JOIN listed l USING (txn_id) WHERE b.action IN ('Buy', 'Sell') GROUP BY ALL
),
running AS (SELECT *, sum(net) OVER (PARTITION BY account_id, market, code ORDER BY trade_date) AS total FROM net),
units AS (
  SELECT account_id, market, code, trade_date,
         total - least(0, min(total) OVER (PARTITION BY account_id, market, code ORDER BY trade_date)) AS units
  FROM running
),
accounts AS (SELECT account_id, min(trade_date) AS first_trade FROM trade_book GROUP BY account_id),
grid AS (
  SELECT h.account_id, h.market, h.code, d.day
  FROM (SELECT DISTINCT account_id, market, code FROM units) h CROSS JOIN days d
),
held AS (
  SELECT g.*, u.units FROM grid g ASOF JOIN units u
    ON g.account_id = u.account_id AND g.market = u.market AND g.code = u.code AND g.day >= u.trade_date
),
valued AS (
  SELECT h.*, p.nav FROM (SELECT * FROM held WHERE units > 0) h ASOF LEFT JOIN prices p
    ON h.market = p.market AND h.code = p.code AND h.day >= p.trade_date
)
SELECT a.account_id, d.day AS trade_date, coalesce(CAST(sum(CAST(v.units AS DECIMAL(22, 4)) * v.nav) AS DOUBLE), 0.0) AS value,
       CAST(count(v.units) - count(v.nav) AS INTEGER) AS unpriced
FROM accounts a JOIN days d ON d.day >= a.first_trade
LEFT JOIN valued v ON v.account_id = a.account_id AND v.day = d.day
GROUP BY a.account_id, d.day
"""
