"""Jobs that compare accounts: yearly returns and the risk of present holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import accounts, quality
from closingbell.operators import calendar as cal
from closingbell.operators import portfolio as pf
from closingbell.plans import inputs
from closingbell.plans.cleaning import REPAIR_SCALE_JUMPS_SQL
from closingbell.plans.portfolio import RESOLVE_TRADE_CODE_SQL
from closingbell.sinks.staging import stage
from closingbell.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trades under their listed codes, repaired prices and trading days."""
    bars = inputs.price_history(spark, data_dir)
    days = stage(cal.index_dates(bars), "trading-days")
    prices = quality.repair_scale_jumps(quality.drop_zero_nav(bars).kept, quality.detect_scale_jumps(bars, days))
    master = inputs.instrument_master(spark, data_dir)
    trades = pf.resolve_code(pf.resolve_isin(read_table(spark, data_dir, "trade_book"), master), master)
    return trades, prices, days


def account_annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account earned per year on the money it put in, up to the last trading day."""
    trades, prices, days = _inputs(spark, data_dir)
    return accounts.annual_returns(pf.default_zero_price(trades), prices, days.agg(F.max("trade_date")).first()[0])


def account_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each account's present holdings would have lost on the bad days of the price history."""
    return accounts.loss_risk(*_inputs(spark, data_dir))


# A DuckDB statement over the stored tables that states what the job returns.

ACCOUNT_LOSS_RISK_SQL = f"""
WITH listed AS ({RESOLVE_TRADE_CODE_SQL}),
prices AS (SELECT market, code, trade_date, nav FROM ({REPAIR_SCALE_JUMPS_SQL}) WHERE nav IS NOT NULL),
days AS (SELECT DISTINCT trade_date AS day FROM price_history WHERE market = 'idx'),
net AS (
  SELECT b.account_id, l.market, l.code, b.trade_date, sum(CASE b.action WHEN 'Buy' THEN b.qty ELSE -b.qty END) AS net
  FROM trade_book b JOIN listed l USING (txn_id)
  WHERE b.action IN ('Buy', 'Sell') AND b.trade_date <= (SELECT max(day) FROM days) GROUP BY ALL
),
running AS (SELECT *, sum(net) OVER (PARTITION BY account_id, market, code ORDER BY trade_date) AS total FROM net),
held AS (
  SELECT account_id, market, code, arg_max(total, trade_date) - least(0, min(total)) AS units FROM running GROUP BY ALL HAVING units > 0
),
daily AS (
  SELECT i.market, i.code, i.day, p.nav
  FROM (SELECT * FROM (SELECT DISTINCT market, code FROM held) CROSS JOIN days) i
  ASOF JOIN prices p ON i.market = p.market AND i.code = p.code AND i.day >= p.trade_date
),
moves AS (
  SELECT *, lag(nav) OVER of_code AS before, last_value(nav) OVER (of_code ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS price
  FROM daily WINDOW of_code AS (PARTITION BY market, code ORDER BY day)
),
present AS (
  SELECT h.account_id, sum(h.units * m.nav) AS value FROM held h JOIN moves m USING (market, code) WHERE m.day = (SELECT max(day) FROM days) GROUP BY ALL
),
changes AS (
  SELECT h.account_id, m.day, sum(CAST(h.units * m.price AS DOUBLE) * (CAST(m.nav AS DOUBLE) / CAST(m.before AS DOUBLE) - 1)) AS result
  FROM held h JOIN moves m USING (market, code) WHERE m.before > 0 GROUP BY ALL
),
ranked AS (
  SELECT p.account_id, d.day, coalesce(c.result, 0) AS result, row_number() OVER (PARTITION BY p.account_id ORDER BY coalesce(c.result, 0), d.day) AS place,
         (count(*) OVER (PARTITION BY p.account_id) + 19) // 20 AS k
  FROM present p CROSS JOIN (SELECT day FROM days WHERE day > (SELECT min(day) FROM days)) d LEFT JOIN changes c ON c.account_id = p.account_id AND c.day = d.day
)
SELECT p.account_id, CAST(p.value AS DOUBLE) AS value, -max(r.result) FILTER (r.place = r.k) AS loss_95, -avg(r.result) FILTER (r.place <= r.k) AS shortfall_95,
       max(r.day) FILTER (r.place = 1) AS worst_day
FROM present p LEFT JOIN ranked r USING (account_id) GROUP BY ALL
"""
