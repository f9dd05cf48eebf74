"""Cleaning jobs: zero NAVs, scale repairs, dead, stale, flat and unclaimed instruments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import calendar as cal
from closingbell.operators import quality as q
from closingbell.plans import inputs
from closingbell.schemas import BAR_COLUMNS, INSTRUMENT_COLUMNS
from closingbell.session import scratch_path
from closingbell.sinks.staging import stage

FLAT_AS_OF = dt.date(2024, 12, 21)


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored bars and their trading days (index dates), staged once per job."""
    bars = inputs.price_history(spark, data_dir).select(*BAR_COLUMNS)
    return bars, stage(cal.index_dates(bars), "trading-days")


def drop_zero_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars without zero NAVs; removed rows go to an audit table."""
    bars, _ = _store(spark, data_dir)
    split = q.drop_zero_nav(bars)
    q.audit_bars(split.removed, "zero_nav").write.mode("append").parquet(scratch_path(spark, "audit"))
    return split.kept


def detect_scale_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund NAV jumps between adjacent trading days that signal a unit-scale error."""
    bars, days = _store(spark, data_dir)
    return q.detect_scale_jumps(bars, days)


def repair_scale_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars without zero NAVs, fund NAVs divided after each detected jump."""
    bars, days = _store(spark, data_dir)
    kept = q.drop_zero_nav(bars).kept
    return q.repair_scale_jumps(kept, q.detect_scale_jumps(bars, days))


def prune_zero_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master without non-fund instruments that never traded before the last four trading days."""
    bars, days = _store(spark, data_dir)
    return q.prune_zero_volume(inputs.instrument_master(spark, data_dir), bars, days).kept


def _with_audit(spark: SparkSession, split: q.Split, reason: str) -> DataFrame:
    q.audit_instruments(split.removed, reason).write.mode("append").parquet(scratch_path(spark, "audit"))
    return split.kept


def prune_stale_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master without instruments lacking a bar in the last ten trading days; removals audited."""
    bars, days = _store(spark, data_dir)
    split = q.prune_stale(inputs.instrument_master(spark, data_dir), bars, days)
    return _with_audit(spark, split, "stale")


def prune_flat_price(spark: SparkSession, data_dir: str, as_of: dt.date = FLAT_AS_OF) -> DataFrame:
    """The master without instruments whose NAV did not move over twelve calendar days; removals audited."""
    bars, _ = _store(spark, data_dir)
    split = q.prune_flat_price(inputs.instrument_master(spark, data_dir), bars, as_of)
    return _with_audit(spark, split, "flat_price")


def prune_unclaimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master without instruments named for unclaimed amounts; removals audited."""
    split = q.prune_by_name(inputs.instrument_master(spark, data_dir))
    return _with_audit(spark, split, "unclaimed")


def removal_audit(spark: SparkSession, data_dir: str, as_of: dt.date = FLAT_AS_OF) -> DataFrame:
    """Every row a cleaning rule removes when applied alone, with the rule."""
    bars, days = _store(spark, data_dir)
    judged = q.broken_rules(inputs.instrument_master(spark, data_dir), q.instrument_activity(bars, days, as_of))
    removed = judged.select(F.explode("reasons").alias("reason"), "market", "code", F.lit(None).cast("date").alias("trade_date"))
    return q.audit_bars(q.drop_zero_nav(bars).removed, "zero_nav").unionByName(removed)


def curate_bars(bars: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zero NAVs removed, then scale jumps repaired; plus the audit of removed bars."""
    zero = q.drop_zero_nav(bars)
    repaired = q.repair_scale_jumps(zero.kept, q.detect_scale_jumps(zero.kept, days))
    return repaired, q.audit_bars(zero.removed, "zero_nav")


def prune_master(
    master: DataFrame, bars: DataFrame, days: DataFrame, as_of: dt.date, volumes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The instrument rules, which share one pass over ``bars``.

    With ``volumes`` (bars or sums of them) for the rule on idle instruments,
    ``bars`` need only reach as far back as the other rules look.
    Returns the surviving instruments and the audit of removed ones, each
    under the first rule that removes it.
    """
    judged = stage(q.broken_rules(master, q.instrument_activity(bars, days, as_of, volumes)), "judged-instruments")
    removed = judged.where(F.size("reasons") > 0).select(F.get("reasons", F.lit(0)).alias("reason"), "market", "code", F.lit(None).cast("date").alias("trade_date"))
    return judged.where(F.size("reasons") == 0).select(*INSTRUMENT_COLUMNS), removed


def curate_store(spark: SparkSession, data_dir: str, as_of: dt.date = FLAT_AS_OF) -> DataFrame:
    """Cleaning job: writes curated bars, the pruned master and the audit.

    Curated bars (zero NAVs removed, jumps repaired; bars of pruned
    instruments stay) are written first; the instrument rules then read that
    table, so the repair runs once and their date filters reach its scan.
    The stored archives are read, never changed.  Returns the master as
    written.
    """
    root = scratch_path(spark, "curated")
    bars, days = _store(spark, data_dir)
    curated, bar_audit = curate_bars(bars, days)
    curated.write.partitionBy("market").parquet(f"{root}/bars")
    curated = spark.read.parquet(f"{root}/bars").select(*BAR_COLUMNS)
    master, master_audit = prune_master(inputs.instrument_master(spark, data_dir), curated, days, as_of)
    bar_audit.unionByName(master_audit).write.parquet(f"{root}/audit")
    master.write.parquet(f"{root}/instruments")
    return spark.read.parquet(f"{root}/instruments")


# DuckDB statements over the stored tables that state what each job returns.

_INSTRUMENTS = "market, code, name, isin, type, category"
_MASTER_CTE = f"master AS (SELECT DISTINCT {_INSTRUMENTS} FROM instrument_master)"
_SEQ_CTE = """td AS (SELECT DISTINCT trade_date FROM price_history WHERE market = 'idx'),
cal AS (SELECT trade_date, dense_rank() OVER (ORDER BY trade_date DESC) AS seq FROM td)"""

DROP_ZERO_NAV_SQL = "SELECT * FROM price_history WHERE nav IS NULL OR nav <> 0"

DETECT_SCALE_JUMPS_SQL = f"""
WITH {_SEQ_CTE},
f AS (SELECT p.*, c.seq FROM price_history p JOIN cal c USING (trade_date) WHERE p.market = 'mf' AND p.nav <> 0),
pairs AS (
  SELECT cur.market, cur.code, prev.trade_date AS prev_date, cur.trade_date, prev.nav AS prev_nav, cur.nav,
         (cur.nav - prev.nav) / prev.nav AS r
  FROM f cur JOIN f prev ON prev.market = cur.market AND prev.code = cur.code AND prev.seq = cur.seq + 1
)
SELECT market, code, prev_date, trade_date, prev_nav, nav, CAST(r AS DOUBLE) AS ratio,
       CAST(pow(10, length(CAST(CAST(round(r) AS BIGINT) AS VARCHAR))) AS BIGINT) AS factor
FROM pairs WHERE r > 6
"""

REPAIR_SCALE_JUMPS_SQL = f"""
WITH jumps AS ({DETECT_SCALE_JUMPS_SQL}),
kept AS (SELECT * FROM price_history WHERE nav IS NULL OR nav <> 0),
shift AS (
  SELECT k.market, k.code, k.trade_date,
         COALESCE((SELECT sum(length(CAST(j.factor AS VARCHAR)) - 1) FROM jumps j
                   WHERE j.market = k.market AND j.code = k.code AND j.prev_date < k.trade_date), 0) AS p
  FROM kept k
)
SELECT k.market, k.code, k.trade_date, k.open, k.high, k.low,
       CASE WHEN s.p = 0 THEN k.nav ELSE CAST(
         CAST((CAST(k.nav * 10000 AS HUGEINT) + CAST(pow(10, s.p) AS HUGEINT) // 2) // CAST(pow(10, s.p) AS HUGEINT)
              AS DECIMAL(18, 0)) / 10000 AS DECIMAL(12, 4)) END AS nav,
       k.volume, k.adjclose
FROM kept k JOIN shift s ON s.market = k.market AND s.code = k.code AND s.trade_date = k.trade_date
"""

_ZERO_VOLUME_MATCH = f"""SELECT p.market, p.code FROM price_history p JOIN cal c USING (trade_date)
  WHERE p.market <> 'mf' AND c.seq >= 5 GROUP BY p.market, p.code HAVING sum(p.volume) = 0"""

_STALE_KEEP = """SELECT DISTINCT p.market, p.code FROM price_history p JOIN cal c USING (trade_date) WHERE c.seq <= 10"""

_FLAT_MATCH = """SELECT market, code FROM price_history WHERE trade_date > DATE '2024-12-09'
  GROUP BY market, code HAVING max(nav) = min(nav)"""

PRUNE_ZERO_VOLUME_SQL = f"""
WITH {_SEQ_CTE}, {_MASTER_CTE}
SELECT * FROM master m WHERE (m.market, m.code) NOT IN ({_ZERO_VOLUME_MATCH})
"""

PRUNE_STALE_INSTRUMENTS_SQL = f"""
WITH {_SEQ_CTE}, {_MASTER_CTE}
SELECT * FROM master m WHERE (m.market, m.code) IN ({_STALE_KEEP})
"""

PRUNE_FLAT_PRICE_SQL = f"""
WITH {_MASTER_CTE}
SELECT * FROM master m WHERE (m.market, m.code) NOT IN ({_FLAT_MATCH})
"""

PRUNE_UNCLAIMED_SQL = f"""
WITH {_MASTER_CTE}
SELECT * FROM master WHERE NOT contains(lower(name), 'unclaimed')
"""

REMOVAL_AUDIT_SQL = f"""
WITH {_SEQ_CTE}, {_MASTER_CTE}
SELECT 'zero_nav' AS reason, market, code, trade_date FROM price_history WHERE nav = 0
UNION ALL SELECT 'zero_volume', market, code, NULL FROM master WHERE (market, code) IN ({_ZERO_VOLUME_MATCH})
UNION ALL SELECT 'stale', market, code, NULL FROM master WHERE (market, code) NOT IN ({_STALE_KEEP})
UNION ALL SELECT 'flat_price', market, code, NULL FROM master WHERE (market, code) IN ({_FLAT_MATCH})
UNION ALL SELECT 'unclaimed', market, code, NULL FROM master WHERE contains(lower(name), 'unclaimed')
"""

CURATE_STORE_SQL = f"""
WITH {_SEQ_CTE}, {_MASTER_CTE},
bars AS ({REPAIR_SCALE_JUMPS_SQL.replace('price_history', 'price_history')}),
zv AS (SELECT b.market, b.code FROM bars b JOIN cal c USING (trade_date)
       WHERE b.market <> 'mf' AND c.seq >= 5 GROUP BY b.market, b.code HAVING sum(b.volume) = 0),
fresh AS (SELECT DISTINCT b.market, b.code FROM bars b JOIN cal c USING (trade_date) WHERE c.seq <= 10),
flat AS (SELECT market, code FROM bars WHERE trade_date > DATE '2024-12-09' GROUP BY market, code HAVING max(nav) = min(nav))
SELECT * FROM master m
WHERE (m.market, m.code) NOT IN (SELECT market, code FROM zv)
  AND (m.market, m.code) IN (SELECT market, code FROM fresh)
  AND (m.market, m.code) NOT IN (SELECT market, code FROM flat)
  AND NOT contains(lower(m.name), 'unclaimed')
"""
