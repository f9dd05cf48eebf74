"""Storage jobs: canonical text export and its typed re-scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.plans import inputs
from closingbell.session import scratch_path
from closingbell.sinks import text


def export_canonical_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars exported as sorted canonical text, read back as lines."""
    path = scratch_path(spark, "export")
    text.export_csv(inputs.price_history(spark, data_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def typed_canonical_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical text of the stored bars read back with the fixed bar schema."""
    path = scratch_path(spark, "export")
    text.export_csv(inputs.price_history(spark, data_dir), path)
    return text.read_canonical(spark, path)


def export_instrument_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instrument master written as fully quoted records, and those records."""
    master = inputs.instrument_master(spark, data_dir)
    text.export_instruments(master, scratch_path(spark, "instruments"))
    return text.quoted_lines(master).select("line")


# DuckDB statements over the stored tables that state what each job returns.

def _txt(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'NULL')"


EXPORT_CANONICAL_CSV_SQL = f"""
SELECT concat_ws(',', {_txt('market')}, {_txt('code')}, {_txt("strftime(trade_date, '%Y-%m-%d')")},
       {_txt('open')}, {_txt('high')}, {_txt('low')}, {_txt('nav')}, {_txt('volume')}, {_txt('adjclose')}) AS line
FROM price_history
"""

EXPORT_INSTRUMENT_CSV_SQL = """
SELECT '"' || concat_ws('","', replace(coalesce(market, ''), '"', '""'), replace(coalesce(code, ''), '"', '""'),
       replace(coalesce(name, ''), '"', '""'), replace(coalesce(isin, ''), '"', '""'), replace(coalesce(type, ''), '"', '""'),
       replace(coalesce(category, ''), '"', '""')) || '"' AS line
FROM (SELECT DISTINCT market, code, name, isin, type, category FROM instrument_master)
"""

TYPED_CANONICAL_SCAN_SQL = "SELECT market, code, trade_date, open, high, low, nav, volume, adjclose FROM price_history"
