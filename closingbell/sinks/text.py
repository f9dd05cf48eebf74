"""Canonical comma-separated text for bars: export and typed re-scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from closingbell.schemas import BAR_SCHEMA, INSTRUMENT_COLUMNS

NULL_WORD = "NULL"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_WORD))


def canonical_lines(bars: DataFrame) -> DataFrame:
    """One ``line`` per bar: fields joined by ',' with NULL spelled out.

    Decimals keep their four decimal places, dates are ``yyyy-MM-dd`` and
    volume is a plain integer.
    """
    parts = [
        _text(F.col("market")),
        _text(F.col("code")),
        _text(F.date_format("trade_date", "yyyy-MM-dd")),
        *[_text(F.col(c)) for c in ("open", "high", "low", "nav", "volume", "adjclose")],
    ]
    return bars.select(F.concat_ws(",", *parts).alias("line"), "market", "code", "trade_date")


def export_csv(bars: DataFrame, path: str) -> None:
    """Write canonical text sorted by market, code and date to a new folder.

    The global sort range-partitions the bars, so every output file is
    sorted and the files follow one another in part order.  An existing
    folder is an error, never overwritten.
    """
    canonical_lines(bars).orderBy("market", "code", "trade_date").select("line").write.text(path)


def quoted_lines(rows: DataFrame) -> DataFrame:
    """One record ``line`` per row: every column between double quotes, quotes in values doubled, NULL as ``""``."""
    quoted = [F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')) for c in rows.columns]
    return rows.select("*", F.concat_ws(",", *quoted).alias("line"))


def export_instruments(instruments: DataFrame, path: str) -> None:
    """Write fully quoted records, one sorted file per market, to a new folder."""
    lines = quoted_lines(instruments.select(*INSTRUMENT_COLUMNS)).select("market", "code", "line")
    lines.repartition("market").sortWithinPartitions("market", "code").select("market", "line").write.partitionBy("market").text(path)


def read_canonical(spark: SparkSession, path: str, schema: StructType = BAR_SCHEMA, null_word: str = NULL_WORD) -> DataFrame:
    """Typed scan of canonical text with a fixed schema; nothing is inferred.

    The text is written without quoting, so a quote is an ordinary character.
    Codes stay text even when all digits.  The default schema is the bar
    schema; instruments, the calendar and derivative lists pass their own.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", null_word)
        .option("mode", "FAILFAST")
        .option("header", "false")
        .option("quote", "")
        .csv(path)
        .select(*schema.fieldNames())
    )
