"""Bars as they were known: every version of a bar with the time in which it was the latest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.deliveries import latest_per_key
from closingbell.schemas import BAR_COLUMNS, BAR_KEY, MEASURES


def bar_versions(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All versions of all bars: ``stored`` ones first, then ``deliveries`` with a NAV in order of arrival.

    A version is valid from the arrival of the delivery that started it
    (``valid_from``, NULL for stored bars) to that of the next one
    (``valid_to``, NULL for the latest).  Deliveries that repeat the values of
    the version before them start none.  Repeated rows change nothing.
    """
    arrived = latest_per_key(deliveries.where("nav IS NOT NULL"), [*BAR_KEY, "received_at"], ("file_name", "nav"), MEASURES)
    offered = stored.select(*BAR_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).alias("turn")).distinct().unionByName(
        arrived.select(*BAR_COLUMNS, F.col("received_at").cast("timestamp_ntz").alias("valid_from"), F.lit(1).alias("turn"))
    )
    of_bar = Window.partitionBy(*BAR_KEY).orderBy("turn", "valid_from")
    values = F.struct(*MEASURES)
    started = offered.withColumn("before", F.lag(values).over(of_bar)).where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    return started.withColumn("valid_to", F.lead("valid_from").over(of_bar)).select(*BAR_COLUMNS, "valid_from", "valid_to")


def known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The whole store of bars as it was known at ``moment``; both filters reach the scan of a written table."""
    at = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*BAR_COLUMNS)
