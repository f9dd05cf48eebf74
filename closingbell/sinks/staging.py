"""Staging of shared intermediate results as Parquet tables in the work folder.

A job stages a small frame that several later steps read (trading days, the
day's increment, the gaps).  Staging runs it once, cuts its lineage so a lost
executor never recomputes it from raw files, and gives adaptive execution the
real size of the table for its broadcast decisions.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from closingbell.session import scratch_path


def written(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return it read back.

    The columns are known, so no job has to find them out from the files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return it read back."""
    return written(df, scratch_path(df.sparkSession, name), "error")


def hold(df: DataFrame) -> DataFrame:
    """A table of at most a row per market and day, worked out now and kept in the plan, so that using it starts no jobs."""
    return df.sparkSession.createDataFrame(df.toArrow())


def at_once(*steps: Callable[[], object]) -> list:
    """Run steps that do not depend on each other at the same time and return their results.

    Each step starts its own Spark jobs, so small ones share the executors
    instead of waiting for each other.  All steps end before an error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]
