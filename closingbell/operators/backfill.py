"""Real bars from history files in place of holes in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.gaps import expected_grid, fill_gaps, find_gaps
from closingbell.schemas import BAR_COLUMNS, BAR_KEY, INSTRUMENT_KEY
from closingbell.sinks.staging import stage


def backfill(store: DataFrame, history: DataFrame, days: DataFrame) -> DataFrame:
    """Every instrument of ``history`` on every trading day of its market's range of history bars.

    ``origin`` says where a bar comes from: ``store``, which is never
    changed; ``history``, where the store has none; or ``carried``, the latest
    earlier bar of either with volume 0.  Days before an instrument's first
    bar get no row.  ``history`` holds one bar per key, on trading days.
    """
    stored = store.join(history.select(*INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY, "left_semi").select(*BAR_COLUMNS, F.lit("store").alias("origin"))
    new = history.join(stored, BAR_KEY, "left_anti").select(*BAR_COLUMNS, F.lit("history").alias("origin"))
    grid = stage(expected_grid(history, days, skip_markets=()), "history-grid")
    bars = stored.unionByName(new)
    gaps = stage(find_gaps(grid, bars), "history-gaps")
    carried = fill_gaps(bars, gaps).select(*BAR_COLUMNS, F.lit("carried").alias("origin"))
    return bars.join(grid, BAR_KEY, "left_semi").unionByName(carried)
