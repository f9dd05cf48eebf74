"""closingbell: end-of-day market data processing on Spark.

Vendor files for four markets (indices ``idx``, equities ``nse`` and ``bse``,
mutual funds ``mf``) are parsed into typed daily bars and instrument rows,
merged into a yearly archive, gap-filled on trading days, cleaned, and used
to compute first-in-first-out trade returns.  Every operator is a function
from DataFrames to DataFrames; jobs in :mod:`closingbell.plans` wire them to
tables and write their outputs.
"""
