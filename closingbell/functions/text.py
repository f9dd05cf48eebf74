"""Field access, null sentinels, number and date parsing for vendor text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closingbell.schemas import EXACT, PRICE


def fields(line: Column | str, sep: str) -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, re.escape(sep), -1)


def field(arr: Column, n: int) -> Column:
    """Field ``n`` counted from 1 (negative counts from the end); NULL if absent."""
    return F.try_element_at(arr, F.lit(n))


def csv_fields(line: Column | str, n_fields: int, sep: str = ",") -> Column:
    """Quote-aware split into a struct ``f1..fN`` of strings.

    Double quotes group a field and are removed; a doubled quote inside them
    is a quote.  Empty fields are NULL.
    """
    col = F.col(line) if isinstance(line, str) else line
    schema = ", ".join(f"f{i} STRING" for i in range(1, n_fields + 1))
    return F.from_csv(col, schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def blank_to_null(c: Column, *sentinels: str) -> Column:
    """NULL for an empty field or any of the given sentinels."""
    cond = (c == "")
    for s in sentinels:
        cond = cond | (c == s)
    return F.when(c.isNull() | cond, F.lit(None).cast(T.StringType())).otherwise(c)


def to_decimal(c: Column, dtype: T.DecimalType = PRICE) -> Column:
    """Exact decimal of a number field, NULL if it is not a number."""
    return c.try_cast(dtype)


def is_number(c: Column) -> Column:
    """True when the field parses as a decimal number."""
    return c.try_cast(EXACT).isNotNull()


def to_long(c: Column) -> Column:
    """Integer of a field, NULL if it is not one."""
    return c.try_cast(T.LongType())


def parse_date(c: Column, fmt: str) -> Column:
    """Date in the given Spark pattern; month names match in any case; NULL if invalid."""
    return F.try_to_date(c, fmt)
