"""Column helpers for operators built from SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, also where `use` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def positions(size: Column) -> Column:
    """The numbers from 0 to size - 1."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
