"""Rounding and guarded arithmetic.

Reports round half-up. Money is summed as DECIMAL so totals are exact, and
Spark's ROUND on a DECIMAL is half-up; ratios and means are divided as DECIMAL
with enough places that the half-up rule sees the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.parse import col_of


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half-up to `places` digits and return a DOUBLE."""
    return F.round(col_of(c), places).cast("double")


def quotient(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den rounded half-up, once; NULL when den is 0 or NULL.

    The types leave the division 20 decimal places, so a quotient just below a tie stays below it.
    """
    d = col_of(den).cast("decimal(15,0)")
    return round_half_up(F.try_divide(col_of(num).cast("decimal(20,4)"), F.when(d != 0, d)), places)


def ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """scale * num / den of whole numbers, rounded half-up; NULL when den is 0 or NULL."""
    return quotient(col_of(num) * F.lit(scale), den, places)


def money_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """DECIMAL money divided by a count, rounded half-up; NULL when the count is 0."""
    return quotient(num, den, places)


def mean(c: Column | str, places: int) -> Column:
    """Aggregate: the mean of the values that aren't NULL (up to four decimals each), rounded half-up."""
    value = col_of(c).cast("decimal(20,4)")
    return quotient(F.sum(value), F.count(value), places)


def cents(c: Column | str) -> Column:
    """DECIMAL(12,2) money as a BIGINT number of cents (exact, for additive state)."""
    return (col_of(c) * 100).cast("bigint")
