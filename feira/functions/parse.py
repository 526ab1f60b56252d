"""Parsing of raw text columns.

Every raw column arrives as a string. These helpers turn text into typed
values with strict rules and never raise: anything that does not follow the
expected form becomes NULL, so bad rows are visible and countable instead of
failing a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money text: optional minus, digits, optionally a dot and one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Integer text: optional sign and digits (surrounding blanks are tolerated by the cast).
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# Zoneless timestamp text, exactly 'yyyy-MM-dd HH:mm:ss' with in-range clock fields.
TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
# Leading and trailing white space: space, tab, CR, LF.
EDGE_WS_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"

MONEY_TYPE = "decimal(12,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.regexp_replace(col_of(c), EDGE_WS_PATTERN, "")


def strip_to_null(c: Column | str) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def money(c: Column | str) -> Column:
    """Parse money text into DECIMAL(12,2); invalid forms (decimal comma, empty, letters) give NULL."""
    c = col_of(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE))


def integer(c: Column | str) -> Column:
    """Parse integer text into INT; anything that is not an integer (or overflows) gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into TIMESTAMP_NTZ; other forms and impossible dates give NULL.

    The type has no zone, so the result does not depend on that of the session.
    """
    c = col_of(c)
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def is_decimal_text(c: Column | str) -> Column:
    """True when text is a plain decimal number: optional sign, digits, optional dot and digits."""
    return col_of(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
