"""Numeric parsing and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Thousands separators, units and words
# such as NaN or inf do not parse.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Money is summed in this decimal type so totals do not depend on row order.
MONEY = "decimal(38,6)"


# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, including non-breaking spaces."""
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_plain_number(text: Column) -> Column:
    """The number a cell holds when, trimmed, it is a plain number; else null."""
    return plain_number(strip_space(text))


def plain_number(trimmed: Column) -> Column:
    """As :func:`parse_plain_number`, for text without white space around it."""
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def is_plain_number(text: Column) -> Column:
    return strip_space(text).rlike(PLAIN_NUMBER)


def nan_to_null(value: Column) -> Column:
    """NaN becomes null, so that checks and sums treat it as missing."""
    return F.when(~F.isnan(value), value)


def money(value: Column) -> Column:
    """A double amount as an exact decimal, with null for null and NaN."""
    return nan_to_null(value).cast(MONEY)


def money_sum(value: Column) -> Column:
    """Exact sum of non-missing amounts, 0 when none remain, as a decimal."""
    return F.coalesce(F.sum(money(value)), F.lit(0).cast(MONEY))
