"""Strict text-to-number parsing and finiteness tests as Spark expressions.

Spark's own casts are lenient in ways that change results: `'1d'` and `'1f'`
cast to 1.0, `'NaN'` and `'Infinity'` cast to non-finite doubles, and a
decimal text casts to an int by truncation in some modes. These helpers put
a regular-expression guard in front of `try_cast`, so only plain numbers get
through, and everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with at most one decimal point (at least one digit
# before any exponent), then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optional sign followed only by ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_INF = float("inf")


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c: Column) -> Column:
    """The value when it is finite, else null (NaN and infinities become null)."""
    return F.when(is_finite(c), c)


def strict_double(text: Column) -> Column:
    """Parse text as a plain decimal number; null otherwise or on overflow."""
    t = trim_ws(text)
    return finite_or_null(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def strict_year(text: Column) -> Column:
    """Parse text as a whole integer that fits an int; null otherwise."""
    t = trim_ws(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_date(text: Column) -> Column:
    """Parse YYYY-MM-DD text as a valid calendar date; null otherwise."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
