"""Cleaning and checked conversion of delivered text.

Every converter returns NULL for a value that does not convert; callers flag
a row as invalid when the cleaned input was non-NULL but the result is NULL.
All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.

Converters are meant to be applied to column references (for example in a
projection after ``clean_text``) so that each input expression is computed
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text markers that mean "no value" once the text is trimmed (exact case).
NULL_MARKERS = ("", "NA", "N/A", "NULL")

_INT_MIN = -2147483648
_INT_MAX = 2147483647
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim spaces at both ends, then turn the null markers into NULL."""
    trimmed = F.btrim(_col(c), F.lit(" "))
    return F.when(~trimmed.isin(*NULL_MARKERS), trimmed)


def finite_double(d: str | Column) -> Column:
    """A double, or NULL for NaN and infinities."""
    d = _col(d)
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def text_to_double(c: str | Column) -> Column:
    """Text to double; NULL when the text is not a finite number."""
    return finite_double(_col(c).try_cast("double"))


def double_to_int(d: str | Column) -> Column:
    """Drop the fractional part of a finite double; NULL outside the int range."""
    d = _col(d)
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when((t >= _INT_MIN) & (t <= _INT_MAX), t.cast("int"))


def text_to_int(c: str | Column) -> Column:
    """Text to int, dropping a fractional part ('3.0' and '7.6' give 3 and 7).

    Values outside the int range, NaN and infinities give NULL.
    """
    return double_to_int(text_to_double(c))


def text_to_date(c: str | Column) -> Column:
    """Text in yyyy-MM-dd to a date; impossible dates give NULL."""
    s = _col(c)
    return F.when(s.rlike(_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
