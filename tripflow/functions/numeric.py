"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact means of measured values (up to 9 decimals).
EXACT_DECIMAL = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 2.445 gives
    2.45 as written.
    """
    return F.round(_col(c), scale)


def rounded_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean rounded to ``scale`` decimals, halves away from zero, as a double.

    The mean is taken in decimal arithmetic so that a mean that is exactly
    halfway in decimal (2.445) is not pushed below the half by binary
    floating-point error.  NULLs are ignored.  A group holding a value that no
    decimal can take (NaN, infinite or very large) gets its plain double mean.
    """
    value, exact = _col(c), _col(c).try_cast(EXACT_DECIMAL)
    all_fit = F.count(value) == F.count(exact)
    mean = F.when(all_fit, F.round(F.try_avg(exact), scale).cast("double"))
    return F.coalesce(mean, F.round(F.avg(value.cast("double")), scale))
