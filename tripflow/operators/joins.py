"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_dir

# Lookup tables with at most this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def within_rows(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    ``bound`` is an optional frame known to hold at least as many rows as
    ``df`` (for example the raw file a de-duplicated lookup came from).  It is
    counted first because counting a plain scan is cheap; ``df`` itself is
    counted only when that bound is not tight enough.
    """
    if bound is not None and bound.count() <= max_rows:
        return True
    return df.count() <= max_rows


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and Spark plans a shuffle
    join, with adaptive execution free to switch strategy at run time.
    """
    return F.broadcast(df) if within_rows(df, max_rows, bound) else df


def prepared_lookup(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """A lookup ready to join, and whether it is proven small enough to broadcast.

    When ``bound`` proves the size, ``df`` is returned as it is.  Otherwise
    ``df`` is computed once into the session's checkpoint folder (so counting
    it and joining it do not compute it twice, and the join reads stored rows
    if an executor is lost) and then counted.
    """
    if bound is not None and bound.count() <= max_rows:
        return df, True
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count() <= max_rows
