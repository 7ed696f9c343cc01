"""Keyed de-duplication.

Both operators are aggregations, so Spark combines rows map-side before the
shuffle: a key that holds a large share of all rows is reduced per task
first and never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: str = "source_file") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    With landing-file names as ``order`` this is "the last file wins", the
    result of applying the files one after another as upserts.  Rows of one
    file that share a key are ordered by their remaining values, so the
    survivor is deterministic.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c != order]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col(f"_latest.{c}").alias(c) for c in [order] + rest])


def first_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key: the greatest remaining values, a deterministic survivor.

    For content keys every survivor carries the same data values.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    pick = F.max(F.struct(*[F.col(c) for c in rest])).alias("_pick")
    return df.groupBy(*key).agg(pick).select(*key, *[F.col(f"_pick.{c}").alias(c) for c in rest])
