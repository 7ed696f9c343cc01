"""Global row numbers without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_range_order(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys``, adding ``part`` and ``place`` within it.

    Rows with equal keys may fall into several partitions, so a frequent key
    does not fill one task.  Store the result before using ``part`` and
    ``place``: they describe the partitions that this frame has now.
    """
    tie = F.monotonically_increasing_id()
    ordered = df.withColumn("_tie", tie).repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie")
    return ordered.drop("_tie").withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}
    )


def part_offsets(parts: DataFrame, amount: Column) -> DataFrame:
    """For each ``part``, the sum of ``amount`` over all earlier parts as ``offset``."""
    sizes = parts.groupBy("part").agg(F.sum(amount).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the job, so a single task is enough for the window.
    return F.broadcast(sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
