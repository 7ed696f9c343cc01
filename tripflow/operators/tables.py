"""Writers and readers of stored Parquet tables.

Keyed upserts, insert-only merges and month replacement on plain Parquet.
Every rewrite is staged first: the rows are written to a staging folder of
the run and then copied into place, so a table is never overwritten while
it is being read and a lost executor only repeats the stage it was running.
One writer per table at a time is assumed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# The single partition of a table kept by ``replace_table``.
WHOLE = "_whole"
# Halves the files of tables with hashes as hexadecimal text, which Snappy leaves as long as they are.
COMPRESSION = "zstd"
# Staged rows that one task copies into a partitioned table, if there are so many.
ROWS_PER_TASK = 500_000


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet.

    ``merge_schema`` unions the columns of all files (for tables that widen,
    such as bronze); stored tables keep one schema and skip that pass.
    """
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path).drop(WHOLE)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def months_predicate(months: Iterable[tuple[int, int]], year: str = "year", month: str = "month") -> Column:
    """``(year, month)`` in the given set, as a predicate Spark can prune partitions with."""
    conds = [(F.col(year) == y) & (F.col(month) == m) for y, m in sorted(set(months))]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def without_keys(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``other``.

    Keys grow with the data but compress to very little, so by the size of
    its files Spark would send millions of them to every task.
    """
    return df.join(other.select(*key).hint("merge"), list(key), "left_anti")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder and return it read back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; new columns widen the table (read with mergeSchema)."""
    w = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=COMPRESSION)


def append_staged(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows of a staged table without shuffling them again; each partition is written by a few tasks."""
    tasks = math.ceil(df.count() / ROWS_PER_TASK) or 1
    df.coalesce(tasks).write.mode("append").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), hashes: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Replace a whole table (rebalanced by its partition columns, if any).

    Rows read from a table with the same partitions need no ``rebalance``.
    ``hashes`` names columns of lower-case hexadecimal hashes, which are
    rebalanced as bytes, half as long as their text.
    """
    if partition_by and rebalance:
        packed = df.withColumns({c: F.unhex(c) for c in hashes}).hint("rebalance", *partition_by)
        df = packed.withColumns({c: F.lower(F.hex(c)) for c in hashes})
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=COMPRESSION)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table, keeping its old rows until the new ones are written.

    A plain overwrite deletes first, so a failed write would lose the table.
    Here all rows are one partition, which Spark swaps when the write is
    complete.  ``df`` must have rows; read the table with ``read_table``.
    """
    overwrite_partitions(df.withColumn(WHOLE, F.lit(0)), path, [WHOLE], rebalance=False)


def append_whole(df: DataFrame, path: str) -> None:
    """Append rows to a table kept by ``replace_table``, or start one; without rows it still gets its columns."""
    df.write.mode("append").parquet(os.path.join(path, f"{WHOLE}=0"))


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    With ``rebalance`` rows are first rebalanced by the partition columns, so
    each partition is written by a few tasks of advisory size instead of by
    every task.  Tables partitioned by landing file skip it: a task already
    reads from one file.
    """
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path, compression=COMPRESSION)
    )


def replace_months(df: DataFrame, path: str, months: Iterable[tuple[int, int]], rebalance: bool = True) -> None:
    """Replace exactly the named (year, month) partitions of the table at ``path``.

    Months with rows in ``df`` are rewritten with them; a named month that has
    no rows any more is overwritten with an empty file, so it reads as empty.
    Rows outside the named months are dropped, never written.
    """
    spark = df.sparkSession
    months = sorted(set(months))
    if not months:
        return
    df = df.where(months_predicate(months))
    existing = read_table(spark, path)
    before = set()
    if existing is not None:
        before = {
            (r[0], r[1])
            for r in existing.where(months_predicate(months)).select("year", "month").distinct().collect()
        }
    overwrite_partitions(df, path, ["year", "month"], rebalance)
    after = {(r[0], r[1]) for r in df.select("year", "month").distinct().collect()}
    data_columns = [c for c in df.columns if c not in ("year", "month")]
    for y, m in sorted(before - after):
        _empty_folder(df.select(*data_columns), os.path.join(path, f"year={y}", f"month={m}"))


def _empty_folder(like: DataFrame, folder: str) -> None:
    like.sparkSession.createDataFrame([], like.schema).write.mode("overwrite").parquet(folder)


def replace_keys(df: DataFrame, path: str, column: str, keys: Iterable[str]) -> None:
    """Replace the named partitions of a table kept by ``column``; those without rows in ``df`` become empty."""
    overwrite_partitions(df, path, [column], rebalance=False)
    filled = {r[0] for r in df.select(column).distinct().collect()}
    for key in sorted(set(keys) - filled):
        _empty_folder(df.drop(column), os.path.join(path, f"{column}={key}"))
