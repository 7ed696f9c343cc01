"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import new_storage_root, shuffles_freed


def _stored(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: what follows reads stored rows, so a lost executor costs
    only the tasks it was running, and nothing upstream is computed twice.  The
    shuffle files behind it are deleted once it is written.
    """
    return _stored(df, new_storage_root(df.sparkSession, name))


@contextmanager
def staged_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``staged`` whose tables are emptied at the end of the block.

    What is read from them must be stored or counted inside the block.
    """
    paths = []

    def stage(df: DataFrame, name: str) -> DataFrame:
        paths.append(new_storage_root(spark, name))
        return _stored(df, paths[-1])

    yield stage
    for path in paths:
        spark.createDataFrame([], "nothing int").write.mode("overwrite").parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document with ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
