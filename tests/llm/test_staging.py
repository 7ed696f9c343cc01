"""Intermediate tables give back their disk."""

import time

from pyspark.sql import functions as F

from tripflow.llm.staging import staged, staged_meanwhile


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    # Spark deletes the files in the background.
    for _ in range(50):
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert counts.agg(F.sum("count")).first()[0] == 1000


def test_tables_staged_meanwhile_are_emptied(spark):
    with staged_meanwhile(spark) as meanwhile:
        rows = meanwhile(spark.range(100), "rows")
        total = staged(rows.agg(F.sum("id").alias("total")), "total")
    path = rows.inputFiles()[0].rsplit("/", 1)[0]
    assert spark.read.parquet(path).count() == 0
    assert total.first().total == 4950
