"""Means over unusual values, and the tables that audits write."""

import math

from tripflow.functions.numeric import rounded_mean
from tripflow.plans import storage_jobs
from tripflow.plans.lakehouse import Lakehouse

ROWS = [("plain", 2.44), ("plain", 2.45), ("plain", None), ("nan", 1.0), ("nan", math.nan), ("large", 1e30), ("large", 3e30), ("none", None)]
MEANS = {"plain": 2.45, "large": 2e30, "none": None}


def _check(found):
    assert math.isnan(found.pop("nan"))
    assert found == MEANS


def test_means_count_every_value_but_null(spark):
    df = spark.createDataFrame(ROWS, "k string, v double")
    _check({r.k: r.m for r in df.groupBy("k").agg(rounded_mean("v").alias("m")).collect()})


def test_batch_counters_reach_the_run_log(spark, sf0001):
    lake = Lakehouse.fresh(spark)
    counters = storage_jobs.ingest_batch_counters(spark, sf0001, lake)
    log = spark.read.parquet(lake.run_log)
    columns = ["dataset_name", "source_file", "processed_records", "inserted_records"]
    assert sorted(log.select(*columns).collect()) == sorted(counters.select(*columns).collect())
    assert log.where("status <> 'success' OR execution_time_seconds <= 0 OR ingestion_timestamp IS NULL").isEmpty()
