"""Reports over the ingestion run log.

Every logged row counts, including rows logged twice.  Each report is a
small aggregate or an ordered selection of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numeric import round_half_away, rounded_mean
from tripflow.sources.raw import read_raw


def failures_by_dataset_of(log: DataFrame) -> DataFrame:
    """Total validation failures per dataset, highest first."""
    return (
        log.groupBy("dataset_name")
        .agg(F.sum("validation_failures").alias("total_validation_failures"))
        .orderBy(F.col("total_validation_failures").desc(), "dataset_name")
    )


def slowest_datasets_of(log: DataFrame) -> DataFrame:
    """Mean seconds of successful runs per dataset, slowest first."""
    return (
        log.where(F.col("status") == "success")
        .groupBy("dataset_name")
        .agg(rounded_mean("execution_time_seconds").alias("avg_execution_time_seconds"))
        .orderBy(F.col("avg_execution_time_seconds").desc(), "dataset_name")
    )


def rejects_per_run_of(log: DataFrame) -> DataFrame:
    """Rows read and rejected in every run, in time order."""
    return log.select("ingestion_timestamp", "dataset_name", "processed_records", "rejected_records").orderBy(
        "ingestion_timestamp"
    )


def runtime_trend_of(log: DataFrame) -> DataFrame:
    """Run time of every run, by dataset then time."""
    return log.select("ingestion_timestamp", "dataset_name", "execution_time_seconds").orderBy(
        "dataset_name", "ingestion_timestamp"
    )


def run_summary_of(log: DataFrame) -> DataFrame:
    """Every run with its counters and status, seconds rounded, in time order."""
    return log.select(
        "ingestion_timestamp",
        "dataset_name",
        "schema_version",
        "processed_records",
        "inserted_records",
        "duplicate_records",
        "rejected_records",
        "validation_failures",
        round_half_away("execution_time_seconds").alias("execution_time_seconds"),
        "status",
    ).orderBy("ingestion_timestamp")


def failed_runs_of(log: DataFrame) -> DataFrame:
    """Failed runs with their error text, in time order."""
    return (
        log.where(F.col("status") == "failed")
        .select("ingestion_timestamp", "dataset_name", "error_message")
        .orderBy("ingestion_timestamp")
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "run_log")


def failures_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures_by_dataset_of(_log(spark, data_dir))


def slowest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_datasets_of(_log(spark, data_dir))


def rejects_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects_per_run_of(_log(spark, data_dir))


def runtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return runtime_trend_of(_log(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_summary_of(_log(spark, data_dir))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_runs_of(_log(spark, data_dir))


def gold_refresh_log_of(log: DataFrame) -> DataFrame:
    """Every refresh of gold with the number of months it rewrote (NULL for all), in time order."""
    known = F.filter("affected_partitions", lambda p: p["year"].isNotNull() & p["month"].isNotNull())
    months = F.array_distinct(F.transform(known, lambda p: F.struct(p["year"], p["month"])))
    count = F.when(F.col("affected_partitions").isNotNull(), F.size(months).cast("long"))
    columns = ["run_id", "started_at", "refresh_type", count.alias("refreshed_months"), "execution_time_seconds"]
    return log.select(*columns).orderBy("started_at")


def gold_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_refresh_log_of(read_raw(spark, data_dir, "refresh_log"))
