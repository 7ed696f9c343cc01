"""Replay and backfill batches derived from stored or delivered data.

These jobs make new landing batches from existing data: a shifted sample of
trips, the next day of weather and the next day of air-quality readings.
Each batch is written as one new landing file (a folder of part files) and
returned.  Scalars such as the latest pickup are single values read on the
driver; the rows themselves never leave the cluster.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.contracts import TAXI_TRIPS, WEATHER
from tripflow.operators.sampling import keyed_sample
from tripflow.operators.tables import stage
from tripflow.plans.lakehouse import Lakehouse
from tripflow.plans.layers import stored_trips, stored_weather
from tripflow.sources.raw import read_raw

SAMPLE_FRACTION = 0.10
SAMPLE_SEED = 42
REPEAT_FRACTION = 0.02
REPEAT_SEED = 43
FARE_FACTOR = 1.05
SHIFT_EXTRA_SECONDS = 3600


def seeded_sample_of(trips: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable Bernoulli sample of stored trips by their content key."""
    return keyed_sample(trips, "_record_id", fraction, seed)


def seeded_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeded_sample_of(stored_trips(spark, data_dir)).select(*TAXI_TRIPS.stored_columns)


def _landing(spark: SparkSession, dataset: str, name: str) -> str:
    return os.path.join(Lakehouse.fresh(spark).root, "landing", dataset, name)


def replay_shifted_of(delivered: DataFrame, staging: str) -> DataFrame:
    """A 10% sample moved to start an hour after the latest pickup, fares +5%,
    plus a 2% sample of unchanged rows (``origin`` tells them apart).

    Samples use Spark's seeded per-row random numbers; the sampled rows are
    staged once so that every later step sees the same sample.
    """
    cols = [c for c in delivered.columns if c != "source_file"]
    flagged = delivered.select(
        *cols,
        (F.rand(SAMPLE_SEED) < SAMPLE_FRACTION).alias("_a"),
        (F.rand(REPEAT_SEED) < REPEAT_FRACTION).alias("_b"),
    )
    latest = delivered.agg(F.max("tpep_pickup_datetime")).first()[0]
    sampled = stage(flagged.where(F.col("_a") | F.col("_b")), staging)
    earliest = sampled.where(F.col("_a")).agg(F.min("tpep_pickup_datetime")).first()[0]
    if latest is None or earliest is None:
        shift = 0
    else:
        shift = int((latest - earliest).total_seconds()) + SHIFT_EXTRA_SECONDS
    delta = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(shift))
    shifted = sampled.where(F.col("_a")).select(
        *[
            (F.col(c) + delta).alias(c)
            if c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
            else (F.col(c) * F.lit(FARE_FACTOR)).alias(c)
            if c == "fare_amount"
            else F.col(c)
            for c in cols
        ],
        F.lit("shifted").alias("origin"),
    )
    repeats = sampled.where(F.col("_b")).select(*cols, F.lit("repeat").alias("origin"))
    return shifted.unionByName(repeats)


def replay_shifted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
    landing = _landing(spark, "taxi_trips", f"replay_{stamp}.parquet")
    out = replay_shifted_of(read_raw(spark, data_dir, "taxi_trips"), landing + "_staging")
    out.drop("origin").write.mode("errorifexists").parquet(landing)
    return out


def roll_forward_weather_of(weather: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """The latest 24 stored hours moved one day on, with a humidity reading in [20, 100)."""
    latest = weather.agg(F.max("observation_timestamp")).first()[0]
    if latest is None:
        return weather.limit(0)
    since = latest - dt.timedelta(hours=23)
    moved = F.col("observation_timestamp") + F.make_dt_interval(F.lit(1))
    out = weather.where(F.col("observation_timestamp") >= F.lit(since).cast("timestamp_ntz")).withColumn(
        "observation_timestamp", moved
    )
    ts = F.col("observation_timestamp")
    out = out.withColumns(
        {
            "year": F.year(ts),
            "month": F.month(ts),
            "day": F.dayofmonth(ts),
            "hour": F.hour(ts),
            "humidity": F.lit(20.0) + F.rand(seed) * F.lit(80.0),
        }
    )
    return out.select(*WEATHER.stored_columns)


def roll_forward_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, "weather", "weather_rollforward.csv")
    out = stage(roll_forward_weather_of(stored_weather(spark, data_dir)), landing + "_staging")
    out.drop("observation_timestamp").write.option("header", "true").csv(landing)
    return out


def roll_forward_air_quality_of(delivered: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows of the latest local date copied one day on, with an index value 0-150."""
    cols = [c for c in delivered.columns if c != "source_file"]
    latest = delivered.agg(F.max("date_local")).first()[0]
    if latest is None:
        return delivered.select(*cols).limit(0)

    def next_day(c: str):
        d = F.try_to_date(F.col(c), "yyyy-MM-dd")
        return F.date_format(F.date_add(d, 1), "yyyy-MM-dd")

    out = delivered.where(F.col("date_local") == F.lit(latest)).select(
        *[
            next_day(c).alias(c)
            if c in ("date_local", "date_gmt")
            else F.floor(F.rand(seed) * F.lit(151)).cast("int").cast("string").alias(c)
            if c == "aqi"
            else F.col(c)
            for c in cols
        ]
    )
    if "aqi" not in cols:
        out = out.withColumn("aqi", F.floor(F.rand(seed) * F.lit(151)).cast("int").cast("string"))
    return out


def roll_forward_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, "air_quality", "hourly_rollforward.csv")
    out = stage(roll_forward_air_quality_of(read_raw(spark, data_dir, "air_quality")), landing + "_staging")
    out.write.option("header", "true").csv(landing)
    return out
