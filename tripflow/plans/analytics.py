"""Analytical queries over the integrated trip table and the stored layers.

Each ``*_of`` function is a DataFrame operator over a gold (or stored) frame;
the job of the same name without the suffix runs it over the raw tables of a
data folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.numeric import round_half_away, rounded_mean
from tripflow.functions.time import day_start, month_start, wall_clock_seconds
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.summaries import air_quality_band, period_change, summarize_trips
from tripflow.plans.layers import gold_trips, stored_air, stored_layers
from tripflow.sources.raw import read_raw


# First and end of the months that the trend covers.
TREND_MONTHS = (dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1))


def picked_up(start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a trip's pickup lies in [start, end)."""
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz"))


# ---------------------------------------------------------------- gold queries


def monthly_zone_demand_of(gold: DataFrame) -> DataFrame:
    """Trips per calendar month and pickup zone."""
    return gold.groupBy(
        month_start("tpep_pickup_datetime").alias("trip_month"), "pickup_zone"
    ).agg(F.count(F.lit(1)).alias("monthly_demand"))


def distance_by_weather_of(gold: DataFrame) -> DataFrame:
    """Mean trip distance per weather condition code, rounded to 2 decimals."""
    return gold.groupBy("coco").agg(rounded_mean("trip_distance").alias("avg_trip_distance"))


def demand_by_air_quality_of(gold: DataFrame) -> DataFrame:
    """Mean hourly trip count per air-quality band, as text with two decimals.

    The measurement is constant within an hour, so the band is decided once
    per hourly count.  ``format_number`` rounds half to even and adds
    thousands separators.
    """
    hourly = gold.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.max("air_quality_measurement").alias("m")
    )
    return (
        hourly.groupBy(air_quality_band("m").alias("air_quality_category"))
        .agg(F.avg("n").alias("avg"))
        .select("air_quality_category", F.format_number("avg", 2).alias("avg_hourly_demand"))
    )


def weather_variation_of(gold: DataFrame, min_hours: int = 30) -> DataFrame:
    """Zones whose mean hourly demand varies most across weather conditions.

    Per (zone, code) seen in at least ``min_hours`` hours, the mean hourly
    count; per zone with two or more distinct non-NULL codes, the mean, least,
    greatest and sample deviation of those means and deviation over mean.
    """
    hourly = gold.groupBy("pickup_zone", "coco", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        hourly.groupBy("pickup_zone", "coco")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("n").alias("a"))
        .where(F.col("hours") >= min_hours)
    )
    per_zone = pairs.groupBy("pickup_zone").agg(
        F.countDistinct("coco").alias("distinct_weather_types"),
        F.avg("a").alias("_mean"),
        F.min("a").alias("_min"),
        F.max("a").alias("_max"),
        F.stddev_samp("a").alias("_sd"),
    )
    return (
        per_zone.where(F.col("distinct_weather_types") > 1)
        .select(
            "pickup_zone",
            "distinct_weather_types",
            round_half_away("_mean").alias("baseline_avg_trips"),
            round_half_away("_min").alias("min_weather_avg"),
            round_half_away("_max").alias("max_weather_avg"),
            round_half_away("_sd").alias("weather_stddev"),
            F.round(F.col("_sd") / F.col("_mean"), 4).alias("weather_variation_score"),
        )
        .orderBy(F.col("weather_variation_score").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last())
    )


def weather_variation_year_of(gold: DataFrame, year: int = 2024, min_hours: int = 5) -> DataFrame:
    """The weather-variation ranking over one year's trips (pruned on ``year``)."""
    return weather_variation_of(gold.where(F.col("year") == year), min_hours)


def peak_hours_of(gold: DataFrame) -> DataFrame:
    """Busiest hour of each weekday (1 = Sunday); every tied hour is kept."""
    counts = gold.groupBy(
        F.dayofweek("tpep_pickup_datetime").alias("day"), F.hour("tpep_pickup_datetime").alias("peak_hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    top = F.max("n").over(Window.partitionBy("day"))
    return (
        counts.withColumn("_top", top)
        .where(F.col("n") == F.col("_top"))
        .select("peak_hour", "day")
        .orderBy("day", "peak_hour")
    )


def monthly_trend_of(
    gold: DataFrame,
    start: dt.datetime = TREND_MONTHS[0],
    end: dt.datetime = TREND_MONTHS[1],
) -> DataFrame:
    """Monthly totals in [start, end) with the previous month's total and change.

    The range is also stated on the ``year`` partition column so that a
    stored, partitioned gold table is pruned.
    """
    years = F.col("year").between(start.year, end.year)
    counts = (
        gold.where(years & picked_up(start, end))
        .groupBy(month_start("tpep_pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    return (
        period_change(counts, "month", "total_trips", "prev_month_trips")
        .select("total_trips", "month", "prev_month_trips", "net_change")
        .orderBy("month")
    )


def zone_monthly_trend_of(gold: DataFrame) -> DataFrame:
    """Per pickup zone: monthly totals, the zone's previous month total and change."""
    counts = gold.groupBy("pickup_zone", month_start("tpep_pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("monthly_demand")
    )
    return period_change(
        counts, "trip_month", "monthly_demand", "prev_month_demand", partition_by=["pickup_zone"]
    ).select("pickup_zone", "trip_month", "monthly_demand", "prev_month_demand", "net_change")


def zone_pair_flows_of(gold: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per (pickup zone, dropoff zone)."""
    return gold.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_mean("trip_distance").alias("avg_trip_distance"),
        rounded_mean("fare_amount").alias("avg_fare"),
    )


def daily_borough_mobility_of(gold: DataFrame) -> DataFrame:
    """Trip measures per pickup day and pickup borough."""
    return summarize_trips(gold, [day_start("tpep_pickup_datetime").alias("day"), "pickup_borough"])


# ------------------------------------------------------- stored-trip queries


def _trips_with_borough(trips: DataFrame, zones: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    lookup = zones.select(F.col("location_id").alias("_zid"), "borough", "zone")
    return trips.join(bounded_broadcast(lookup, bound=bound), F.col("pu_location_id") == F.col("_zid"), "inner")


def trips_by_borough_of(trips: DataFrame, zones: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Stored trips with a known pickup zone, counted per borough."""
    return _trips_with_borough(trips, zones, bound).groupBy("borough").agg(F.count(F.lit(1)).alias("count"))


def fare_by_borough_of(trips: DataFrame, zones: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Unrounded mean fare per pickup borough."""
    return (
        _trips_with_borough(trips, zones, bound)
        .groupBy("borough")
        .agg(F.avg("fare_amount").alias("avg_fare_amount"))
    )


def duration_by_day_of(trips: DataFrame, zones: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Mean wall-clock trip duration in whole seconds per pickup day."""
    seconds = wall_clock_seconds("tpep_dropoff_datetime") - wall_clock_seconds("tpep_pickup_datetime")
    return (
        _trips_with_borough(trips, zones, bound)
        .groupBy(day_start("tpep_pickup_datetime").alias("date"))
        .agg(F.avg(seconds).alias("avg_duration_sec"))
    )


def zone_weather_counts_of(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    strategy: str = "broadcast",
    bounds: dict | None = None,
) -> DataFrame:
    """Stored trips per (zone name, weather code), inner-joined to zones and weather.

    ``strategy`` is "broadcast" (lookups broadcast after a size check) or
    "shuffle" (sort-merge joins); both give the same rows.
    """
    bounds = bounds or {}
    z = zones.select(F.col("location_id").alias("_zid"), "zone")
    w = weather.select(
        F.col("year").alias("_wy"),
        F.col("month").alias("_wm"),
        F.col("day").alias("_wd"),
        F.col("hour").alias("_wh"),
        "coco",
    )
    if strategy == "broadcast":
        z = bounded_broadcast(z, bound=bounds.get("zones"))
        w = bounded_broadcast(w, bound=bounds.get("weather"))
    elif strategy == "shuffle":
        z = z.hint("merge")
        w = w.hint("merge")
    else:
        raise ValueError(f"Unknown join strategy: {strategy}")
    p = F.col("tpep_pickup_datetime")
    t = trips.select(
        "pu_location_id",
        F.year(p).alias("_ty"),
        F.month(p).alias("_tm"),
        F.dayofmonth(p).alias("_td"),
        F.hour(p).alias("_th"),
    )
    # Counted before the joins, so that a busy zone sends a row per hour, not per trip.
    t = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("trips"))
    joined = t.join(z, F.col("pu_location_id") == F.col("_zid"), "inner").join(
        w,
        (F.col("_ty") == F.col("_wy"))
        & (F.col("_tm") == F.col("_wm"))
        & (F.col("_td") == F.col("_wd"))
        & (F.col("_th") == F.col("_wh")),
        "inner",
    )
    return joined.groupBy("zone", "coco").agg(F.sum("trips").alias("total_trips"))


def distinct_parameters_of(air: DataFrame) -> DataFrame:
    """Distinct (pollutant, unit) pairs of the stored air-quality table."""
    return air.select("parameter_name", "units_of_measure").distinct()


# ----------------------------------------------------------------------- jobs


def monthly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_zone_demand_of(gold_trips(spark, data_dir))


def distance_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_by_weather_of(gold_trips(spark, data_dir))


def demand_by_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_air_quality_of(gold_trips(spark, data_dir))


def weather_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_variation_of(gold_trips(spark, data_dir))


def weather_variation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    year = picked_up(dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    return weather_variation_year_of(gold_trips(spark, data_dir, year))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours_of(gold_trips(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend_of(gold_trips(spark, data_dir, picked_up(*TREND_MONTHS)))


def zone_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_monthly_trend_of(gold_trips(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_flows_of(gold_trips(spark, data_dir))


def daily_borough_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_borough_mobility_of(gold_trips(spark, data_dir))


def trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_layers(spark, data_dir)
    return trips_by_borough_of(s.trips, s.zones, read_raw(spark, data_dir, "taxi_zones"))


def fare_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_layers(spark, data_dir)
    return fare_by_borough_of(s.trips, s.zones, read_raw(spark, data_dir, "taxi_zones"))


def duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_layers(spark, data_dir)
    return duration_by_day_of(s.trips, s.zones, read_raw(spark, data_dir, "taxi_zones"))


def zone_weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_layers(spark, data_dir)
    return zone_weather_counts_of(s.trips, s.zones, s.weather, "broadcast", s.bounds)


def zone_weather_counts_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_layers(spark, data_dir)
    return zone_weather_counts_of(s.trips, s.zones, s.weather, "shuffle")


def distinct_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_parameters_of(stored_air(spark, data_dir))
