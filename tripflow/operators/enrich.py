"""Enrichment of stored trips into the integrated ("gold") trip table.

All joins are equi-joins on lookups whose size does not grow with the trip
table: the zone list, one weather row per hour and one air-quality mean per
hour.  Each lookup is broadcast after its row count is checked, so the trip
table is scanned once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import hour_start
from tripflow.operators.joins import DEFAULT_BROADCAST_ROWS, prepared_lookup, within_rows

# Air-quality readings that describe the city: this state and its five counties.
CITY_STATE = "New York"
CITY_COUNTIES = ("New York", "Kings", "Queens", "Bronx", "Richmond")

WEATHER_COLUMNS = ("temp", "rhum", "prcp", "coco", "humidity")


def city_readings(air: DataFrame) -> DataFrame:
    """Readings from the city's monitors (state and county compared after trimming)."""
    return air.where(
        (F.trim(F.col("state_name")) == F.lit(CITY_STATE))
        & F.trim(F.col("county_name")).isin(*CITY_COUNTIES)
    )


def hourly_air_quality(air: DataFrame) -> DataFrame:
    """Hourly mean reading and index over city monitors; all pollutants together."""
    return (
        city_readings(air)
        .groupBy(hour_start("observation_timestamp").alias("air_quality_hour"))
        .agg(
            F.avg("sample_measurement").alias("air_quality_measurement"),
            F.avg(F.col("aqi").cast("double")).alias("air_quality_aqi"),
        )
    )


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def with_zones(
    trips: DataFrame, zones: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Add pickup and dropoff zone and borough; unknown ids give NULL."""
    lookup = zones.select("location_id", "zone", "borough")
    small = within_rows(lookup, max_rows, bound)
    pickup = lookup.select(
        F.col("location_id").alias("_pu_id"),
        F.col("zone").alias("pickup_zone"),
        F.col("borough").alias("pickup_borough"),
    )
    dropoff = lookup.select(
        F.col("location_id").alias("_do_id"),
        F.col("zone").alias("dropoff_zone"),
        F.col("borough").alias("dropoff_borough"),
    )
    out = trips.join(_maybe_broadcast(pickup, small), F.col("pu_location_id") == F.col("_pu_id"), "left")
    out = out.join(_maybe_broadcast(dropoff, small), F.col("do_location_id") == F.col("_do_id"), "left")
    return out.drop("_pu_id", "_do_id")


def with_weather(
    trips: DataFrame, weather: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Add the weather of the pickup hour, matched on year, month, day and hour.

    Stored weather holds one row per local date and hour, so a trip matches at
    most one row even on days when the clock changes.
    """
    lookup = weather.select(
        F.col("year").alias("_wy"),
        F.col("month").alias("_wm"),
        F.col("day").alias("_wd"),
        F.col("hour").alias("_wh"),
        *WEATHER_COLUMNS,
    )
    lookup = _maybe_broadcast(lookup, within_rows(lookup, max_rows, bound))
    ph = F.col("pickup_hour")
    cond = (
        (F.year(ph) == F.col("_wy"))
        & (F.month(ph) == F.col("_wm"))
        & (F.dayofmonth(ph) == F.col("_wd"))
        & (F.hour(ph) == F.col("_wh"))
    )
    return trips.join(lookup, cond, "left").drop("_wy", "_wm", "_wd", "_wh")


def with_air_quality(
    trips: DataFrame, air_hourly: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Add the hourly city air-quality means of the pickup hour.

    The hourly series grows with the number of hours, not with readings;
    when the raw readings alone do not prove it small, it is computed once
    and counted before it is broadcast.
    """
    lookup, small = prepared_lookup(air_hourly, max_rows, bound)
    lookup = _maybe_broadcast(lookup, small)
    return trips.join(lookup, F.col("pickup_hour") == F.col("air_quality_hour"), "left").drop("air_quality_hour")


GOLD_EXTRA_COLUMNS = (
    "pickup_hour",
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "dropoff_borough",
    "temp",
    "rhum",
    "prcp",
    "coco",
    "humidity",
    "air_quality_measurement",
    "air_quality_aqi",
)


def integrate_trips(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bounds: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Gold rows: one per stored trip, with zones, weather and city air quality.

    ``air`` is the stored air-quality table; it is reduced to hourly means
    before the join.  Unmatched lookups leave NULLs; no trip is lost or
    repeated because every lookup is unique on its join key.  ``bounds``
    optionally maps "zones", "weather" and "air" to frames with at least as
    many rows as the lookup (such as the raw inputs), to prove a lookup small
    without computing it twice.
    """
    bounds = bounds or {}
    base = trips.withColumn("pickup_hour", hour_start("tpep_pickup_datetime"))
    out = with_zones(base, zones, max_rows, bounds.get("zones"))
    out = with_weather(out, weather, max_rows, bounds.get("weather"))
    out = with_air_quality(out, hourly_air_quality(air), max_rows, bounds.get("air"))
    return out.select(*trips.columns, *GOLD_EXTRA_COLUMNS)
