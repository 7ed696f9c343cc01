"""The stored layers, derived from the raw tables as set-based plans.

Applying landing files one after another as upserts leaves, for every key,
the valid row of the last file that holds one; insert-only content keys keep
one row per distinct key.  Both results are computed here as single
aggregations over all files instead of a loop, which lets Spark spread any
number of files over the cluster.  The writing pipeline in
:mod:`tripflow.plans.lakehouse` stores the same frames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.contracts import AIR_QUALITY, TAXI_TRIPS, TAXI_ZONES, WEATHER, DatasetContract
from tripflow.operators.enrich import integrate_trips
from tripflow.operators.keys import first_per_key, latest_per_key
from tripflow.operators.validate import check_batch, valid_rows
from tripflow.sources.raw import read_raw


def checked(
    raw: DataFrame,
    contract: DatasetContract,
    parents: dict[str, DataFrame] | None = None,
    parent_bounds: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Validation result of delivered rows (see ``check_batch``)."""
    return check_batch(
        raw,
        contract,
        parents,
        null_rule_on_cleaned=contract.null_rule_on_cleaned,
        parent_bounds=parent_bounds,
    )


def stored_from_checked(chk: DataFrame, contract: DatasetContract) -> DataFrame:
    """The stored table after applying every file of ``chk`` in name order."""
    valid = valid_rows(chk)
    if contract.update_existing:
        return latest_per_key(valid, contract.key).select(*contract.stored_columns)
    if contract.generate_key:
        # A content key is a hash of the stored data columns, so rows that share
        # it are identical and any of them will do.  Grouping by the key and the
        # columns that queries filter on, not by all, lets Spark leave out of the
        # shuffle what a query does not use.  The hash is shuffled as bytes, half as
        # long as its text.
        valid = valid.withColumns({k: F.unhex(k) for k in contract.key})
        keys = [c for c in contract.stored_columns if c in {*contract.key, *contract.partition_columns, "tpep_pickup_datetime"}]
        others = [F.any_value(c).alias(c) for c in contract.stored_columns if c not in keys]
        stored = valid.groupBy(*keys).agg(*others).select(*contract.stored_columns)
        return stored.withColumns({k: F.lower(F.hex(k)) for k in contract.key})
    return first_per_key(valid, contract.key).select(*contract.stored_columns)


def checked_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked(read_raw(spark, data_dir, "taxi_zones"), TAXI_ZONES)


def checked_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked(read_raw(spark, data_dir, "weather"), WEATHER)


def checked_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked(read_raw(spark, data_dir, "air_quality"), AIR_QUALITY)


def checked_trips(spark: SparkSession, data_dir: str, zones: DataFrame | None = None, pickups: Column | None = None) -> DataFrame:
    """Checked trips; ``pickups`` limits the delivered rows that are read, by a condition on their pickup time."""
    if zones is None:
        zones = stored_zones(spark, data_dir)
    raw = read_raw(spark, data_dir, "taxi_trips")
    return checked(
        raw if pickups is None else raw.where(pickups),
        TAXI_TRIPS,
        {"taxi_zones": zones},
        {"taxi_zones": read_raw(spark, data_dir, "taxi_zones")},
    )


def stored_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_checked(checked_zones(spark, data_dir), TAXI_ZONES)


def stored_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_checked(checked_weather(spark, data_dir), WEATHER)


def stored_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_from_checked(checked_air(spark, data_dir), AIR_QUALITY)


def stored_trips(spark: SparkSession, data_dir: str, zones: DataFrame | None = None, pickups: Column | None = None) -> DataFrame:
    return stored_from_checked(checked_trips(spark, data_dir, zones, pickups), TAXI_TRIPS)


@dataclass(frozen=True)
class StoredLayers:
    zones: DataFrame
    weather: DataFrame
    air: DataFrame
    trips: DataFrame
    bounds: dict | None = None

    def gold(self) -> DataFrame:
        return integrate_trips(self.trips, self.zones, self.weather, self.air, bounds=self.bounds)


def stored_layers(spark: SparkSession, data_dir: str, pickups: Column | None = None) -> StoredLayers:
    zones = stored_zones(spark, data_dir)
    return StoredLayers(
        zones=zones,
        weather=stored_weather(spark, data_dir),
        air=stored_air(spark, data_dir),
        trips=stored_trips(spark, data_dir, zones, pickups),
        bounds={
            "zones": read_raw(spark, data_dir, "taxi_zones"),
            "weather": read_raw(spark, data_dir, "weather"),
            "air": read_raw(spark, data_dir, "air_quality"),
        },
    )


def gold_trips(spark: SparkSession, data_dir: str, pickups: Column | None = None) -> DataFrame:
    """The integrated trip table over the raw tables of ``data_dir``.

    A condition on ``tpep_pickup_datetime`` as ``pickups`` is applied to the
    delivered rows, where Parquet statistics can skip them.  Equal trips have
    equal pickups, so it leaves the other trips as they are.
    """
    return stored_layers(spark, data_dir, pickups).gold()
