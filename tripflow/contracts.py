"""Declarative contracts of the four landing datasets.

A contract names the delivered columns with their target names and types,
the key, the quality rules, the foreign keys, how the observation time is
derived and how the stored table is partitioned.  The validation, keying and
merge operators are driven entirely by these objects, so a new dataset is a
new contract, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnSpec:
    """One delivered column: its source name, target name and Spark type.

    A column that is not ``stored`` only serves to derive others.
    """

    source: str
    type: str = "string"
    target: str | None = None
    optional: bool = False
    stored: bool = True

    @property
    def name(self) -> str:
        return self.target or self.source


@dataclass(frozen=True)
class Reference:
    """Foreign key: ``column`` must be NULL or a value of the parent's column."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TimestampSpec:
    """How the observation timestamp is derived.

    ``components`` builds it from year, month, day and hour columns;
    ``concat`` joins a date column and an ``HH:mm`` time column;
    ``pattern`` reads one text column by ``pattern``, a Spark datetime pattern
    of local time without a zone, down to microseconds.
    """

    target: str
    mode: str
    columns: tuple[str, ...]
    pattern: str | None = None


@dataclass(frozen=True)
class DatasetContract:
    """All that ingestion needs to know about a dataset.

    ``null_rule_on_cleaned`` reports a missing key part only when its cleaned
    text is missing; otherwise a value that does not convert counts as missing
    too.
    """

    name: str
    format: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    generate_key: bool = False
    update_existing: bool = True
    not_null: tuple[str, ...] = ()
    ranges: dict = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    timestamp: TimestampSpec | None = None
    partition_source: str | None = None
    partition_columns: tuple[str, ...] = ()
    schema_version: int = 1
    null_rule_on_cleaned: bool = False

    @property
    def target_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def source_names(self) -> list[str]:
        return [c.source for c in self.columns]

    @property
    def stored_columns(self) -> list[str]:
        """Columns of the stored (silver) table, in order."""
        cols = [c.name for c in self.columns if c.stored]
        if self.generate_key:
            cols += list(self.key)
        if self.timestamp is not None:
            cols.append(self.timestamp.target)
        cols += list(self.partition_columns)
        return cols

    def validate_names(self) -> None:
        import re

        for c in self.columns:
            if not re.fullmatch(r"[a-z][a-z0-9_]*", c.name):
                raise ValueError(
                    f"Invalid target column name '{c.name}' for source column '{c.source}'"
                )


def _cols(*specs) -> tuple[ColumnSpec, ...]:
    return tuple(specs)


TAXI_TRIPS = DatasetContract(
    name="taxi_trips",
    format="parquet",
    columns=_cols(
        ColumnSpec("VendorID", "int", "vendor_id"),
        ColumnSpec("tpep_pickup_datetime", "timestamp_ntz"),
        ColumnSpec("tpep_dropoff_datetime", "timestamp_ntz"),
        ColumnSpec("passenger_count", "int"),
        ColumnSpec("trip_distance", "double"),
        ColumnSpec("RatecodeID", "int", "ratecode_id"),
        ColumnSpec("store_and_fwd_flag", "string"),
        ColumnSpec("PULocationID", "int", "pu_location_id"),
        ColumnSpec("DOLocationID", "int", "do_location_id"),
        ColumnSpec("payment_type", "int"),
        ColumnSpec("fare_amount", "double"),
        ColumnSpec("extra", "double"),
        ColumnSpec("mta_tax", "double"),
        ColumnSpec("tip_amount", "double"),
        ColumnSpec("tolls_amount", "double"),
        ColumnSpec("improvement_surcharge", "double"),
        ColumnSpec("total_amount", "double"),
        ColumnSpec("congestion_surcharge", "double"),
        ColumnSpec("Airport_fee", "double", "airport_fee"),
    ),
    key=("_record_id",),
    generate_key=True,
    update_existing=False,
    not_null=("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ranges={"passenger_count": (0, None), "trip_distance": (0, None)},
    references=(
        Reference("pu_location_id", "taxi_zones", "location_id"),
        Reference("do_location_id", "taxi_zones", "location_id"),
    ),
    partition_source="tpep_pickup_datetime",
    partition_columns=("year", "month"),
)

TAXI_ZONES = DatasetContract(
    name="taxi_zones",
    format="csv",
    columns=_cols(
        ColumnSpec("LocationID", "int", "location_id"),
        ColumnSpec("Borough", "string", "borough"),
        ColumnSpec("Zone", "string", "zone"),
        ColumnSpec("service_zone", "string"),
    ),
    key=("location_id",),
    null_rule_on_cleaned=True,
)

_WEATHER_MEASURES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "cldc", "coco")

WEATHER = DatasetContract(
    name="weather",
    format="csv",
    columns=_cols(
        ColumnSpec("year", "int"),
        ColumnSpec("month", "int"),
        ColumnSpec("day", "int"),
        ColumnSpec("hour", "int"),
        *[
            spec
            for m in _WEATHER_MEASURES
            for spec in (
                ColumnSpec(m, "int" if m == "coco" else "double"),
                ColumnSpec(f"{m}_source", "string"),
            )
        ],
        ColumnSpec("humidity", "double", optional=True),
    ),
    key=("year", "month", "day", "hour"),
    not_null=("observation_timestamp",),
    ranges={"rhum": (0, 100), "prcp": (0, None), "snwd": (0, None)},
    timestamp=TimestampSpec("observation_timestamp", "components", ("year", "month", "day", "hour")),
    null_rule_on_cleaned=True,
)

AIR_QUALITY = DatasetContract(
    name="air_quality",
    format="csv",
    columns=_cols(
        ColumnSpec("state_code"),
        ColumnSpec("county_code"),
        ColumnSpec("site_num"),
        ColumnSpec("parameter_code"),
        ColumnSpec("poc", "int"),
        ColumnSpec("latitude", "double"),
        ColumnSpec("longitude", "double"),
        ColumnSpec("datum"),
        ColumnSpec("parameter_name"),
        ColumnSpec("date_local", "date"),
        ColumnSpec("time_local"),
        ColumnSpec("date_gmt", "date"),
        ColumnSpec("time_gmt"),
        ColumnSpec("sample_measurement", "double"),
        ColumnSpec("units_of_measure"),
        ColumnSpec("mdl", "double"),
        ColumnSpec("uncertainty", "double"),
        ColumnSpec("qualifier"),
        ColumnSpec("method_type"),
        ColumnSpec("method_code"),
        ColumnSpec("method_name"),
        ColumnSpec("state_name"),
        ColumnSpec("county_name"),
        ColumnSpec("date_of_last_change", "date"),
        ColumnSpec("aqi", "int", optional=True),
    ),
    key=("state_code", "county_code", "site_num", "parameter_code", "poc", "date_local", "time_local"),
    not_null=("observation_timestamp",),
    timestamp=TimestampSpec("observation_timestamp", "concat", ("date_local", "time_local")),
    partition_source="observation_timestamp",
    partition_columns=("year", "month"),
)

CONTRACTS = {c.name: c for c in (TAXI_ZONES, WEATHER, AIR_QUALITY, TAXI_TRIPS)}

# Datasets in load order: parents before the tables that reference them.
LOAD_ORDER = ("taxi_zones", "weather", "air_quality", "taxi_trips")
