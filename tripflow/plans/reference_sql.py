"""Reference SQL for DuckDB that states what the gold and stored-layer queries return.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; queries
that read the stored layers or the integrated trip table are prefixed with
the common table expressions of ``sql/stored_layers.sql``.  The raw tables
must be registered as views under their own names.  Used by the tests as an
independent statement of each query's result.
"""

from __future__ import annotations

import re
from importlib import resources

# Queries over the raw run log need no prefix.
RUN_LOG_QUERIES = ("failures_by_dataset", "slowest_datasets", "failed_runs", "run_summary")

# Queries over the stored layers or the integrated trip table.
LAYER_QUERIES = (
    "monthly_zone_demand",
    "distance_by_weather",
    "demand_by_air_quality",
    "weather_variation",
    "weather_variation_year",
    "peak_hours",
    "monthly_trend",
    "zone_monthly_trend",
    "zone_pair_flows",
    "daily_borough_mobility",
    "trips_by_borough",
    "fare_by_borough",
    "duration_by_day",
    "zone_weather_counts",
    "zone_weather_counts_shuffle",
    "distinct_parameters",
    "top_fare_days",
    "weather_by_volume",
    "hourly_air_quality",
    "demand_features",
    "zone_hour_demand_profile",
    "demand_time_split",
)


_ROUND_MEAN = re.compile(r"ROUND_MEAN\(([A-Za-z_][A-Za-z0-9_.]*)\)")


def _round_mean_sql(column: str) -> str:
    """Exact mean rounded to 2 decimals, halves away from zero, in integer arithmetic.

    The value is scaled to an integer count of 1e-9 units, summed exactly, and
    rounded with integer division: sign(S) * floor((2|S| + 1e7 n) / (2e7 n)) / 100.
    """
    scaled = f"CAST(round(CAST({column} AS DECIMAL(38,9)) * 1000000000) AS HUGEINT)"
    total = f"sum({scaled})"
    n = f"CAST(count({column}) AS HUGEINT)"
    magnitude = f"((2 * abs({total}) + 10000000 * {n}) // (20000000 * {n}))"
    return f"(CASE WHEN count({column}) > 0 THEN sign({total}) * {magnitude} / 100.0 END)"


def _read(name: str) -> str:
    text = resources.files("tripflow.plans").joinpath("sql", f"{name}.sql").read_text()
    return _ROUND_MEAN.sub(lambda m: _round_mean_sql(m.group(1)), text)


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of query ``name``."""
    body = _read(name)
    if name in RUN_LOG_QUERIES:
        return body
    prefix = _read("stored_layers").rstrip()
    if body.lstrip().startswith(","):
        return prefix + "\n" + body
    return prefix + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in RUN_LOG_QUERIES + LAYER_QUERIES}
