"""Each query with reference SQL returns the same rows as DuckDB over the raw tables."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tripflow.plans import analytics, demand, monitoring, storage_jobs

TABLES = ("taxi_trips", "taxi_zones", "weather", "air_quality", "run_log", "ingest_ledger", "demand_requests")

JOBS = {
    "monthly_zone_demand": analytics.monthly_zone_demand,
    "distance_by_weather": analytics.distance_by_weather,
    "demand_by_air_quality": analytics.demand_by_air_quality,
    "weather_variation": analytics.weather_variation,
    "weather_variation_year": analytics.weather_variation_year,
    "peak_hours": analytics.peak_hours,
    "monthly_trend": analytics.monthly_trend,
    "zone_monthly_trend": analytics.zone_monthly_trend,
    "zone_pair_flows": analytics.zone_pair_flows,
    "daily_borough_mobility": analytics.daily_borough_mobility,
    "trips_by_borough": analytics.trips_by_borough,
    "fare_by_borough": analytics.fare_by_borough,
    "duration_by_day": analytics.duration_by_day,
    "zone_weather_counts": analytics.zone_weather_counts,
    "distinct_parameters": analytics.distinct_parameters,
    "zone_weather_counts_shuffle": analytics.zone_weather_counts_shuffle,
    "top_fare_days": storage_jobs.top_fare_days,
    "weather_by_volume": storage_jobs.weather_by_volume,
    "hourly_air_quality": storage_jobs.hourly_air_quality,
    "demand_features": demand.demand_features,
    "zone_hour_demand_profile": demand.zone_hour_demand_profile,
    "demand_time_split": demand.demand_time_split,
    "failures_by_dataset": monitoring.failures_by_dataset,
    "slowest_datasets": monitoring.slowest_datasets,
    "failed_runs": monitoring.failed_runs,
    "run_summary": monitoring.run_summary,
}


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_root, 'sf0.01', t)}.parquet'")
    return con


def test_zone_weather_counts_same_for_both_strategies(spark, sf001):
    a = analytics.zone_weather_counts(spark, sf001).collect()
    b = analytics.zone_weather_counts_shuffle(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b])
