"""Reports and summaries with results worked out by hand."""

import datetime as dt

from tripflow.plans import incremental, layers, monitoring, replay, storage_jobs
from tripflow.sources.raw import read_landing_folder, read_raw

T = dt.datetime


def test_refresh_log_counts_distinct_months(spark):
    rows = [
        (1, T(2024, 1, 2), "incremental", [(2024, 1), (2024, 1), (2024, 2), (2024, None), None], 2.5),
        (2, T(2024, 1, 1), "full", None, None),
        (3, T(2024, 1, 3), "none", [], 0.1),
    ]
    schema = "run_id long, started_at timestamp_ntz, refresh_type string, affected_partitions array<struct<year:int,month:int>>, execution_time_seconds double"
    found = monitoring.gold_refresh_log_of(spark.createDataFrame(rows, schema)).collect()
    assert [(r.run_id, r.refreshed_months) for r in found] == [(2, None), (1, 2), (3, 0)]


def test_runs_are_listed_in_order(spark):
    rows = [("b", T(2024, 1, 2), 5, 1, 2.0), ("a", T(2024, 1, 3), 7, 0, 3.0), ("a", T(2024, 1, 1), 9, 2, 4.0)]
    log = spark.createDataFrame(rows, "dataset_name string, ingestion_timestamp timestamp_ntz, processed_records long, rejected_records long, execution_time_seconds double")
    assert [r.processed_records for r in monitoring.rejects_per_run_of(log).collect()] == [9, 5, 7]
    assert [r.execution_time_seconds for r in monitoring.runtime_trend_of(log).collect()] == [4.0, 3.0, 2.0]


def test_changed_weather_hours(spark):
    rows = [(5, "a", 1.0, 3), (5, "b", 2.0, 3), (5, "c", 2.0, 3), (6, "a", 1.0, 3), (6, "b", 1.0, 3), (7, "a", 1.0, 3), (7, "a", 4.0, 3)]
    checked = spark.createDataFrame([(2024, 1, 1, *r, []) for r in rows], "year int, month int, day int, hour int, source_file string, temp double, coco int, failed_rules array<string>")
    found = incremental.corrected_hours_of(checked.selectExpr("*", "0 AS _delivered")).collect()
    assert [(r.hour, r.first_file, r.last_file, r.first_temp, r.last_temp, r.versions) for r in found] == [(5, "a", "c", 1.0, 2.0, 2)]


def test_a_replay_batch_is_one_landing_file(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(replay, "_landing", lambda spark, dataset, name: f"{scratch}/{dataset}/{name}")
    raw = read_raw(spark, sf0001, "taxi_trips").repartition(3)
    monkeypatch.setattr(replay, "read_raw", lambda *a: raw)
    batch = replay.replay_shifted_trips(spark, sf0001)
    landed = read_landing_folder(spark, f"{scratch}/taxi_trips", "parquet")
    files = [r[0] for r in landed.where("source_file NOT LIKE '%_staging%'").select("source_file").distinct().collect()]
    assert len(files) == 1 and files[0].endswith(".parquet")
    assert landed.where(landed.source_file == files[0]).count() == batch.count()


def test_gold_refreshed_file_by_file_equals_a_full_build(spark, sf0001):
    found = {r._record_id: r for r in storage_jobs.refresh_gold_months(spark, sf0001).collect()}
    full = {r._record_id: r for r in layers.gold_trips(spark, sf0001).select(*storage_jobs.GOLD_COLUMNS).collect()}
    assert found.keys() == full.keys()
    same = [c for c in storage_jobs.GOLD_COLUMNS if c not in ("air_quality_measurement", "air_quality_aqi", "trip_distance")]
    assert all(found[k][c] == full[k][c] for k in full for c in same)
