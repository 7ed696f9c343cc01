"""Runs that stop half-way, files read once, quarantined rows that pass later, and repaired gold."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.contracts import CONTRACTS, LOAD_ORDER, TAXI_TRIPS, TAXI_ZONES, ColumnSpec, DatasetContract, TimestampSpec
from tripflow.operators.tables import read_table
from tripflow.plans import incremental, lakehouse as lh, layers, storage_jobs
from tripflow.sources.raw import read_raw

COUNTERS = ["dataset_name", "source_file", *incremental.COUNTER_COLUMNS]


def _rows(df, columns=None):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def _logged(spark, lake):
    return spark.read.parquet(lake.run_log).where("status = 'success'")


def test_a_stop_before_the_log_changes_no_counter_and_no_table(spark, sf0001, monkeypatch):
    raws = {n: read_raw(spark, sf0001, n) for n in ("taxi_zones", "taxi_trips")}
    unbroken, stopped = lh.Lakehouse.fresh(spark), lh.Lakehouse.fresh(spark)
    for name, raw in raws.items():
        files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
        for lake in (unbroken, stopped):
            lh.ingest_dataset(spark, lake, CONTRACTS[name], raw, only_files=files[:1])
        with monkeypatch.context() as m:
            m.setattr(lh, "_log_batch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError, match="stopped"):
                lh.ingest_dataset(spark, stopped, CONTRACTS[name], raw, only_files=files[1:2])
        # The next run finishes the stopped batch first, then takes the other files.
        lh.ingest_dataset(spark, stopped, CONTRACTS[name], raw)
        lh.ingest_dataset(spark, unbroken, CONTRACTS[name], raw, only_files=files[1:2])
        lh.ingest_dataset(spark, unbroken, CONTRACTS[name], raw)
        for table in ("bronze", "rejected", "silver"):
            a, b = (read_table(spark, getattr(lake, table)(name)) for lake in (stopped, unbroken))
            assert a.count() == b.count()
    assert_same_rows(_rows(_logged(spark, stopped), COUNTERS), _rows(_logged(spark, unbroken), COUNTERS))
    ledgers = [spark.read.parquet(lake.ledger) for lake in (stopped, unbroken)]
    assert ledgers[0].count() == ledgers[1].count() == ledgers[0].select("dataset_name", "file_path").distinct().count()


def test_a_stop_between_log_and_ledger_logs_a_file_once(spark, sf0001, monkeypatch):
    lake = lh.Lakehouse.fresh(spark)
    raw = read_raw(spark, sf0001, "taxi_zones")
    keep = lh.append
    with monkeypatch.context() as m:
        m.setattr(lh, "append", lambda df, path, *a: keep(df, path, *a) if path != lake.ledger else (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            lh.ingest_dataset(spark, lake, TAXI_ZONES, raw)
    lh.ingest_dataset(spark, lake, TAXI_ZONES, raw)
    assert _logged(spark, lake).count() == raw.select("source_file").distinct().count() == spark.read.parquet(lake.ledger).count()


def test_a_run_opens_new_files_only(spark, scratch):
    landing = os.path.join(scratch, "landing")
    columns = [c.source for c in TAXI_ZONES.columns]
    zone = lambda i: spark.createDataFrame([(str(i), "Queens", f"Zone {i}", "Boro Zone")], columns)
    # Delivered in several parts, which are one landing file.
    zone(1).union(zone(2)).repartition(2).write.option("header", True).csv(f"{landing}/zones_1.csv")
    lake = lh.Lakehouse.fresh(spark)
    first = lh.ingest_landing_folder(spark, lake, TAXI_ZONES, landing)
    assert [f.split("/")[-1] for f in first.files] == ["zones_1.csv"]
    # Files consumed before become unreadable: their header would now fail the contract.
    for name in os.listdir(f"{landing}/zones_1.csv"):
        if name.endswith(".csv"):
            with open(f"{landing}/zones_1.csv/{name}", "w") as f:
                f.write("broken header\n1\n")
            os.path.exists(crc := f"{landing}/zones_1.csv/.{name}.crc") and os.remove(crc)
    zone(3).coalesce(1).write.option("header", True).csv(f"{landing}/zones_2.csv")
    second = lh.ingest_landing_folder(spark, lake, TAXI_ZONES, landing)
    assert [f.split("/")[-1] for f in second.files] == ["zones_2.csv"]
    assert sorted(r.location_id for r in lh.stored_table(spark, lake, "taxi_zones").collect()) == [1, 2, 3]
    assert lh.ingest_landing_folder(spark, lake, TAXI_ZONES, landing).files == []


def test_recovered_trips_complete_the_stored_table(spark, sf0001, monkeypatch):
    lake = lh.Lakehouse.fresh(spark)
    zones, trips = (read_raw(spark, sf0001, n) for n in ("taxi_zones", "taxi_trips"))
    first = zones.agg(F.min("source_file")).first()[0]
    lh.ingest_dataset(spark, lake, TAXI_ZONES, zones, only_files=[first])
    lh.ingest_dataset(spark, lake, TAXI_TRIPS, trips)
    before = {r[0] for r in lh.stored_table(spark, lake, "taxi_trips").select("_record_id").collect()}
    lh.ingest_dataset(spark, lake, TAXI_ZONES, zones)
    # A first attempt stops when the trips are stored but still in quarantine.
    with monkeypatch.context() as m:
        m.setattr(lh, "replace_keys", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            lh.recover_rejected(spark, lake, TAXI_TRIPS)
    lh.recover_rejected(spark, lake, TAXI_TRIPS)
    stored = [r[0] for r in lh.stored_table(spark, lake, "taxi_trips").select("_record_id").collect()]
    whole = layers.checked_trips(spark, sf0001)
    assert len(stored) == len(set(stored)) > len(before)
    assert set(stored) == {r[0] for r in layers.stored_trips(spark, sf0001).select("_record_id").collect()}
    assert read_table(spark, lake.rejected("taxi_trips")).count() == whole.where(F.size("failed_rules") > 0).count()
    returned = [r[0] for r in storage_jobs.recover_rejected_trips(spark, sf0001).select("_record_id").collect()]
    assert sorted(returned) == sorted(set(stored) - before)


def test_repair_rewrites_the_months_that_differ(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    raws = {n: read_raw(spark, sf0001, n) for n in LOAD_ORDER}
    revised = F.col("source_file").contains("_rev1")
    last = raws["taxi_trips"].agg(F.max("source_file")).first()[0]
    for name in LOAD_ORDER:
        lh.ingest_dataset(spark, lake, CONTRACTS[name], raws[name].where(~revised & (F.col("source_file") != last)))
    lh.refresh_gold(spark, lake, full_refresh=True)
    old = {r._record_id: r for r in read_table(spark, lake.gold).collect()}
    for name in LOAD_ORDER:
        lh.ingest_dataset(spark, lake, CONTRACTS[name], raws[name])
    found = {(r.year, r.month): (r.missing_trips, r.outdated_trips, r.extra_trips) for r in lh.repair_gold(spark, lake).collect()}
    right = {r._record_id: r for r in lh.gold_from_silver(spark, lake).collect()}
    expected = {}
    for key, row in right.items():
        missing = key not in old
        outdated = not missing and (old[key].temp, old[key].coco) != (row.temp, row.coco)
        if missing or outdated:
            m, o, _ = expected.get((row.year, row.month), (0, 0, 0))
            expected[row.year, row.month] = (m + missing, o + outdated, 0)
    assert set(expected) == set(found)
    assert all(found[k][0] == expected[k][0] and found[k][1] >= expected[k][1] for k in found)
    assert {r._record_id for r in read_table(spark, lake.gold).collect()} == set(right)
    assert lh.repair_gold(spark, lake).count() == 0


MEASURES = DatasetContract(
    name="measures",
    format="csv",
    columns=(ColumnSpec("n", "bigint"), ColumnSpec("size", "double"), ColumnSpec("at", stored=False)),
    key=("_record_id",),
    generate_key=True,
    update_existing=False,
    not_null=("seen",),
    timestamp=TimestampSpec("seen", "pattern", ("at",), "dd/MM/yyyy HH:mm:ss.SSSSSS"),
)


def test_a_dataset_loads_from_its_contract_alone(spark):
    lake = lh.Lakehouse.fresh(spark)
    rows = [("1", "2.5", " 10/03/2024 02:30:00.000001"), ("1", "2.5", "10/03/2024 02:30:00.000001"), ("1", None, "03/11/2024 01:30:00.999999")]
    rows += [("2", "5d", "01/01/2024 00:00:00.000000"), ("2", "1", "30/02/2024 00:00:00.000000"), ("2", "1", "NA"), ("2", "1", "2024-01-01")]
    raw = spark.createDataFrame(rows, ["n", "size", "at"]).withColumn("source_file", F.lit("a.csv"))
    lh.ingest_dataset(spark, lake, MEASURES, raw)
    lh.ingest_dataset(spark, lake, MEASURES, raw.limit(3).withColumns({"source_file": F.lit("b.csv"), "n": F.lit("9")}))
    stored = lh.stored_rows(spark, lake, MEASURES)
    assert stored.columns == ["n", "size", "_record_id", "seen"]
    found = sorted((r.n, r.size, r.seen) for r in stored.withColumn("seen", F.col("seen").cast("string")).collect() if r.size)
    assert found == [(1, 2.5, "2024-03-10 02:30:00.000001"), (9, 2.5, "2024-03-10 02:30:00.000001")]
    assert stored.count() == 4
    assert read_table(spark, lake.rejected("measures")).count() == 4


def test_retried_files_are_logged_as_in_an_unbroken_run(spark, sf0001):
    logged = storage_jobs.retry_interrupted_ingest(spark, sf0001)
    ledger = read_raw(spark, sf0001, "ingest_ledger")
    expected = []
    for name, checked in incremental.all_checked(spark, sf0001).items():
        done, new = incremental.split_by_ledger(checked, ledger, name)
        stored = layers.valid_rows(done).select(*CONTRACTS[name].key)
        expected += _rows(incremental.batch_counters_of(new, CONTRACTS[name], stored), COUNTERS)
    assert_same_rows(_rows(logged, COUNTERS), expected)


def test_each_landing_file_is_read_without_the_others(spark, scratch):
    names = ["a/trips 1.csv", "a/" + "long" * 80 + ".csv", "b/{x}=1.csv"]
    rows = [(i, names[i % 3]) for i in range(30)]
    parts = lh.split_by_file(spark.createDataFrame(rows, "n long, source_file string"), os.path.join(scratch, "parts"))
    assert list(parts) == sorted(names)
    assert sorted(tuple(r) for part in parts.values() for r in part.collect()) == rows
    opened = [set(part.inputFiles()) for part in parts.values()]
    assert all(opened) and len(set.union(*opened)) == sum(map(len, opened))
    assert lh.split_by_file(spark.createDataFrame([], "n long, source_file string"), os.path.join(scratch, "none")) == {}
