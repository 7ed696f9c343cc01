"""The writing pipeline: stored tables equal the set-based plans, reruns are no-ops,
and month-by-month refresh equals a full rebuild."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.contracts import CONTRACTS, LOAD_ORDER, WEATHER
from tripflow.operators.tables import read_table, replace_months
from tripflow.operators import tables
from tripflow.plans import incremental, lakehouse as lh, layers, storage_jobs
from tripflow.sources.raw import read_raw


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_ingest_equals_set_based_layers_and_rerun_only_logs(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    raws = {n: read_raw(spark, sf0001, n) for n in LOAD_ORDER}
    for n in LOAD_ORDER:
        lh.ingest_dataset(spark, lake, CONTRACTS[n], raws[n])
    pure = layers.stored_layers(spark, sf0001)
    for n, df in [("taxi_zones", pure.zones), ("weather", pure.weather), ("air_quality", pure.air), ("taxi_trips", pure.trips)]:
        assert_same_rows(_rows(lh.stored_table(spark, lake, n)), _rows(df))
    log = spark.read.parquet(lake.run_log)
    files = {n: raws[n].select("source_file").distinct().count() for n in LOAD_ORDER}
    assert log.where("status = 'success'").count() == sum(files.values())
    before = lh.stored_table(spark, lake, "taxi_trips").count()
    res = lh.ingest_dataset(spark, lake, CONTRACTS["taxi_trips"], raws["taxi_trips"])
    assert res.files == []
    assert lh.stored_table(spark, lake, "taxi_trips").count() == before
    last = spark.read.parquet(lake.run_log).where("dataset_name = 'taxi_trips'").orderBy(F.desc("ingestion_timestamp")).first()
    assert last.status == "no_new_files" and last.processed_records == 0
    # Counters in the log agree with the set-based counters.
    chk = incremental.all_checked(spark, sf0001)["weather"]
    expected = {r.source_file: r.inserted_records for r in incremental.batch_counters_of(chk, WEATHER).collect()}
    logged = {r.source_file: r.inserted_records for r in log.where("dataset_name = 'weather'").collect()}
    assert logged == expected
    # Rejects plus stored keys account for the delivered rows.
    rejected = spark.read.parquet(lake.rejected("weather")).count()
    assert rejected == chk.where(F.size("failed_rules") > 0).count()


def test_resume_inserts_only_unstored_records(spark, sf001):
    restart = storage_jobs.resume_trip_ingest(spark, sf001)
    expected = incremental.resume_trip_ingest_rows(spark, sf001)
    assert sorted(r[0] for r in restart.select("_record_id").collect()) == sorted(
        r[0] for r in expected.select("_record_id").collect()
    )


def test_replace_months_clears_an_emptied_month(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2), (3, 2024, 3)], "v int, year int, month int")
    df.write.partitionBy("year", "month").parquet(path)
    new = spark.createDataFrame([(20, 2024, 2)], "v int, year int, month int")
    replace_months(new, path, {(2024, 2), (2024, 3)})
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("v", "year", "month").collect())
    assert got == [(1, 2024, 1), (20, 2024, 2)]


def test_pending_months_survive_until_refresh(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    lh.add_pending_months(spark, lake, {(2024, 1)}, False)
    assert lh.pending_months(spark, lake) == ({(2024, 1)}, False)
    raws = {n: read_raw(spark, sf0001, n) for n in LOAD_ORDER}
    lh.run_pipeline(spark, lake, raws)
    assert lh.pending_months(spark, lake) == (set(), False)
    assert read_table(spark, lake.product("daily_mobility")) is not None


def test_hashes_of_a_partitioned_table_keep_their_text(spark, scratch):
    hashed = spark.range(20).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), F.lit(2024).alias("year"), (F.col("id") % 3).cast("int").alias("month"))
    rows = hashed.union(hashed.limit(1).withColumn("key", F.lit(None).cast("string")))
    tables.overwrite(rows, f"{scratch}/t", ["year", "month"], hashes=["key"])
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()


def test_a_trip_batch_is_staged_once_and_counted_as_by_file(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    for n in ("taxi_zones", "taxi_trips"):
        lh.ingest_dataset(spark, lake, CONTRACTS[n], read_raw(spark, sf0001, n), run_id=n)
    staged = {n: read_table(spark, lake.staging("taxi_trips-0", f"{n}_taxi_trips")) is not None for n in ("checked", "keys", "inserted")}
    assert staged == {"checked": False, "keys": False, "inserted": True}
    chk = incremental.all_checked(spark, sf0001)["taxi_trips"]
    columns = ["source_file", *incremental.COUNTER_COLUMNS]
    logged = spark.read.parquet(lake.run_log).where("dataset_name = 'taxi_trips'")
    assert_same_rows(_rows(logged, columns), _rows(incremental.batch_counters_of(chk, CONTRACTS["taxi_trips"]), columns))
    noted = {(r.source_file, m.year, m.month) for r in read_table(spark, lake.open_batch("taxi_trips")).collect() for m in r.months}
    assert noted == set(_rows(incremental.affected_months_of(chk, CONTRACTS["taxi_trips"]), ["source_file", "year", "month"]))


def test_repair_finds_a_value_in_the_wrong_column(spark, sf0001):
    lake = storage_jobs._ingest(spark, sf0001, LOAD_ORDER)
    lh.refresh_gold(spark, lake, full_refresh=True)
    gold = lh.gold_table(spark, lake)
    moved = F.col("month") == 2
    zones = {"pickup_zone": F.when(~moved, F.col("pickup_zone")), "pickup_borough": F.when(moved, F.col("pickup_zone")).otherwise(F.col("pickup_borough"))}
    damaged = tables.stage(gold.withColumns(zones), lake.staging("damage", "gold"))
    rows = damaged.where("month = 2").count()
    tables.overwrite(damaged, lake.gold, ["year", "month"])
    found = lh.repair_gold(spark, lake).collect()
    assert [(r.month, r.missing_trips, r.outdated_trips, r.extra_trips) for r in found] == [(2, 0, rows, 0)]
    assert lh.repair_gold(spark, lake).count() == 0


def test_stored_keys_are_not_broadcast(spark, scratch):
    # Made-up keys that compress to next to nothing.
    rows = tables.stage(spark.range(50_000).select(F.lit("site").alias("site"), F.col("id").alias("hour")), os.path.join(scratch, "keys"))
    left = tables.without_keys(rows, rows.where("hour >= 10"), ["site", "hour"])
    assert sorted(r.hour for r in left.collect()) == list(range(10))
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
