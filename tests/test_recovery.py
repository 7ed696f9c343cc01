"""Landing files with awkward names, and runs that fail half-way."""

import os

import pytest
from pyspark.sql import functions as F

from tripflow.contracts import LOAD_ORDER, TAXI_ZONES
from tripflow.operators.tables import read_table, replace_table
from tripflow.plans import lakehouse as lh
from tripflow.sources.raw import new_landing_files, read_landing_folder, read_raw


def test_csv_files_with_special_names_are_all_read(spark, scratch):
    names = ["plain.csv", "zone list.csv", "a+b [1].csv", "50%.csv"]
    for i, name in enumerate(names):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(f"LocationID,Zone\n{i},z{i}\n")
    rows = read_landing_folder(spark, scratch, "csv").collect()
    assert sorted(r.LocationID for r in rows) == ["0", "1", "2", "3"]
    listed = {r.source_file for r in new_landing_files(spark, scratch, None, "taxi_zones", "*.csv").collect()}
    assert {r.source_file for r in rows} == listed


def test_files_with_long_paths_are_ingested(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    long_path = F.concat(F.lit("/landing/" + "very-long-folder/" * 20), "source_file")
    raw = read_raw(spark, sf0001, "taxi_zones").withColumn("source_file", long_path)
    lh.ingest_dataset(spark, lake, TAXI_ZONES, raw)
    assert read_table(spark, lake.bronze("taxi_zones")).count() == raw.count()
    assert read_table(spark, lake.silver("taxi_zones")).count() > 200


def test_a_failed_rewrite_keeps_the_old_rows(spark, scratch):
    path = os.path.join(scratch, "table")
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="stopped"):
        replace_table(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long"))), path)
    assert read_table(spark, path).count() == 5
    replace_table(spark.range(9), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == list(range(9))


def test_gold_follows_a_weather_correction_after_a_failed_run(spark, sf0001):
    raws = {n: read_raw(spark, sf0001, n) for n in LOAD_ORDER}
    lake = lh.Lakehouse.fresh(spark)
    revised = F.col("source_file").contains("_rev1")
    lh.run_pipeline(spark, lake, raws | {"weather": raws["weather"].where(~revised)})
    broken = raws["taxi_trips"].limit(1).withColumns(
        {"source_file": F.lit("new.parquet"), "trip_distance": F.raise_error(F.lit("unreadable")).cast("double")}
    )
    with pytest.raises(Exception, match="unreadable"):
        lh.run_pipeline(spark, lake, {"weather": raws["weather"], "taxi_trips": broken})
    assert lh.pending_months(spark, lake)[0]
    assert lh.run_pipeline(spark, lake, raws)["gold"] == "months"
    columns = ["_record_id", "temp", "coco"]
    got = read_table(spark, lake.gold).select(*columns)
    want = lh.gold_from_silver(spark, lake).select(*columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
