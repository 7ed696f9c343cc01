"""Landing-folder reading and SQL access to stored tables."""

import os

from tripflow.contracts import LOAD_ORDER, WEATHER
from tripflow.operators.validate import check_batch, valid_rows
from tripflow.plans import lakehouse as lh
from tripflow.sources.raw import new_landing_files, read_landing_folder, read_raw


def test_csv_files_align_by_header_name(spark, scratch):
    folder = os.path.join(scratch, "weather")
    os.makedirs(os.path.join(folder, "2024"))
    cols = [c.source for c in WEATHER.columns if not c.optional]
    first = {c: "1" for c in cols}
    first.update(year="2024", month="1", day="2", hour="3", temp="5.5", rhum="40", prcp="0", coco="2")
    with open(os.path.join(folder, "weather_a.csv"), "w") as f:
        f.write(",".join(cols) + "\n" + ",".join(first[c] for c in cols) + "\n")
    # The second file lists its columns in another order and adds humidity.
    second_cols = list(reversed(cols)) + ["humidity"]
    second = dict(first, hour="4", temp="6.5", humidity="77")
    with open(os.path.join(folder, "2024", "weather_b.csv"), "w") as f:
        f.write(",".join(second_cols) + "\n" + ",".join(second[c] for c in second_cols) + "\n")
    raw = read_landing_folder(spark, folder, "csv")
    rows = {r.hour: r for r in raw.collect()}
    assert rows["3"].temp == "5.5" and rows["3"].humidity is None
    assert rows["4"].temp == "6.5" and rows["4"].humidity == "77"
    assert all(r.source_file.endswith(".csv") for r in rows.values())
    stored = valid_rows(check_batch(raw, WEATHER, null_rule_on_cleaned=True)).collect()
    assert {(r.hour, r.humidity) for r in stored} == {(3, None), (4, 77.0)}
    files = [r.source_file for r in new_landing_files(spark, folder, None, "weather", "*.csv").collect()]
    assert len(files) == 2
    ledger = spark.createDataFrame([("weather", files[0])], "dataset_name string, file_path string")
    left = [r.source_file for r in new_landing_files(spark, folder, ledger, "weather", "*.csv").collect()]
    assert left == files[1:]


def test_stored_tables_answer_sql(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    lh.run_pipeline(spark, lake, {n: read_raw(spark, sf0001, n) for n in LOAD_ORDER})
    views = lh.register_views(spark, lake, prefix="t_")
    assert "t_trips" in views and "t_daily_mobility" in views
    n = spark.sql("SELECT count(*) FROM t_trips").first()[0]
    assert n == spark.sql("SELECT count(*) FROM t_silver_taxi_trips").first()[0]
    total = spark.sql("SELECT sum(total_trips) FROM t_daily_mobility").first()[0]
    assert total == n
