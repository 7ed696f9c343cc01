"""Cleaning, conversion and rule naming on small hand-built batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.contracts import AIR_QUALITY, TAXI_TRIPS, TAXI_ZONES, WEATHER
from tripflow.functions.text import clean_text, text_to_int
from tripflow.operators.validate import SchemaContractError, check_batch, rejected_rows, valid_rows
from tripflow.plans.layers import stored_from_checked

WEATHER_COLS = [c.source for c in WEATHER.columns] + ["source_file"]


def weather_row(year="2024", month="1", day="5", hour="3", temp="1.5", rhum="50", prcp="0", coco="2",
                humidity=None, source_file="w1.csv"):
    values = dict(year=year, month=month, day=day, hour=hour, temp=temp, rhum=rhum, prcp=prcp, coco=coco,
                  humidity=humidity, source_file=source_file)
    return tuple(values.get(c, "x" if c.endswith("_source") else "1") for c in WEATHER_COLS)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_clean_text_markers(spark, ansi):
    rows = [(" x ",), ("",), (" NA ",), ("N/A",), ("NULL",), ("na",), (None,), ("\tx",)]
    out = spark.createDataFrame(rows, "v string").select(clean_text("v").alias("c")).collect()
    assert [r.c for r in out] == ["x", None, None, None, None, "na", None, "\tx"]


def test_text_to_int_drops_fraction(spark, ansi):
    rows = [("3",), ("3.0",), ("7.6",), ("-7.6",), ("abc",), (None,), ("99999999999",), ("NaN",)]
    out = spark.createDataFrame(rows, "v string").select(text_to_int("v").alias("i")).collect()
    assert [r.i for r in out] == [3, 3, 7, -7, None, None, None, None]


def test_weather_rules(spark, ansi):
    rows = [
        weather_row(),
        weather_row(day="30", month="2"),  # impossible date
        weather_row(hour="24"),
        weather_row(rhum="-1"),
        weather_row(rhum="101"),
        weather_row(rhum="100"),
        weather_row(rhum=None),
        weather_row(prcp="-0.1"),
        weather_row(coco="abc"),
        weather_row(temp="na"),
        weather_row(year="NULL"),
        weather_row(coco="3.0"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in WEATHER_COLS))
    chk = check_batch(df, WEATHER, null_rule_on_cleaned=True)
    got = [r.failed_rules for r in chk.collect()]
    assert got == [
        [],
        ["not_null:observation_timestamp"],
        ["not_null:observation_timestamp"],
        ["range:rhum"],
        ["range:rhum"],
        [],
        [],
        ["range:prcp"],
        ["cast:coco"],
        ["cast:temp"],
        ["not_null:observation_timestamp", "not_null:year"],
        [],
    ]
    assert valid_rows(chk).count() + rejected_rows(chk).count() == len(rows)
    # Rejected rows keep the delivered text.
    rej = rejected_rows(chk).where(F.array_contains("failed_rules", "cast:coco")).first()
    assert rej.coco == "abc"
    assert valid_rows(chk).where(F.col("coco") == 3).count() == 1


def test_air_time_needs_two_digit_hour(spark, ansi):
    names = [c.source for c in AIR_QUALITY.columns]
    base = {c: "1" for c in names}
    base.update(date_local="2024-01-05", time_local="05:00", date_gmt="2024-01-05", date_of_last_change="2024-02-01",
                poc="1", aqi=None, state_name="New York", county_name="Kings")
    short = dict(base, time_local="5:00")
    bad_poc = dict(base, poc="x")
    rows = [tuple(r[c] for c in names) + ("a.csv",) for r in (base, short, bad_poc)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in names + ["source_file"]))
    got = [r.failed_rules for r in check_batch(df, AIR_QUALITY).collect()]
    assert got == [[], ["not_null:observation_timestamp"], ["cast:poc", "not_null:poc"]]
    ts = check_batch(df, AIR_QUALITY).first().observation_timestamp
    assert ts == dt.datetime(2024, 1, 5, 5, 0)


def test_missing_or_undeclared_columns_fail(spark):
    df = spark.createDataFrame([("1", "Queens", "Z", "s.csv")], "LocationID string, Borough string, Zone string, source_file string")
    with pytest.raises(SchemaContractError):
        check_batch(df, TAXI_ZONES)
    df2 = spark.createDataFrame(
        [("1", "Queens", "Z", "Y", "extra", "s.csv")],
        "LocationID string, Borough string, Zone string, service_zone string, other string, source_file string",
    )
    with pytest.raises(SchemaContractError):
        check_batch(df2, TAXI_ZONES)


def test_zone_rules_and_last_file_wins(spark, ansi):
    rows = [
        (" 1 ", "Queens", "Old", "Boro", "v1.csv"),
        ("1", "Queens", "New", "Boro", "v2.csv"),
        ("abc", "Queens", "Bad", "Boro", "v2.csv"),
        ("", "Queens", "Blank", "Boro", "v2.csv"),
        ("2", "NA", " Two ", "N/A", "v1.csv"),
        ("2", "NA", " Two ", "N/A", "v1.csv"),
    ]
    df = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string, source_file string")
    chk = check_batch(df, TAXI_ZONES, null_rule_on_cleaned=True)
    assert sorted(map(tuple, rejected_rows(chk).select("LocationID", "failed_rules").collect())) == [
        ("", ["not_null:location_id"]),
        ("abc", ["cast:location_id"]),
    ]
    stored = {r.location_id: r for r in stored_from_checked(chk, TAXI_ZONES).collect()}
    assert stored[1].zone == "New"
    assert stored[2].borough is None and stored[2].zone == "Two"
    assert len(stored) == 2


def test_trip_reference_and_range_rules(spark, ansi):
    cols = [c.source for c in TAXI_TRIPS.columns]
    t = dt.datetime(2024, 1, 1, 10, 0)

    def trip(pu=1, do=1, pax=1, dist=1.0, pickup=t):
        values = dict(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=t, PULocationID=pu, DOLocationID=do,
                      passenger_count=pax, trip_distance=dist)
        return tuple(values.get(c, None) for c in cols) + ("f1",)

    schema = ", ".join(
        f"`{c.source}` {'timestamp_ntz' if c.type.startswith('timestamp') else 'bigint' if c.source in ('passenger_count', 'RatecodeID', 'payment_type') else c.type}"
        for c in TAXI_TRIPS.columns
    ) + ", source_file string"
    rows = [trip(), trip(pu=999), trip(do=None), trip(pax=-1), trip(dist=float("nan")), trip(dist=-0.5), trip(pickup=None), trip()]
    df = spark.createDataFrame(rows, schema)
    zones = spark.createDataFrame([(1,), (None,)], "location_id int")
    chk = check_batch(df, TAXI_TRIPS, {"taxi_zones": zones})
    got = [r.failed_rules for r in chk.collect()]
    assert sorted(map(tuple, got)) == sorted(
        map(tuple, [[], ["reference:pu_location_id"], [], ["range:passenger_count"], [], ["range:trip_distance"],
                    ["not_null:tpep_pickup_datetime"], []])
    )
    stored = stored_from_checked(chk, TAXI_TRIPS)
    # The same trip twice is stored once; NaN distance passes.
    assert stored.count() == 3
