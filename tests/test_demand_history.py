"""Past demand and the coming day against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripflow.plans import demand

HOUR = dt.timedelta(hours=1)


def test_history_features_equal_brute_force(spark):
    r = random.Random(2)
    start = dt.datetime(2024, 3, 9)
    seen = {(r.choice([1, 2, None]), start + r.randint(0, 90) * HOUR): r.randint(1, 9) for _ in range(160)}
    rows = [(t, z, n, t.hour) for (z, t), n in seen.items()]
    df = spark.createDataFrame(rows, "pickup_hour timestamp_ntz, pu_location_id int, taxi_demand long, hour_of_day int")
    for row in demand.with_history(df).collect():
        zone, hour = row.pu_location_id, row.pickup_hour
        earlier = [n for (z, t), n in seen.items() if z == zone and t.hour == hour.hour and t < hour]
        assert row.previous_hour_demand == seen.get((zone, hour - HOUR), 0)
        assert row.average_hour_demand == (sum(earlier) / len(earlier) if earlier else None)


def test_the_coming_day_repeats_the_measures_of_the_last(spark):
    latest = dt.datetime(2024, 3, 9, 22)
    zones = spark.createDataFrame([(1, "A", "Queens"), (2, None, None)], "location_id int, zone string, borough string")
    hours = [(latest - h * HOUR, float(h), 50.0, 0.0) for h in range(40) if h != 5]
    weather = spark.createDataFrame(hours, "observation_timestamp timestamp_ntz, temp double, rhum double, prcp double")
    air = spark.createDataFrame([(latest - 3 * HOUR, 7.5), (latest + HOUR, 9.0)], "air_quality_hour timestamp_ntz, air_quality_measurement double")
    found = demand.coming_day(zones, weather, air).collect()
    assert len(found) == 48
    for row in found:
        ago = int((latest + 24 * HOUR - row.pickup_hour) / HOUR)
        assert 0 <= ago < 24
        assert row.temp == (None if ago == 5 else float(ago))
        # The reading after the latest weather belongs to the day after next.
        assert row.air_quality_measurement == (7.5 if ago == 3 else None)
        assert (row.hour_of_day, row.month) == (row.pickup_hour.hour, 3)
    assert demand.coming_day(zones, weather.limit(0), air).count() == 0


def test_jobs_use_the_saved_model(spark, sf0001, monkeypatch):
    history = demand.train_history_demand_model(spark, sf0001)
    train = demand.split_of(demand.demand_features(spark, sf0001)).where("split = 'train'")
    low, high = train.agg(F.min("taxi_demand"), F.max("taxi_demand")).first()
    # The plain model was trained for the comparison, so nothing below trains again.
    monkeypatch.setattr(demand, "train_model", None)
    forecast = demand.forecast_next_day_demand(spark, sf0001)
    errors = demand.zone_prediction_error(spark, sf0001).collect()
    for rows in (history.collect(), forecast.collect()):
        assert rows and all(low <= r.prediction <= high for r in rows)
    assert all(abs(e.mean_error) <= e.mae + 1e-9 and e.mae <= e.rmse + 1e-9 for e in errors)
    assert sum(e.test_rows for e in errors) == history.count()
    assert forecast.groupBy("location_id").count().where("count <> 24").isEmpty()
