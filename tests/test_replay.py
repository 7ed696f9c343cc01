"""Sampling and replay batches: repeatability, size bounds and the shift law."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tripflow.plans import replay
from tripflow.plans.layers import stored_trips, stored_weather
from tripflow.sources.raw import read_raw


def test_seeded_sample_is_repeatable_and_sized(spark, sf001):
    trips = stored_trips(spark, sf001)
    n = trips.count()
    a = {r[0] for r in replay.seeded_sample_of(trips).select("_record_id").collect()}
    b = {r[0] for r in replay.seeded_sample_of(trips.repartition(3)).select("_record_id").collect()}
    assert a == b
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_replay_shift_law(spark, sf001, scratch):
    delivered = read_raw(spark, sf001, "taxi_trips")
    out = replay.replay_shifted_of(delivered, f"{scratch}/stage")
    latest = delivered.agg(F.max("tpep_pickup_datetime")).first()[0]
    first_shifted = out.where("origin = 'shifted'").agg(F.min("tpep_pickup_datetime")).first()[0]
    assert first_shifted == latest + dt.timedelta(hours=1)
    n = delivered.count()
    for origin, p in (("shifted", 0.10), ("repeat", 0.02)):
        k = out.where(F.col("origin") == origin).count()
        assert abs(k - p * n) <= 4 * math.sqrt(p * (1 - p) * n)


def test_roll_forward_weather_moves_one_day(spark, sf001):
    weather = stored_weather(spark, sf001)
    out = replay.roll_forward_weather_of(weather).collect()
    latest = weather.agg(F.max("observation_timestamp")).first()[0]
    assert max(r.observation_timestamp for r in out) == latest + dt.timedelta(days=1)
    assert all(20 <= r.humidity < 100 for r in out)
    assert all((r.year, r.month, r.day, r.hour) == (r.observation_timestamp.year, r.observation_timestamp.month,
               r.observation_timestamp.day, r.observation_timestamp.hour) for r in out)


def test_roll_forward_air_quality_copies_latest_date(spark, sf001):
    delivered = read_raw(spark, sf001, "air_quality")
    latest = delivered.agg(F.max("date_local")).first()[0]
    out = replay.roll_forward_air_quality_of(delivered).collect()
    assert len(out) == delivered.where(F.col("date_local") == latest).count()
    nxt = (dt.date.fromisoformat(latest) + dt.timedelta(days=1)).isoformat()
    assert all(r.date_local == nxt for r in out)
    assert all(0 <= int(r.aqi) <= 150 for r in out)
