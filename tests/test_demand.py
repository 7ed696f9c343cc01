"""Demand features against a brute-force count; model invariants and lookups."""

import collections
import math

from pyspark.sql import functions as F

from tripflow.plans import demand
from tripflow.plans.layers import gold_trips
from tripflow.sources.raw import read_raw


def test_features_match_brute_force(spark, sf0001):
    gold = gold_trips(spark, sf0001).select("pickup_hour", "pu_location_id", "pickup_zone", "temp").collect()
    counts = collections.Counter((r.pickup_hour, r.pu_location_id) for r in gold)
    temps = {}
    for r in gold:
        if r.temp is not None:
            temps[r.pickup_hour] = r.temp
    feats = demand.demand_features_of(gold_trips(spark, sf0001)).collect()
    assert {(r.pickup_hour, r.pu_location_id): r.taxi_demand for r in feats} == dict(counts)
    for r in feats:
        assert r.temp == temps.get(r.pickup_hour)
        assert r.hour_of_day == r.pickup_hour.hour
        assert r.day_of_week == (r.pickup_hour.isoweekday() % 7) + 1


def test_split_boundaries(spark):
    import datetime as dt

    rows = [(dt.datetime(2024, 4, 30, 23), 1), (dt.datetime(2024, 5, 1), 1), (dt.datetime(2024, 6, 1), 1), (dt.datetime(2009, 1, 1), 1)]
    df = spark.createDataFrame(rows, "pickup_hour timestamp_ntz, pu_location_id int")
    assert [r.split for r in demand.split_of(df).collect()] == ["train", "validation", "test", "train"]


def test_model_predictions_bounded_and_reload_identical(spark, sf001, scratch, monkeypatch):
    features = demand.demand_features(spark, sf001)
    model = demand.train_model(features)
    reloaded = demand.save_model(model, f"{scratch}/model")
    split = demand.split_of(features)
    train = split.where("split = 'train'").agg(F.min("taxi_demand"), F.max("taxi_demand")).first()
    test = split.where("split = 'test'")
    a = {(r.pickup_hour, r.pu_location_id): r.prediction for r in demand.predict(model, test).collect()}
    b = {(r.pickup_hour, r.pu_location_id): r.prediction for r in demand.predict(reloaded, test).collect()}
    assert a == b and len(a) == test.count()
    assert all(train[0] <= p <= train[1] for p in a.values())
    metrics = {r.split: r for r in demand.metrics_of(demand.predict(model, split.where("split != 'train'"))).collect()}
    for m in metrics.values():
        assert 0 <= m.mae <= m.rmse and m.r2 <= 1
    # Requests with unseen or NULL zones are scored, none dropped.
    requests = read_raw(spark, sf001, "demand_requests")
    monkeypatch.setattr(demand, "train_model", None)  # a saved model needs no training
    scored = demand.score_demand_requests(spark, sf001, f"{scratch}/model")
    assert scored.count() == requests.count()
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_medians_are_observed_values_near_the_middle(spark, sf001):
    medians = {r.feature: r.median for r in demand.feature_medians(spark, sf001).collect()}
    train = demand.split_of(demand.demand_features(spark, sf001)).where("split = 'train'")
    for col, m in medians.items():
        values = sorted(float(r[0]) for r in train.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= 0.001 * n + 1


def test_category_indexes_follow_frequency(spark, sf001):
    rows = demand.category_indexes(spark, sf001).collect()
    for feature in ("pickup_zone", "pickup_borough"):
        part = sorted((r for r in rows if r.feature == feature), key=lambda r: r.category_index)
        assert [r.category_index for r in part] == list(range(len(part)))
        order = sorted(part, key=lambda r: (-r.frequency, r.value))
        assert [r.value for r in order] == [r.value for r in part]


def test_history_lookup_without_match_has_zero_samples(spark, sf001):
    rows = demand.demand_history_lookup(spark, sf001).collect()
    assert len(rows) == read_raw(spark, sf001, "demand_requests").count()
    for r in rows:
        if r.pickup_zone is None:
            assert r.samples == 0 and r.average is None
        if r.samples == 0:
            assert r.minimum is None and r.maximum is None
