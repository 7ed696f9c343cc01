"""Physical plans: broadcast lookups, no Python in the hot path, partition pruning."""

from tripflow.plans import analytics, lakehouse as lh
from tripflow.plans.layers import gold_trips
from tripflow.contracts import LOAD_ORDER
from tripflow.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_joins_are_broadcast_and_codegen_only(spark, sf0001):
    plan = _plan(gold_trips(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 5  # two zone roles, weather, air, zone keys
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_shuffle_strategy_is_sort_merge(spark, sf0001):
    plan = _plan(analytics.zone_weather_counts_shuffle(spark, sf0001))
    assert "SortMergeJoin" in plan


def test_stored_gold_queries_prune_partitions(spark, sf0001):
    lake = lh.Lakehouse.fresh(spark)
    raws = {n: read_raw(spark, sf0001, n) for n in LOAD_ORDER}
    lh.run_pipeline(spark, lake, raws)
    gold = lh.gold_table(spark, lake)
    plan = _plan(analytics.monthly_trend_of(gold))
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [(year" in plan or "year#" in plan.split("PartitionFilters")[1][:200]
    scan = _plan(analytics.monthly_zone_demand_of(gold))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,pickup_zone:string>" in scan
