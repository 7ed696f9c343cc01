"""Jobs that run the writing pipeline in a fresh lakehouse and return stored tables.

Each job creates a new lakehouse below the session's checkpoint folder
(``spark.checkpoint.dir``), ingests the raw tables of ``data_dir`` and
returns the stored result read back from Parquet.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.contracts import CONTRACTS, LOAD_ORDER, TAXI_TRIPS
from tripflow.operators.enrich import GOLD_EXTRA_COLUMNS
from tripflow.operators.tables import overwrite, stage
from tripflow.plans import lakehouse as lh
from tripflow.plans.analytics import monthly_zone_demand_of
from tripflow.plans.incremental import COUNTER_COLUMNS, all_batch_counters, pending_files_of
from tripflow.plans.products import (
    build_air_quality_impact,
    build_borough_mobility,
    build_daily_mobility,
    build_weather_impact,
    build_zone_statistics,
    top_fare_days_of,
    weather_by_volume_of,
)
from tripflow.plans.layers import gold_trips, stored_air
from tripflow.operators.enrich import hourly_air_quality as hourly_air_quality_of
from tripflow.sources.raw import read_raw

GOLD_COLUMNS = TAXI_TRIPS.stored_columns + list(GOLD_EXTRA_COLUMNS)


def ingest_batch_counters(spark: SparkSession, data_dir: str, lake: lh.Lakehouse | None = None) -> DataFrame:
    """Counters of every landing file, which are also appended to the run log of ``lake`` (a new one by default)."""
    lake = lake or lh.Lakehouse.fresh(spark)
    started = time.time()
    counters = stage(all_batch_counters(spark, data_dir), lake.staging(uuid.uuid4().hex, "counters"))
    lh.log_counters(lake, counters, time.time() - started)
    return counters


def _raws(spark: SparkSession, data_dir: str, names=LOAD_ORDER) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in names}


def _ingest(spark: SparkSession, data_dir: str, names) -> lh.Lakehouse:
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir, names)
    for name in LOAD_ORDER:
        if name in raws:
            lh.ingest_dataset(spark, lake, CONTRACTS[name], raws[name])
    return lake


def ingest_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone files into the keyed zone table; later files update earlier zones."""
    return lh.stored_table(spark, _ingest(spark, data_dir, ["taxi_zones"]), "taxi_zones")


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather files into the table keyed by local date and hour."""
    return lh.stored_table(spark, _ingest(spark, data_dir, ["weather"]), "weather")


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality files into the month-partitioned table keyed by monitor and time."""
    return lh.stored_table(spark, _ingest(spark, data_dir, ["air_quality"]), "air_quality")


def ingest_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip files, validated against the zone table, into the insert-only trip table."""
    return lh.stored_table(spark, _ingest(spark, data_dir, ["taxi_zones", "taxi_trips"]), "taxi_trips")


def build_gold_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four datasets, build the gold table whole and return it."""
    lake = _ingest(spark, data_dir, LOAD_ORDER)
    lh.refresh_gold(spark, lake, full_refresh=True)
    return lh.gold_table(spark, lake).select(*GOLD_COLUMNS)


def monthly_zone_demand_stored(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Trips per month and pickup zone of one year; only that year's partitions of the stored gold table are read."""
    lake = lh.Lakehouse.fresh(spark)
    overwrite(gold_trips(spark, data_dir), lake.gold, ["year", "month"], hashes=TAXI_TRIPS.key)
    return monthly_zone_demand_of(lh.gold_table(spark, lake).where(F.col("year") == year))


def refresh_gold_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files one by one, refreshing gold after each; return gold.

    The first file of every dataset is ingested before gold is built.  Each
    file after that is a batch of its own, and what it changed (months, or the
    zones) drives a refresh of only that part of gold and of daily mobility.
    Datasets are taken parents first and files in name order; trips rejected
    for a zone that arrives later are stored once it has.
    """
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir)
    files = {n: list(lh.split_by_file(raws[n], lake.staging("delivered", n)).items()) for n in LOAD_ORDER}
    for name in LOAD_ORDER:
        for file, rows in files[name][:1]:
            lh.ingest_dataset(spark, lake, CONTRACTS[name], rows, new_files=[file])
    _refresh_pending(spark, lake)
    for name in LOAD_ORDER:
        for file, rows in files[name][1:]:
            result = lh.ingest_dataset(spark, lake, CONTRACTS[name], rows, new_files=[file])
            if result.full_refresh:
                lh.recover_rejected(spark, lake, TAXI_TRIPS)
            _refresh_pending(spark, lake)
    return lh.gold_table(spark, lake).select(*GOLD_COLUMNS)


def _refresh_pending(spark: SparkSession, lake: lh.Lakehouse) -> None:
    """Refresh what the batches so far have changed in gold and daily mobility."""
    months, full = lh.pending_months(spark, lake)
    mode = lh.refresh_gold(spark, lake, months, full)
    if mode != "none":
        lh.refresh_products(spark, lake, months, mode == "full", products=("daily_mobility",))
    lh.clear_pending_months(spark, lake)


def repair_stale_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gold after a run that stored new files but stopped before its refresh.

    Gold is built over the files that the ledger names; then all others are
    ingested, and trips rejected for a zone that has arrived since are stored.
    Returns the months in which gold was out of date, and how many trips were
    missing or outdated.
    """
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir)
    lh.restore_from_ledger(spark, lake, raws, read_raw(spark, data_dir, "ingest_ledger"))
    lh.refresh_gold(spark, lake, full_refresh=True)
    for name in LOAD_ORDER:
        lh.ingest_dataset(spark, lake, CONTRACTS[name], raws[name])
    lh.recover_rejected(spark, lake, TAXI_TRIPS)
    return lh.repair_gold(spark, lake).select("year", "month", "missing_trips", "outdated_trips")


def recover_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips that were rejected only because their zones arrived later; return them.

    Trips are ingested while the zone table holds its first file alone; then
    the other zone files follow and the quarantined trips are checked again.
    """
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir, ["taxi_zones", "taxi_trips"])
    first = raws["taxi_zones"].agg(F.min("source_file")).first()[0]
    lh.ingest_dataset(spark, lake, CONTRACTS["taxi_zones"], raws["taxi_zones"], only_files=[first])
    lh.ingest_dataset(spark, lake, TAXI_TRIPS, raws["taxi_trips"])
    lh.ingest_dataset(spark, lake, CONTRACTS["taxi_zones"], raws["taxi_zones"])
    return _inserted(spark, lake, lh.recover_rejected(spark, lake, TAXI_TRIPS))


def _inserted(spark: SparkSession, lake: lh.Lakehouse, result: lh.IngestResult) -> DataFrame:
    """The trips that a run has stored."""
    if not result.inserted_paths:
        return lh.stored_table(spark, lake, "taxi_trips").limit(0)
    return spark.read.parquet(*result.inserted_paths).select(*TAXI_TRIPS.stored_columns)


def retry_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish ingest runs that stopped between storing a file's rows and logging them; return the log.

    Datasets are taken parents first.  The files that the ledger names are
    ingested first.  Every other file is stored, in name order, without its
    run-log and ledger rows, as a run leaves it that stops there, and is then
    ingested again.
    """
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir)
    ledger = read_raw(spark, data_dir, "ingest_ledger")
    waiting = pending_files_of(raws, ledger).orderBy("source_file").collect()
    run = uuid.uuid4().hex
    for name in LOAD_ORDER:
        lh.restore_from_ledger(spark, lake, raws, ledger, datasets=(name,))
        files = [r["source_file"] for r in waiting if r["dataset_name"] == name]
        pending = raws[name].where(F.col("source_file").isin(files))
        for file, batch in lh.split_by_file(pending, lake.staging("delivered", name)).items():
            lh.store_batch(spark, lake, CONTRACTS[name], batch, [file], lh.IngestResult(name), f"stopped-{uuid.uuid4().hex}")
            lh.ingest_dataset(spark, lake, CONTRACTS[name], batch, run_id=run, new_files=[file])
    logged = spark.read.parquet(lake.run_log).where((F.col("run_id") == run) & (F.col("status") == "success"))
    return logged.select("dataset_name", "source_file", *COUNTER_COLUMNS)


def resume_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart trip ingestion after a stop; return the rows the restart inserts.

    The lakehouse is first brought to the state the stopped run left: all
    zone files ingested, and the trip files named in the ledger ingested and
    recorded.  The restart then consumes only the other trip files and stores
    only records not stored yet.
    """
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir, ["taxi_zones", "taxi_trips"])
    lh.ingest_dataset(spark, lake, CONTRACTS["taxi_zones"], raws["taxi_zones"])
    ledger = read_raw(spark, data_dir, "ingest_ledger")
    lh.restore_from_ledger(spark, lake, raws, ledger, datasets=("taxi_trips",))
    res = lh.ingest_dataset(spark, lake, TAXI_TRIPS, raws["taxi_trips"])
    return _inserted(spark, lake, res)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the state the ledger describes, ingest everything new, refresh gold
    and the products; return this run's run-log rows."""
    lake = lh.Lakehouse.fresh(spark)
    raws = _raws(spark, data_dir)
    lh.restore_from_ledger(spark, lake, raws, read_raw(spark, data_dir, "ingest_ledger"))
    out = lh.run_pipeline(spark, lake, raws)
    return spark.read.parquet(lake.run_log).where(F.col("run_id") == out["run_id"])


def refresh_data_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and report each stored summary table with its row count."""
    lake = lh.Lakehouse.fresh(spark)
    lh.run_pipeline(spark, lake, _raws(spark, data_dir))
    parts = [
        spark.read.parquet(lake.product(name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("product"), "rows"
        )
        for name in lh.PRODUCTS
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------ stored summary tables


def _store_product(spark: SparkSession, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    lake = lh.Lakehouse.fresh(spark)
    overwrite(df, lake.product(name), partition_by)
    return spark.read.parquet(lake.product(name)).select(*df.columns)


def daily_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_product(spark, "daily_mobility", build_daily_mobility(gold_trips(spark, data_dir)), ["year", "month"])


def zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_product(spark, "zone_statistics", build_zone_statistics(gold_trips(spark, data_dir)))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_product(spark, "weather_impact", build_weather_impact(gold_trips(spark, data_dir)))


def air_quality_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_product(spark, "quality_impact_summary", build_air_quality_impact(gold_trips(spark, data_dir)))


def borough_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_product(spark, "borough_mobility", build_borough_mobility(gold_trips(spark, data_dir)))


def top_fare_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_fare_days_of(build_daily_mobility(gold_trips(spark, data_dir)))


def weather_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_by_volume_of(build_weather_impact(gold_trips(spark, data_dir)))


def hourly_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean reading and index over city monitors from the stored air table."""
    return hourly_air_quality_of(stored_air(spark, data_dir))
