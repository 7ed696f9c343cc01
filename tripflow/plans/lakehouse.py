"""The writing pipeline: ingestion, gold refresh and summary tables.

``ingest_dataset`` moves the not-yet-consumed landing files of one dataset
into the bronze, rejected and silver tables, appends one run-log row per
file and records the files in the ledger.  ``refresh_gold`` rebuilds the
integrated trip table, or only the months a batch touched, and
``refresh_products`` the summary tables.  ``run_pipeline`` chains them.

Layout below the lakehouse root::

    bronze/<dataset>        delivered rows, partitioned by source_file
    rejected/<dataset>      rejected rows with failed_rules, by source_file
    silver/<dataset>        keyed, typed rows (trips and air by year, month)
    gold/integrated_taxi_trips   partitioned by year, month
    products/<name>         summary tables (daily_mobility by year, month)
    metadata/run_log, metadata/ingest_ledger, metadata/pending_gold_months,
    metadata/refresh_log
    metadata/open_batches/<dataset>   effects of the latest batch, per landing file
    _staging/<run>/...      per-run intermediate results

Retrying a failed run is safe: bronze and rejected partitions are replaced
per landing file, silver merges are keyed, a batch's counters are noted before
its rows are stored, and the months still owed to gold are kept in
``pending_gold_months`` until a refresh succeeds.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripflow.contracts import CONTRACTS, LOAD_ORDER, TAXI_ZONES, DatasetContract
from tripflow.operators.enrich import GOLD_EXTRA_COLUMNS, integrate_trips
from tripflow.operators.summaries import trip_rollup
from tripflow.operators.keys import first_per_key, latest_per_key
from tripflow.operators.tables import (
    append,
    append_staged,
    append_whole,
    months_predicate,
    overwrite,
    overwrite_partitions,
    read_table,
    replace_keys,
    replace_months,
    stage,
    replace_table,
    without_keys,
)
from tripflow.operators.validate import delivered_columns, rejected_rows, valid_rows
from tripflow.plans import layers
from tripflow.plans.incremental import batch_effects_of, done_files, insert_effects_of, key_files, new_records_of
from tripflow.plans.products import PRODUCTS
from tripflow.session import new_storage_root
from tripflow.sources.raw import new_landing_files, read_landing_files

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("dataset_name", StringType()),
        StructField("schema_version", LongType()),
        StructField("processed_records", LongType()),
        StructField("inserted_records", LongType()),
        StructField("duplicate_records", LongType()),
        StructField("rejected_records", LongType()),
        StructField("validation_failures", LongType()),
        StructField("execution_time_seconds", DoubleType()),
        StructField("status", StringType()),
        StructField("error_message", StringType()),
        StructField("ingestion_timestamp", TimestampNTZType()),
        StructField("updated_records", LongType()),
        StructField("source_file", StringType()),
        StructField("run_id", StringType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("dataset_name", StringType()),
        StructField("file_path", StringType()),
        StructField("processed_at", TimestampNTZType()),
    ]
)

PENDING_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("full_refresh", BooleanType()),
    ]
)

MAX_ERROR_CHARS = 1000


@dataclass(frozen=True)
class Lakehouse:
    """Paths of the stored tables below one root folder."""

    root: str

    def bronze(self, name: str) -> str:
        return os.path.join(self.root, "bronze", name)

    def rejected(self, name: str) -> str:
        return os.path.join(self.root, "rejected", name)

    def silver(self, name: str) -> str:
        return os.path.join(self.root, "silver", name)

    @property
    def gold(self) -> str:
        return os.path.join(self.root, "gold", "integrated_taxi_trips")

    def product(self, name: str) -> str:
        return os.path.join(self.root, "products", name)

    @property
    def run_log(self) -> str:
        return os.path.join(self.root, "metadata", "run_log")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "metadata", "ingest_ledger")

    @property
    def pending(self) -> str:
        return os.path.join(self.root, "metadata", "pending_gold_months")

    @property
    def refresh_log(self) -> str:
        return os.path.join(self.root, "metadata", "refresh_log")

    def open_batch(self, name: str) -> str:
        return os.path.join(self.root, "metadata", "open_batches", name)

    def staging(self, run_id: str, name: str) -> str:
        return os.path.join(self.root, "_staging", run_id, name)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lakehouse":
        """A new, empty lakehouse below the session's checkpoint folder."""
        return cls(new_storage_root(spark))


@dataclass
class IngestResult:
    dataset_name: str
    files: list[str] = field(default_factory=list)
    months: set[tuple[int, int]] = field(default_factory=set)
    full_refresh: bool = False
    inserted_paths: list[str] = field(default_factory=list)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


def _log_rows(spark: SparkSession, lake: Lakehouse, rows: list[dict]) -> None:
    data = [tuple(r.get(f.name) for f in RUN_LOG_SCHEMA.fields) for r in rows]
    append(spark.createDataFrame(data, RUN_LOG_SCHEMA), lake.run_log)


def _stored_keys(old: DataFrame | None, contract: DatasetContract) -> DataFrame | None:
    if old is None:
        return None
    return old.select(*contract.key)


def _by_file(rows: DataFrame) -> DataFrame:
    """Rows with a short key of their landing file, whose path may be too long for a folder name."""
    return rows.withColumn("file_key", F.hex(F.xxhash64("source_file")))


def split_by_file(rows: DataFrame, path: str) -> dict[str, DataFrame]:
    """Store delivered rows at ``path`` with each landing file apart; returns the rows of every file.

    Taking the files of a table one by one would else read the whole table for each.
    """
    keyed = _by_file(rows)
    overwrite(keyed, path, ["file_key"], rebalance=False)
    read = rows.sparkSession.read.schema(rows.schema)
    # One row per landing file reaches the driver.
    files = sorted(tuple(r) for r in keyed.select("source_file", "file_key").distinct().collect())
    return {file: read.parquet(os.path.join(path, f"file_key={key}")).where(F.col("source_file") == file) for file, key in files}


def store_rejects(lake: Lakehouse, name: str, checked: DataFrame) -> DataFrame:
    """Add the rejected rows of some landing files to the dataset's rejected table; returns the table.

    Rows stored before for the same files are replaced, so a retry repeats none.
    """
    rejected = rejected_rows(checked)
    overwrite_partitions(_by_file(rejected), lake.rejected(name), ["file_key"], rebalance=False)
    # Without rejects there is no file to read the columns from.
    return checked.sparkSession.read.schema(rejected.schema).parquet(lake.rejected(name))


def log_counters(lake: Lakehouse, counters: DataFrame, seconds: float) -> None:
    """Append the counters of landing files to the run log as one successful run."""
    versions = F.create_map(*[F.lit(v) for c in CONTRACTS.values() for v in (c.name, c.schema_version)])
    logged = counters.withColumns(
        {
            "schema_version": versions[F.col("dataset_name")],
            "execution_time_seconds": F.lit(seconds),
            "status": F.lit("success"),
            "error_message": F.lit(None),
            "ingestion_timestamp": F.lit(_now().isoformat(sep=" ")),
            "run_id": F.lit(uuid.uuid4().hex),
        }
    )
    append(logged.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields]), lake.run_log)


def _stored_parents(spark: SparkSession, lake: Lakehouse, contract: DatasetContract) -> dict[str, DataFrame]:
    parents = {ref.parent: read_table(spark, lake.silver(ref.parent)) for ref in contract.references}
    for name, parent in parents.items():
        if parent is None:
            raise ValueError(f"Reference table not found: {name}")
    return parents


def _log_run(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, started: float, run_id: str, status: str, **values) -> None:
    """One run-log row; counters that are not given are zero."""
    row = {f.name: 0 for f in RUN_LOG_SCHEMA.fields if f.name.endswith("_records") or f.name == "validation_failures"}
    row |= dict(dataset_name=contract.name, schema_version=contract.schema_version, status=status, run_id=run_id)
    _log_rows(spark, lake, [row | dict(execution_time_seconds=time.time() - started, ingestion_timestamp=_now()) | values])


def store_batch(
    spark: SparkSession, lake: Lakehouse, contract: DatasetContract, batch: DataFrame, files: list[str], result: IngestResult, run_id: str
) -> list:
    """Validate the rows of ``files`` and merge them into the stored tables; returns the effect of each file.

    Nothing is logged yet.  Storing the same files again changes no table and
    returns the same effects.
    """
    name = contract.name
    checked = layers.checked(batch, contract, _stored_parents(spark, lake, contract))

    # Bronze: delivered rows, replaced per landing file on a retry.
    delivered = batch.select(*delivered_columns(batch, contract), "source_file")
    overwrite_partitions(_by_file(delivered), lake.bronze(name), ["file_key"], rebalance=False)

    if contract.generate_key:
        # Only new rows are stored, so checking twice is cheaper than keeping every checked row.
        store_rejects(lake, name, checked)
        effects, inserted = store_new_records(
            spark, lake, contract, checked, files, run_id, name, lambda effects: _note_months(spark, lake, name, effects, result)
        )
        result.inserted_paths.append(inserted)
        return effects

    staged = stage(checked, lake.staging(run_id, f"checked_{name}"))
    store_rejects(lake, name, staged)
    valid = valid_rows(staged)
    old = _stored_months(spark, lake, contract, valid)

    def count() -> DataFrame:
        keyed = stage(key_files(staged, contract, _stored_keys(old, contract)), lake.staging(run_id, f"keys_{name}"))
        return batch_effects_of(staged, contract, keyed)

    effects = noted_effects(spark, lake, name, files, count)
    _note_months(spark, lake, name, effects, result)
    merge = latest_per_key if contract.update_existing else first_per_key
    latest = merge(valid, contract.key).select(*contract.stored_columns)
    result.inserted_paths.append(merge_into_silver(spark, lake, contract, latest, old, run_id))
    return effects


def _stored_months(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, valid: DataFrame) -> DataFrame | None:
    """The stored rows that can share a key with valid rows: the key fixes the month, so other months are never read."""
    old = read_table(spark, lake.silver(contract.name))
    if contract.partition_columns and old is not None:
        old = old.where(months_predicate({(r[0], r[1]) for r in valid.select(*contract.partition_columns).distinct().collect()}))
    return old


def _note_months(spark: SparkSession, lake: Lakehouse, name: str, effects: list, result: IngestResult) -> None:
    """Note what gold needs before the stored table changes, so a failure from there on cannot leave gold stale."""
    result.months |= {(m["year"], m["month"]) for r in effects for m in r["months"] or []}
    if name == TAXI_ZONES.name:
        result.full_refresh |= any(r["inserted_records"] + r["updated_records"] > 0 for r in effects)
    add_pending_months(spark, lake, result.months, result.full_refresh)


def store_new_records(
    spark: SparkSession,
    lake: Lakehouse,
    contract: DatasetContract,
    checked: DataFrame,
    files: list[str],
    run_id: str,
    batch: str,
    before: Callable[[list], None] = lambda effects: None,
) -> tuple[list, str]:
    """Append the rows of a batch whose content key is not stored yet; returns the effect of each file and the staged rows.

    ``batch`` is as in ``noted_effects``.  ``before`` gets the effects before the stored table changes.
    """
    path = lake.staging(run_id, f"inserted_{contract.name}")
    old = _stored_months(spark, lake, contract, valid_rows(checked))
    new = stage(new_records_of(checked, contract, files, old), path)
    effects = noted_effects(spark, lake, batch, files, lambda: insert_effects_of(checked, contract, new))
    before(effects)
    rows = new.select(*contract.stored_columns)
    if contract.partition_columns:
        append_staged(rows, lake.silver(contract.name), contract.partition_columns)
    else:
        append_whole(rows, lake.silver(contract.name))
    return effects, path


def noted_effects(spark: SparkSession, lake: Lakehouse, batch: str, files: list[str], count: Callable[[], DataFrame]) -> list:
    """The effect of each file of a batch, as counted when the batch was first stored.

    It is noted before the stored table changes.  When the same files come
    again after a stop, their rows may be stored already, so counting anew
    would find updates and duplicates instead of inserts.  ``batch`` names the
    series of batches; only its latest one can be unfinished.
    """
    noted = read_table(spark, lake.open_batch(batch))
    # One row per landing file reaches the driver.
    effects = [] if noted is None else noted.collect()
    if sorted(r["source_file"] for r in effects) != sorted(files):
        replace_table(count(), lake.open_batch(batch))
        effects = read_table(spark, lake.open_batch(batch)).collect()
    return effects


def _log_batch(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, effects: list, started: float, run_id: str) -> None:
    """Log each file as successful and record it in the ledger; files logged before a stop are not logged again."""
    now, elapsed = _now(), time.time() - started
    logged = read_table(spark, lake.run_log)
    known = set()
    if logged is not None:
        of_dataset = logged.where((F.col("dataset_name") == contract.name) & (F.col("status") == "success"))
        known = {r[0] for r in of_dataset.where(F.col("source_file").isin([r["source_file"] for r in effects])).select("source_file").collect()}
    common = dict(schema_version=contract.schema_version, execution_time_seconds=elapsed, status="success", ingestion_timestamp=now, run_id=run_id)
    new = [r.asDict() | common for r in effects if r["source_file"] not in known]
    if new:
        _log_rows(spark, lake, new)
    ledger_rows = [(contract.name, r["source_file"], now) for r in effects]
    append(spark.createDataFrame(ledger_rows, LEDGER_SCHEMA), lake.ledger)


def ingest_dataset(
    spark: SparkSession,
    lake: Lakehouse,
    contract: DatasetContract,
    raw: DataFrame,
    *,
    run_id: str | None = None,
    only_files: list[str] | None = None,
    new_files: list[str] | None = None,
) -> IngestResult:
    """Ingest the landing files of ``raw`` that the ledger does not list yet.

    ``raw`` holds delivered rows with their ``source_file``.  Files are
    applied as one batch with "last file wins" per key, which equals applying
    them one after another.  A batch that an earlier run stored but did not
    log is finished first, with the counters that run noted.  ``only_files``
    restricts what is new otherwise.  ``new_files`` names the files not yet in
    the ledger, if a listing has told them; else ``raw`` is searched.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    started = time.time()
    name = contract.name
    result = IngestResult(name)

    if new_files is None:
        files = raw.select("source_file").distinct()
        ledger = read_table(spark, lake.ledger)
        if ledger is not None:
            files = files.join(done_files(ledger, name), "source_file", "left_anti")
        # One row per landing file reaches the driver.
        new_files = [r[0] for r in files.collect()]
    noted = read_table(spark, lake.open_batch(name))
    interrupted = set() if noted is None else {r[0] for r in noted.select("source_file").collect()} & set(new_files)
    wanted = set(new_files) - interrupted
    if only_files is not None:
        wanted &= set(only_files)
    batches = [sorted(b) for b in (interrupted, wanted) if b]
    if not batches:
        _log_run(spark, lake, contract, started, run_id, "no_new_files")
    for number, files in enumerate(batches):
        try:
            batch = raw.where(F.col("source_file").isin(files))
            effects = store_batch(spark, lake, contract, batch, files, result, f"{run_id}-{number}")
        except Exception as e:
            _log_run(spark, lake, contract, started, run_id, "failed", error_message=str(e)[:MAX_ERROR_CHARS])
            raise
        _log_batch(spark, lake, contract, effects, started, run_id)
        result.files += files
    return result


def ingest_landing_folder(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, path: str, *, run_id: str | None = None) -> IngestResult:
    """Ingest the files below ``path`` that the ledger does not list yet.

    The folder is listed first, and only new files are opened: neither the
    content nor the headers of files consumed before are read.
    """
    listed = new_landing_files(spark, path, read_table(spark, lake.ledger), contract.name, f"*.{contract.format}")
    files = {r["source_file"]: r["parts"] for r in listed.collect()}
    if not files:
        run_id, started = run_id or uuid.uuid4().hex[:12], time.time()
        _log_run(spark, lake, contract, started, run_id, "no_new_files")
        return IngestResult(contract.name)
    raw = read_landing_files(spark, [p for parts in files.values() for p in parts], contract.format)
    return ingest_dataset(spark, lake, contract, raw, run_id=run_id, new_files=list(files))


def recover_rejected(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, *, run_id: str | None = None) -> IngestResult:
    """Check quarantined rows again and store those that pass now, as after a parent table has changed.

    Recovered rows leave the quarantine only when they are stored, and storing
    them twice changes nothing, so a run that stops half-way loses and repeats
    none.  For insert-only datasets: elsewhere a later file may have replaced
    the row.  ``inserted_paths`` of the result holds the rows stored here.
    """
    if contract.update_existing:
        raise ValueError(f"{contract.name} replaces stored rows, so old rejected rows can't be recovered")
    run_id = run_id or uuid.uuid4().hex[:12]
    started = time.time()
    name = contract.name
    result = IngestResult(name)
    quarantined = read_table(spark, lake.rejected(name))
    if quarantined is None or quarantined.isEmpty():
        return result
    again = layers.checked(quarantined.drop("failed_rules", "file_key"), contract, _stored_parents(spark, lake, contract))
    staged = stage(again, lake.staging(run_id, f"rechecked_{name}"))
    latest = first_per_key(valid_rows(staged), contract.key).select(*contract.stored_columns)
    old = read_table(spark, lake.silver(name))
    if old is not None:
        if contract.partition_columns:
            old = old.where(months_predicate({(r[0], r[1]) for r in latest.select(*contract.partition_columns).distinct().collect()}))
        latest = latest.join(old.select(*contract.key), list(contract.key), "left_anti")
    latest = stage(latest, lake.staging(run_id, f"recovered_{name}"))
    if contract.partition_columns:
        result.months = {(r[0], r[1]) for r in latest.select(*contract.partition_columns).distinct().collect()}
        add_pending_months(spark, lake, result.months, False)
    result.inserted_paths.append(merge_into_silver(spark, lake, contract, latest, old, run_id))
    passed = _by_file(valid_rows(staged)).select("file_key").distinct()
    changed = [r[0] for r in passed.collect()]
    still = _by_file(rejected_rows(staged)).where(F.col("file_key").isin(changed))
    replace_keys(still, lake.rejected(name), "file_key", changed)
    counts = staged.agg(F.count("*").alias("rows"), F.count_if(F.size("failed_rules") > 0).alias("rejected")).first()
    stored = latest.count()
    counters = dict(processed_records=counts["rows"], rejected_records=counts["rejected"], validation_failures=counts["rejected"])
    counters |= dict(inserted_records=stored, duplicate_records=counts["rows"] - counts["rejected"] - stored)
    _log_run(spark, lake, contract, started, run_id, "success", **counters)
    return result


def merge_into_silver(
    spark: SparkSession,
    lake: Lakehouse,
    contract: DatasetContract,
    latest: DataFrame,
    old: DataFrame | None,
    run_id: str,
) -> str:
    """Merge one batch (one row per key) into the silver table; returns the staged inserts."""
    path = lake.silver(contract.name)
    parts = list(contract.partition_columns)
    key = list(contract.key)
    inserted_path = lake.staging(run_id, f"inserted_{contract.name}")
    if old is None and read_table(spark, path) is None:
        new_rows = stage(latest, inserted_path)
        if parts:
            overwrite(new_rows, path, parts)
        else:
            append_whole(new_rows, path)
        return inserted_path
    if old is None:
        old = read_table(spark, path).limit(0)
    join_keys = key + [p for p in parts if p not in key]
    if not contract.update_existing:
        # Insert-only: the content key fixes the partition.
        new_rows = without_keys(latest, old, join_keys)
        new_rows = stage(new_rows, inserted_path)
        if parts:
            append_staged(new_rows, path, parts)
        else:
            append_whole(new_rows, path)
        return inserted_path
    stage(without_keys(latest, old, key), inserted_path)
    if parts:
        touched = {(r[0], r[1]) for r in latest.select(*parts).distinct().collect()}
        kept = without_keys(old.where(months_predicate(touched)), latest, key)
        merged = stage(kept.unionByName(latest), lake.staging(run_id, f"merged_{contract.name}"))
        overwrite_partitions(merged, path, parts)
    else:
        kept = without_keys(old, latest, key)
        merged = stage(kept.unionByName(latest), lake.staging(run_id, f"merged_{contract.name}"))
        replace_table(merged, path)
    return inserted_path


def stored_rows(spark: SparkSession, lake: Lakehouse, contract: DatasetContract) -> DataFrame:
    """A silver table with its contract's columns in order."""
    df = read_table(spark, lake.silver(contract.name))
    if df is None:
        raise ValueError(f"Stored table not found: {contract.name}")
    return df.select(*contract.stored_columns)


def stored_table(spark: SparkSession, lake: Lakehouse, name: str) -> DataFrame:
    """The silver table of one of the platform's own datasets."""
    return stored_rows(spark, lake, CONTRACTS[name])


# --------------------------------------------------------------------- gold


def gold_from_silver(spark: SparkSession, lake: Lakehouse, months=None) -> DataFrame:
    """Gold rows from the silver tables, for all months or only the named ones.

    A trip's pickup hour lies in its own month, so the trips and the
    air-quality readings of other months are pruned by partition.
    """
    trips = stored_table(spark, lake, "taxi_trips")
    air = stored_table(spark, lake, "air_quality")
    if months is not None:
        trips = trips.where(months_predicate(months))
        air = air.where(months_predicate(months))
    zones = stored_table(spark, lake, "taxi_zones")
    weather = stored_table(spark, lake, "weather")
    # Each lookup has at most as many rows as the stored table it comes from;
    # counting those stored tables proves the lookups small cheaply.
    bounds = {"zones": zones, "weather": weather, "air": air}
    return integrate_trips(trips, zones, weather, air, bounds=bounds)


def _log_refresh(spark: SparkSession, lake: Lakehouse, table: str, mode: str, months, seconds: float) -> None:
    schema = "table string, mode string, months string, seconds double, refreshed_at timestamp_ntz"
    text = ",".join(f"{y}-{m:02d}" for y, m in sorted(months or []))
    append(spark.createDataFrame([(table, mode, text, seconds, _now())], schema), lake.refresh_log)
    log.info("refreshed %s (%s) in %.2f s", table, mode, seconds)


def refresh_gold(spark: SparkSession, lake: Lakehouse, months=(), full_refresh: bool = False) -> str:
    """Bring the gold table up to date; returns "full", "months" or "none".

    A full rebuild happens when zones changed or there is no gold table yet;
    otherwise only the named months are rebuilt from silver.
    """
    started = time.time()
    months = set(months)
    if full_refresh or read_table(spark, lake.gold) is None:
        # The stored trips are split by month already.
        overwrite(gold_from_silver(spark, lake), lake.gold, ["year", "month"], rebalance=False)
        mode = "full"
    elif months:
        replace_months(gold_from_silver(spark, lake, months), lake.gold, months, rebalance=False)
        mode = "months"
    else:
        mode = "none"
    _log_refresh(spark, lake, "gold", mode, months, time.time() - started)
    return mode


def _fingerprints(gold: DataFrame, side: str) -> DataFrame:
    """Rows and a checksum of each month of gold."""
    # The last digits of means depend on the order of addition.
    means = ("air_quality_measurement", "air_quality_aqi")
    values = [F.round(c, 9) if c in means else F.col(c) for c in sorted(gold.columns)]
    checksum = F.sum(F.xxhash64(*values).cast("decimal(20,0)"))
    return gold.groupBy("year", "month").agg(F.struct(F.count("*").alias("rows"), checksum.alias("sum")).alias(side))


def repair_gold(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Find the months in which gold differs from the stored tables, and rewrite them.

    Months with equal checksums are skipped; the rows of the others are
    compared one by one, where null equals null and numbers may differ by a
    billionth.  Returns ``year``, ``month``, ``missing_trips`` (not in gold),
    ``outdated_trips`` (with a differing value) and ``extra_trips`` (no longer
    stored) of the months that differed.  Each month is swapped when its new
    rows are written, so the old ones stay readable if the repair fails.
    """
    started = time.time()
    run = f"repair-{uuid.uuid4().hex[:12]}"
    right = gold_from_silver(spark, lake)
    old = read_table(spark, lake.gold)
    if old is None:
        old = right.limit(0)
    old = old.select(*right.columns)
    sums = _fingerprints(right, "right").join(_fingerprints(old, "old"), ["year", "month"], "full")
    months = {(r[0], r[1]) for r in sums.where(~F.col("right").eqNullSafe(F.col("old"))).select("year", "month").collect()}

    # Looked-up numbers are compared as they are, everything else by a hash of the row.
    numbers = [c for c, t in right.dtypes if t == "double" and c in GOLD_EXTRA_COLUMNS]
    keys = ["_record_id", "year", "month"]
    others = [c for c in right.columns if c not in keys + numbers]
    # Hashes skip nulls, so where they are is hashed too.
    digest = F.xxhash64(*others, *[F.isnull(c) for c in others]).alias("digest")

    def compared(gold: DataFrame) -> DataFrame:
        return gold.select(F.unhex("_record_id").alias("_record_id"), "year", "month", F.struct(digest, *numbers).alias("row"))

    def differs(column: str):
        a, b = F.col(f"a.row.{column}"), F.col(f"b.row.{column}")
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))

    fresh = gold_from_silver(spark, lake, months)
    both = compared(fresh).alias("a").join(compared(old.where(months_predicate(months))).alias("b"), keys, "full")
    outdated = reduce(lambda x, y: x | y, [differs(c) for c in numbers], F.col("a.row.digest") != F.col("b.row.digest"))
    missing, extra = F.col("b.row").isNull(), F.col("a.row").isNull()
    found = both.groupBy("year", "month").agg(
        F.count_if(missing).alias("missing_trips"),
        F.count_if(~missing & ~extra & outdated).alias("outdated_trips"),
        F.count_if(extra).alias("extra_trips"),
    )
    found = stage(found.where("missing_trips + outdated_trips + extra_trips > 0"), lake.staging(run, "months"))
    changed = {(r[0], r[1]) for r in found.select("year", "month").collect()}
    if changed and read_table(spark, lake.gold) is None:
        overwrite(fresh, lake.gold, ["year", "month"], rebalance=False)
    else:
        replace_months(gold_from_silver(spark, lake, changed), lake.gold, changed, rebalance=False)
    _log_refresh(spark, lake, "gold", "repair", changed, time.time() - started)
    return found


def gold_table(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return spark.read.parquet(lake.gold)


def register_views(spark: SparkSession, lake: Lakehouse, prefix: str = "") -> list[str]:
    """Expose the stored tables to SQL as temporary views; returns the view names.

    Views: ``<prefix>silver_<dataset>``, ``<prefix>trips`` (gold) and
    ``<prefix><product>`` for every summary table that exists.
    """
    names = []
    tables = {f"silver_{n}": lake.silver(n) for n in LOAD_ORDER}
    tables["trips"] = lake.gold
    tables.update({n: lake.product(n) for n in PRODUCTS})
    for name, path in tables.items():
        df = read_table(spark, path)
        if df is not None:
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
    return names


# ----------------------------------------------------------------- products


def refresh_products(
    spark: SparkSession,
    lake: Lakehouse,
    months=(),
    full_refresh: bool = False,
    now: dt.datetime | None = None,
    products=tuple(PRODUCTS),
) -> list[str]:
    """Refresh the trip rollup and the summary tables named in ``products``.

    The rollup (exact sums and counts per day, zone, borough, weather code and
    band) is rebuilt whole on a full refresh and otherwise only for the named
    months; daily mobility is replaced for the same months, and the other
    summaries are regrouped from the rollup, which is small whatever the trip
    volume.  Nothing happens when gold did not change.
    """
    months = set(months)
    now = now or _now()
    rollup_path = lake.product("_trip_rollup")
    daily_path = lake.product("daily_mobility")
    first = read_table(spark, rollup_path) is None
    if full_refresh or first:
        overwrite(trip_rollup(gold_table(spark, lake)), rollup_path, ["year", "month"])
    elif months:
        replace_months(trip_rollup(gold_table(spark, lake).where(months_predicate(months))), rollup_path, months)
    else:
        return []
    rollup = spark.read.parquet(rollup_path)
    refreshed = []
    if "daily_mobility" in products:
        if full_refresh or first or read_table(spark, daily_path) is None:
            overwrite(PRODUCTS["daily_mobility"](rollup, now), daily_path, ["year", "month"])
        else:
            replace_months(PRODUCTS["daily_mobility"](rollup.where(months_predicate(months)), now), daily_path, months)
        refreshed.append("daily_mobility")
    for name, build in PRODUCTS.items():
        if name != "daily_mobility" and name in products:
            overwrite(build(rollup, now), lake.product(name))
            refreshed.append(name)
    return refreshed


# ----------------------------------------------------------------- pipeline


def pending_months(spark: SparkSession, lake: Lakehouse) -> tuple[set[tuple[int, int]], bool]:
    df = read_table(spark, lake.pending)
    if df is None:
        return set(), False
    rows = df.collect()
    months = {(r["year"], r["month"]) for r in rows if r["year"] is not None}
    return months, any(r["full_refresh"] for r in rows)


def add_pending_months(spark: SparkSession, lake: Lakehouse, months, full: bool) -> None:
    """Note months, or a full rebuild, that gold needs beside those already noted."""
    rows = [(y, m, full) for y, m in sorted(months)]
    if full and not rows:
        rows = [(None, None, True)]
    if rows:
        append(spark.createDataFrame(rows, PENDING_SCHEMA), lake.pending)


def clear_pending_months(spark: SparkSession, lake: Lakehouse) -> None:
    """Gold is up to date: nothing is owed."""
    overwrite(spark.createDataFrame([], PENDING_SCHEMA), lake.pending)


def run_pipeline(
    spark: SparkSession,
    lake: Lakehouse,
    raws: dict[str, DataFrame],
    *,
    run_id: str | None = None,
) -> dict:
    """Ingest every dataset (parents first), refresh gold, then the products.

    Every ingestion notes the months it changes in ``pending_gold_months``
    before it changes them, and they are cleared once gold and the products
    are refreshed, so the next run repairs what a failure left behind.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    results = {}
    for name in LOAD_ORDER:
        if name not in raws:
            continue
        results[name] = ingest_dataset(spark, lake, CONTRACTS[name], raws[name], run_id=run_id)
    if read_table(spark, lake.silver("taxi_trips")) is None:
        return {"run_id": run_id, "gold": "none", "products": [], "results": results}
    months, full = pending_months(spark, lake)
    mode = refresh_gold(spark, lake, months, full)
    products = refresh_products(spark, lake, months, full or mode == "full") if mode != "none" else []
    clear_pending_months(spark, lake)
    return {"run_id": run_id, "gold": mode, "products": products, "results": results}


def restore_from_ledger(
    spark: SparkSession,
    lake: Lakehouse,
    raws: dict[str, DataFrame],
    ledger: DataFrame,
    datasets=LOAD_ORDER,
) -> None:
    """Rebuild the stored tables of the files an earlier run consumed.

    The files the ledger names for each dataset in ``datasets`` are ingested
    again (parents first) and the ledger rows are recorded, which leaves the
    lakehouse as that run left it.  Ledger paths of files that are no longer
    delivered change nothing.
    """
    for name in LOAD_ORDER:
        if name not in raws or name not in datasets:
            continue
        done = [r[0] for r in done_files(ledger, name).collect()]
        if done:
            ingest_dataset(spark, lake, CONTRACTS[name], raws[name], only_files=done)
    consumed = ledger.where(F.col("dataset_name").isin(list(datasets))).select(
        "dataset_name", "file_path", F.col("processed_at").cast("timestamp_ntz")
    )
    append(consumed, lake.ledger)
