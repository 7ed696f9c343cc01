"""Incremental ingestion: per-file counters, change sets, late data, ledger state.

Landing files are applied in name order.  Instead of replaying them one by
one, every per-file figure is derived from one grouping of the valid rows by
(key, file): a key is inserted by the first file that holds it and
rewritten by every later one.  The result equals sequential application and
needs one shuffle regardless of the number of files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.contracts import CONTRACTS, TAXI_TRIPS, DatasetContract
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.keys import first_per_key
from tripflow.operators.validate import valid_rows
from tripflow.plans import layers
from tripflow.sources.raw import landing_files, read_raw

COUNTER_COLUMNS = [
    "processed_records",
    "rejected_records",
    "duplicate_records",
    "inserted_records",
    "updated_records",
    "validation_failures",
]


def _month_columns(contract: DatasetContract) -> list:
    """The stored row's month as ``_year`` and ``_month``."""
    if contract.partition_columns:
        return [F.col("year").alias("_year"), F.col("month").alias("_month")]
    if contract.timestamp is not None:
        ts = F.col(contract.timestamp.target)
        return [F.year(ts).alias("_year"), F.month(ts).alias("_month")]
    return [F.lit(None).cast("int").alias("_year"), F.lit(None).cast("int").alias("_month")]


def key_files(checked: DataFrame, contract: DatasetContract, stored_keys: DataFrame | None = None) -> DataFrame:
    """One row per (key, file) among valid rows with the key's first file and month.

    Columns: the key, ``source_file``, ``rows`` (valid rows of the key in the
    file), ``first_file``, ``_year`` and ``_month`` (the stored row's month).
    A key occurs in at most as many rows as there are files, so the window
    over a key is bounded however hot the key is.  Keys in ``stored_keys``
    (already stored before this batch) get an empty ``first_file``, which
    sorts before every file name.
    """
    key = list(contract.key)
    months = _month_columns(contract)
    kf = (
        valid_rows(checked)
        .select(*key, "source_file", *months)
        .groupBy(*key, "source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_year").alias("_year"), F.max("_month").alias("_month"))
    )
    kf = kf.withColumn("first_file", F.min("source_file").over(Window.partitionBy(*key)))
    if stored_keys is not None:
        marked = stored_keys.select(*key).distinct().withColumn("_stored", F.lit(True))
        # Keys compress so well that Spark would take them for few and broadcast them.
        kf = kf.join(marked.hint("merge"), key, "left").withColumn(
            "first_file", F.when(F.col("_stored"), F.lit("")).otherwise(F.col("first_file"))
        ).drop("_stored")
    return kf


def _delivered_counts(checked: DataFrame) -> DataFrame:
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("processed_records"),
        F.count_if(F.size("failed_rules") > 0).alias("rejected_records"),
    )


def batch_counters_of(
    checked: DataFrame,
    contract: DatasetContract,
    stored_keys: DataFrame | None = None,
    keyed_files: DataFrame | None = None,
) -> DataFrame:
    """Per landing file: rows read, rejected, duplicated, inserted and updated.

    processed = rejected + duplicate + inserted + updated.  For insert-only
    datasets a key already stored counts as a duplicate, never an update.
    ``keyed_files`` is the result of ``key_files``, if it is at hand.
    """
    per_file = _delivered_counts(checked)
    kf = keyed_files if keyed_files is not None else key_files(checked, contract, stored_keys)
    keyed = kf.groupBy("source_file").agg(
        F.sum("rows").alias("_valid"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("source_file") == F.col("first_file")).alias("inserted_records"),
    )
    out = per_file.join(keyed, "source_file", "left").fillna(0, ["_valid", "_distinct", "inserted_records"])
    rewritten = F.col("_distinct") - F.col("inserted_records")
    in_file_repeats = F.col("_valid") - F.col("_distinct")
    if contract.update_existing:
        duplicates, updated = in_file_repeats, rewritten
    else:
        duplicates, updated = in_file_repeats + rewritten, F.lit(0).cast("long")
    return out.select(
        F.lit(contract.name).alias("dataset_name"),
        "source_file",
        "processed_records",
        "rejected_records",
        duplicates.cast("long").alias("duplicate_records"),
        F.col("inserted_records").cast("long").alias("inserted_records"),
        updated.cast("long").alias("updated_records"),
        F.col("rejected_records").alias("validation_failures"),
    )


def affected_months_of(
    checked: DataFrame,
    contract: DatasetContract,
    stored_keys: DataFrame | None = None,
    keyed_files: DataFrame | None = None,
) -> DataFrame:
    """Per file, the months whose stored rows the file inserts or rewrites."""
    kf = keyed_files if keyed_files is not None else key_files(checked, contract, stored_keys)
    if not contract.update_existing:
        kf = kf.where(F.col("source_file") == F.col("first_file"))
    return (
        kf.where(F.col("_year").isNotNull())
        .select(
            F.lit(contract.name).alias("dataset_name"),
            "source_file",
            F.col("_year").alias("year"),
            F.col("_month").alias("month"),
        )
        .distinct()
    )


def batch_effects_of(checked: DataFrame, contract: DatasetContract, keyed_files: DataFrame) -> DataFrame:
    """Counters of each landing file with ``months``, the months that it changes."""
    months = affected_months_of(checked, contract, keyed_files=keyed_files).groupBy("source_file")
    changed = months.agg(F.collect_set(F.struct("year", "month")).alias("months"))
    return batch_counters_of(checked, contract, keyed_files=keyed_files).join(changed, "source_file", "left")


def new_records_of(checked: DataFrame, contract: DatasetContract, files: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Valid rows whose content key is not in ``stored``, once each, with the first of ``files`` that holds them as ``source_file``.

    Rows are shuffled once, by their key as bytes, for repeats and stored keys alike.
    """
    key = list(contract.key)
    columns = contract.stored_columns
    # Numbers, unlike names, can be compared while rows are grouped without sorting them.
    numbers = F.broadcast(checked.sparkSession.range(1).select(F.posexplode(F.lit(sorted(files))).alias("file_number", "source_file")))
    valid = valid_rows(checked).join(numbers, "source_file").select(*columns, "file_number")
    spread = valid.withColumns({k: F.unhex(k) for k in key}).repartition(*key)
    new = spread.groupBy(*columns).agg(F.min("file_number").alias("file_number"))
    if stored is not None:
        new = new.join(stored.select(*[F.unhex(k).alias(k) for k in key]), key, "left_anti")
    return new.join(numbers, "file_number").select(*columns, "source_file").withColumns({k: F.lower(F.hex(k)) for k in key})


def insert_effects_of(checked: DataFrame, contract: DatasetContract, new_records: DataFrame) -> DataFrame:
    """As ``batch_effects_of``, for content keys: what is valid but not among ``new_records`` is a duplicate."""
    by_month = new_records.groupBy("source_file", *_month_columns(contract)).agg(F.count("*").alias("rows"))
    month = F.when(F.col("_year").isNotNull(), F.struct(F.col("_year").alias("year"), F.col("_month").alias("month")))
    inserted = by_month.groupBy("source_file").agg(F.sum("rows").alias("inserted_records"), F.collect_list(month).alias("months"))
    counted = _delivered_counts(checked).join(inserted, "source_file", "left").fillna(0, ["inserted_records"])
    return counted.select(
        F.lit(contract.name).alias("dataset_name"),
        "source_file",
        "processed_records",
        "rejected_records",
        (F.col("processed_records") - F.col("rejected_records") - F.col("inserted_records")).alias("duplicate_records"),
        "inserted_records",
        F.lit(0).cast("long").alias("updated_records"),
        F.col("rejected_records").alias("validation_failures"),
        "months",
    )


def all_checked(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    zones = layers.stored_zones(spark, data_dir)
    return {
        "taxi_zones": layers.checked_zones(spark, data_dir),
        "weather": layers.checked_weather(spark, data_dir),
        "air_quality": layers.checked_air(spark, data_dir),
        "taxi_trips": layers.checked_trips(spark, data_dir, zones),
    }


def all_batch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of every landing file of every dataset."""
    chk = all_checked(spark, data_dir)
    parts = [batch_counters_of(chk[name], CONTRACTS[name]) for name in chk]
    return reduce(DataFrame.unionByName, parts)


def affected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    chk = all_checked(spark, data_dir)
    parts = [affected_months_of(chk[n], CONTRACTS[n]) for n in ("weather", "air_quality", "taxi_trips")]
    return reduce(DataFrame.unionByName, parts)


def late_arrivals_of(checked_trips: DataFrame) -> DataFrame:
    """Per trip file: valid rows, rows not after the latest pickup of earlier files,
    and the earliest such pickup."""
    valid = valid_rows(checked_trips).select("source_file", "tpep_pickup_datetime")
    per_file = valid.groupBy("source_file").agg(F.max("tpep_pickup_datetime").alias("_file_max"))
    # One row per landing file: a running maximum over earlier files.
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.select("source_file", F.max("_file_max").over(earlier).alias("_mark"))
    late = F.col("_mark").isNotNull() & (F.col("tpep_pickup_datetime") <= F.col("_mark"))
    return (
        valid.join(bounded_broadcast(marks), "source_file", "inner")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_if(late).alias("late_rows"),
            F.min(F.when(late, F.col("tpep_pickup_datetime"))).alias("earliest_late_pickup"),
        )
    )


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_of(layers.checked_trips(spark, data_dir))


def corrected_hours_of(checked_weather: DataFrame) -> DataFrame:
    """Hours whose valid rows differ between landing files: first and final values."""
    valid = valid_rows(checked_weather)
    content = [c for c in valid.columns if c != "source_file"]
    first = F.min_by(F.struct("temp", "coco"), F.struct("source_file", "temp", "coco"))
    last = F.max_by(F.struct("temp", "coco"), F.struct("source_file", "temp", "coco"))
    per_hour = valid.groupBy("year", "month", "day", "hour").agg(
        F.countDistinct("source_file").alias("_files"),
        F.count_distinct(F.struct(*content)).alias("versions"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return per_hour.where((F.col("_files") >= 2) & (F.col("versions") >= 2)).select(
        "year",
        "month",
        "day",
        "hour",
        "first_file",
        "last_file",
        F.col("_first.temp").alias("first_temp"),
        F.col("_last.temp").alias("last_temp"),
        F.col("_first.coco").alias("first_coco"),
        F.col("_last.coco").alias("last_coco"),
        "versions",
    )


def corrected_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrected_hours_of(layers.checked_weather(spark, data_dir))


# ------------------------------------------------------------ ledger and resume


def done_files(ledger: DataFrame, dataset_name: str) -> DataFrame:
    """Distinct consumed file paths of one dataset."""
    return (
        ledger.where(F.col("dataset_name") == dataset_name)
        .select(F.col("file_path").alias("source_file"))
        .distinct()
    )


def pending_files_of(raws: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Landing files with no ledger row of the same dataset and path."""
    files = reduce(DataFrame.unionByName, [landing_files(raw, name) for name, raw in raws.items()])
    consumed = ledger.select("dataset_name", F.col("file_path").alias("source_file")).distinct()
    return files.join(consumed, ["dataset_name", "source_file"], "left_anti")


def pending_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    raws = {name: read_raw(spark, data_dir, name) for name in ("taxi_trips", "taxi_zones", "weather", "air_quality")}
    return pending_files_of(raws, read_raw(spark, data_dir, "ingest_ledger"))


def split_by_ledger(checked: DataFrame, ledger: DataFrame, dataset_name: str) -> tuple[DataFrame, DataFrame]:
    """(rows of consumed files, rows of files still to ingest)."""
    done = bounded_broadcast(done_files(ledger, dataset_name))
    return (
        checked.join(done, "source_file", "left_semi"),
        checked.join(done, "source_file", "left_anti"),
    )


def trip_resume_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    chk = layers.checked_trips(spark, data_dir)
    ledger = read_raw(spark, data_dir, "ingest_ledger")
    done, new = split_by_ledger(chk, ledger, "taxi_trips")
    store = layers.stored_from_checked(done, TAXI_TRIPS)
    return store, valid_rows(new).select(*TAXI_TRIPS.stored_columns)


def unseen_records_of(new_valid: DataFrame, store: DataFrame, key: str = "_record_id") -> DataFrame:
    """New valid rows whose key is not stored; repeats among them are kept.

    The pickup month is part of the content key, so matching on ``year`` and
    ``month`` too changes nothing but the spread of the keys over tasks.
    """
    stored_keys = store.select(key, "year", "month")
    return new_valid.join(stored_keys, [key, "year", "month"], "left_anti")


def unseen_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    store, new = trip_resume_inputs(spark, data_dir)
    return unseen_records_of(new, store).select(*TAXI_TRIPS.stored_columns)


def past_high_water_of(new_valid: DataFrame, store: DataFrame, column: str = "tpep_pickup_datetime") -> DataFrame:
    """New rows strictly later than the latest stored value (all rows if none).

    The mark is one scalar; it is read on the driver and applied as a
    literal filter, which Spark pushes into the scan.
    """
    mark = store.agg(F.max(column)).first()[0]
    return new_valid if mark is None else new_valid.where(F.col(column) > F.lit(mark))


def new_trips_past_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    store, new = trip_resume_inputs(spark, data_dir)
    return past_high_water_of(new, store).select(*TAXI_TRIPS.stored_columns)


def resume_inserts_of(new_valid: DataFrame, store: DataFrame) -> DataFrame:
    """Rows an insert-only restart stores: one per new key not stored yet."""
    return first_per_key(unseen_records_of(new_valid, store), ["_record_id"])


def resume_trip_ingest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    store, new = trip_resume_inputs(spark, data_dir)
    return resume_inserts_of(new, store).select(*TAXI_TRIPS.stored_columns)
