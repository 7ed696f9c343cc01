"""Raw inputs.

Delivered rows carry ``source_file``, the landing file they arrived in.  The
library reads them either from a Parquet table that already has that column
(``read_raw``) or straight from a landing folder of CSV or Parquet files
(``read_landing_folder``), where the column comes from the file metadata.
"""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from ``data_dir`` (one Parquet file or folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _part_path() -> Column:
    """The file that a row is in, as file listings spell it (the metadata column escapes blanks and the like)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _landing_file(path: Column) -> Column:
    """The landing file that a path belongs to.

    Jobs deliver a file in parts, as a folder named like one file
    (``trips.parquet/part-00000.parquet``); all its parts are one landing file.
    """
    return F.regexp_replace(path, r"^(.*?\.(?:csv|parquet))/.+$", "$1")


def _as_patterns(paths: list[str]) -> list[str]:
    """Readers take paths as patterns, so characters with a meaning there are escaped."""
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]


def read_landing_files(spark: SparkSession, paths: list[str], fmt: str, *, header: bool = True, delimiter: str = ",") -> DataFrame:
    """Read the files at ``paths``, and no others; CSV is read as text, aligned by header name.

    ``source_file`` is the landing file's path.  CSV files are read one header
    group at a time so that reordered or added columns line up by name, and
    the groups are combined with a by-name union that pads missing columns.
    """
    if not paths:
        raise ValueError("No landing files to read")
    if fmt == "parquet":
        rows = spark.read.option("mergeSchema", "true").parquet(*_as_patterns(paths))
        return rows.withColumn("source_file", _landing_file(_part_path()))
    if fmt != "csv":
        raise ValueError(f"Unsupported format: {fmt}")
    # The first line of each file is its header; files sharing a header are
    # read together.  Only the first split of each file is scanned, and only
    # (header, path) pairs reach the driver: one row per file.
    headers = (
        spark.read.text(_as_patterns(paths))
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(_part_path().alias("path"), "value", F.monotonically_increasing_id().alias("_line"))
        .groupBy("path")
        .agg(F.min_by("value", "_line").alias("header"))
        .collect()
    )
    groups: dict[str, list[str]] = {}
    for row in headers:
        groups.setdefault(row["header"], []).append(row["path"])
    frames = [
        spark.read.option("header", str(header).lower())
        .option("delimiter", delimiter)
        .option("inferSchema", "false")
        .csv(_as_patterns(group))
        .withColumn("source_file", _landing_file(_part_path()))
        for group in groups.values()
    ]
    if not frames:
        raise ValueError("The landing files are empty")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_landing_folder(spark: SparkSession, path: str, fmt: str, *, header: bool = True, delimiter: str = ",") -> DataFrame:
    """Read every file of the format below ``path`` (see ``read_landing_files``)."""
    listed = new_landing_files(spark, path, None, "", f"*.{fmt}").collect()
    if not listed:
        raise ValueError(f"No files under {path}")
    return read_landing_files(spark, [p for r in listed for p in r["parts"]], fmt, header=header, delimiter=delimiter)


def new_landing_files(
    spark: SparkSession, path: str, ledger: DataFrame | None, dataset_name: str, extension: str = "*"
) -> DataFrame:
    """Landing files below ``path`` (recursively, by extension) that the ledger does not list.

    Columns: ``source_file`` (its path, which identifies it), ``length``,
    ``modificationTime`` and ``parts``, the files to read.  Only file metadata
    is read, never contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", extension)
        .load(path)
        .groupBy(_landing_file(F.col("path")).alias("source_file"))
        .agg(F.sum("length").alias("length"), F.max("modificationTime").alias("modificationTime"), F.sort_array(F.collect_list("path")).alias("parts"))
    )
    if ledger is None:
        return files
    done = ledger.where(F.col("dataset_name") == dataset_name).select(F.col("file_path").alias("source_file"))
    return files.join(done, "source_file", "left_anti")


def landing_files(raw: DataFrame, dataset_name: str) -> DataFrame:
    """Distinct landing files of a raw table with their delivered row counts."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("delivered_rows")).select(
        F.lit(dataset_name).alias("dataset_name"), "source_file", "delivered_rows"
    )
