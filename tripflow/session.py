"""Session settings and storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Validation plans project every column through several aliased stages.
# Catalyst's constraint inference rewrites each inferred constraint through
# every alias, which grows exponentially on such plans (SPARK-19875-style
# blow-ups); filters are still pushed down without it.
PLAN_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}

# Tasks get texts in batches of this size.  By default a batch is 10,000 rows
# however long they are, and a task holds several copies of it.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Spark otherwise keeps the shuffle files of a finished query until the
# driver's next garbage collection.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _apply(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def apply_plan_settings(spark: SparkSession) -> None:
    """Apply the optimizer settings the validation plans rely on."""
    _apply(spark, PLAN_SETTINGS)


def apply_text_settings(spark: SparkSession) -> None:
    """Bound the memory of tasks that work on texts."""
    _apply(spark, TEXT_SETTINGS)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run inside as soon as it ends.

    For queries whose result is stored, as nothing reads their shuffles again.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a fresh scratch folder is
    created and registered; on a cluster the setting is required because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder for this cluster")
    path = tempfile.mkdtemp(prefix="tripflow-checkpoint-")
    sc.setCheckpointDir(path)
    return path


def new_storage_root(spark: SparkSession, name: str = "lakehouse") -> str:
    """A fresh folder for one run's stored tables, below the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
