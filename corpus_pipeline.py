"""A corpus from raw documents to token ids.

Each stage reads the documents that the stage before kept.  ``run`` writes
every stage's result as Parquet below ``spark.checkpoint.dir`` and reads it
back, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.byte_pairs import encoded_documents
from tripflow.llm.decontaminate import benchmark_passages
from tripflow.llm.similar_documents import similar_documents
from tripflow.llm.similar_lines import without_repeated_lines
from tripflow.llm.staging import documents, staged
from tripflow.llm.toxicity import toxicity_scores
from tripflow.operators.joins import bounded_broadcast


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents by row number, as a ``doc_id`` may be missing or repeated."""
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")


def _whole(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Documents as one column, so their columns can't clash with others, beside the given ones."""
    return docs.select(F.struct("*").alias("document"), *columns)


def _rows(docs: DataFrame, numbers: DataFrame, how: str) -> DataFrame:
    numbers = bounded_broadcast(staged(numbers.select(F.col("doc_id").alias("row")).distinct(), "rows"))
    return _whole(docs, F.monotonically_increasing_id().alias("row")).join(numbers, "row", how).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not predicted toxic."""
    scored = toxicity_scores(_whole(docs, "doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.where("predicted = 0").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line; every document stays."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    kept = without_repeated_lines(docs.select("doc_id", "text", others))
    return kept.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = similar_documents(_numbered(docs))
    return _rows(docs, groups.where("component_id <> doc_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    found = benchmark_passages(_numbered(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _rows(docs, found, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining texts in place of the texts, with digests of the ids and of the decoded text."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_similar_documents),
    ("decontamination", drop_contaminated),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
