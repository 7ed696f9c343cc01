"""Exact duplicates by content, with the frequent ones taken out before the shuffle.

A Misra-Gries pass finds every digest that may hold more than a small share of
the rows.  Their exact counts and winners are few and go to all tasks, which
settle those rows where they are.  Only the other digests are shuffled, and
none of those is frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.staging import documents, staged

# A digest with more than this share of the rows is frequent; at most 1 / share are.
FREQUENT_SHARE = 0.001
WHITE_SPACE = " \t\n\x0b\f\r"


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest, its row count and the row that stays."""
    longest = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    best = rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(longest).alias("best"))
    return best.select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose texts are equal apart from white space, and pick one of each group.

    White space is blank, tab, line feed, vertical tab, form feed and carriage
    return.  The row with the most characters stays, then the one with the
    smallest ``doc_id`` (null last); of repeated rows exactly one stays.  Null
    texts count as empty, and empty texts form a group like any other.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
            F.char_length(text).alias("length"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    maybe = rows.freqItems(["text_sha256"], FREQUENT_SHARE).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    least = FREQUENT_SHARE * rows.count()
    counted = _winners(rows.join(F.broadcast(maybe), "text_sha256")).where(F.col("group_size") >= least)
    frequent = F.broadcast(staged(counted, "frequent-digests"))
    settled = rows.join(frequent, "text_sha256")
    others = rows.join(frequent, "text_sha256", "left_anti")
    shuffled = others.join(_winners(others), "text_sha256")
    return settled.unionByName(shuffled).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return exact_duplicates(documents(spark, data_dir))
