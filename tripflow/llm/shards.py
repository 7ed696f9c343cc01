"""Reproducible shuffling of a corpus into shards of equal row counts.

Rows are numbered in the order of ``doc_id``.  A Feistel network permutes the
numbers, walking on along its cycle while a value lies past the last row, so
the result is a permutation of exactly the rows.  The shard and the slot of a
row follow from its number, the number of rows and the seed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.ranges import in_range_order, part_offsets
from tripflow.llm.staging import documents, staged

ROUNDS = 6
# More than half of the network's values are rows, so a walk this long has a chance below 2^-128.
LONGEST_WALK = 128


def permuted(number: str, rows: int, seed: int) -> Column:
    """The place of row ``number`` (a column name, 0 to ``rows`` - 1) in a shuffle of ``rows`` rows."""
    bits = max(2, (rows - 1).bit_length())
    left, right = bits // 2, bits - bits // 2
    # Each round swaps the halves, so their widths alternate and are back after an even number.
    network = f"""aggregate(
        sequence(0, {ROUNDS - 1}),
        named_struct('l', shiftright(x, {right}), 'r', x & {(1 << right) - 1}L),
        (s, i) -> named_struct('l', s.r, 'r', s.l ^ (xxhash64(s.r, i, {seed}L)
            & if(i % 2 = 0, {(1 << left) - 1}L, {(1 << right) - 1}L))),
        s -> shiftleft(s.l, {right}) | s.r)"""
    walk = f"""aggregate(
        sequence(1, {LONGEST_WALK}), named_struct('x', CAST(`{number}` AS BIGINT), 'done', false),
        (w, k) -> if(w.done, w, transform(array(w.x), x -> transform(array({network}),
            y -> named_struct('x', y, 'done', y < {rows}L))[0])[0]),
        w -> if(w.done, w.x, CAST(raise_error('no row on the cycle') AS BIGINT)))"""
    return F.expr(walk)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a shard from 0 and a slot from 0 within it.

    Shards differ by at most one row.  Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text plus one, one for a null text), ``text_crc32`` (of the
    text, null as empty), ``shard`` and ``slot``.  The same rows give the same
    result in whatever order and files they arrive; rows equal in all of these
    are interchangeable.  Rows without a ``doc_id`` come first.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    keys = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    ordered = staged(in_range_order(staged(keys, "keys"), "doc_id", "size", "text_crc32"), "ordered-keys")
    rows = ordered.count()
    numbered = ordered.join(part_offsets(ordered, F.lit(1)), "part").withColumn("number", F.col("offset") + F.col("place"))
    place = numbered.withColumn("at", permuted("number", max(rows, 1), seed))
    return place.select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("at") % shards).cast("int").alias("shard"),
        F.floor(F.col("at") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table shuffled into eight shards of equal row counts."""
    placed = shuffled_shards(documents(spark, data_dir), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
