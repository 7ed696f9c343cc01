"""Toxicity scores from expressions that toxic texts prefer.

The expressions are runs of six bytes within a word, and whole words of up to
four letters.  Each class has the share of its documents that hold an
expression, less a fixed discount, plus a small share of a count common to both
classes.  An expression that is rare, or that toxic texts do not clearly prefer,
has the common share in both and so cancels out.  What is left of the log-ratios
is taken per expression of the text, and a logistic curve fitted on other
labelled texts turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.staging import documents, staged
from tripflow.llm.words import BASE, text_slices
from tripflow.operators.joins import bounded_broadcast, within_rows
from tripflow.session import apply_text_settings

ORDER = 6
# Up to this many clearly toxic expressions are sent to every task; more are joined.
BROADCAST_EXPRESSIONS = 2_000_000
# Bits of an expression's hash that are looked up first, as most expressions are not toxic.
FILTER_BITS = 22
DISCOUNT = 2.0
# Of the few possible short words some meet toxic texts by chance, so more toxic
# documents must speak for them, and every ordinary one counts against them.
SHORT_DISCOUNT = 5.0
SHARED_WEIGHT = 0.05
# The toxic model must prefer an expression by this log-ratio for it to count.
CLEAR = 2.0
DECISION = 0.7

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _expressions(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of a column's expressions in slices: first row, hashes, and the row of each within the slice."""
    for row, data, offsets in text_slices(texts):
        letters = _LETTERS[data]
        at = np.arange(len(letters))
        # An expression may begin with the blank before a word, not further back.
        word_start = np.where(letters == 32, at + 1, 0)
        begins = offsets[:-1][offsets[:-1] < len(letters)]
        word_start[begins] = np.maximum(word_start[begins], begins)
        word_start = np.maximum.accumulate(word_start)
        inside = letters != 32
        ends = np.flatnonzero((at - word_start >= ORDER - 2) & inside)
        hashes = np.zeros(len(ends), dtype=np.uint64)
        for back in range(ORDER - 1, -1, -1):
            before = letters[ends - back].astype(np.uint64)
            if back == ORDER - 1:
                # The byte before the word's first letter counts as a blank, also at a document's start.
                before = np.where(ends - back < word_start[ends], np.uint64(32), before)
            hashes = hashes * BASE + before
        # Shorter words count whole, from their last letter.
        last = inside.copy()
        last[:-1] &= ~inside[1:] | (word_start[1:] != word_start[:-1])
        short = np.flatnonzero(last & (at - word_start < ORDER - 2))
        whole = np.zeros(len(short), dtype=np.uint64)
        for back in range(ORDER - 3, -1, -1):
            there = short - back >= word_start[short]
            whole = whole * BASE + np.where(there, letters[np.maximum(short - back, 0)], 1).astype(np.uint64)
        ends, hashes = np.concatenate([ends, short]), np.concatenate([hashes, whole])
        hashes = (hashes ^ (hashes >> np.uint64(31))) * BASE
        # The last bit tells short words.
        hashes = (hashes & ~np.uint64(1)) | (np.arange(len(hashes)) >= len(hashes) - len(short)).astype(np.uint64)
        order = np.argsort(ends, kind="stable")
        ends, hashes = ends[order], hashes[order]
        yield row, hashes.view(np.int64), np.searchsorted(offsets, ends, side="right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold an expression, summed over a slice of the texts."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for row, hashes, owner in _expressions(batch.column("text")):
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
            once = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), dtype=bool), ~again]))
            hashes, label = hashes[once], toxic[row + owner[once]]
            starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), dtype=bool), hashes[1:] != hashes[:-1]]))
            if len(starts):
                ordinary, bad = (np.add.reduceat((label == c).astype(np.int64), starts) for c in (0, 1))
                yield pa.record_batch({"expression": hashes[starts], "ordinary": ordinary, "toxic": bad})


def _excess(weights, columns: list[str]):
    """How much likelier the toxic model finds a text, per expression, beside the given columns."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = weights.value
        first_bits = lambda hashes: hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        possible = np.zeros(1 << FILTER_BITS, dtype=bool)
        possible[first_bits(known)] = True
        for batch in batches:
            excess = np.zeros(batch.num_rows)
            for row, found, owner in _expressions(batch.column("text")):
                n = int(owner[-1]) + 1 if len(owner) else 0
                total = np.bincount(owner, minlength=n)
                maybe = np.flatnonzero(possible[first_bits(found)])
                if len(maybe):
                    at = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
                    weight = np.where(known[at] == found[maybe], logs[at], 0.0)
                    excess[row : row + n] = np.bincount(owner[maybe], weights=weight, minlength=n) / np.maximum(total, 1)
            yield batch.select(columns).append_column("excess", pa.array(excess))

    return score


def _keyed_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("_text_key").to_numpy()
        for row, hashes, owner in _expressions(batch.column("text")):
            yield pa.record_batch({"_text_key": keys[row + owner], "expression": hashes})


def _with_excess(docs: DataFrame, columns: list[str], expressions: DataFrame) -> DataFrame:
    """The given columns of ``docs`` and ``excess``, by the clearly toxic ``expressions``."""
    if within_rows(expressions, BROADCAST_EXPRESSIONS):
        model = expressions.orderBy("expression").toArrow()
        weights = docs.sparkSession.sparkContext.broadcast((model["expression"].to_numpy(), model["log"].to_numpy()))
        schema = StructType([*(docs.schema[c] for c in columns), *StructType.fromDDL("excess double")])
        return docs.mapInArrow(_excess(weights, columns), schema)
    # Equal texts share a key: their counts add up above and below the fraction alike.
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    found = keyed.select("_text_key", "text").mapInArrow(_keyed_expressions, "_text_key long, expression long")
    weighed = found.groupBy("_text_key", "expression").count().join(expressions, "expression", "left")
    excess = F.sum(F.col("count") * F.coalesce("log", F.lit(0.0))) / F.sum("count")
    joined = keyed.join(weighed.groupBy("_text_key").agg(excess.alias("excess")), "_text_key", "left")
    return joined.select(*columns, F.coalesce("excess", F.lit(0.0)).alias("excess"))


def _toxic_expressions(training: DataFrame) -> DataFrame:
    """Expressions that the toxic model clearly prefers (hashes), and by which log-ratio."""
    totals = training.agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    if not totals.ordinary or not totals.toxic:
        return training.sparkSession.createDataFrame([], "expression long, log double")
    counts = (
        training.mapInArrow(_count, "expression long, ordinary long, toxic long")
        .groupBy("expression")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    shared = SHARED_WEIGHT * (F.col("ordinary") + F.col("toxic")) / (totals.ordinary + totals.toxic)
    short = F.col("expression").bitwiseAND(1) == 1
    likelihood = lambda c, of_short: F.greatest(F.col(c) - F.when(short, of_short).otherwise(DISCOUNT), F.lit(0.0)) / totals[c] + shared
    ratio = F.log(likelihood("toxic", SHORT_DISCOUNT) / likelihood("ordinary", 0.0))
    return staged(counts.select("expression", ratio.alias("log")).where(F.col("log") > CLEAR), "toxic-expressions")


def _feature(excess: Column) -> Column:
    return F.log(excess + F.lit(1e-3))


def _logistic(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset of a logistic curve, fitted on counts per step of the feature."""
    steps = scored.groupBy(F.round(_feature(F.col("excess")), 1).alias("x")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("n")
    )
    rows = steps.toPandas().astype(float)
    x, toxic, n = (rows[c].to_numpy() for c in ("x", "toxic", "n"))
    if not toxic.sum() or toxic.sum() == n.sum():
        return 2.0, 6.0
    # Newton steps; a weak pull to a moderate curve keeps separable classes finite.
    w, prior = np.array([2.0, 6.0]), np.array([2.0, 6.0])
    design = np.column_stack([x, np.ones_like(x)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (toxic - n * p) - 0.01 * (w - prior)
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(w[0]), float(w[1])


def _learning_part() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; higher means likelier toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  A third of the
    documents, by a hash of ``doc_id``, is held out: their labels are never
    read.  The curve is fitted on one half of the others, scored by models of
    the other half; the models that score count both.  Only the text decides a
    score.

    Returns all rows and columns of ``docs`` with ``held_out``, ``score`` (0 to
    1) and ``predicted`` (1 from 0.7), which replace columns of these names.  Null and empty texts score as texts without toxic expressions.  Rows
    may repeat; a document labelled both ways counts as toxic; labels that are
    null or have no ``doc_id`` are ignored.  Without labels of both classes no
    expression counts as toxic and nothing is predicted toxic.
    """
    apply_text_settings(docs.sparkSession)
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = _learning_part()
    known = bounded_broadcast(known.where(part != 1), bound=labels)
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    half = _toxic_expressions(labelled.where(part == 0).select("text", "toxic"))
    fitting = labelled.where(part == 2).select("text", "toxic")
    slope, offset = _logistic(_with_excess(fitting, ["toxic"], half))
    expressions = _toxic_expressions(labelled.select("text", "toxic"))
    # The other columns travel in one, so their names can't clash with those used here.
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    scored = _with_excess(docs.select(F.struct(*others).alias("document"), "doc_id", "text"), ["document", "doc_id", "text"], expressions)
    score = 1 / (1 + F.exp(-(F.lit(slope) * _feature(F.col("excess")) + F.lit(offset))))
    if expressions.isEmpty():
        score = F.lit(0.0)
    kept = [F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c not in ("held_out", "score", "predicted")]
    found = scored.select(*kept, F.coalesce(part == 1, F.lit(False)).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = toxicity_scores(documents(spark, data_dir).select("doc_id", "text"), labels)
    return scores.drop("text")
