"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

An exact set-similarity join.  The n-grams of every document are ordered with
frequent ones last, and only a prefix takes part in the join: two sets that are
similar enough share an n-gram there.  Pairs then pass a length, a positional
and a suffix filter before their whole sets are compared, once per pair.

Equal sets are one class from the start.  Within large groups of near copies
not all pairs are compared either: members are first compared with leaders of
their group, and only pairs in different components remain to be compared.
No link between two components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.staging import documents, staged
from tripflow.llm.words import document_shingles
from tripflow.operators.joins import bounded_broadcast
from tripflow.session import apply_text_settings

# This many most frequent n-grams go last in the order; the order affects speed only.
FREQUENT_NGRAMS = 1 << 18
# N-grams are counted in windows of about this many before the shuffle.
COUNT_WINDOW = 1 << 22
SUFFIX_BINS = 256


def _count_ngrams(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            again = counts > 1
            return pa.record_batch({"ngram": grams[again].view(np.int64), "n": counts[again].astype(np.int64)})

        for batch in batches:
            for _, grams in document_shingles(batch.column(0), size):
                held.append(grams)
                n += len(grams)
                if n >= COUNT_WINDOW:
                    yield flush()
                    held, n = [], 0
        if n:
            yield flush()

    return count


def frequent_ngrams(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of ``docs.text`` in ascending order, and their counts."""
    counted = docs.select("text").mapInArrow(_count_ngrams(size), "ngram long, n long")
    top = counted.groupBy("ngram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram").limit(FREQUENT_NGRAMS).toArrow()
    grams = top["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["n"].to_numpy()[order]


def _needed(total: np.ndarray | int, percent: int):
    """Least size of the intersection of two sets with ``total`` elements together."""
    return -(-percent * total // (100 + percent))


def _profiles(size: int, percent: int, frequent):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            digests, sizes, prefixes, bins = [], [], [], []
            for _, grams in document_shingles(batch.column(1), size):
                n = len(grams)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                sizes.append(n)
                keep = n + (percent * n) // -100 + 1 if n else 0
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    common = known[at] == grams
                    first = grams[~common][:keep]
                    if len(first) < keep:
                        often = np.argsort(counts[at[common]], kind="stable")
                        first = np.concatenate([first, grams[common][often][: keep - len(first)]])
                else:
                    first = grams[:keep]
                prefixes.append(first.view(np.int64))
                spread = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=SUFFIX_BINS)
                bins.append(np.minimum(spread, 255).astype(np.uint8).tobytes())
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "digest": pa.array(digests, pa.binary()),
                    "n": pa.array(sizes, pa.int64()),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    "bins": pa.array(bins, pa.binary()),
                }
            )

    return profile


def _pack_sets(size: int):
    """Rows with a text get the digest and the packed n-gram set."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.tobytes() for _, grams in document_shingles(batch.column(0), size)]
            digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
            yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "grams": pa.array(sets, pa.binary())})

    return pack


def _suffix_filter(percent: int):
    """Drop pairs whose n-grams spread too differently over hash ranges to be similar.

    The differences per range add up to no more than the sets' symmetric difference.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SUFFIX_BINS).astype(np.int16)
                for c in ("bins_a", "bins_b")
            )
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            fits = np.abs(a - b).sum(axis=1) <= total - 2 * _needed(total, percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return keep


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def _pairs_with(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(table.select(F.col("cid").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar n-gram sets.

    A document's set holds its distinct runs of ``size`` words, or its whole
    word sequence when that is shorter.  Two documents link when the
    intersection has at least ``percent`` per cent of the union's size.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Null, empty
    and blank texts have no n-grams and link with nothing, so their component
    is their own ``doc_id``.  Rows may repeat; rows without a ``doc_id`` are
    grouped too, and a group of only such rows has a null component.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    apply_text_settings(spark)
    docs = docs.select("doc_id", "text")
    frequent = spark.sparkContext.broadcast(frequent_ngrams(docs, size))
    profiles = staged(
        docs.mapInArrow(_profiles(size, percent, frequent), "doc_id long, digest binary, n long, prefix array<long>, bins binary"),
        "profiles",
    )
    classes = staged(
        profiles.where("n > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("n", "prefix", "bins")])
        .withColumn("cid", F.monotonically_increasing_id()),
        "classes",
    )
    labels = _class_components(docs, classes, size, percent)
    grouped = classes.select("cid", "digest", "doc_id").join(labels, "cid", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "cid"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "component").select("digest", "component_id")
    return (
        profiles.select("doc_id", "digest", "n")
        .join(named, "digest", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def _class_components(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``cid`` and ``component`` of the classes that share a prefix n-gram with another."""
    rows = classes.select("cid", "n", F.posexplode("prefix").alias("pos", "ngram"))
    shared = rows.groupBy("ngram").agg(F.count("*").alias("members")).where("members > 1")
    live = staged(rows.join(shared.select("ngram"), "ngram"), "shared-ngrams")
    members = staged(classes.join(live.select("cid").distinct(), "cid", "left_semi").drop("prefix"), "members")

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("cid")).distinct()
        wanted = staged(members.join(wanted, "cid", "left_semi").select("cid", "doc_id", "digest"), "compared-classes")
        ids = bounded_broadcast(wanted.select("doc_id"))
        texts = docs.join(ids, docs.doc_id.eqNullSafe(ids.doc_id), "left_semi")
        packed = texts.select("text").mapInArrow(_pack_sets(size), "digest binary, grams binary")
        # A doc_id may repeat with other texts, so the digest decides which text belongs to a class.
        return staged(packed.join(wanted, "digest").groupBy("cid").agg(F.any_value("grams").alias("grams")), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        close = _pairs_with(pairs, members, ["n", "bins"]).where(
            100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        )
        close = staged(close.mapInArrow(_suffix_filter(percent), "a long, b long"), "close-pairs")
        return staged(_pairs_with(close, sets_of(close), ["grams"]).mapInArrow(_verify(percent), "a long, b long"), "similar-pairs")

    labels = members.select("cid", F.col("cid").alias("component"))
    left, round_no = None, 0
    while True:
        tagged = live.join(labels, "cid")
        parts = tagged.groupBy("ngram", "component").agg(
            F.count("*").alias("rows"), F.min(F.struct(F.xxhash64("cid", "ngram", F.lit(round_no)).alias("p"), "cid")).alias("lead")
        )
        mixed = staged(
            parts.groupBy("ngram")
            .agg(
                ((F.sum("rows") * F.sum("rows") - F.sum(F.col("rows") * F.col("rows"))) / 2).alias("pairs"),
                F.min(F.struct(-F.col("rows"), "lead.p", "lead.cid", "component")).alias("lead"),
            )
            .where("pairs > 0")
            .select("ngram", "pairs", F.col("lead.cid").alias("lead"), F.col("lead.component").alias("lead_component")),
            "mixed-ngrams",
        )
        tagged = tagged.join(mixed, "ngram")
        before, left = left, mixed.agg(F.sum("pairs")).first()[0]
        if not left:
            return labels
        # Comparing every member with one leader is cheap but may miss links; it
        # goes on while it merges components and more pairs than rows are left.
        last = left <= live.count() or (before is not None and left > 0.8 * before)
        if last:
            pairs = _cross_pairs(tagged, percent)
        else:
            leads = tagged.where("component <> lead_component").groupBy("cid").agg(F.min("lead").alias("x"), F.max("lead").alias("y"))
            pairs = leads.select(F.explode(F.array("x", "y")).alias("lead"), "cid")
            pairs = pairs.select(F.least("lead", "cid").alias("a"), F.greatest("lead", "cid").alias("b")).distinct()
        merged = linked(pairs)
        at = lambda side: labels.select(F.col("cid").alias(side), F.col("component").alias(f"c{side}"))
        joined = merged.join(at("a"), "a").join(at("b"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
        step = components(joined).select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = staged(labels.join(step, "component", "left").select("cid", F.coalesce("next", "component").alias("component")), "labels")
        if last:
            return labels
        round_no += 1


def _cross_pairs(tagged: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes in different components that share a prefix n-gram and can be similar."""
    a = tagged.select("ngram", *[F.col(c).alias(f"{c}_a") for c in ("cid", "n", "pos", "component")])
    b = tagged.select("ngram", *[F.col(c).alias(f"{c}_b") for c in ("cid", "n", "pos", "component")])
    shorter = F.struct("n_a", "cid_a") < F.struct("n_b", "cid_b")
    room = 1 + F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b")) - 1
    fits = (100 + percent) * room >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = a.join(
        b,
        (a.ngram == b.ngram) & (F.col("component_a") != F.col("component_b")) & shorter & fits
        & (100 * F.col("n_a") >= percent * F.col("n_b")),
    )
    return pairs.select(F.col("cid_a").alias("a"), F.col("cid_b").alias("b")).distinct()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the ``documents`` table whose 4-word n-gram sets are at least 85 % alike."""
    return similar_documents(documents(spark, data_dir), size=4, percent=85)
