"""Groups of vectors whose directions are nearly the same.

A forest of random-projection trees proposes the vectors to compare.  Each node
cuts the vectors at a sparse place of a random projection, and those close to
the cut go to both sides, so similar vectors seldom part, and hardly ever in
all trees.  The upper part of a tree is fitted on a sample and deals the vectors
to tasks; each task splits its share further.  Small rounded copies of the
vectors travel there, and only vectors that may have a partner are compared in
double precision.

Large groups of near copies would meet in one leaf whole.  They are taken out
first: vectors within half the allowed angle of a common centre are all similar
to each other, so they are linked without comparing them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.staging import staged
from tripflow.operators.joins import bounded_broadcast

TREES = 6
# Vectors this close to a cut go to both sides, as a share of how far a similar
# pair lies apart in a typical direction.
OVERLAP = 0.15
DIRECTIONS = 8
# The upper trees and the centres of large groups are fitted on about this many vectors, whatever the table's size.
SAMPLE = 8192
# Vectors that a tree sends to one task, and those compared with each other there, where the vectors allow it.
SHARE = 4096
LEAF = 512
# A group of near copies is large when the sample holds this many of it.
LARGE_GROUP = 8
# Rows of one side in a comparison with a large group, and the entries of one block of cosines.
BLOCK = 4096
CELLS = 1 << 21
LINKS = "row long, other long, links long"


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _margin(cosine: float, size: int) -> float:
    return OVERLAP * np.sqrt((2 - 2 * cosine) / size)


def _next_nodes(projected, node, cuts, margin):
    """Where rows go from nodes that are cut: their places in ``node`` and the child nodes, both sides near a cut."""
    choice, cut = cuts
    number = np.cumsum(~np.isnan(cut)) - 1
    p = projected[np.arange(len(node)), choice[node]]
    left, right = np.flatnonzero(p <= cut[node] + margin), np.flatnonzero(p > cut[node] - margin)
    return np.concatenate([left, right]), np.concatenate([2 * number[node[left]], 2 * number[node[right]] + 1])


def split(points: np.ndarray, leaf: int, margin: float, seed: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Cut points recursively until ``leaf`` or fewer are left, or no sparse cut is found.

    Returns the tree (directions, and the direction and place of each node's
    cut, per level) and the points' numbers with the leaves they are in.
    """
    rng = np.random.default_rng(seed)
    rows, node, nodes, tree, done, passed = np.arange(len(points)), np.zeros(len(points), int), 1, [], [], 0
    while True:
        directions = rng.standard_normal((points.shape[1], DIRECTIONS))
        directions /= np.linalg.norm(directions, axis=0)
        order = np.argsort(node, kind="stable")
        rows, node = rows[order], node[order]
        projected = (points @ directions)[rows]
        stops = np.concatenate([[0], np.cumsum(np.bincount(node, minlength=nodes))])
        choice, cut = np.zeros(nodes, int), np.full(nodes, np.nan)
        for k in np.flatnonzero(np.diff(stops) > leaf):
            p = np.sort(projected[stops[k] : stops[k + 1]], axis=0)
            at = np.unique(np.linspace(0.3 * len(p), 0.7 * len(p), 9).astype(int))
            places = (p[at] + p[at - 1]) / 2
            near = [np.searchsorted(p[:, j], places[:, j] + margin) - np.searchsorted(p[:, j], places[:, j] - margin) for j in range(DIRECTIONS)]
            j, i = np.unravel_index(np.argmin(near), (DIRECTIONS, len(at)))
            if near[j][i] < len(p) / 2:
                choice[k], cut[k] = j, places[i, j]
        tree.append((directions, choice, cut))
        whole = np.isnan(cut)[node]
        done.append((rows[whole], passed + node[whole]))
        if whole.all():
            return tree, *map(np.concatenate, zip(*done))
        rows, projected, node = rows[~whole], projected[~whole], node[~whole]
        place, node = _next_nodes(projected, node, (choice, cut), margin)
        rows, passed, nodes = rows[place], passed + nodes, 2 * int((~np.isnan(cut)).sum())


def leaves_of(points: np.ndarray, tree: list, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """The points' numbers with the leaves of a fitted tree they belong to."""
    rows, node, done, passed = np.arange(len(points)), np.zeros(len(points), int), [], 0
    for directions, choice, cut in tree:
        whole = np.isnan(cut)[node]
        done.append((rows[whole], passed + node[whole]))
        rows, node, passed = rows[~whole], node[~whole], passed + len(cut)
        place, node = _next_nodes((points @ directions)[rows], node, (choice, cut), margin)
        rows = rows[place]
    return tuple(map(np.concatenate, zip(*done)))


def large_groups(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Centres of the groups of near copies that fill a good part of the sample, one per row."""
    inner = np.cos(np.arccos(cosine) / 2)
    step = max(1, CELLS // max(1, len(sample)))
    similar = np.concatenate([np.zeros(0, int), *((sample[a : a + step] @ sample.T >= cosine).sum(axis=1) for a in range(0, len(sample), step))])
    free, centres = similar >= LARGE_GROUP, []
    while free.any():
        first = np.argmax(np.where(free, similar, 0))
        free[first] = False
        around = sample[sample @ sample[first] >= cosine].mean(axis=0)
        centre = around / np.linalg.norm(around)
        inside = sample @ centre >= inner
        if (inside & free).sum() + 1 >= LARGE_GROUP:
            centres.append(centre)
        free &= ~inside
    return np.array(centres).reshape(-1, sample.shape[1])


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking the items ``a`` with ``b``; a label is the number of an item with it."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


def _place(model, cosine: float, size: int):
    """Each vector's large group (or -1) and the other large groups it may have links to."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, _ = model.value
        angle = np.arccos(cosine)
        for batch in batches:
            near = _unit(batch.column("embedding"), size) @ centres.T
            best = near.argmax(axis=1)
            # A little inside half the angle, so rounding can't link a pair beyond it.
            own = np.where(near.max(axis=1) >= np.cos(angle / 2) + 1e-9, best, -1)
            reach = near >= np.cos(min(1.5 * angle, np.pi)) - 1e-9
            # Of two large groups the later one's members look up the earlier one's.
            reach &= (np.arange(len(centres)) < own[:, None]) | (own[:, None] < 0)
            row, group = np.nonzero(reach)
            stops = np.searchsorted(row, np.arange(len(near) + 1)).astype(np.int32)
            yield pa.record_batch(
                {"row": batch.column("row"), "own": own.astype(np.int32), "near": pa.ListArray.from_arrays(stops, group.astype(np.int32))}
            )

    return place


def _deal(model, cosine: float, size: int):
    """Rounded copies of the vectors outside large groups, one for each leaf of the upper trees."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, trees = model.value
        for batch in batches:
            x = _unit(batch.column("embedding"), size)
            rows = batch.column("row").to_numpy()
            if len(centres):
                outside = (x @ centres.T).max(axis=1) < np.cos(np.arccos(cosine) / 2) + 1e-9
                x, rows = x[outside], rows[outside]
            if not len(x):
                continue
            scale = (np.abs(x).max(axis=1) / 127).astype(np.float32)
            rounded = np.rint(x / scale[:, None]).astype(np.int8)
            error = np.linalg.norm(x - rounded * scale[:, None].astype(np.float64), axis=1).astype(np.float32)
            packed = np.hstack([rows[:, None].view(np.int8), scale[:, None].view(np.int8), error[:, None].view(np.int8), rounded])
            for number, tree in enumerate(trees):
                at, leaf = leaves_of(x, tree, _margin(cosine, size))
                codes = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(packed.shape[1]), len(at), [None, pa.py_buffer(np.ascontiguousarray(packed[at]))]
                ).cast(pa.binary())
                yield pa.record_batch({"leaf": (leaf * len(trees) + number).astype(np.int64), "code": codes})

    return deal


def _with_partner(cosine: float, size: int):
    """The vectors of one upper leaf that may be similar to another one there."""

    def find(share: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(share.column("code").to_pylist()), np.int8).reshape(-1, size + 16)
        part = lambda a, b, kind: np.ascontiguousarray(packed[:, a:b]).view(kind).ravel()
        rows, scale, error = part(0, 8, np.int64), part(8, 12, np.float32), part(12, 16, np.float32)
        points = packed[:, 16:] * scale[:, None]
        _, at, leaf = split(points, LEAF, _margin(cosine, size), int(share.column("leaf")[0].as_py()))
        found = np.zeros(len(rows), bool)
        order = np.argsort(leaf, kind="stable")
        for members in np.split(at[order], np.flatnonzero(np.diff(leaf[order])) + 1):
            step = max(1, CELLS // len(members))
            for a in range(0, len(members), step):
                some = members[a : a + step]
                # Rounding moves a cosine by no more than both errors together (and their product).
                close = points[some] @ points[members].T + 1.02 * (error[some, None] + error[members]) >= cosine - 1e-5
                close[np.arange(len(some)), np.arange(a, a + len(some))] = False
                found[some] |= close.any(axis=1)
        rows = rows[found]
        return pa.table({"row": rows, "leaf": pa.array([share.column("leaf")[0].as_py()] * len(rows), pa.int64())})

    return find


def _compare(cosine: float, size: int):
    """Links among the vectors of one group.

    Rows of side 0 are compared with all; sides 1 and 2 only with each other.
    A pair that also meets in an earlier leaf is counted there.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        x = _unit(group.column("embedding").combine_chunks(), size)
        rows, side = group.column("row").to_numpy(), group.column("side").to_numpy()
        here, leaves = group.column("leaf")[0].as_py(), group.column("leaves").to_pylist()
        earlier = [sorted(k for k in found if k < here) for found in leaves]
        width = max(map(len, earlier))
        seen = np.array([e + [-1] * (width - len(e)) for e in earlier], dtype=np.int64).reshape(len(x), width)
        links, label = np.zeros(len(x), np.int64), np.arange(len(x))
        step = max(1, CELLS // len(x))
        for start in range(0, len(x), step):
            a, b = np.nonzero(x[start : start + step] @ x[start:].T >= cosine)
            a, b = a + start, b + start
            new = (a < b) & ((side[a] == 0) | (side[a] != side[b]))
            a, b = a[new], b[new]
            label = _merge(label, a, b)
            met = np.zeros(len(a), bool)
            for k in range(width):
                for j in range(width):
                    met |= (seen[a, k] == seen[b, j]) & (seen[a, k] >= 0)
            links += np.bincount(a[~met], minlength=len(x)) + np.bincount(b[~met], minlength=len(x))
        linked = (links > 0) | (label != np.arange(len(x)))
        return pa.table({"row": rows[linked], "other": rows[label[linked]], "links": links[linked]})

    return compare


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` (above 0), and group those that links connect.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row for each of
    its rows: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is the row's own).  No pair below ``cosine`` is linked; a
    few links between vectors outside large groups may be missed.  Vectors that
    are null, empty or zero, hold null or non-finite entries, or have another
    length than most, link with nothing.  Rows may repeat and are similar to
    each other then; a missing ``vec_id`` stays null, and a group of only such
    rows has a null component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & F.exists("embedding", lambda c: c != 0)
    table = staged(
        vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.when(finite, F.col("embedding")).alias("embedding")), "vectors"
    )
    usable = table.where("embedding is not null")
    length = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if length is None:
        return alone
    size, n = length["d"], length["count"]
    usable = usable.where(F.size("embedding") == size).select("row", "embedding")
    sample = usable.sample(min(1.0, SAMPLE / n), seed=1).select("embedding").toArrow()
    sample = _unit(sample.column(0).combine_chunks(), size) if len(sample) else np.zeros((0, size))
    centres = large_groups(sample, cosine)
    if len(centres):
        sample = sample[(sample @ centres.T).max(axis=1) < np.cos(np.arccos(cosine) / 2)]
    leaf = max(4, SHARE * SAMPLE // max(n, SAMPLE))
    trees = [split(sample, leaf, _margin(cosine, size), seed)[0] for seed in range(TREES)]
    model = spark.sparkContext.broadcast((centres, trees))

    dealt = usable.mapInArrow(_deal(model, cosine, size), "leaf long, code binary")
    found = staged(dealt.groupBy("leaf").applyInArrow(_with_partner(cosine, size), "row long, leaf long"), "possible-partners")
    leaves = found.groupBy("row").agg(F.collect_set("leaf").alias("leaves"))
    near = leaves.join(usable, "row").select("row", "embedding", "leaves", F.explode("leaves").alias("leaf"), F.lit(0).alias("side"))
    links = near.groupBy("leaf").applyInArrow(_compare(cosine, size), LINKS)
    if len(centres):
        placed = staged(usable.mapInArrow(_place(model, cosine, size), "row long, own int, near array<int>").where("own >= 0 OR size(near) > 0"), "large-groups")
        links = links.unionByName(_group_links(placed, usable, cosine, size))
    links = staged(links, "all-links")
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    labels = components(links.select(F.col("row").alias("a"), F.col("other").alias("b")))
    numbered = table.select("row", "vec_id").join(labels.withColumnRenamed("node", "row"), "row", "left").join(counts, "row", "left")
    least = numbered.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = numbered.join(bounded_broadcast(staged(least, "components")), "component", "left")
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return named.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _group_links(placed: DataFrame, usable: DataFrame, cosine: float, size: int) -> DataFrame:
    """Links of the large groups' members: with each other, and with other vectors that come near."""
    members = placed.where("own >= 0")
    sizes = members.groupBy("own").agg(F.count("*").alias("size"), F.min("row").alias("other"))
    inside = members.join(F.broadcast(sizes), "own").select("row", "other", (F.col("size") - 1).alias("links"))
    visits = placed.select("row", F.explode("near").alias("own"))
    # Both sides of a comparison are cut into blocks; one row per large group.
    blocks = lambda rows: F.ceil(rows / F.lit(BLOCK)).cast("int")
    visited = visits.groupBy("own").agg(blocks(F.count("*")).alias("visitor_blocks"))
    plan = F.broadcast(staged(sizes.join(visited, "own").select("own", blocks(F.col("size")).alias("member_blocks"), "visitor_blocks"), "visits"))
    own_block = lambda count: F.pmod(F.xxhash64("row"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = members.select("row", "own").join(plan, "own").withColumns({"m": own_block("member_blocks"), "side": F.lit(1)}).withColumn("v", every("visitor_blocks"))
    asking = visits.join(plan, "own").withColumns({"v": own_block("visitor_blocks"), "side": F.lit(2)}).withColumn("m", every("member_blocks"))
    columns = ["row", "own", "m", "v", "side"]
    pairs = asked.select(columns).unionByName(asking.select(columns)).join(usable, "row")
    pairs = pairs.withColumns({"leaf": F.lit(0).cast("long"), "leaves": F.array().cast("array<long>")})
    between = pairs.groupBy("own", "m", "v").applyInArrow(_compare(cosine, size), LINKS)
    return inside.unionByName(between)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates in the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)
