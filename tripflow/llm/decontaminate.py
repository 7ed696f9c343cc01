"""Benchmark passages in documents, found by greedy string tiling.

Words are compared as hashes.  Documents and benchmark items that share a run
of words (a seed) become pairs.  Each pair's longest common runs are then
marked one after another, none overlapping, so a passage is also found when
its parts stand in another order.  The share of the item's words under marks
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.staging import documents
from tripflow.llm.words import column_words, shingles

# Shortest common run of words that counts.
TILE_WORDS = 5
COVERAGE = 0.5
# A block of the benchmark that goes to every task holds about this much text.
BLOCK_BYTES = 16 << 20


def _seed_index(items: pa.Table, tile: int) -> SimpleNamespace:
    """The seeds of some benchmark items, sorted, with the item and the place of each."""
    ids, item_words, seeds, places = [], [], [np.empty(0, np.uint64)], [np.empty((0, 2), np.int64)]
    for row, words, bounds in column_words(items["text"]):
        for k in range(len(bounds) - 1):
            own = words[bounds[k] : bounds[k + 1]]
            # An item shorter than a tile is one seed of its own length.
            found = shingles(own, tile)
            seeds.append(found)
            places.append(np.column_stack([np.full(len(found), len(ids)), np.arange(len(found))]))
            ids.append(items["item_id"][row + k].as_py())
            item_words.append(len(own))
    seeds, places = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seeds, kind="stable")
    first_bits = np.zeros(1 << 20, dtype=bool)
    first_bits[(seeds >> np.uint64(44)).astype(np.int64)] = True
    return SimpleNamespace(
        ids=ids,
        words=item_words,
        seeds=seeds[order],
        places=places[order],
        first_bits=first_bits,
        sizes=sorted({min(n, tile) for n in item_words if n}),
    )


def _seeds_in(rolled: np.ndarray, known: SimpleNamespace) -> np.ndarray:
    """Positions in ``rolled`` that hold a seed."""
    maybe = np.flatnonzero(known.first_bits[(rolled >> np.uint64(44)).astype(np.int64)])
    at = np.minimum(np.searchsorted(known.seeds, rolled[maybe]), len(known.seeds) - 1)
    return maybe[known.seeds[at] == rolled[maybe]]


def _runs(pairs: np.ndarray, tile: int) -> list[tuple[int, int, int]]:
    """Maximal common runs (length, item place, document place) from matching seeds (item place, document place)."""
    shift = pairs[:, 1] - pairs[:, 0]
    pairs = pairs[np.lexsort((pairs[:, 0], shift))]
    shift = pairs[:, 1] - pairs[:, 0]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(pairs[:, 0]) != 1)]))
    ends = np.concatenate([new[1:], [len(pairs)]])
    return [(int(e - s) + tile - 1, int(pairs[s, 0]), int(pairs[s, 1])) for s, e in zip(new, ends)]


def greedy_tiles(pairs: np.ndarray, item_words: int, tile: int) -> list[tuple[int, int, int]]:
    """Mark the longest common run again and again until none of ``tile`` words is left.

    ``pairs`` are the places (in the item, in the document) of equal seeds.
    Returns the marked runs as (length, item place, document place).
    """
    tile = min(tile, item_words)
    tiles = []
    free = pairs
    while len(free):
        length, i, j = min(_runs(free, tile), key=lambda run: (-run[0], run[1], run[2]))
        tiles.append((length, i, j))
        # A seed that touches a marked word on either side cannot start another tile.
        clear = (free[:, 0] + tile <= i) | (free[:, 0] >= i + length)
        clear &= (free[:, 1] + tile <= j) | (free[:, 1] >= j + length)
        free = free[clear]
    return tiles


def _find(index, tile: int, coverage: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            out = []
            for row, words, bounds in column_words(batch.column("text")):
                found: dict[tuple[int, int], list] = {}
                for size in known.sizes:
                    if len(words) < size:
                        continue
                    rolled = shingles(words, size)
                    at = _seeds_in(rolled, known)
                    owner = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + size <= bounds[owner + 1]
                    for place, doc in zip(at[inside], owner[inside]):
                        lo, hi = (np.searchsorted(known.seeds, rolled[place], side=s) for s in ("left", "right"))
                        for item, start in known.places[lo:hi]:
                            if min(tile, known.words[item]) == size:
                                found.setdefault((int(doc), int(item)), []).append((start, place - bounds[doc]))
                for (doc, item), pairs in found.items():
                    n = known.words[item]
                    tiles = greedy_tiles(np.array(pairs, dtype=np.int64), n, tile)
                    matched = sum(t[0] for t in tiles)
                    if matched >= coverage * n:
                        out.append((batch.column("doc_id")[row + doc].as_py(), known.ids[item], matched, n, len(tiles)))
            columns = list(zip(*out)) if out else [[]] * 5
            types = [pa.int64()] * 4 + [pa.int32()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "matched_words", "item_words", "tiles"])

    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, tile: int = TILE_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of documents and benchmark items whose text they hold.

    ``benchmark`` has ``item_id`` and ``text``.  A pair is returned when common
    runs of at least ``tile`` words, in any order and none overlapping, cover
    at least the share ``coverage`` of the item's words; an item shorter than
    ``tile`` must occur whole.  Columns: ``doc_id``, ``item_id``,
    ``matched_words``, ``item_words``, ``tiles``.

    Null and empty texts on either side match nothing.  Repeated rows and items
    give repeated pairs.  Other columns are ignored.  The benchmark goes to the
    tasks in blocks of bounded size, so it may be of any length.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        index = sc.broadcast(_seed_index(block.toArrow(), tile))
        part = docs.select("doc_id", "text").mapInArrow(
            _find(index, tile, coverage), "doc_id long, item_id long, matched_words long, item_words long, tiles int"
        )
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the ``benchmark`` table, one row per pair."""
    return benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
