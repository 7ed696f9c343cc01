"""Byte-level BPE: texts to token ids and back.

The merges run as Spark higher-order functions over the bytes of distinct
words, with the ranks in a literal of the plan.  Frequent words, a bounded
number, are merged once for the whole corpus; each document then only merges
the words that it has besides.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import sys
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.llm.staging import documents, staged
from tripflow.llm.words import span_hashes, text_slices

# Words merged once for all documents; the others are merged where they occur.
SHARED_WORDS = 1 << 20
# Merging takes a time that grows with the square of a word's length, so longer ones go to a heap-based routine.
FOLD_BYTES = 200
RANK_BUCKETS = 1 << 14
ROWS_HELD = 256
# What separates words in the text; used for the long ones.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_HOLE = np.uint32(1 << 31)
_NO_RANK = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def rank_literal(ranks: dict[bytes, int]) -> Column:
    """The ranks as an array of small maps from a token's hexadecimal form, indexed by the low bits of its CRC-32."""
    buckets: list[dict[str, int]] = [{} for _ in range(RANK_BUCKETS)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % RANK_BUCKETS][token.hex().upper()] = rank
    return F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string,int>>")


def merged(word: Column, ranks: Column) -> Column:
    """Token ids of one word (binary): join the adjacent pair of the lowest rank until none has a rank."""

    def rank(start: Column, end: Column) -> Column:
        piece = F.substring(word, start + 1, end - start)
        return F.coalesce(F.get(ranks, F.crc32(piece).bitwiseAND(RANK_BUCKETS - 1).cast("int"))[F.hex(piece)], F.lit(_NO_RANK))

    # The state holds the offsets between tokens and the rank of each adjacent pair.
    def join_lowest(state: Column, _: Column) -> Column:
        cuts, pairs = state["cuts"], state["pairs"]
        lowest = F.array_min(pairs)

        def joined(at: Column) -> Column:
            cut = lambda k: F.get(cuts, (at + k).cast("int"))
            none = F.slice(pairs, 1, 0)
            left = F.when(at > 1, F.array(rank(cut(-2), cut(1)))).otherwise(none)
            right = F.when(cut(2).isNotNull(), F.array(rank(cut(-1), cut(2)))).otherwise(none)
            rest = lambda values, start: F.slice(values, start.cast("int"), F.size(values))
            return F.struct(
                F.concat(F.slice(cuts, 1, at.cast("int")), rest(cuts, at + 2)).alias("cuts"),
                F.concat(F.slice(pairs, 1, F.greatest(at - 2, F.lit(0)).cast("int")), left, right, rest(pairs, at + 2)).alias("pairs"),
            )

        # The lambda's argument gives the lowest pair's place a name, so it is found once.
        step = F.get(F.transform(F.array(F.array_position(pairs, lowest)), joined), F.lit(0))
        return F.when(F.coalesce(lowest, F.lit(_NO_RANK)) == _NO_RANK, state).otherwise(step)

    length = F.octet_length(word)
    pairs = F.transform(F.slice(F.sequence(F.lit(0), length), 1, F.greatest(length - 1, F.lit(0))), lambda i: rank(i, i + 2))
    start = F.struct(F.sequence(F.lit(0), length).alias("cuts"), pairs.alias("pairs"))
    tokens = lambda s: F.transform(F.slice(s["cuts"], 1, F.size(s["cuts"]) - 1), lambda c, i: rank(c, F.get(s["cuts"], i + 1)))
    # A word of n bytes has n - 1 pairs at most to join.
    folded = F.aggregate(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), start, join_lowest, tokens)
    whole = rank(F.lit(0), length)
    return F.when(whole != _NO_RANK, F.array(whole)).otherwise(folded)


def with_ranks(ranks: dict[bytes, int], expression: Callable[[Column], Column]) -> Column:
    """``expression`` of the rank table, which then stands in the plan only once."""
    return F.get(F.transform(F.array(rank_literal(ranks)), expression), F.lit(0))


def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = _LETTER if kind == "L" else _NUMBER
    classes[[9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return classes


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the words that PATTERN finds in texts laid end to end.

    A word is a run of letters, of numbers or of other characters, with the
    blank before it; an English contraction after an apostrophe; or white
    space, whose last character stands alone before a word.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(code)
    kind = classes[code]
    opens = np.zeros(n + 1, dtype=bool)
    opens[np.searchsorted(lead, offsets)] = True
    opens[0] = opens[n] = True
    start = opens.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white space before a word leaves its run, and a blank joins the word.
    before = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~opens[1:n])
    start[before] = True
    blank = before[code[before] == 32]
    start[blank + 1] = False
    # Contractions: an apostrophe that begins a word, and the letters it takes.
    quote = np.flatnonzero(start[:n] & (code == 39))
    padded = np.concatenate([code, np.zeros(2, np.uint32)])
    one, two = padded[quote + 1], padded[quote + 2]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for pair in ("re", "ve", "ll"):
        size = np.where((one == ord(pair[0])) & (two == ord(pair[1])), 3, size)
    ends = np.concatenate([opens, np.ones(2, bool)])
    size = np.where(ends[quote + 1] | ((size == 3) & ends[quote + 2]), 0, size)
    quote, size = quote[size > 0], size[size > 0]
    start[quote + 1] = False
    start[quote + size] = True
    at = np.concatenate([lead, [len(data)]])[np.flatnonzero(start)]
    return at[:-1], at[1:]


def _column_words(texts: pa.Array, classes: np.ndarray):
    for row, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets, classes)
        yield row, data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _spans_to_binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _count_words(classes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, starts, ends, hashes, _ in _column_words(batch.column(0), classes.value):
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                kept = ends[first] - starts[first] <= FOLD_BYTES
                first, n = first[kept], n[kept]
                yield pa.record_batch({"word": pa.array(_spans_to_binary(data, starts[first], ends[first]), pa.binary()), "n": n})

    return count


def _shared_words(docs: DataFrame, classes, ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words: hashes in ascending order, where each one's ids begin, and the ids."""
    counts = staged(docs.select("text").mapInArrow(_count_words(classes), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # The lowest count that leaves no more than SHARED_WORDS words.
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n"))
    least, words = 0, 0
    for row in steps.orderBy(F.desc("step")).collect():
        words += row.words
        if words > SHARED_WORDS:
            break
        least = row.n
    frequent = counts.where(F.col("n") >= least) if words else counts
    if words > SHARED_WORDS and not least:
        frequent = counts.limit(0)
    spread = frequent.repartition(2 * frequent.sparkSession.sparkContext.defaultParallelism)
    ids = with_ranks(ranks, lambda table: merged(F.col("word"), table))
    rows = spread.select("word", ids.alias("ids")).mapInArrow(_hash_words, "hash long, ids array<int>").toArrow()
    hashes = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    ids = rows["ids"].combine_chunks()
    offsets = ids.offsets.to_numpy()
    begins, lengths = offsets[:-1][order], np.diff(offsets)[order]
    stops = np.concatenate([[0], np.cumsum(lengths)])
    return hashes[order], stops, ids.values.to_numpy().astype(np.uint32)[np.repeat(begins - stops[:-1], lengths) + np.arange(stops[-1])]


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        ends = np.cumsum([0, *map(len, words)])
        hashes = span_hashes(np.frombuffer(b"".join(words), np.uint8), ends[:-1], ends[1:])
        yield pa.record_batch({"hash": hashes.view(np.int64), "ids": batch.column("ids")})


def _look_up(classes, shared):
    """Ids of the shared words of each text, with numbered holes for its other distinct words."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, stops, flat = shared.value
        for batch in batches:
            for row, data, starts, ends, words, bounds in _column_words(batch.column("text"), classes.value):
                at = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
                known = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
                count = np.where(known, stops[at + 1] - stops[at], 1) if len(hashes) else np.ones(len(words), np.int64)
                place = np.concatenate([[0], np.cumsum(count)])
                source = np.repeat(np.where(known, stops[at], 0) - place[:-1], count) + np.arange(place[-1])
                ids = flat[np.minimum(source, max(len(flat) - 1, 0))] if len(flat) else np.zeros(place[-1], np.uint32)
                holes = np.flatnonzero(~known)
                owner = np.searchsorted(bounds, holes, side="right") - 1
                codes, others = [], []
                for k in range(len(bounds) - 1):
                    a, b = np.searchsorted(owner, [k, k + 1])
                    _, first, number = np.unique(words[holes[a:b]], return_index=True, return_inverse=True)
                    ids[place[holes[a:b]]] = _HOLE | number.astype(np.uint32)
                    codes.append(ids[place[bounds[k]] : place[bounds[k + 1]]].tobytes())
                    new = holes[a:b][first]
                    others.append([data[s:e].tobytes() for s, e in zip(starts[new], ends[new])])
                columns = {c: batch.column(c).slice(row, len(codes)) for c in batch.schema.names if c != "text"}
                yield pa.record_batch(columns | {"ids": pa.array(codes, pa.binary()), "others": pa.array(others, pa.list_(pa.binary()))})

    return look_up


def _fill_holes(ranks_file):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_words = None
        for batch in batches:
            filled = []
            merged_ids = batch.column("merged")
            for k, (codes, others) in enumerate(zip(batch.column("ids"), batch.column("others"))):
                ids = np.frombuffer(codes.as_buffer(), np.uint32)
                if len(others):
                    found = merged_ids[k].as_py()
                    for i, word in enumerate(others):
                        if found[i] is None:
                            if long_words is None:
                                import tiktoken

                                long_words = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks_file.value, special_tokens={})
                            found[i] = long_words._core_bpe.encode_single_piece(word.as_py())
                    pieces = [np.array(f, dtype=np.uint32) for f in found]
                    holes = np.flatnonzero(ids & _HOLE)
                    parts, last = [], 0
                    for h in holes:
                        parts += [ids[last:h], pieces[ids[h] ^ _HOLE]]
                        last = h + 1
                    ids = np.concatenate([*parts, ids[last:]])
                filled.append(ids.astype("<u4").tobytes())
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("ids", "others", "merged")}
            yield pa.record_batch(columns | {"ids": pa.array(filled, pa.binary())})

    return fill


def _decode(table):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, sizes = table.value
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_buffer(), "<u4")
                count = sizes[ids]
                stops = np.cumsum(count)
                at = np.repeat(starts[ids] - (stops - count), count) + np.arange(stops[-1] if len(stops) else 0)
                texts.append(data[at].tobytes())
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return decode


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sha256 = lambda column: [hashlib.sha256(v.as_buffer()).hexdigest() for v in batch.column(column)]
        hashes = pa.array(sha256("decoded"), pa.string())
        yield batch.drop_columns(["decoded"]).append_column("ids_sha256", pa.array(sha256("ids"), pa.string())).append_column("decoded_sha256", hashes)


def _token_table(spark: SparkSession, ranks: dict[bytes, int]):
    """The tokens' bytes end to end, and where each token begins and how long it is."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths))


def _encoded(docs: DataFrame, ranks: dict[bytes, int], steps: list, added: str) -> DataFrame:
    """``docs`` with the columns ``added`` for ``text``, after further ``steps`` on the batches with their ids."""
    sc = docs.sparkSession.sparkContext
    new = StructType.fromDDL(added)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ["text", *new.names]]
    # The other columns travel in one, so their names can't clash with those used here.
    # It has a filler in place of the text, as a struct can't be empty.
    packed = docs.select(F.struct(*kept, F.lit(True).alias("text")).alias("kept"), "text")
    classes = sc.broadcast(_character_classes())
    shared = sc.broadcast(_shared_words(docs, classes, ranks))
    known = StructType([packed.schema["kept"], *StructType.fromDDL("ids binary, others array<binary>")])
    fold = lambda table: F.transform("others", lambda w: F.when(F.octet_length(w) <= FOLD_BYTES, merged(w, table)))
    found = packed.mapInArrow(_look_up(classes, shared), known).withColumn("merged", with_ranks(ranks, fold))
    fill = _fill_holes(sc.broadcast(ranks))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time, as their ids and decoded texts are all held at once.
        batches = (batch.slice(row, ROWS_HELD) for batch in batches for row in range(0, batch.num_rows, ROWS_HELD))
        for step in (fill, *steps):
            batches = step(batches)
        return batches

    return found.mapInArrow(finish, StructType([packed.schema["kept"], *new])).select("kept.*", *new.names).drop("text")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids as little-endian unsigned 32-bit numbers.

    ``ranks`` holds every single byte and the merged tokens.  Null and empty
    texts have no ids.  All rows and other columns are kept, but for one named
    ``ids``.
    """
    return _encoded(docs, ranks, [], "ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids`` one after another; a column of that name is replaced."""
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema, *StructType.fromDDL("decoded binary")])
    return encoded.mapInArrow(_decode(_token_table(encoded.sparkSession, ranks)), schema)


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode texts and decode them again.

    Returns all rows and columns of ``docs`` but ``text``, with ``ids`` (see
    ``encode_texts``), ``ids_sha256``, ``decoded_sha256`` and ``n_tokens``;
    columns of these names are replaced.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    steps = [_decode(_token_table(docs.sparkSession, ranks)), _digests]
    both = _encoded(docs, ranks, steps, "ids binary, ids_sha256 string, decoded_sha256 string")
    return both.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of the ``documents`` table, there and back."""
    encoded = encoded_documents(documents(spark, data_dir).select("doc_id", "text"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
