"""Tokenized corpora as files of compressed token ids.

A corpus is stored as two Parquet tables: ``blocks``, one row per block of
whole documents with their ids and lengths and the coded tokens, and
``frequencies``, the token counts that all blocks are coded with.  Blocks are
independent, so any reader takes any of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import ans
from tripflow.llm.ranges import in_range_order, part_offsets
from tripflow.llm.staging import documents, staged
from tripflow.llm.words import text_words
from tripflow.session import apply_text_settings, new_storage_root

# A block is closed once it has this many tokens.
BLOCK_TOKENS = 1 << 18
# Words whose ids a worker remembers.
MEMO_WORDS = 1 << 20
# Words tokenized in one call, as one text with line ends between them.
WORDS_AT_ONCE = 256


class WordEncoder:
    """Token ids of text columns, with every distinct word tokenized once.

    For tokenizers that drop white space and the case of A-Z, as then a text's
    ids are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.letters = (Tokenizer.from_str(tokenizer_json) for _ in range(2))
        for tokenizer in (self.tokenizer, self.letters):
            tokenizer.encode_special_tokens = True
            # Words hold no white space, so a line end with its own id can only stand between them.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.line_end = self.tokenizer.token_to_id("\n")
        # Words of the letters a-z need neither normalizing nor splitting.
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([])
        self.memo: dict[int, bytes] = {}

    def _word_ids(self, tokenizer, words: list[str]) -> Iterator[bytes]:
        joined = ["\n".join(words[k : k + WORDS_AT_ONCE]) + "\n" for k in range(0, len(words), WORDS_AT_ONCE)]
        for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, dtype=np.uint32)
            data, begin = ids.tobytes(), 0
            for end in np.flatnonzero(ids == self.line_end).tolist():
                yield data[4 * begin : 4 * end]
                begin = end + 1

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, words, starts, ends, bounds in text_words(texts):
            distinct, first, code = np.unique(words, return_index=True, return_inverse=True)
            keys = distinct.tolist()
            if len(self.memo) > MEMO_WORDS:
                self.memo.clear()
            plain, other = {}, {}
            for k, w in enumerate(keys):
                if w not in self.memo:
                    word = bytes(data[starts[first[k]] : ends[first[k]]])
                    if word.isalpha():
                        plain[w] = word.lower().decode()
                    else:
                        other[w] = word.decode()
            for tokenizer, new in ((self.letters, plain), (self.tokenizer, other)):
                self.memo.update(zip(new, self._word_ids(tokenizer, list(new.values())), strict=True))
            pieces = [self.memo[w] for w in keys]
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
            flat = np.frombuffer(b"".join(pieces), np.uint32)
            counts = lengths[code]
            stops = np.concatenate([[0], np.cumsum(counts)])
            begin = np.concatenate([[0], np.cumsum(lengths)])[code]
            ids = flat[np.repeat(begin - stops[:-1], counts) + np.arange(stops[-1])]
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield ids[stops[a] : stops[b]]


def _tokenize(tokenizer, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = tokenizer.value
        # The broadcast value outlives a task, and with it the words a worker has met.
        if "encoder" not in shared:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            shared["encoder"] = WordEncoder(shared["json"])
        for batch in batches:
            ids = [np.append(found, np.uint32(end_id)).astype("<u4").tobytes() for found in shared["encoder"].encode(batch.column("text"))]
            columns = {c: batch.column(c) for c in ("part", "place", "doc_id")}
            yield pa.record_batch(columns | {"ids": pa.array(ids, pa.binary())})

    return tokenize


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.record_batch({"token": used, "n": counts[used]})


def _encode_blocks(table):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = table.value
        part, place, docs, held, tokens = None, 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(h) // 4 for h in held]
            coded = ans.encode(np.frombuffer(b"".join(held), "<u4"), ans.Table(*shared))
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            values = [part, place, docs, lengths, coded]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], ["part", "place", "doc_ids", "lengths", "tokens"])

        for batch in batches:
            for p, i, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "place", "doc_id", "ids"))):
                # A task may read the end of one part and the start of another.
                if held and (p != part or tokens >= BLOCK_TOKENS or i != place + len(docs)):
                    yield block()
                    docs, held, tokens = [], [], 0
                if not held:
                    part, place = p, i
                docs.append(doc)
                held.append(ids)
                tokens += len(ids) // 4
        if held:
            yield block()

    return encode


def _decode_blocks(table):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = table.value
        for batch in batches:
            for part, place, docs, lengths, coded in zip(*(c.to_pylist() for c in batch.columns)):
                ids = ans.decode(coded, ans.Table(*shared))
                ends = np.cumsum(lengths)
                yield pa.record_batch(
                    {
                        "part": pa.array([part] * len(docs), pa.int32()),
                        "place": pa.array([place] * len(docs), pa.int64()),
                        "doc_id": pa.array(docs, pa.int64()),
                        "inside": pa.array(ends - lengths, pa.int64()),
                        "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                    }
                )

    return decode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize ``docs.text`` and store the ids below ``path`` in ascending ``doc_id`` order.

    Null texts count as empty; every document ends with ``end_id``.  Rows
    without a ``doc_id`` come first; rows may repeat; other columns are
    ignored.  The tokenizer must drop white space and the case of A-Z.
    """
    apply_text_settings(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = sc.broadcast({"json": f.read()})
    ordered = in_range_order(docs.select("doc_id", "text"), "doc_id")
    ids = staged(ordered.mapInArrow(_tokenize(tokenizer, end_id), "part int, place long, doc_id long, ids binary"), "token-ids")
    counts = ids.select("ids").mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    blocks = ids.mapInArrow(
        _encode_blocks(_shared_table(docs.sparkSession, path)),
        "part int, place long, doc_ids array<long>, lengths array<long>, tokens binary",
    )
    blocks.write.parquet(f"{path}/blocks")


def _shared_table(spark: SparkSession, path: str):
    """The frequency table of stored token files for all tasks; as long as the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").toArrow()
    tokens = rows["token"].to_numpy()
    counts = np.zeros(int(tokens.max()) + 1 if len(tokens) else 0, dtype=np.int64)
    counts[tokens] = rows["n"].to_numpy()
    return spark.sparkContext.broadcast(tuple(ans.frequency_table(counts)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode stored token files: ``doc_id``, ``start`` (tokens of all documents before) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "place", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = part_offsets(sizes, F.col("n"))
    within = sizes.alias("b").selectExpr(
        "part", "place", "coalesce(sum(n) OVER (PARTITION BY part ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before"
    )
    decoded = blocks.mapInArrow(_decode_blocks(_shared_table(spark, path)), "part int, place long, doc_id long, inside long, ids binary")
    return decoded.join(F.broadcast(within), ["part", "place"]).join(parts, "part").select(
        "doc_id", (F.col("offset") + F.col("before") + F.col("inside")).alias("start"), "ids"
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and report each document as read back."""
    path = new_storage_root(spark, "token-files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(documents(spark, data_dir), path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
