"""Round trips of token ids, and equality with the tokenizer libraries."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import SCHEMA, odd_rows
from tripflow.llm import ans, byte_pairs
from tripflow.llm.token_files import read_token_files, write_token_files
from tripflow.llm.words import text_slices

CLASSES = byte_pairs._character_classes()


@given(st.lists(st.integers(0, 5000), max_size=3000), st.integers(0, 3000), st.integers(0, 3000))
@settings(max_examples=60, deadline=None)
def test_coded_blocks_decode_whole_and_in_part(tokens, a, b):
    tokens = np.array(tokens, dtype=np.uint32)
    table = ans.frequency_table(np.bincount(tokens, minlength=1))
    block = ans.encode(tokens, table)
    assert (ans.decode(block, table) == tokens).all()
    assert (ans.decode(block, table, min(a, b), max(a, b)) == tokens[min(a, b) : max(a, b)]).all()


def test_long_blocks_have_checkpoints_and_notice_damage():
    tokens = (np.random.default_rng(3).zipf(1.4, 300_000) % 40_000).astype(np.uint32)
    table = ans.frequency_table(np.bincount(tokens))
    block = bytearray(ans.encode(tokens, table))
    assert (ans.decode(bytes(block), table, 250_000, 250_100) == tokens[250_000:250_100]).all()
    block[-40_000] ^= 1
    with pytest.raises((ValueError, IndexError)):
        ans.decode(bytes(block), table)


@given(st.lists(st.text(st.sampled_from("'strevmld aé1²!中　\n\t\x85\U0001f600"), max_size=12), min_size=1, max_size=8))
@settings(max_examples=300, deadline=None)
def test_words_equal_those_of_the_pattern(texts):
    for _, data, offsets in text_slices(pa.array(texts)):
        starts, ends = byte_pairs.word_spans(data, offsets, CLASSES)
        found = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
        assert found == [w for t in texts for w in regex.findall(byte_pairs.PATTERN, t)]


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*odd_rows(), (12, "x" * 3000 + " tail", "en")]
    encoded = byte_pairs.encode_texts(spark.createDataFrame(rows, SCHEMA), ranks)
    got = byte_pairs.decode_ids(encoded, ranks).collect()
    want = sorted((repr(d), library.encode_ordinary(t or ""), (t or "").encode()) for d, t, _ in rows)
    assert sorted((repr(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in got) == want


def test_columns_named_like_those_used_inside_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", 5, [b"x"], "m"), (2, None, None, None, None)], "doc_id long, text string, ids int, others array<binary>, merged string")
    found = byte_pairs.encoded_documents(docs).orderBy("doc_id").collect()
    assert found[0].asDict().keys() == {"doc_id", "others", "merged", "ids", "ids_sha256", "decoded_sha256", "n_tokens"}
    assert (found[0].others, found[0].merged, found[0].n_tokens, found[1].n_tokens) == ([b"x"], "m", 2, 0)
    assert found[0].decoded_sha256 == hashlib.sha256(b"some words").hexdigest()
    assert byte_pairs.encoded_documents(docs.limit(0)).count() == 0


def test_token_files_hold_the_library_s_ids_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = odd_rows()
    write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/tokens", path, end_id=2)
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    for r, (doc, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc, start, ids)
        start += len(ids)
