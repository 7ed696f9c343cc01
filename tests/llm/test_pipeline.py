"""The corpus pipeline from raw documents to token ids."""

import os

import numpy as np
import tiktoken

import corpus_pipeline
from tests.llm.corpus import sentence, words
from tripflow.llm import byte_pairs


def test_pipeline_keeps_clean_documents_and_returns_their_ids(spark, scratch):
    """The insult is an invented word."""
    item = sentence(40, 90)
    base = words(90, 91)
    rows = [(k, sentence(30, 200 + k) + (" grumbolk" if k % 3 == 0 else "")) for k in range(100, 400)]
    rows += [(1, " ".join(base)), (2, " ".join(base[:50] + ["changed"] + base[51:])), (3, sentence(20, 92) + " " + item), (4, None), (5, "")]
    rows += [(6, sentence(25, 93) + "\n" + sentence(25, 94)), (7, sentence(25, 95) + "\n" + sentence(25, 94))]
    schema = "doc_id long, text string, row int, _row int, ids int, others string"
    spark.createDataFrame([(*r, 1, 2, 3, "x") for r in rows], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100, 400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    texts = dict(rows)
    # The near copy on one line and the repeated line go, their documents stay.
    texts[2], texts[7] = "", sentence(25, 95)
    assert set(found) == {d for d in texts if d != 3 and not (d >= 100 and d % 3 == 0)}
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[d] or "") for d, r in found.items())
    assert {(r.row, r._row, r.others) for r in found.values()} == {(1, 2, "x")}
