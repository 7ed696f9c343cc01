"""Shards, toxicity, benchmark passages, secrets and licences."""

import random
import zlib
from collections import Counter

import pyarrow as pa

from tests.llm.corpus import SCHEMA, odd_rows, sentence, words
from tripflow.llm.decontaminate import benchmark_passages
from tripflow.llm.licences import TEXTS, file_licences
from tripflow.llm.secrets import candidates, find_secrets
from tripflow.llm.shards import shuffled_shards
from tripflow.llm import toxicity
from tripflow.llm.toxicity import toxicity_scores


def test_shards_are_equal_gapless_and_reproducible(spark):
    rows = [*odd_rows(), *((k, f"text {k}", "en") for k in range(20, 200))]
    got = [tuple(r) for r in shuffled_shards(spark.createDataFrame(rows, SCHEMA), 8).collect()]
    random.Random(1).shuffle(rows)
    again = [tuple(r) for r in shuffled_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), 8).collect()]
    assert Counter(got) == Counter(again)
    places = Counter((r[3], r[4]) for r in got)
    sizes = Counter(r[3] for r in got)
    assert max(places.values()) == 1 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slot < sizes[shard] for shard, slot in places)
    assert [r[4] for r in sorted(got, key=repr)] != sorted(r[4] for r in got)
    assert shuffled_shards(spark.createDataFrame([], SCHEMA), 8).collect() == []


def test_toxicity_of_held_out_documents(spark):
    """The insults are invented words."""
    bad = ["grumbolk", "snivwort", "blatherpuk"]
    rows, labels = [], []
    for k in range(900):
        text = words(40, k)
        toxic = k % 4 == 0
        if toxic:
            text[k % 30] = bad[k % 3]
            text[k % 30 + 5] = bad[k % 2]
        rows.append((k, " ".join(text), "en"))
        labels.append((k, int(toxic)))
    rows += [(-1, None, None), (-2, "", "en"), (None, "plain", "en")]
    labels += [(1, None), (None, 1)]
    scored = toxicity_scores(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and r.doc_id >= 0 and r.held_out]
    assert all((zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in held)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(r.predicted == 0 for r in scored if not r.text)


def test_expressions_do_not_share_counts():
    r = random.Random(8)
    distinct = {"".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(50_000)}
    hashes = [h for _, found, _ in toxicity._expressions(pa.array([" ".join(sorted(distinct))])) for h in found.tolist()]
    assert len(hashes) == len(set(hashes)) == len(distinct)


def test_toxicity_is_the_same_when_expressions_are_joined(spark, monkeypatch):
    """The insult is an invented word."""
    rows = [(k, " ".join([*words(20, k), *(["grumbolk"] * (k % 3 == 0))]), "en") for k in range(300)]
    docs = spark.createDataFrame([*rows, rows[0], (-1, None, None), (-2, "", "en")], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    scores = lambda: sorted((r.doc_id, round(r.score, 6), r.predicted) for r in toxicity_scores(docs, labels).collect())
    sent = scores()
    monkeypatch.setattr(toxicity, "BROADCAST_EXPRESSIONS", 0)
    assert scores() == sent and sum(p for _, _, p in sent) == 101


def test_short_insults_count_and_clashing_columns_stay(spark):
    """The insult is an invented word."""
    rows = [(k, " ".join([*words(20, k), *(["zuk"] * (k % 3 == 0))]), "mine", "kept") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, excess string, document string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).where("held_out").collect()
    assert {(r.excess, r.document) for r in found} == {("mine", "kept")}
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in found)
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_toxicity_without_labels_predicts_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity_scores(spark.createDataFrame(odd_rows(), SCHEMA), none).collect()} == {0}


def test_benchmark_passages_also_in_another_order(spark):
    item = words(40, 21)
    swapped = item[20:] + words(7, 22) + item[:20]
    rows = [
        (1, sentence(50, 23) + " " + " ".join(item) + " " + sentence(50, 24), "en"),
        (2, " ".join(swapped), "en"),
        (3, " ".join(item[:12]) + " " + sentence(80, 25), "en"),
        (4, "tiny item", "en"),
        *odd_rows()[2:7],
    ]
    items = [(1, " ".join(item)), (2, "Tiny item"), (3, None), (4, ""), (5, sentence(30, 26))]
    found = benchmark_passages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 40, 40, 1), (2, 1, 40, 40, 2), (4, 2, 2, 2, 1)]


def test_secrets_learn_from_labelled_findings(spark):
    """The keys are random and open nothing."""
    r = random.Random(4)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    rows = [(k, "app/config", f"the token = \"{key()}\" is set" if k % 2 else f"see revision {key()} of it") for k in range(200)]
    rows += [(200, None, None), (201, "a", ""), (202, "a", "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = candidates(docs)
    assert found.count() == 200
    labelled = found.where("doc_id < 100").selectExpr("doc_id", "position", "place", "cast(doc_id % 2 as int) AS is_secret")
    got = find_secrets(docs, labelled).where("doc_id >= 100").collect()
    assert len(got) == 100 and all(g.is_secret == g.doc_id % 2 for g in got)
    assert find_secrets(docs, labelled.limit(0)).where("is_secret = 1").count() == 200


def test_every_run_of_a_word_is_a_candidate(spark):
    """The keys are made up for the test and open nothing."""
    r = random.Random(6)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    url = "https://api.example.com/v1/accounts/settings?token=abcd1234efgh5678ijkl9012"
    pairs = {k: (key(40), key(20)) for k in range(2, 202)}
    rows = [(1, None, f"see {url} or onlylettersandnodigits,1"), *((k, None, f'{{"secret":"{a}","build":"{b}"}}') for k, (a, b) in pairs.items())]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = candidates(docs)
    got = {(f.doc_id, f.position, f.place): f.value for f in found.collect()}
    want = {(1, 1, 0): "com/v1/accounts/settings", (1, 1, 1): "token=abcd1234efgh5678ijkl9012", (1, 3, 0): "onlylettersandnodigits"}
    assert got == want | {(k, 0, i): v for k, both in pairs.items() for i, v in enumerate(both)}
    labelled = found.where("doc_id between 2 and 100").selectExpr("doc_id", "position", "place", "cast(place = 0 as int) AS is_secret")
    scored = find_secrets(docs, labelled).where("doc_id > 100").collect()
    assert len(scored) == 202 and sum(s.is_secret == (s.place == 0) for s in scored) >= 0.95 * len(scored)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        (1, "lib/LICENSE", "Released under the MIT License."),
        (2, "lib/a/b/code.txt", "no statement"),
        (3, "lib/a/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (4, "lib/own.txt", "text\nLicensed under the Apache License, Version 2.0."),
        (5, "other/file.txt", None),
        (6, None, ""),
    ]
    got = {r.doc_id: (r.licence, r.inherited_from) for r in file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("GPL-3.0", "lib/a"), 3: ("GPL-3.0", None), 4: ("Apache-2.0", None), 5: (None, None), 6: (None, None)}


def test_licence_texts_and_headers_are_compared_whole(spark):
    text = lambda name: (TEXTS / f"{name}.txt").read_text()
    untitled = text("MIT").split("\n", 1)[1].replace("(c)", "(c) 2020 Someone")
    commented = "#!/bin/sh\n" + "".join(f"# {line}\n" for line in text("BSD-3-Clause").split("\n"))
    code = "\n".join(f"{w} = {w}('license')" for w in words(300, 31))
    prose = "\n\n".join(sentence(60, k) for k in range(40, 50))
    rows = [
        (1, "bsd/LICENSE", text("BSD-3-Clause").replace("(c)", "(c) 2020 Someone"), "BSD-3-Clause"),
        (2, "bsd/code.txt", "no statement", "BSD-3-Clause"),
        (3, "gpl/COPYING", text("GPL-2.0"), "GPL-2.0"),
        (4, "mit/LICENSE", untitled, "MIT"),
        (5, "run.sh", commented + code, "BSD-3-Clause"),
        (6, "main.c", "/* Copyright 2020 Someone. All rights reserved.\n" + text("Apache-2.0.notice") + "*/\n" + code, "Apache-2.0"),
        (7, "README", prose + "\n\n" + untitled + "\n\n" + prose, "MIT"),
        (8, "essay", "The driver lost the license to the road, and of the rest of it nothing is known to the writer.", None),
        *((k, "page", "text\nAll rights reserved.", "proprietary") for k in range(20, 60)),
    ]
    files = spark.createDataFrame([r[:3] for r in rows], "doc_id long, path string, text string")
    assert {r.doc_id: r.licence for r in file_licences(files).collect()} == {r[0]: r[3] for r in rows}


def test_tasks_take_long_texts_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    toxicity_scores(spark.createDataFrame([(1, "a text")], "doc_id long, text string"), spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000 + id % 2) AS text")
    sizes = texts.mapInArrow(lambda batches: (pa.record_batch({"bytes": [b.nbytes]}) for b in batches), "bytes long").collect()
    assert sum(r.bytes for r in sizes) > 30_000_000
    assert max(r.bytes for r in sizes) < 4_000_000
