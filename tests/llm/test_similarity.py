"""Near copies of documents and lines against brute force."""

import re

from tests.llm.corpus import SCHEMA, odd_rows, words
from tripflow.llm.components import components
from tripflow.llm.exact_duplicates import exact_duplicates
from tripflow.llm.similar_documents import similar_documents


def shingles(text, size):
    w = [x for x in re.split("[ \t\n\x0b\f\r]+", (text or "").lower()) if x]
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def test_similar_documents_equal_brute_force(spark):
    base = words(80, 5)
    chain = [(100 + k, " ".join(base[:k] + [f"w{k}"] + base[k + 1 :]), "en") for k in range(0, 80, 3)]
    rows = odd_rows() + chain
    sets = [shingles(t, 4) for _, t, _ in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j], 85) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    want = []
    for i, (doc, _, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None]
        want.append((doc, len(sets[i]), min(ids, default=None)))
    got = [tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(100, k) for k in range(101, 140)]
    links = spark.createDataFrame(path + star + [(5, 5)], "a long, b long")
    groups = {}
    for r in components(links).collect():
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(1, 61)), list(range(100, 140))]


def test_exact_duplicates_keep_the_longest_original(spark):
    rows = [(1, "a b", ""), (2, "a  b", ""), (3, "ab", ""), (4, None, ""), (5, " ", ""), (None, "a\tb\n", ""), (6, "c", ""), (6, "c", "")]
    got = exact_duplicates(spark.createDataFrame(rows * 3, SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {
        (1, 2, 12), (2, 2, 12), (3, 2, 12), (None, 2, 12), (4, 5, 6), (5, 5, 6), (6, 6, 6)
    }
    assert sum(r.kept for r in got) == 3
