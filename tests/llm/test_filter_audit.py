"""The filter audit against trying every order on every row."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from tests.llm.corpus import words
from tripflow.llm.filter_audit import audit_filters, removal_intervals

SCHEMA = "doc_id long, text string, source string, step int"


def _rows():
    plain = " ".join(w + str(i) for i, w in enumerate(words(220, 3)))
    rows = [(i, plain, "a", 1) for i in range(10, 16)]
    rows += [(1, plain + " x", "b", 1), (2, plain + " x", "a", 1), (2, plain + " x", "a", 1), (None, plain + " x", "b", 1)]
    rows += [(20, None, None, 1), (21, "", "", 1), (22, " \n\t", "b", 1), (23, "AB c|d", "b", None), (24, "é Ü \U0001f600 " * 90, "b", 1)]
    rows += [(30, "same " * 250, "a", 1), (31, plain.upper(), "b", 1), (32, plain + " 5%", "a", 1), (33, "same\x0bsame " * 9000, None, 1)]
    return rows + [(None, "alone", "c", 1), (None, "alone", "c", 1)]


LABELS = [(10, 1, 0), (11, 1, 1), (2, 0, 1), (2, 1, None), (23, None, 1), (None, 1, 1), (99, 1, 1), (31, 1, 0)]


def _brute_force(rows, labels):
    marked = lambda d, k: int(d is not None and any(r[0] == d and r[k] == 1 for r in labels))
    at = lambda d: float("inf") if d is None else d
    described = []
    for doc, text, source, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(found) < 200,
            "B": 100 * len(set(found)) < 50 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": any((t or "") == text and at(d) < at(doc) for d, t, _, _ in rows),
        }
        described.append((source or "", {f for f in fails if fails[f]}, marked(doc, 1), marked(doc, 2)))
    result, shapley = {}, Counter()
    for part in {d[0] for d in described}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in described if d[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = [d for d in everyone if f in d[1]]
                shapley[part, f] += len(gone)
                only = sum(d[1] == {f} for d in everyone)
                lost = [sum(d[k] for d in gone) for k in (2, 3)]
                result[part, order, step] = [len(left), len(gone), len(failing) - len(gone), only, *lost]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_every_order_equals_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    expected = _brute_force(rows, LABELS)
    assert len(expected) == 4 * 120 * 5
    assert got == expected


def test_no_rows_give_no_result(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    result = audit_filters(docs, labels)
    assert result.count() == 0
    assert result.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    ]


def test_every_mask_goes_once_in_every_order():
    covered = defaultdict(int)
    for mask, _, first, end in removal_intervals(4):
        for rank in range(first, end):
            covered[mask, rank] += 1
    assert covered == {(mask, rank): 1 for mask in range(1, 16) for rank in range(24)}
