"""Similar vectors against comparing every pair."""

import numpy as np
import pytest

from tripflow.llm import similar_vectors as sv

SCHEMA = "vec_id long, embedding array<float>, row int"


def _around(rng, centre, n, spread):
    x = centre + spread * rng.standard_normal((n, len(centre))) / np.sqrt(len(centre))
    return x / np.linalg.norm(x, axis=1)[:, None]


def _expected(rows, cosine=0.95):
    usable = [r for r in rows if r[1] and len(r[1]) == 16 and all(c is not None and np.isfinite(c) for c in r[1]) and any(r[1])]
    x = np.array([r[1] for r in usable], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    least = np.array([r[0] for r in usable])
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], 10**9).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    result = {(r[0], 0, r[0]) for r in rows}
    result -= {(r[0], 0, r[0]) for r in usable}
    return sorted([*result, *((r[0], int(k), int(c)) for r, k, c in zip(usable, linked.sum(axis=1), least))])


def test_links_equal_all_pairs(spark, monkeypatch):
    # Small sizes, so that trees, shares and blocks all come into play.
    for name, value in {"SAMPLE": 300, "SHARE": 200, "LEAF": 30, "BLOCK": 40, "CELLS": 5000}.items():
        monkeypatch.setattr(sv, name, value)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    near = _around(rng, centres[0], 1, 0.38)[0]
    parts = [_around(rng, centres[0], 300, 0.12), _around(rng, near, 90, 0.12), _around(rng, centres[1], 60, 0.25)]
    parts += [_around(rng, c, 3, 0.1) for c in centres[2:]] + [rng.standard_normal((600, 16)), centres[2:3].repeat(4, axis=0)]
    x = np.vstack(parts)
    rows = [(int(i) + 10, [float(v) for v in x[k]], 1) for i, k in enumerate(rng.permutation(len(x)))]
    rows += [(1, None, 1), (2, [], 1), (3, [0.0] * 16, 1), (4, [1.0, None] * 8, 1), (5, [float("nan")] * 16, 1), (6, [1.0] * 3, None)]
    found = sv.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = _expected(rows)
    assert len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in found)
    of = lambda rows, k: np.array([r[k] for r in rows])
    assert (of(got, 0) == of(expected, 0)).all()
    assert (of(got, 1) <= of(expected, 1)).all()
    assert of(got, 1).sum() >= 0.97 * of(expected, 1).sum()
    assert (of(got, 2) == of(expected, 2)).mean() > 0.99


def test_forest_finds_most_of_the_hardest_pairs():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    off = rng.standard_normal(x.shape)
    off -= (off * x).sum(axis=1)[:, None] * x
    y = 0.955 * x + np.sqrt(1 - 0.955**2) * off / np.linalg.norm(off, axis=1)[:, None]
    both, met = np.vstack([x, y]), np.zeros(len(x), bool)
    for seed in range(2):
        tree, rows, leaves = sv.split(both, 200, sv._margin(0.95, 64), seed)
        again = set(zip(*(v.tolist() for v in sv.leaves_of(both, tree, sv._margin(0.95, 64)))))
        assert again == set(zip(rows.tolist(), leaves.tolist()))
        met |= np.array([any((i + len(x), k) in again for k in leaves[rows == i]) for i in range(len(x))])
    assert met.mean() > 0.7


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(7, [1.0, 2.0], 1)], [(7, [1.0, 2.0], 1), (7, [1.0, 2.0], 1), (None, [3.0, 6.0], 1)]])
def test_tiny_tables(spark, rows):
    found = sorted(sv.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    if len(rows) == 3:
        assert [r.n_links for r in found] == [2, 2, 2]
        assert {r.component_id for r in found} == {7}
    else:
        assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in found] == [(r[0], 0, r[0], True) for r in rows]
