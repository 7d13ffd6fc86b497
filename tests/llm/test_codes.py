import random

import numpy as np
import pytest

from astrolabe.llm import codes


def by_hand(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks when every part is compared with every entry in every round."""
    kept = sorted((i, [int(np.floor(scale * x)) for x in v]) for i, v, _ in rows
                  if v and all(x is not None and np.isfinite(x) for x in v))
    whole = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    book = whole[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        far = ((whole[:, :, None] - book[None]) ** 2).sum(axis=3)
        near = far.argmin(axis=2)
        for p in range(parts):
            for e in range(book.shape[1]):
                mine = whole[near[:, p] == e, p]
                if r < rounds and len(mine):
                    book[p, e] = mine.sum(axis=0) // len(mine)
    return {i: (near[k].tolist(), int(far.min(axis=2)[k].sum())) for k, (i, _) in enumerate(kept)}, book


SCHEMA = "vec_id long, embedding array<float>, label int, entry string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, l, "other") for i, v, l in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("n, rounds", [(400, 6), (7, 6), (60, 0)])
def test_codes_equal_those_of_full_comparisons(spark, n, rounds):
    r = random.Random(n)
    centres = [[r.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [float(np.float32(c + r.gauss(0, 0.2))) for c in r.choice(centres)], r.choice([1, 2, None])) for i in range(n)]
    rows += [(n + 1, rows[0][1], 1), (n + 2, None, 1), (n + 3, [None] * 8, 1), (n + 4, [float("nan")] * 8, 2),
             (n + 5, [float("inf")] * 8, 2)]
    coded, book = codes.compress_vectors(table(spark, rows), parts=4, entries=6, rounds=rounds, scale=100)
    expected, expected_book = by_hand(rows, 4, 6, rounds, 100)
    got = codes.with_label_error(coded).collect()
    assert {g.vec_id: (list(g.entry), g.error) for g in got} == expected
    assert (book == expected_book).all()
    sums = {}
    for g in got:
        sums[g.label] = sums.get(g.label, 0) + g.error
    assert all(g.label_error == sums[g.label] for g in got)


def test_bounds_spare_most_full_searches():
    r = np.random.default_rng(4)
    vectors = (r.choice([-900, 0, 900], (3000, 1, 1)) + r.integers(-100, 100, (3000, 2, 4))).astype(np.int64)
    book = np.array([[[-800] * 4, [50] * 4, [700] * 4]] * 2)
    bounds = [np.zeros((3000, 2), t) for t in (int, float, int, float, int)]
    assert codes.Codebooks([book]).assign(vectors, *bounds) == 6000
    assert codes.Codebooks([book, book + 40]).assign(vectors, *bounds) < 600
    assert codes.Codebooks([book, book + 40, book]).assign(vectors, *bounds) < 600


def test_odd_tables(spark):
    coded, book = codes.compress_vectors(table(spark, [(1, None, 1)]))
    assert coded.count() == 0 and book.size == 0
    rows = [(1, [1.0] * 8, 1), (1, [1.0] * 8, 1), (2, [3e30] * 8, None), (3, [1.0], 1), (4, [], 1)]
    coded, _ = codes.compress_vectors(table(spark, rows), parts=8)
    assert sorted((g.vec_id, g.error) for g in coded.collect()) == [(1, 0), (1, 0), (2, 0)]
    with pytest.raises(ValueError):
        codes.compress_vectors(table(spark, rows), parts=3)
