import random

import numpy as np
from pyspark.sql import functions as F

from astrolabe.llm import search


def by_hand(rows, k, scale, every):
    kept = [(i, np.floor(scale * np.array(v, float)).astype(int)) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, v in kept:
        if q % every == 0:
            best = sorted((-int(v @ w), i) for i, w in kept if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, score int").repartition(6)


def test_best_products_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 30)
    monkeypatch.setattr(search, "BLOCK", 16)
    r = random.Random(5)
    for n, values in ((500, None), (300, [-0.5, 0.5]), (6, None)):
        rows = [(i, [r.choice(values) if values else float(np.float32(r.gauss(0, 1))) for _ in range(6)]) for i in range(n)]
        rows += [(n * 5, None), (n * 5 + 5, [float("nan")] * 6), (n * 5 + 10, [None] * 6)]
        got = search.top_products(table(spark, rows), F.col("vec_id") % 5 == 0, k=4, scale=64)
        assert sorted(map(tuple, got.collect())) == by_hand(rows, 4, 64, 5)


def test_odd_tables(spark):
    ask = F.col("vec_id") == 0
    assert search.top_products(table(spark, [(0, None)]), ask).count() == 0
    assert search.top_products(table(spark, [(0, [1.0, 2.0])]), ask).count() == 0
    rows = [(0, [1e30, 1.0]), (0, [1e30, 1.0]), (1, [1e30, 1.0]), (1, [1e30, 1.0]), (2, [1.0]), (None, [1.0, 1.0]), (3, [-1.0, 0.0])]
    got = sorted(map(tuple, search.top_products(table(spark, rows), ask, scale=1).collect()))
    largest = (1 << 27) ** 2 + 1
    assert got == [(0, 1, 1, largest), (0, 2, 1, largest), (0, 3, 3, -(1 << 27))]
