import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from astrolabe.llm import neardup


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, least):
    sets = {i: shingles(t, size) for i, t in rows}
    top = {i: i for i in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in combinations(sets, 2):
        a, b = sets[i], sets[j]
        if a and b and len(a & b) >= least * len(a | b):
            x, y = sorted((root(i), root(j)))
            top[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def corpus(seed, n=260):
    """Prose, copies with a few words changed, chains of such copies, and one passage that many texts share."""
    r = random.Random(seed)
    passage = [f"p{i}" for i in range(50)]
    out = [None, "", " \n", "Solo", "solo", "one two", "One  Two", "x " * 5000, "x " * 4000]
    while len(out) < n:
        words = [f"w{r.randint(0, 30_000)}" for _ in range(r.choice([2, 5, 12, 40, 150, 800]))]
        if r.random() < 0.4:
            words[len(words) // 2:len(words) // 2] = passage
        out.append(" ".join(words))
        for _ in range(r.choice([0, 0, 1, 3, 12])):
            for _ in range(r.randint(0, 1 + len(words) // 60)):
                words[r.randrange(len(words))] = f"v{r.randint(0, 99)}"
            out.append(r.choice([" ", "\n"]).join(words))
    r.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("size, similarity, block", [(3, "0.9", 4_000_000), (5, "0.8", 4_000_000), (5, "0.8", 900)])
def test_groups_equal_brute_force(texts, size, similarity, block):
    rows = corpus(size + block)
    got = neardup.near_duplicates(texts(rows), size, similarity, block_tokens=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, size, Fraction(similarity))


@pytest.mark.parametrize("size, similarity, length", [(3, "0.9", 190), (5, "0.8", 320)])
def test_pairs_around_the_least_judged_sample_are_found(texts, size, similarity, length):
    """Lone pairs of which often only one set has a sample that is large enough to be judged."""
    r = random.Random(length)
    out = []
    for pair in range(60):
        words = [f"w{pair}x{i}" for i in range(length + r.randint(-15, 15))]
        out += [" ".join(words), " ".join(words[:-length // 20])]
    rows = list(enumerate(out))
    got = neardup.near_duplicates(texts(rows), size, similarity).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == expected(rows, size, Fraction(similarity))


def test_tree_connects_what_all_pairs_connect():
    r = np.random.default_rng(1)
    for _ in range(30):
        base = np.unique(r.integers(0, 1 << 63, 400, dtype=np.uint64))
        sets = [np.sort(r.choice(base, r.integers(5, len(base)), replace=False)) for _ in range(60)]
        least = Fraction(7, 10)
        top = list(range(60))
        for i, j in combinations(range(60), 2):
            common = len(np.intersect1d(sets[i], sets[j]))
            if common >= least * (len(sets[i]) + len(sets[j]) - common) and top[i] != top[j]:
                top = [top[i] if t == top[j] else t for t in top]
        got = neardup.SignatureTree(sets, least).connect()
        assert len({*zip(got, top)}) == len(set(got)) == len(set(top))


def test_one_of_each_group_stays(spark, texts):
    rows = corpus(9, 80)
    docs = texts(rows)
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = sorted(i for i, (_, c) in expected(rows, 5, Fraction(4, 5)).items() if i == c)
    assert sorted(r.doc_id for r in kept.collect()) == want
    assert neardup.near_duplicates(docs.limit(0)).count() == 0
    again = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert [r.component_id for r in neardup.near_duplicates(again).collect()] == [1, 1, 1]


def test_components_are_the_smallest_nodes(spark):
    r = random.Random(8)
    edges = [(i, i + 1) for i in range(1, 40)] + [(r.randint(50, 400), r.randint(50, 400)) for _ in range(200)]
    top = {x: x for e in edges for x in e}
    for _ in range(400):
        for a, b in edges:
            top[a] = top[b] = min(top[a], top[b])
    got = dict(neardup.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {x: t for x, t in top.items() if any(a != b and x in (a, b) for a, b in edges)}
