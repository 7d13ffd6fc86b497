import random
from zlib import crc32

from astrolabe.llm import sharding


def smallest_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, load = (low + high) // 2, 1, 0
        for s in sizes:
            if load + s > middle:
                used, load = used + 1, 0
            load += s
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


def test_largest_shard_is_as_small_as_possible(spark, monkeypatch):
    r = random.Random(3)
    for n, big, ranges in ((2000, 1, 16), (2000, 30_000, 16), (300, 5, 8192), (5, 1, 16), (1, 1, 16)):
        groups = sorted((r.randint(-2**63, 2**63 - 1), r.randint(1, 50)) for _ in range(n))
        groups[n // 3] = (groups[n // 3][0], 50 * big)
        monkeypatch.setattr(sharding, "RANGES", ranges)
        cuts = sharding.minimax_cuts(spark.createDataFrame(groups, "key long, size long"), 8)
        loads = [0] * 8
        for key, size in groups:
            loads[sum(c is not None and key >= c for c in cuts)] += size
        assert max(loads) == smallest_capacity([s for _, s in groups], 8)


def test_all_rows_get_a_place_and_equal_texts_share_a_shard(texts, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED", 50)
    rows = [None, "", "é", "x" * 9000] + ["same text"] * 200 + [f"text {i}" * (i % 9) for i in range(400)]
    got = sharding.assign_shards(texts(enumerate(rows))).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    by_text, slots = {}, {}
    for r in got:
        text = rows[r.doc_id] or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, crc32(text.encode()))
        by_text.setdefault(text, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    assert sharding.assign_shards(texts([(0, "a")]).limit(0)).count() == 0
