import random
import re

from astrolabe.llm.decontaminate import find_contamination, remove_contaminated

ITEMS = [("1", "one two three four five six seven eight nine ten eleven twelve"), ("2", "Short answer!"), ("3", None),
         ("4", "one two three four five six seven eight nine ten"), ("5", "..."), (None, "zug um zug"), ("2", "Short answer!")]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, window=10):
    own, hit, found = words(text), set(), set()
    for item, body in ITEMS:
        w = words(body)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.update([item] if item else [])
    return len(own), len(hit), sorted(found)


def rows(n=60):
    r = random.Random(3)
    pool = "one two three four five six seven eight nine ten eleven twelve short answer".split()
    out = [None, "", "?!", "Short, ANSWER", "zug UM Zug é", "x " * 30_000 + ITEMS[0][1], ITEMS[0][1], ITEMS[0][1]]
    for _ in range(n):
        k, at = r.randint(0, 30), r.randint(0, 4)
        out.append(" ".join([*r.choices(pool, k=k), *pool[at:at + r.randint(0, 12)], *r.choices(pool, k=k)]))
    return list(enumerate(out))


def test_hits_equal_brute_force_in_one_or_more_blocks(spark, texts):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = rows()
    for block in (1 << 20, 60):
        got = {r.doc_id: r for r in find_contamination(texts(docs), items, block_bytes=block).collect()}
        assert len(got) == len(docs)
        for i, text in docs:
            assert (got[i].n_words, got[i].n_hit, got[i].items) == expected(text), text
            for p in got[i].passages:
                assert words(text[p.start:p.end]) == words(text)[p.first_word:p.last_word + 1]


def test_clean_documents_stay_as_they_are(spark, texts):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = texts(rows())
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in rows() if not expected(t)[1]]
    assert remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert remove_contaminated(docs.limit(0), items).count() == 0
