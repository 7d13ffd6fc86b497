import random

from astrolabe.llm.licenses import NOTICES, PHRASES, find_licenses
from astrolabe.llm.text import plain_words


def test_every_place_of_a_phrase_is_found(texts):
    r = random.Random(5)
    pool = "cc by general public license all rights reserved the a of under".split()
    rows = [None, "", "CC-BY 4.0", "cc\nby cc by", "all rights\n\nreserved. " * 400] + [
        " ".join(r.choices(pool, k=r.randint(1, 200))) for _ in range(80)]
    got = {x.doc_id: x for x in find_licenses(texts(enumerate(rows))).collect()}
    for i, text in enumerate(rows):
        words = plain_words(text and text.encode())
        places = sorted((j, label) for p, label in PHRASES for j in range(len(words))
                        if words[j:j + len(p.split())] == p.encode().split())
        assert [(p.first_word, p.label) for p in got[i].phrases] == places
        assert got[i].n_words == len(words)


def test_notices_are_found_by_containment(texts):
    filler = "nothing to see here " * 50
    rows = [filler + text + " " + filler for text, _ in NOTICES] + [filler, "Released under the Apache licence"]
    got = {x.doc_id: x for x in find_licenses(texts(enumerate(rows))).collect()}
    for i, (_, label) in enumerate(NOTICES):
        found = {n.label: n for n in got[i].notices}
        assert found[label].containment == 1.0
        assert got[i].score == 1.0
    assert got[len(NOTICES)].notices == [] and got[len(NOTICES)].score == 0.0
    assert got[len(NOTICES) + 1].notices == []
    long = NOTICES[1][0].split()
    almost = find_licenses(texts([(0, " ".join(long[:-2]))])).first()
    assert [n.label for n in almost.notices] == ["mit"] and 0.9 <= almost.score < 1
    assert find_licenses(texts([(0, "x")]).limit(0)).count() == 0


def test_every_block_with_a_notice_is_reported(texts):
    filler = "nothing to see here " * 50
    found = find_licenses(texts([(0, (filler + NOTICES[1][0] + " ") * 3)])).first()
    for k in range(3):
        start = 200 * (k + 1) + len(NOTICES[1][0].split()) * k
        assert any(n.label == "mit" and n.first_word <= start < n.first_word + 64 for n in found.notices)
