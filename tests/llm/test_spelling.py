import random
from collections import Counter

import pytest

from astrolabe.llm import spelling


def edits(word, letters):
    cut = [word[:i] + word[i + 1:] for i in range(len(word))]
    changed = [word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters]
    longer = [word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters]
    return {*cut, *changed, *longer} - {word}


def by_hand(counts, letters, ratio):
    forms, out = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edits(word, letters) if w in counts)
        if near and -near[0][0] >= ratio * n:
            forms[word] = near[0][1]
        out[word] = (n, len(near))
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out[word] += (form, counts[form] if form else None, root)
    return out


@pytest.mark.parametrize("branch", [50_000, 3])
def test_variants_equal_those_of_all_edits(spark, texts, monkeypatch, branch):
    monkeypatch.setattr(spelling, "BRANCH", branch)
    r = random.Random(8)
    letters = "aeznß"
    words = Counter()
    for _ in range(120):
        word = "".join(r.choice(letters) for _ in range(r.randint(4, 7)))
        words[word] += r.choice([2, 30, 400])
        words[r.choice(sorted(edits(word, letters)))] += r.choice([1, 2, 30])
    # Words with equal letter counts fill one leaf.
    words.update({"".join(r.sample("aaazznn", 7)): 3 for _ in range(60)})
    bag = [w.upper() if w.isascii() and r.random() < 0.5 else w for w in words.elements()]
    r.shuffle(bag)
    docs = [(i, ", ".join(bag[i::40]) + "; abc1ae") for i in range(40)]
    got = spelling.group_spellings(texts([*docs, (41, None), (42, "")]), shortest=4, least=2, ratio=5).collect()
    kept = {w: n for w, n in words.items() if n >= 2 and len(w) >= 4}
    assert {g.word: (g.n, g.n_near, g.form, g.form_n, g.root) for g in got} == by_hand(kept, letters, 5)
    assert len(got) == len(kept)


def test_one_edit():
    for a, b, near in (("abc", "abc", False), ("abc", "abd", True), ("abc", "ab", True), ("abc", "xabc", True), ("aab", "ab", True),
                       ("abc", "acb", False), ("abc", "a", False), ("", "a", True), ("abcd", "bcde", False)):
        assert spelling.one_edit(a, b) == spelling.one_edit(b, a) == near


def test_empty_tables(texts):
    assert spelling.group_spellings(texts([(1, "words")]).limit(0)).count() == 0
    assert spelling.group_spellings(texts([(1, None), (2, "short words")])).count() == 0
