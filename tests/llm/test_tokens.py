import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from astrolabe.llm import encoding, tokens

# Made-up texts, among them damaged words and strings that look like special tokens.
TEXTS = [None, "", " ", "Hello  world, it's 1234 o'clock!\n\n\n", "a<|endoftext|>b <|endoftext|>", "<|startoftext|>x", "é" * 500,
         "zzzq" * 4000, "\u00a0\u2003x\t\r\n", "ΑΣ Σ ς ΟΔΟΣ", "İstanbul ǅ ﬁ e\u0301 \u212b", "日本語 עברית हिन्दी 👩‍👩‍👧", "\x1c\x85\x00a"]


def mixed():
    r = random.Random(4)
    letters = "abcdeABC  \n'stéüß0123.,!?#<|>\u0301Σİ"
    return TEXTS + ["".join(r.choices(letters, k=r.randint(1, 200))) for _ in range(300)]


@pytest.fixture(scope="module")
def every_letter():
    """Texts that hold every character known to Python between letters."""
    return ["a" + chr(c) + "b " + chr(c) + chr(c) + "'ll" for c in range(0x32000) if unicodedata.category(chr(c)) != "Cs"]


@pytest.fixture(scope="module")
def accent_pairs():
    """Texts in which every accent stands before and behind accents of other classes."""
    accents = [chr(c) for c in range(0x300, 0x1E950) if unicodedata.category(chr(c)) in ("Mn", "Mc", "Me")]
    return ["a" + x + y + " e" + y + x for x in accents for y in "\u0301\u0316\u0327\u0334\u0345\u0357\u08d2\u0324\u1ac8\u05b0"]


def test_counts_equal_the_library(texts, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library, rows = Tokenizer.from_file(file), mixed()
    got = {r.doc_id: r for r in tokens.count_tokens(texts(enumerate(rows)), file).collect()}
    for i, text in enumerate(rows):
        assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)
        assert got[i].n_bytes == len((text or "").encode())


def test_ids_and_decoded_text_equal_the_library(texts, tokenizers_dir):
    file = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, rows = Tokenizer.from_file(file), mixed()
    made = encoding.encode_documents(texts(enumerate(rows)), file)
    assert made.withColumn("again", encoding.decoded(made.sparkSession, made["ids"], file)).where("again <> decoded").count() == 0
    got = {r.doc_id: r for r in made.collect()}
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_handled_as_in_the_library(every_letter, accent_pairs, tokenizers_dir):
    every = every_letter + accent_pairs
    for name, make, same in (
            ("byte_bpe_50k.json", tokens.Counts, lambda own, e: own == len(e.ids)),
            ("word_bpe_49k.json", encoding.Codec, lambda own, e: own == np.array(e.ids, "<u4").tobytes())):
        file = os.path.join(tokenizers_dir, name)
        with open(file, "rb") as f:
            own = make(tokens.Vocabulary(f.read()))
        run = own.of if name[0] == "b" else own.encode
        library = Tokenizer.from_file(file).encode_batch(every, add_special_tokens=False)
        assert [ascii(t) for t, e in zip(every, library) if not same(run(t), e)] == []


def test_both_ways_of_merging_agree(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "word_bpe_49k.json"), "rb") as f:
        v = tokens.Vocabulary(f.read())
    r = random.Random(1)
    for _ in range(500):
        one = [v.ids[c] for c in r.choices("etaoinshr", k=r.randint(1, 60))]
        two = list(one)
        merges = tokens.merge(one, v.merges, v.size)
        encoding.merge_short(two, v.merges, v.size)
        assert [s for s in one if s >= 0] == two and len(one) - merges == len(two)
