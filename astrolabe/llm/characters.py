"""Characters that Python and the tokenizer library treat differently, as they follow different versions of Unicode.

Both are asked, once in a process, so results stay equal to the library's when either is renewed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

#: Code points that may have another composed form or lower case: all but Chinese characters and Korean syllables.
CHANGING = (*range(0x80, 0x3400), *range(0xA000, 0xAC00), *range(0xD7A4, 0xD800), *range(0xE000, 0x20000), *range(0x2F800, 0x2FA20))


def charset(codes: Iterable[int]) -> str:
    """Code points as ranges of a character class; a class of none holds a character that no text has."""
    spans: list[list[int]] = []
    for c in sorted(codes):
        if spans and spans[-1][1] == c - 1:
            spans[-1][1] = c
        else:
            spans.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans) or "\\U0010ffff"


@lru_cache
def unknown_letters() -> str:
    """Letters and numbers of Python's expressions that are none for the library, as a character class."""
    known = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))))
    other = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed").pre_tokenize_str(known)
    return charset(ord(c) for part, _ in other for c in part)


class Pattern:
    r"""An expression in which ``\p{L}`` and ``\p{N}`` stand for the letters and numbers that the library knows."""

    def __init__(self, pattern: str):
        unknown = unknown_letters()
        self.rare = re.compile(f"[{unknown}]")
        self.plain = regex.compile(pattern)
        exact = pattern.replace(r"[^\s\p{L}\p{N}]", f"(?:[^\\s\\p{{L}}\\p{{N}}]|[{unknown}])")
        for kind in ("L", "N"):
            exact = regex.sub(rf"(?<!\\s|\\p{{L}})\\p\{{{kind}\}}", lambda m: f"(?:(?![{unknown}]){m[0]})", exact)
        self.exact = regex.compile(exact)

    def findall(self, text: str) -> list[str]:
        return (self.plain if text.isascii() or not self.rare.search(text) else self.exact).findall(text)


class Normalizer:
    """Composed form and lower case, letter by letter, as a tokenizer file asks for them.

    Texts with characters that the library changes in another way than Python go through the library; it is slower.
    """

    def __init__(self, file: bytes):
        self.library = Tokenizer.from_str(file.decode()).normalizer
        codes = [c for c in CHANGING if not chr(c).isspace()]
        marks = [c for c in codes if unicodedata.category(chr(c)) in ("Mn", "Mc", "Me", "Cn")]
        # Marks are tried behind and before others, as some change places with them.
        tried = [(c, chr(c)) for c in codes] + [(c, p) for c in marks for p in (f"a\u0315{chr(c)}", f"a{chr(c)}\u0334")]
        theirs = self.library.normalize_str(" ".join(p for _, p in tried)).split(" ")
        self.rare = re.compile(f"[{charset({c for (c, p), t in zip(tried, theirs) if self.plain(p) != t})}]")

    @staticmethod
    def plain(text: str) -> str:
        # str.lower looks at a sigma's neighbours.
        return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()

    def __call__(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        return self.library.normalize_str(text) if self.rare.search(text) else self.plain(text)
