"""Find credentials in text.

An Aho-Corasick automaton finds the words and prefixes that credentials start with.
Regular expressions run only there, anchored, and tokens with a built-in checksum
must satisfy it. Long hexadecimal runs have no such word; they are found as runs of
equal bytes in a map of the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.text import text_function, with_fields

#: Kinds of credentials in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "key")
HEX_LENGTH = 32
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_HEX = bytes(int(chr(b) in "0123456789abcdef") for b in range(256))


def has_checksum(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    rest, digits = crc32(token[-36:-6]), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = DIGITS[digit] + digits
    return token[-6:] == digits.encode()


#: kind: first words (lower case), expression at a first word, and what a match must satisfy.
RULES = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
               lambda m: len(m[1]) >= 8),
    "access": (("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
               lambda m: has_checksum(m[0])),
    "npm": (("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_checksum(m[0])),
    "key": (("-----begin ",), re.compile(
        rb"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), lambda m: True),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for kind, (words, _, _) in RULES.items():
        for word in words:
            made.add_word(word, (len(word), kind))
    made.make_automaton()
    return made


def secret_spans(text: bytes | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the credentials in a UTF-8 text, in characters, by start, then in the order of kinds.

    Matches of one kind do not overlap; the leftmost counts, also if it then fails its condition.
    """
    if not text:
        return []
    found: list[tuple[int, int, str]] = []
    past = dict.fromkeys(RULES, 0)
    for last, (size, kind) in _automaton().iter(text.translate(_LOWER).decode("latin-1")):
        start = last + 1 - size
        if start >= past[kind] and (m := RULES[kind][1].match(text, start)):
            past[kind] = m.end()
            if RULES[kind][2](m):
                found.append((*m.span(), kind))
    runs, start = text.translate(_HEX), -1
    while (start := runs.find(b"\1" * HEX_LENGTH, start + 1)) >= 0:
        end = runs.find(b"\0", start)
        end = len(runs) if end < 0 else end
        found.append((start, end, "hex"))
        start = end
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    if found and not text.isascii():
        at, n, characters = 0, 0, {}
        for byte in sorted({b for s in found for b in s[:2]}):
            n += len(text[at:byte].decode())
            at, characters[byte] = byte, n
        found = [(characters[a], characters[b], kind) for a, b, kind in found]
    return found


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind), for every whole text.

    Offsets count characters, the end is exclusive. Missing and empty texts have none. A column
    of this name is replaced.
    """
    def row(raw: bytes | None) -> tuple:
        return ([{"start": a, "end": b, "kind": kind} for a, b, kind in secret_spans(raw)],)

    return with_fields(docs, text_function(row, "secrets array<struct<start:long,end:long,kind:string>>", F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with ``mask`` in place of each credential, or of each stretch of overlapping ones."""
    def row(raw: bytes | None) -> tuple:
        spans = secret_spans(raw)
        if raw is None or not spans:
            return (None if raw is None else raw.decode(),)
        whole, out, at = raw.decode(), [], 0
        for start, end, _ in spans:
            if start >= at:
                out += [whole[at:start], mask]
            at = max(at, end)
        return ("".join([*out, whole[at:]]),)

    masked = with_fields(docs, text_function(row, f"`{text}` string", F.col(text)))
    return masked.select(*docs.columns)
