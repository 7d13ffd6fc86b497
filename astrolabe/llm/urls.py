"""Allow or block pages by their addresses.

Each rule is an expression and is filed under its rarest word, counted over all
addresses. The words of an address fetch the rules filed under them, and only
those expressions run. Everything is a column expression on the row itself.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` holds for host and path joined; ``words`` must all occur in addresses that it fits."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool


def site(host: str, path: str, verdict: str) -> Rule:
    """A host with its subdomains, from a path on."""
    return Rule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host + path)}", _whole_words(host + path), True)


def phrase(text: str, verdict: str = "block") -> Rule:
    """Words that stand together anywhere in an address, in any case."""
    return Rule(text, verdict, rf"(?i)(?<![a-z0-9]){re.escape(text)}(?![a-z0-9])", _whole_words(text + "/"), False)


def _whole_words(text: str) -> tuple[str, ...]:
    """Words of a literal that no further letters can lengthen: all but one at its open end."""
    return tuple(re.findall(r"[a-z0-9]+(?=[^a-z0-9])", text.lower()))


SITES = (
    site("net", "/", "block"),
    site("example.net", "/en/", "allow"),
    site("example.com", "/de/", "block"),
    site("org", "/fr/", "allow"),
)
#: Hosts of advertising, gambling and link farms name themselves.
PHRASES = tuple(phrase(t) for t in (
    "spam-farm", "link-farm", "cheap-pills", "online-casino", "free-casino", "payday-loan", "payday-loans",
    "adult-dating", "click-here", "buy-followers",
))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both are empty without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))

    host = F.translate(part(r"(?s)^.*?://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)
    return host, part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITES + PHRASES, default: str = "allow",
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    Of the site rules that fit, the longest decides and is named in ``rule``. Else the longest
    phrase rule that fits decides, else ``default``; ``rule`` is then missing.

    A missing address or one without ``://`` has an empty host and path and gets the default.
    Repeated rows are judged alike. Columns with the names of added ones are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    parted = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    words = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    known = F.array(*(F.lit(w) for w in sorted({w for r in rules for w in r.words} | {""})))
    counts = dict(parted.select(F.explode(F.array_intersect(words, known)).alias("w")).groupBy("w").count().collect())

    drawers = len(rules) or 1
    filed = spark.createDataFrame(
        [(min(r.words, key=lambda w: (counts.get(w, 0), w), default=""), r.name, r.verdict, r.pattern, r.site,
          len(r.name)) for r in rules],
        "word string, name string, verdict string, pattern string, site boolean, length int",
    ).withColumn("drawer", F.pmod(F.hash("word"), F.lit(drawers))).collect()

    def entry(r) -> Column:
        return F.struct(F.lit(r.site).alias("site"), F.lit(r.length).alias("length"), F.lit(r.name).alias("name"),
                        F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"), F.lit(r.word).alias("word"))

    kind = "array<struct<site:boolean,length:int,name:string,verdict:string,pattern:string,word:string>>"
    index = F.array(*(F.array(*(entry(r) for r in filed if r.drawer == d)).cast(kind) for d in range(drawers)))
    fetched = F.flatten(F.transform(F.array_union(words, F.array(F.lit(""))), lambda w: F.filter(
        F.get(index, F.pmod(F.hash(w), F.lit(drawers))), lambda r: r["word"] == w)))
    fits = F.filter(fetched, lambda r: F.rlike(F.concat("host", "path"), r["pattern"]))
    best = parted.withColumn("_best", F.array_max(fits))
    return best.withColumns({
        "rule": F.when(F.col("_best.site"), F.col("_best.name")),
        "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default)),
    }).drop("_best")
