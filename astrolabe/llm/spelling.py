"""Group spelling variants: words that differ by one letter from a much more frequent word.

Words are arranged in a trie by how many letters they have of each of a few groups, one group a level. One inserted, deleted or
replaced letter raises at most one of these counts and lowers at most one, by one each. A depth-first search therefore
follows, besides a word's own counts, only paths that spend such a deficit and surplus once; words at the leaves are compared.
Of two words, only the one with the first smaller count looks for the other.

The edit lies in one half of the longer word, so the words share its other half. Words with a half in common form a
branch, which one task searches; where a branch is large, its words are dealt to several tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import ne

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.text import beside, limit_batches
from astrolabe.session import materialize, scratch

LETTER = "[A-Za-z\\u00C0-\\u00FF]"
LOWER = {c: c + 32 for c in range(65, 91)}
#: Groups of letters that the levels of the trie count. Neighbours in the alphabet fall into different groups.
GROUPS = 8
GROUP_OF = bytes(code % GROUPS for code in range(256))
#: Words of one branch, about, that a task holds.
BRANCH = 50_000
#: Different words that a task counts before it hands them on.
COUNTED = 500_000


def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group a word has. All letters here have codes below 256."""
    return tuple(map(word.encode("latin-1").translate(GROUP_OF).count, range(GROUPS)))


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes one word of the other."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) != 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:]


#: Differences of counts that the budget allows, in order: with nothing spent, after the deficit, and after both.
ALLOWED = ([], [1], [1, -1]), ([], [-1]), ([],)


class Trie:
    """Values at paths of letter counts. A branch with one path is kept whole."""

    def __init__(self, items: list[tuple[tuple[int, ...], object]]):
        """items: different paths, sorted, none the start of another."""
        self.top = self._node(items, 0)

    def _node(self, items: list, depth: int):
        if len(items) <= 1:
            return items[0] if items else {}
        return {count: self._node(list(some), depth + 1) for count, some in groupby(items, lambda item: item[0][depth])}

    def search(self, counts: tuple[int, ...]) -> list:
        """Values of the word's own path, and of those that one edit reaches by raising a count first."""
        found, open_nodes = [], [(self.top, 0, 0)]
        while open_nodes:
            node, depth, spent = open_nodes.pop()
            if type(node) is tuple:
                differ = [other - mine for mine, other in zip(counts[depth:], node[0][depth:]) if other != mine]
                if differ in ALLOWED[spent]:
                    found.append(node[1])
                continue
            count = counts[depth]
            if count in node:
                open_nodes.append((node[count], depth + 1, spent))
            if spent < 2 and (other := count + 1 - 2 * spent) in node:
                open_nodes.append((node[other], depth + 1, spent + 1))
        return found


def count_words(texts: DataFrame, text: str, shortest: int) -> DataFrame:
    """``word`` and its number ``n`` in all texts. Each task counts its words before they are handed on."""
    limit_batches()
    run = re.compile(f"{LETTER}{{{shortest},}}")

    def counted(words: Counter[str]) -> pa.RecordBatch:
        lower = [w.translate(LOWER) for w in words]
        return pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for body in batch[text]:
                words.update(run.findall(body.as_py() or ""))
                if len(words) > COUNTED:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    return texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def halves(longer: Column) -> list[Column]:
    """Names of the branches of a word and those one edit away, by what they share, if the longer one has so many letters."""
    half = F.floor(longer / 2).cast("int")
    return [F.concat_ws("-", longer, F.left("word", half), F.lit("")), F.concat_ws("-", longer, F.lit(""), F.right("word", half))]


def visits(words: DataFrame) -> DataFrame:
    """Each word once for every branch that holds it, marked ``home``, and once for every one that it has to search.

    A word looks for words of its own length and for longer ones.
    """
    n = F.length("word")
    held = words.select("word", "n", F.lit(True).alias("home"), F.explode(F.array(*halves(n))).alias("branch"))
    asked = words.select("word", "n", F.lit(False).alias("home"), F.explode(F.array(*halves(n), *halves(n + 1))).alias("branch"))
    large = held.groupBy("branch").count().where(F.col("count") > BRANCH).select(
        "branch", F.ceil(F.col("count") / BRANCH).alias("pieces"))
    pieces = F.coalesce("pieces", F.lit(1))
    piece = F.when(F.col("home"), F.array(F.pmod(F.xxhash64("word"), pieces))).otherwise(F.sequence(F.lit(0), pieces - 1))
    return held.unionByName(asked).join(beside(large), "branch", "left").select(
        "word", "n", "home", "branch", F.explode(piece).alias("piece"))


def near(word: str, counts: tuple[int, ...], branch: Trie) -> list[tuple[str, int]]:
    """Words, with their numbers, that are one edit away and do not look for the given one themselves."""
    return [other for own, leaf in branch.search(counts) for other in leaf
            if (own != counts or other[0] > word) and one_edit(word, other[0])]


def arranged(words: list[tuple[str, int]]) -> Trie:
    """A trie of words, with their numbers, by letter counts."""
    leaves: dict[tuple[int, ...], list] = {}
    for word, n in words:
        leaves.setdefault(letter_counts(word), []).append((word, n))
    return Trie([(counts, (counts, leaves[counts])) for counts in sorted(leaves)])


class Nearest:
    """Number of near words of each word, and the most frequent of them (ties: the first)."""

    def __init__(self):
        self.found: dict[str, tuple[int, tuple[int, str]]] = {}

    def add(self, word: str, other: str, n: int) -> None:
        near, best = self.found.get(word, (0, (0, "")))
        self.found[word] = near + 1, min(best, (-n, other))

    def batch(self) -> pa.RecordBatch:
        """What was found, which is then forgotten."""
        near, best = zip(*self.found.values()) if self.found else ((), ())
        columns = [pa.array(self.found.keys(), pa.string()), pa.array(near, pa.int64()),
                   pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())]
        self.found = {}
        return pa.RecordBatch.from_arrays(columns, ["word", "near", "less", "form"])


def near_words(visiting: DataFrame) -> DataFrame:
    """Partial results of ``Nearest`` for each word: ``near``, ``less`` (the best one's negative number) and ``form``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, branch, nearest = None, [], None, Nearest()
        for batch in batches:
            for word, n, home, *place in zip(*(batch[c].to_pylist() for c in ("word", "n", "home", "branch", "piece"))):
                if place != now:
                    now, members, branch = place, [], None
                if home:
                    members.append((word, n))
                    continue
                if not members:
                    continue
                if branch is None:
                    longer, start, _ = place[0].split("-")
                    branch, same = arranged(members), 0 if start else int(longer) // 2
                for other, often in near(word, letter_counts(word), branch):
                    if not same or word[:same] != other[:same]:  # else the branch of their common start has the pair
                        nearest.add(word, other, often)
                        nearest.add(other, word, n)
            if len(nearest.found) > BRANCH:
                yield nearest.batch()
        yield nearest.batch()

    placed = visiting.repartition("branch", "piece").sortWithinPartitions("branch", "piece", F.desc("home"))
    return placed.mapInArrow(search, "word string, near long, less long, form string")


def follow(forms: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each step doubles the part of the chain that is known."""
    chain = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = keep(chain.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_went")))
        if longer.where("_went").isEmpty():
            return longer.select("word", "root")
        chain = longer.drop("_went")


def group_spellings(texts: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Words of all texts with the more frequent word that each is a variant of.

    Words are runs of Latin letters, with A-Z in lower case, of at least ``shortest`` letters (2 or more) and ``least`` occurrences.
    Returns ``word``, its number ``n``, ``n_near`` (words that differ by one inserted, deleted or replaced letter), ``form``
    (the most frequent of them, if it occurs at least ``ratio`` times as often; of equals the first in code-point order),
    ``form_n`` (its number), and ``root`` (the word at the end of the chain of forms, or the word itself).

    Missing and empty texts have no words; long ones count whole; repeated rows count each. An empty table gives an empty
    result. Other columns are not read.
    """
    if shortest < 2:
        raise ValueError("words must have two letters or more")
    with scratch(texts.sparkSession) as keep:
        words = keep(count_words(texts, text, shortest).where(F.col("n") >= least))
        best = near_words(visits(words)).groupBy("word").agg(
            F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
        near = keep(words.select("word", "n").join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n"), "best.form"))
        often = F.col("form_n") >= F.col("n") * ratio
        near = near.withColumns({"form": F.when(often, F.col("form")), "form_n": F.when(often, F.col("form_n"))})
        roots = follow(near.where(F.col("form").isNotNull()), keep)
        return materialize(near.join(roots, "word", "left").select(
            "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
