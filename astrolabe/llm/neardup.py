"""Near-duplicate groups by an exact Jaccard join on word n-grams.

Texts become sets of hashed n-grams. Equal sets are one node from the start. Sets
that may be similar enough are brought together by signatures (below), and each
such group is joined by a signature tree: its nodes hold the OR of their sets' token
bitmaps and their range of sizes, and a dual traversal leaves out pairs of nodes
whose largest possible overlap is too small or whose sets are already connected.

Signatures. Cut the range of token hashes into m parts. Two sets that differ in at
most d tokens agree in at least m - d parts. A set is therefore only kept as a
candidate if at least m - d of its parts also occur, whole, in other sets, and only
sets that share a part need to be compared. Sizes fall into classes, so that d
follows from the largest size of a class; sets near the upper end of a class also
take part in the next one. No pair that is similar enough is lost. Large sets that
share few tokens with any other are left out before that, judged by a sample.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.llm.text import beside, text_function, with_fields, without
from astrolabe.session import materialize, scratch

#: A-Z in lower case, white space as a blank.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: Tokens of sets that are joined in one task; larger groups are cut into blocks.
BLOCK_TOKENS = 1_000_000
#: One in so many tokens takes part in the first look for similar sets.
SAMPLE = 8
#: Bytes hashed at a time.
PIECE = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[32] = 0


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    made = []
    for base in (_ODD, inverse):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        made.append(np.cumprod(powers, dtype=np.uint64))
    return made[0], made[1]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order. Words are parted by white space; A-Z count as a-z."""
    folded, at, out = text.translate(FOLDED), 0, []
    while at < len(folded):
        end = folded.find(b" ", at + PIECE)
        end = len(folded) if end < 0 else end
        b = np.frombuffer(folded, np.uint8, end - at, at)
        word = np.zeros(len(b) + 2, np.int8)
        word[1:-1] = b != 32
        edges = np.diff(word)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        powers, inverse = _powers(max(12, len(b).bit_length()))
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTES[b] * powers[:len(b)], dtype=np.uint64, out=sums[1:])
        out.append(_mixed((sums[ends] - sums[starts]) * inverse[starts]))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a text of fewer words has its whole sequence as one."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    width = min(size, len(words))
    h = np.zeros(len(words) - width + 1, np.uint64)
    for j in range(width):
        h = h * _ODD + words[j:len(words) - width + 1 + j]
    return np.unique(_mixed(h + np.uint64(width)))


def set_hash(tokens: np.ndarray) -> int | None:
    """The number that stands for a set; an empty set has none."""
    if not len(tokens):
        return None
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def size_classes(n: int, similarity: Fraction) -> list[tuple[int, int]]:
    """(class number, largest size) of the classes in which a set of n tokens meets all similar sets."""
    k, top = 0, 1
    while top < n:
        k, top = k + 1, max(top * 5 // 4, int(top / similarity)) + 1
    upper = max(top * 5 // 4, int(top / similarity)) + 1
    return [(k, top), (k + 1, upper)] if int(n / similarity) > top else [(k, top)]


def signatures(tokens: np.ndarray, similarity: Fraction) -> list[dict]:
    """Hashes of the set's parts for each of its size classes, and how many a similar set shares at least."""
    out = []
    if not len(tokens):
        return out
    mixed = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(_mixed(tokens + _ODD), dtype=np.uint64, out=mixed[1:])
    for k, top in size_classes(len(tokens), similarity):
        differ = int((1 - similarity) / (1 + similarity) * 2 * top)
        parts = differ + 1 + differ // 3
        cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        edges = np.concatenate(([0], np.searchsorted(tokens, cuts), [len(tokens)]))
        sums = mixed[edges[1:]] - mixed[edges[:-1]]
        label = np.arange(parts, dtype=np.uint64) * _ODD + np.uint64(k * parts)
        out.append({"need": parts - differ, "parts": _mixed(sums + _mixed(label)).view(np.int64)})
    return out


class SignatureTree:
    """Sets of one group in a binary tree, to be connected where they are similar enough."""

    LEAF = 16

    def __init__(self, sets: list[np.ndarray], similarity: Fraction, labels: list[int] | None = None):
        """labels: sets of equal labels are known to be connected."""
        self.similarity = similarity
        self.order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        bits = 1 << min(16, max(8, int(self.sizes.max()).bit_length() + 1))
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for i, s in enumerate(self.sets):
            at = (s >> np.uint64(20)).astype(np.int64) & (bits - 1)
            maps[i] = np.packbits(np.bincount(at, minlength=bits).astype(bool))
        self.maps = maps.view(np.uint64)
        self.hidden = self.sizes - np.bitwise_count(self.maps).sum(1)  # tokens that share a bit with another one
        self.parent = list(range(len(sets)))
        first: dict[int, int] = {}
        for i, j in enumerate(self.order if labels is not None else ()):
            self.parent[i] = first.setdefault(labels[j], i)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}
        self.united: set[tuple[int, int]] = set()

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def node(self, a: int, b: int) -> tuple[np.ndarray, int, int, int]:
        """Of the sets a to b: OR of the bitmaps, smallest and largest size, most hidden tokens."""
        if (a, b) not in self.nodes:
            if b - a <= self.LEAF:
                made = (np.bitwise_or.reduce(self.maps[a:b]), int(self.sizes[a:b].min()), int(self.sizes[a:b].max()),
                        int(self.hidden[a:b].max()))
            else:
                m = (a + b) // 2
                x, y = self.node(a, m), self.node(m, b)
                made = (x[0] | y[0], min(x[1], y[1]), max(x[2], y[2]), max(x[3], y[3]))
            self.nodes[a, b] = made
        return self.nodes[a, b]

    def is_united(self, a: int, b: int) -> bool:
        if (a, b) not in self.united:
            first = self.root(a)
            if any(self.root(i) != first for i in range(a + 1, b)):
                return False
            self.united.add((a, b))
        return True

    def possible(self, x, y) -> bool:
        """Whether two nodes may hold sets that are similar enough, by their sizes and their largest overlap."""
        p, q = self.similarity.numerator, self.similarity.denominator
        if x[2] * q < y[1] * p or y[2] * q < x[1] * p:
            return False
        overlap = min(int(np.bitwise_count(x[0] & y[0]).sum()) + min(x[3], y[3]), x[2], y[2])
        return overlap * (p + q) >= p * (x[1] + y[1])

    def compare(self, a: int, b: int, c: int, d: int) -> None:
        """Connect similar sets of two leaves."""
        p, q = self.similarity.numerator, self.similarity.denominator
        overlap = np.bitwise_count(self.maps[a:b, None] & self.maps[None, c:d]).sum(2) + np.minimum(
            self.hidden[a:b, None], self.hidden[None, c:d])
        total = self.sizes[a:b, None] + self.sizes[None, c:d]
        for i, j in np.argwhere(overlap * (p + q) >= p * total).tolist():
            i, j = a + i, c + j
            if i != j and self.root(i) != self.root(j):
                common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if q * common >= p * (len(self.sets[i]) + len(self.sets[j]) - common):
                    self.parent[self.root(i)] = self.root(j)

    def cross(self, a: int, b: int, c: int, d: int) -> None:
        """Dual traversal of two separate nodes."""
        if self.is_united(a, b) and self.is_united(c, d) and self.root(a) == self.root(c):
            return
        if not self.possible(self.node(a, b), self.node(c, d)):
            return
        if b - a <= self.LEAF and d - c <= self.LEAF:
            self.compare(a, b, c, d)
        elif b - a >= d - c:
            m = (a + b) // 2
            self.cross(a, m, c, d)
            self.cross(m, b, c, d)
        else:
            m = (c + d) // 2
            self.cross(a, b, c, m)
            self.cross(a, b, m, d)

    def within(self, a: int, b: int) -> None:
        if b - a <= self.LEAF:
            self.compare(a, b, a, b)
        else:
            m = (a + b) // 2
            self.within(a, m)
            self.within(m, b)
            self.cross(a, m, m, b)

    def connect(self) -> list[int]:
        """For each given set, the number of one set of its component."""
        self.within(0, len(self.sets))
        out = [0] * len(self.sets)
        for i, j in enumerate(self.order):
            out[j] = self.order[self.root(i)]
        return out


def components(edges: DataFrame, store=materialize) -> DataFrame:
    """(node, component) for every node of the edges (a, b), the component being its smallest node.

    Alternates two steps: every node's larger neighbours, then its smaller ones, are
    tied to the smallest node in its reach. It ends when each node is tied to that one only.
    """
    edges = store(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = store(edges.join(least, "a").selectExpr("b AS a", "m AS b").unionByName(
            least.selectExpr("a", "m AS b")).where("a <> b").distinct())
    return edges.selectExpr("a AS node", "b AS component").unionByName(
        edges.selectExpr("b AS node", "b AS component").distinct())


def _likely(marked: DataFrame, similarity: Fraction) -> DataFrame:
    """Smallest keys of the sets that may have a similar one, judged by a sample of their tokens.

    The sample has the tokens whose hashes are multiples of ``SAMPLE``. Of a similar set's tokens at least the
    share ``similarity`` also occur elsewhere, so a set is left out if less than a quarter of its sampled tokens
    do. Samples so small that this could hit a similar set with a chance of over one in 10**12 are not judged,
    but their tokens count for others: a similar set may have a smaller sample.
    """
    low, high = 0.25, float(similarity)
    gap = low * log(low / high) + (1 - low) * log((1 - low) / (1 - high)) if low < high < 1 else 0
    enough = ceil(12 * log(10) / gap) if gap else 1 << 31
    sets = marked.where("node IS NOT NULL").withColumn("k", F.size("sample"))
    token = Window.partitionBy("token")
    judged = (sets.groupBy("node", "k").agg(F.min("key").alias("key"), F.any_value("sample").alias("sample"))
              .select("node", "key", "k", F.explode("sample").alias("token"))
              .withColumn("n", F.count("*").over(token)).where((F.col("n") > 1) & (F.col("k") >= enough))
              .groupBy("node", "key", "k").count().where(F.col("count") >= low * F.col("k")))
    small = sets.where(F.col("k") < enough).groupBy("node").agg(F.min("key").alias("key"))
    return judged.select("key").unionByName(small.select("key")).distinct()


def _candidates(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """(a, b): sets that may be similar, tied through the smallest set with the same part.

    Of a set's parts that occur elsewhere, all but ``need - 1`` are followed, the rarest first: similar sets
    still have one of them in common, and parts that very many sets share tie few of them.
    """
    def run(tokens: pa.Array) -> pa.Array:
        return pa.array([signatures(t.values.to_numpy().view(np.uint64), similarity) for t in tokens],
                        pa.list_(pa.struct([("need", pa.int32()), ("parts", pa.list_(pa.int64()))])))

    signed = F.arrow_udf(run, "array<struct<need:int,parts:array<long>>>").asNondeterministic()("tokens")
    part = Window.partitionBy("part")
    shared = (sets.select("node", F.explode(signed).alias("s"))
              .select("node", F.col("s.need").alias("need"), F.explode("s.parts").alias("part"))
              .withColumn("n", F.count("*").over(part)).where("n > 1")
              .groupBy("node", "need").agg(F.sort_array(F.collect_list(F.struct("n", "part"))).alias("parts"))
              .where("size(parts) >= need"))
    return (shared.select("node", F.explode(F.expr("slice(parts, 1, size(parts) - need + 1).part")).alias("part"))
            .select(F.col("node").alias("a"), F.min("node").over(part).alias("b")).where("a <> b").distinct())


def _tie(members: DataFrame, similarity: Fraction) -> DataFrame:
    """(a, b): connections that signature trees find between the sets of each task's groups.

    ``members`` has task, pool (only sets of one pool are compared), node, label and tokens.
    """
    def join(table: pa.Table) -> pa.Table:
        node, label = table["node"].to_pylist(), table["label"].to_pylist()
        tokens = table["tokens"].combine_chunks()
        pools: dict[int, list[int]] = {}
        for i, pool in enumerate(table["pool"].to_pylist()):
            pools.setdefault(pool, []).append(i)
        a, b = [], []
        for own in pools.values():
            if len(own) > 1:
                sets = [tokens[i].values.to_numpy().view(np.uint64) for i in own]
                tied = SignatureTree(sets, similarity, [label[i] for i in own]).connect()
                a += [node[i] for i in own]
                b += [node[own[j]] for j in tied]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("task").applyInArrow(join, "a long, b long")


def _similar(sets: DataFrame, groups: DataFrame, similarity: Fraction, block_tokens: int, store) -> DataFrame:
    """(a, b): a set of connections that has the components of all pairs that are similar enough.

    ``sets`` has node, n and tokens, ``groups`` the group of each node. Small groups share tasks. A group of more
    than ``block_tokens`` is cut into blocks: each is joined by itself, then one set of each
    component found, and at last every set outside its group's main component with
    the sets of all blocks, where a missing connection must have one end.
    """
    totals = store(sets.select("node", "n").join(groups, "node").groupBy("group").agg(F.sum("n").alias("total")))
    tasks = (totals.agg(F.sum("total")).first()[0] or 0) // block_tokens + 1
    places = (groups.join(totals, "group")
              .withColumn("blocks", F.ceil(F.col("total") / block_tokens))
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("task", F.when(F.col("blocks") > 1, F.struct("group", "block")).otherwise(F.struct(
                  F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("group"), F.lit(-1).cast("long").alias("block")))))
    cut = sets.join(beside(store(places)), "node")
    columns = ["task", F.col("group").alias("pool"), "node", F.col("node").alias("label"), "tokens"]
    found = store(_tie(cut.select(*columns), similarity))
    large = cut.where("blocks > 1")
    if totals.where(F.col("total") > block_tokens).isEmpty():
        return found

    def labelled(links: DataFrame) -> DataFrame:
        return large.join(components(links, store).withColumnRenamed("component", "label"), "node", "left").withColumn(
            "label", F.coalesce("label", "node"))

    tops = labelled(found).where("label = node")
    count = Window.partitionBy("group")
    tops = (tops.withColumn("blocks", F.ceil(F.sum(F.size("tokens")).over(count) / block_tokens))
            .withColumn("task", F.struct("group", F.pmod(F.xxhash64("node", F.lit(1)), "blocks"))))
    found = store(found.unionByName(_tie(tops.select(*columns), similarity)))
    rest = store(labelled(found).select("group", "blocks", "block", "node", "label", "tokens"))
    main = (rest.groupBy("group", "label").count().groupBy("group")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels")))
    rest = rest.join(main.where("labels > 1"), "group")
    minor = rest.where("label <> main")
    slices = (minor.groupBy("group").agg(F.ceil(F.sum(F.size("tokens")) / block_tokens).alias("slices")))
    minor = minor.join(slices, "group").withColumn("slice", F.pmod(F.xxhash64("node", F.lit(2)), "slices"))
    one = minor.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    two = rest.join(slices, "group").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    pairs = one.select(F.struct("group", "slice", F.col("other").alias("block")).alias("task"), "group", "node",
                       "label", "tokens").unionByName(
        two.select(F.struct("group", "slice", "block").alias("task"), "group", "node", "label", "tokens"))
    return found.unionByName(_tie(pairs.dropDuplicates(["task", "node"]).withColumnRenamed("group", "pool"), similarity))


def near_duplicates(docs: DataFrame, size: int = 5, similarity: str = "0.8", key: str = "doc_id", text: str = "text",
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at least ``similarity``.

    Returns ``key``, ``n_shingles`` (size of the set) and ``component_id``, the smallest
    key that can be reached over similar pairs. A text of fewer than ``size`` words has
    its whole word sequence as its only n-gram.

    Missing texts and texts without words have empty sets and stand alone. Repeated
    rows and repeated keys are separate documents; a missing key is never the smallest
    unless all keys of the component are missing. N-grams and sets are told apart by
    64-bit hashes.
    """
    return grouped(docs, size, similarity, key, text, block_tokens).select(key, "n_shingles", "component_id")


def grouped(docs: DataFrame, size: int, similarity: str, key: str, text: str, block_tokens: int) -> DataFrame:
    """The groups of ``near_duplicates``, with ``component``, a number for each group of rows with words, and ``row_hash``."""
    least = Fraction(similarity)

    def fingerprint(raw: bytes | None) -> tuple:
        tokens = shingle_set(raw, size)
        return len(tokens), set_hash(tokens), tokens[tokens % np.uint64(SAMPLE) == 0].view(np.int64)

    def whole(raw: bytes | None) -> tuple:
        tokens = shingle_set(raw, size)
        return set_hash(tokens), len(tokens), tokens.view(np.int64)

    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hashed = plain.withColumn("row_hash", F.xxhash64("text"))
    with scratch(docs.sparkSession) as store:
        marked = store(with_fields(hashed, text_function(
            fingerprint, "n_shingles long, node long, sample array<long>", F.col("text"))).drop("text"))
        likely = beside(store(_likely(marked, least)))
        texts = plain.join(likely, plain["key"].eqNullSafe(likely["key"]), "left_semi")
        sets = with_fields(texts, text_function(whole, "node long, n long, tokens array<long>", F.col("text"))).select(
            "node", "n", "tokens").where("node IS NOT NULL")
        if not marked.groupBy("key").count().where("count > 1").isEmpty():
            sets = sets.dropDuplicates(["node"])
        sets = store(sets)
        groups = components(_candidates(sets, least), store).withColumnRenamed("component", "group")
        joined = components(_similar(sets, groups, least, block_tokens, store), store)
        named = marked.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key")).join(
            joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        first = named.groupBy("component").agg(F.min("key").alias("component_id"))
        named = named.join(first, "component").select("node", "component", "component_id")
        return materialize(marked.select("key", "row_hash", "n_shingles", "node").join(named, "node", "left").select(
            F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"), "component", "row_hash"))


def keep_one_of_each(docs: DataFrame, size: int = 5, similarity: str = "0.8", key: str = "doc_id", text: str = "text",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest key, with all of its columns.

    Of rows that share this key, one stays. Documents without words all stay.
    """
    groups = grouped(docs, size, similarity, key, text, block_tokens).where("component IS NOT NULL")
    place = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), "row_hash")
    first = groups.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    several = groups.join(first, "component")
    is_first = place.eqNullSafe(F.col("first"))
    kept = without(docs, several.where(~is_first), key, text)
    repeated = several.where(is_first).groupBy(key, "row_hash").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    others = without(kept, repeated, key, text)
    again = kept.join(beside(repeated.select(F.col(key).alias("_key"), F.col("row_hash").alias("_hash"))), F.col(key).eqNullSafe(
        F.col("_key")) & (F.xxhash64(text) == F.col("_hash")), "left_semi")
    return others.unionByName(again.dropDuplicates([key, text]))
