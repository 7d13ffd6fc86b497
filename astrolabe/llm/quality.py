"""Reject poor documents by rules whose false rejections are bounded.

Fixed rules come first. Further rules compare a measure with a cutoff, which is
chosen for each stratum from labelled documents: a cutoff counts as safe if an exact
binomial test shows that it rejects fewer good documents than allowed, at a level
divided by the number of all tests made. Only column expressions are used.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.text import without
from astrolabe.session import materialize

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

#: Measures and the cutoffs tried; a document above a cutoff is rejected.
MEASURES = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0),
    "upper_case_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6),
    "repeated_line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "repeated_word_share": (0.05, 0.1, 0.15, 0.2, 0.25),
}
#: Share of good documents that all measures together may reject in a stratum, and the chance of exceeding it.
FALSE_REJECTIONS, RISK = 0.05, 0.05
#: Poor documents, in shares of their number, that rejecting a good one must be worth.
PRICE = 10


def _repeated_words(windows: Column, size: int) -> Column:
    """Words covered by windows whose hash occurs more than once, first occurrences included."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(windows)), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(windows)), lambda a, b: F.least(
        F.lit(size), F.coalesce(b - a, F.lit(size))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_upper``, ``n_lines``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words``."""
    n = REPEAT_WINDOW
    rest = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*rest, body.alias("_text"), F.array_remove(F.split(body, BLANK + "+"), "").alias("_words"),
                        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    hashed = split.select(
        *rest, F.size("_words").cast("long").alias("n_words"),
        (F.char_length("_text") - F.regexp_count("_text", F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_upper"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    windows = hashed.withColumn("_windows", F.when(F.size("_hashes") >= n, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (n - 1)), lambda i: F.xxhash64(F.slice("_hashes", i, n)))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return windows.withColumn("n_repeat_words", F.when(repeated, _repeated_words(F.col("_windows"), n)).otherwise(
        0).cast("long")).drop("_hashes", "_windows")


def _measures() -> dict[str, Column]:
    return {
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "upper_case_share": F.try_divide("n_upper", "word_chars"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": F.try_divide("n_repeat_words", "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """Stirling's series, seven steps up, where its error is below one in a billion."""
    z = n + 8
    series = (z - 0.5) * F.ln(z) - z + 0.5 * log(2 * pi) + 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3))) + 1 / (
        1260 * F.pow(z, F.lit(5)))
    product = n + 1
    for i in range(2, 8):
        product = product * (n + i)
    return series - F.ln(product)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` of ``n`` at a chance ``p`` each, for k up to n * p.

    The terms are added from the largest down; those left out are smaller than rounding errors.
    """
    n, k = n.cast("double"), k.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * log(p) + (n - k) * log(1 - p))
    count = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 50).cast("int")
    steps = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, j: Column) -> Column:
        term = s["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    return first * F.aggregate(steps, start, add, lambda s: s["total"])


def safe_cutoffs(measured: DataFrame, labels: DataFrame, key: str, stratum: str, false_rejections: float,
                 risk: float) -> DataFrame:
    """(stratum, cutoffs): a map from measure to cutoff, of the measures that have a safe one.

    Of the safe cutoffs, the one that rejects the largest share of poor documents less ``PRICE`` times the
    share of good ones is taken, the loosest if several do; none if nothing is gained.
    """
    labelled = measured.join(labels.where("quality IS NOT NULL").select(key, "quality").distinct(), key)
    good, columns = F.col("quality") == 1, []
    for name, value in _measures().items():
        for cutoff in MEASURES[name]:
            above = value > cutoff
            columns.append(F.struct(
                F.lit(name).alias("measure"), F.lit(cutoff).alias("cutoff"), F.count_if(good).alias("n"),
                F.count_if(good & above).alias("k"), F.count_if(~good).alias("bad_n"),
                F.count_if(~good & above).alias("bad_k")))
    strata = materialize(labelled.groupBy(stratum).agg(F.array(*columns).alias("t")))
    level = risk / max(1, strata.count() * len(columns))
    allowed = false_rejections / len(MEASURES)
    safe = strata.select(stratum, F.inline("t")).where("bad_k > 0").where(F.col("k") <= F.col("n") * allowed).where(
        binomial_tail(F.col("n"), F.col("k"), allowed) <= level)
    gain = F.col("bad_k") / F.col("bad_n") - PRICE * F.col("k") / F.col("n")
    return (safe.where(gain > 0).groupBy(stratum, "measure").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
            .groupBy(stratum).agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs")))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
                  text: str = "text", false_rejections: float = FALSE_REJECTIONS, risk: float = RISK) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows. ``kept``: neither
    that nor above a safe cutoff of the document's stratum. ``rejected_by`` lists the measures above theirs.

    A missing text has no words. Documents without a stratum form one of their own. A stratum with too few
    labels has no safe cutoffs and only the fixed rules. Repeated rows are judged alike; a document with
    two labels counts with both.
    """
    named = docs.select(F.col(key), F.coalesce(F.col(stratum), F.lit("")).alias("_stratum"), F.col(text),
                        F.xxhash64(text, stratum).alias("row_hash"))
    measured = materialize(measure(named, text))
    cutoffs = safe_cutoffs(measured, labels, key, "_stratum", false_rejections, risk)
    above = F.filter(F.array(*(F.when(value > F.col("cutoffs")[name], F.lit(name))
                               for name, value in _measures().items())), lambda m: m.isNotNull())
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(cutoffs, "_stratum", "left").withColumn("base_failed", failed)
            .withColumn("rejected_by", above).withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
            .withColumnRenamed("_stratum", "stratum").drop("cutoffs"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang", text: str = "text",
              **options) -> DataFrame:
    """The documents that are kept, with all of their columns. Each row goes by its own verdict, also where keys repeat."""
    poor = judge_quality(docs, labels, key, stratum, text, **options).where("NOT kept")
    return without(docs, poor, key, text, stratum)
