import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from astrolabe.llm import quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + j for own in places.values() if len(own) > 1 for i in own for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(texts):
    r = random.Random(2)
    rows = [None, "", " \n\t ", "a", "é # ü *\n\n\n x", "a b c d e f g h " * 500, "x\r\ny\r\nx\r\n", "\u00a0 \u2003x\n" * 3] + [
        r.choice([" ", "\n", "  "]).join(r.choices("abc", k=r.randint(1, 300))) for _ in range(60)]
    rows += ["word " * 3 + " ".join(map(str, range(n))) + "\n" + " ".join(map(str, range(n))) for n in range(6, 12)]
    made = quality.measure(texts(enumerate(rows)).drop("n_words"))
    for x in made.collect():
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == expected(rows[x.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 5, 40, 700, 3000) for k in {0, 1, n // 100, n // 50, n // 20} if k <= n * 0.05 or k == 0]
    table = spark.createDataFrame(cases, "n long, k long")
    for n, k, p in table.select("n", "k", quality.binomial_tail(F.col("n"), F.col("k"), 0.05)).collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.05 ** i * 0.95 ** (n - i) for i in range(k + 1)), rel=1e-8)


def corpus(spark, n):
    """Prose, and as poor documents prose full of signs."""
    r = random.Random(n)
    rows = []
    for i in range(n):
        words = [f"w{r.randint(0, 9999)}" for _ in range(40)]
        poor = i % 5 == 0
        rows.append((i, ["de", None][i % 2], " ".join(w + "***" if poor else w for w in words), int(not poor)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    return docs.drop("quality"), docs.select("doc_id", "quality")


def test_cutoffs_reject_poor_documents_and_few_good_ones(spark):
    docs, labels = corpus(spark, 3000)
    held_out, truth = corpus(spark, 1001)
    shifted = held_out.withColumn("doc_id", F.col("doc_id") + 10_000)
    judged = quality.judge_quality(docs.unionByName(shifted), labels).where("doc_id >= 10000")
    counts = dict(judged.join(truth.withColumn("doc_id", F.col("doc_id") + 10_000), "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int"))).collect())
    assert counts[1] >= 0.95 and counts[0] <= 0.05
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 2400


def test_few_labels_give_only_the_fixed_rules(spark):
    docs, labels = corpus(spark, 60)
    assert quality.judge_quality(docs, labels).where("NOT kept").count() == 0
    assert quality.judge_quality(docs, labels.limit(0)).where("kept").count() == 60
    assert quality.judge_quality(docs.limit(0), labels).count() == 0
    short = quality.judge_quality(docs.withColumn("text", F.lit(None).cast("string")), labels)
    assert short.where("base_failed AND NOT kept").count() == 60
