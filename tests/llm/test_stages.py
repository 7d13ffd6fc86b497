"""Steps that drop documents, on rows with missing and repeated keys."""

from astrolabe.llm import neardup, quality

GOOD = " ".join(f"word{i} and more" for i in range(30))
SCHEMA = "doc_id long, text string, lang string, note string"


def test_each_row_goes_by_its_own_verdict(spark):
    docs = spark.createDataFrame([(1, GOOD, "en", "a"), (1, "too short", "en", "b"), (None, "short too", None, "c"),
                                  (None, GOOD + " x", None, "d"), (2, None, "en", "e"), (3, GOOD, "en", "f")], SCHEMA)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = quality.keep_good(docs, labels)
    assert got.columns == docs.columns and sorted(r.note for r in got.collect()) == ["a", "d", "f"]


def test_one_row_of_each_group_stays(spark):
    other = GOOD.replace("more", "less")
    docs = spark.createDataFrame(
        [(1, GOOD, "en", "a"), (1, GOOD, "en", "a"), (None, GOOD, "en", "b"), (1, other, "en", "c"), (5, GOOD + " end", "en", "d"),
         (None, "quite alone with these words", None, "e"), (None, "quite alone with these words", None, "e"),
         (None, "others stand here for once", None, "f"), (7, None, "en", "g"), (7, None, "en", "g"), (7, "", "en", "h")], SCHEMA)
    got = neardup.keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(r.note for r in got.collect()) == ["a", "c", "e", "f", "g", "g", "h"]
