import glob

import corpus_pipeline

FILLER = " ".join(f"word{i} and more" for i in range(30))
#: A made-up credential.
KEY = "password = Tr0ub4dor3x9"


def test_documents_with_missing_and_repeated_ids(spark, tmp_path):
    """Made-up documents: only the short one, the copies and the leak go."""
    question = "which of these twelve made up words can be found in this very question"
    docs = [(1, FILLER), (1, FILLER.replace("and", "or")), (None, FILLER.replace("more", "less") + f" {KEY}"), (None, "too short"),
            (4, FILLER + " end"), (None, FILLER.replace("word", "leak") + " " + question), (6, None)]
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs],
                                           "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", question)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    root = spark.conf.get("spark.checkpoint.dir", None)
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.decoded.split("</w>")[0], "less" in r.decoded) for r in got) == [
        (0, "word", True), (1, "word", False), (1, "word", False)]
    assert all("tr0ub4dor" not in r.decoded.replace("</w>", "").replace(" ", "") for r in got)
    root = root or spark.conf.get("spark.checkpoint.dir")
    assert not glob.glob(f"{root}/scratch/*/*")
