import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """A table of documents from (doc_id, text) pairs, with a column whose name an operator also adds."""
    def make(rows):
        return spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, n_words int").repartition(3)
    return make
