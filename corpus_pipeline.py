"""Prepare a text corpus: drop poor documents, near copies and benchmark leaks, mask secrets, encode the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrolabe.llm import decontaminate, encoding, neardup, quality, secrets
from astrolabe.llm.reports import tokenizer_file
from astrolabe.llm.text import latest
from astrolabe.session import materialize
from astrolabe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: four fifths of the five-word sequences in common."""
    return neardup.keep_one_of_each(docs, size=5, similarity="0.8")


def remove_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encoding.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", remove_leaks),
    ("secret masking", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored and read again by the next stage.

    A stage's result is removed once the next one is stored; that of the last stage stays.
    """
    docs = read_table(spark, folder, "documents")
    with latest(spark) as keep:
        for _, stage in STAGES[:-1]:
            docs = keep(stage(spark, docs, folder))
        return materialize(STAGES[-1][1](spark, docs, folder))
