"""Named jobs over a data folder: one row of findings for each document, page or turn."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm import chat, codes, decontaminate, encoding, licenses, neardup, quality, search, secrets, sharding, tokens, urls
from astrolabe.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _digest(parts: Column) -> Column:
    """SHA-256 of comma-joined strings."""
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten or more words in a row of a benchmark item, and those items."""
    found = decontaminate.find_contamination(_texts(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "passages")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document."""
    found = licenses.find_licenses(_texts(spark, folder))
    starts, labels = F.col("phrases.first_word"), F.col("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.col("notices.label"))), ",").alias("labels"), "score")


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its recovered role, rendered in one chat format."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs, read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    counted = tokens.count_tokens(_texts(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def _ids_digest(ids: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(r.values.to_numpy().astype("<u4").tobytes()).hexdigest() for r in ids])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document's token ids and of the text that they decode to."""
    made = encoding.encode_documents(_texts(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return made.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.arrow_udf(_ids_digest, "string")("ids").alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word sequences agree to nine tenths or more."""
    return neardup.near_duplicates(_texts(spark, folder), size=3, similarity="0.9")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, by kind and place."""
    found = secrets.find_secrets(_texts(spark, folder))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    return found.select("doc_id", count("assign"), count("access"), count("hex"), _digest(places(base)).alias("base_sha256"),
                        F.array_join(places(F.col("secrets")), ",").alias("spans"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of each document, for eight shards of nearly equal bytes."""
    return sharding.assign_shards(_texts(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their address."""
    return urls.judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with its squared error and that of all vectors of its label."""
    coded, books = codes.compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    numbers = F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e.cast("long"))), 2, "0"))
    return codes.with_label_error(coded).select(
        "vec_id", F.array_join(numbers, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner products with every hundredth one."""
    return search.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
