"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (decontamination, language, mixing, near_duplicates, neighbours, pseudonyms,
                         quality, secrets, token_counts, toxicity, vector_codes)
from tessera.llm.texts import fold
from tessera.tables import read_table


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark item, and a digest of the items."""
    found = decontamination.contamination(spark, read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the target mix takes from each document."""
    return mixing.mix(spark, read_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan(read_table(spark, tables_dir, "documents"))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    found = quality.score(docs, quality.fit(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    found = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out), docs))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike."""
    return near_duplicates.near_duplicates(spark, read_table(spark, tables_dir, "documents"), k=4)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key=pseudonyms.session_key(spark))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(spark, embeddings, F.col("vec_id") % 50 == 0)


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all vectors in hexadecimal digits, their errors, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(spark, read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
