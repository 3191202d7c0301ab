"""Prepare a training corpus: screen, de-duplicate, decontaminate, pseudonymise and mix documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, near_duplicates, pseudonyms, toxicity
from tessera.llm.texts import saved
from tessera.tables import read_table


def without(spark: SparkSession, docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` less the rows that `find` returns.

    `find` gets the texts with a doc_id that is each row's own, as the documents' ids may be NULL or repeated.
    """
    rows = saved(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    found = find(rows.select(F.col("__row").alias("doc_id"), "text"))
    dropped = saved(spark, found.select(F.col("doc_id").alias("__row")), "dropped")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.7, as learned from the labels table."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), docs)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # no column can clash with the score
    text = f"c{docs.columns.index('text')}"
    scored = toxicity.score(plain.withColumn("text", F.col(text)), model, keep=tuple(plain.columns))
    return scored.where("score < 0.7").drop("score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike."""
    return without(spark, docs, lambda rows: near_duplicates.near_duplicates(spark, rows).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return without(spark, docs, lambda rows: decontamination.contamination(spark, rows, benchmark).where("contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, numbered in `copy`."""
    return mixing.mixed(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
