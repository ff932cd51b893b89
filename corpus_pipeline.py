"""From raw documents to training batches, in five stages.

Each stage works on all documents that the one before it kept:

1. language: drop documents whose language can't be told
2. near copies: keep one document of each group of near copies
3. benchmark: drop documents that contain a benchmark item
4. secrets: mask credentials in the text
5. packing: assign documents to length buckets and token-budget batches

`run(spark, data_dir)` applies them to `<data_dir>/documents.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm import decontaminate, jaccard, language, packing, secrets
from tablestats.llm.tables import stored
from tablestats.plans.tables import read_table

#: Least mean probability of a document's language.
SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters whose language the network is sure of."""
    named = language.identify(docs, language.fit(docs))
    return named.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= SURE)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    return jaccard.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked and `n_chars` brought up to date."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Length bucket, batch and place of every document."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
