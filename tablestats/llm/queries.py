"""Ready-made jobs over a folder of tables: each takes a session and the folder's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm import decontaminate, fingerprints, jaccard, language, packing, repeats, search, secrets, sharding, toxicity, warc
from tablestats.plans.tables import read_table
from tablestats.sources.paths import scratch_path


def _remainder(parts: int):
    """A fixed split of the documents, to keep some of them out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket and token-budget batch of every document."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of four fifths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    classifier = toxicity.fit(documents.where(~held_out), labels)
    return toxicity.score(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network that a quarter of the documents had no part in."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    network = language.fit(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes, with each document's place in its shard."""
    documents = read_table(spark, data_dir, "documents")
    metadata = {"size": sharding.text_bytes(), "position": F.col("doc_id"), "source": F.crc32("source")}
    return sharding.placed(sharding.kd_shards(documents, metadata, shards=16))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts and a digest of the general kinds."""
    return secrets.secret_report(secrets.find_secrets(read_table(spark, data_dir, "documents")))


def fingerprint_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of what is left."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    folder = scratch_path(spark, "warc")
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest id among its near copies."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, on components in units of 1/1024."""
    vectors = search.whole_numbers(read_table(spark, data_dir, "embeddings"), "embedding")
    return search.top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0)).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
