"""Corpus jobs over the text tables: one function of (spark, tables folder) each."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardioscope.llm import (
    chunk_dedup,
    context_tree,
    decontamination,
    html_extraction,
    line_frequency,
    line_runs,
    merkle,
    sharding,
    simhash,
    source_mixing,
    token_counts,
    warc,
    whitening,
)
from cardioscope.session import read_table

SHARDS = 40
#: Weights that sources get in turn, in code-point order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
CAPITALS = string.ascii_uppercase


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(documents, read_table(spark, tables_dir, "benchmark")).drop("text")
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m.document_word, m.document_word + m.words - 1)))
    items = F.array_sort(F.array_distinct("matches.item"))
    n_hit = F.size(F.array_distinct(covered)).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"), "matches")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the base rule and of line frequency, per document."""
    return line_frequency.judge_documents(read_table(spark, tables_dir, "documents")).drop("removed_lines", "text_hash")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in the shard of every document, and its shard once there is one more."""
    manifest = sharding.shard_manifest(read_table(spark, tables_dir, "documents"), SHARDS)
    return manifest.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def turn_weights(documents: DataFrame) -> DataFrame:
    """(source, weight): the sources by code point, null last, get ``SOURCE_WEIGHTS`` in turn."""
    place = F.row_number().over(W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return (documents.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)),
                                           (place % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    documents = read_table(spark, tables_dir, "documents")
    report, _ = source_mixing.mix_sources(documents, turn_weights(documents))
    return report.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by id, is kept from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return context_tree.score_documents(read_table(spark, tables_dir, "documents"), held_out)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under a public vocabulary, for token budgets."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return token_counts.count_tokens(documents, token_counts.vocabulary())


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC and list what the archives hold, as one capture history."""
    index = warc.archive_pages(read_table(spark, tables_dir, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(name for name in index.columns if name not in first))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages, html_extraction.learn_labeller(pages))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that repeat passages of others, without these passages."""
    return chunk_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every usable embedding, with what each component explains."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors)
    if fitted is None or not len(fitted.axes):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = whitening.identity_error(vectors, fitted)
    explained = F.array(*map(F.lit, fitted.explained))
    return (whitening.whiten(vectors, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened",
                    F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error")))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash tree over all documents by source, checked against a copy in which a fifth of the texts lost their capitals."""
    documents = read_table(spark, tables_dir, "documents")
    recorded = merkle.leaf_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")))
    altered = merkle.leaf_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars")),
                                 F.translate("text", CAPITALS, CAPITALS.lower()))
    touched = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = documents.select(F.col("doc_id").alias("id"), F.col("source").alias("group"), recorded.alias("digest"),
                            F.when(touched, altered).alias("altered"))
    return (merkle.manifest(rows.withColumn("current", F.coalesce("altered", "digest")))
            .withColumnRenamed("id", "doc_id"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because many documents have them, and a digest of what is left."""
    cleaned = line_runs.remove_frequent_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
