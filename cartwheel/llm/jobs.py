"""Runnable jobs over stored tables. Each takes ``(spark, tables_dir)`` and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    decontamination, embedding_dedup, html_extraction, jaccard_join, language_id, language_model, lexical_search,
    mixing, quality, secret_scan, sentence_dedup, substring_dedup, whitening)
from cartwheel.sources.tables import load_table


def _remainder(divisor: int) -> Column:
    """Of a document's id, for splits into training and held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract_main_text(load_table(spark, tables_dir, "pages"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of which benchmark items."""
    found = decontamination.benchmark_overlaps(
        load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda x: x["item"].cast("string"))))
    hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document, or the same one, already has."""
    return sentence_dedup.remove_repeated_passages(load_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training order, each source at its smoothed weight."""
    return mixing.mix_sources(load_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of near duplicates that it belongs to."""
    return jaccard_join.similar_documents(load_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, its links to near duplicates of the same label; the first of each group is kept."""
    found = embedding_dedup.linked_embeddings(load_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model of three quarters of them."""
    documents = load_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    model = language_id.train(documents.where(~F.col("held_out")))
    return language_id.identify(documents, model, ["doc_id", "held_out"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a network fitted to four fifths of the labels."""
    documents = load_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(5) == 0)
    labels = load_table(spark, tables_dir, "labels").where(_remainder(5) != 0)
    return (quality.score_quality(documents, labels, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, by a language model of nine tenths of them."""
    documents = load_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(10) == 0)
    return language_model.score_texts(documents, documents.where(~F.col("held_out")), ["doc_id", "held_out"])


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeated strings cover, and the hash of the rest."""
    found = substring_dedup.remove_repeated_strings(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.best_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates in the main directions of all, at equal variance."""
    return whitening.whiten(load_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind it has, and where they all are."""
    documents = load_table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train(documents), ["doc_id"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    matched = F.filter("spans", lambda x: x["kind"] != secret_scan.TAGGED)
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(places(matched), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
