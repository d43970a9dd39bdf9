"""Training corpus from raw documents: known languages, no near duplicates, no repeated or benchmark passages, mixed sources.

Each stage is a function of (spark, documents, tables_dir) and returns what it
keeps, with the columns of the documents; the last one adds the order of the
mix. Document ids should be unique. Rows without an id are never dropped as
near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.config import new_run_dir
from cartwheel.llm import decontamination, jaccard_join, language_id, mixing, sentence_dedup
from cartwheel.sources.tables import load_table

#: Probability of its likeliest language below which a document is rejected.
LEAST_LANGUAGE_SCORE = 0.3


def in_known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognized; of all with a letter, if none is labelled with a language."""
    model = language_id.train(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    # Columns are numbered meanwhile, as documents may have a score of their own.
    names = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    judged = language_id.identify(documents.withColumnsRenamed(names), model, list(names.values()), names["text"])
    known = judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select(*(F.col(number).alias(name) for name, number in names.items()))


def one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once; and all rows without an id."""
    groups = jaccard_join.similar_documents(documents)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    # The join and the window need the same partitioning, so texts are shuffled once.
    again = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    kept = documents.join(first, "doc_id", "left_semi").withColumn("_again", F.row_number().over(again)).where("_again = 1")
    return kept.select(*documents.columns).unionByName(documents.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents rid of passages that an earlier one has; a document of such passages alone goes."""
    cleaned = sentence_dedup.remove_repeated_passages(documents).where("n_sentences_removed = 0 or text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*documents.columns)


def without_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item.

    Items of fewer words than a window say too little: any text may hold them by chance.
    """
    words = F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    telling = load_table(spark, tables_dir, "benchmark").where(F.size(words) >= decontamination.WINDOW)
    found = decontamination.benchmark_overlaps(documents, telling)
    leaks = found.where(F.size("spans") > 0).select("doc_id")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def mixed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in training order."""
    return mixing.mix_sources(documents)


STAGES = [
    ("language_id", in_known_language),
    ("ngram_jaccard_join", one_of_each_group),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmarks),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents. Each stage's result is a table in the shared checkpoint folder."""
    folder = new_run_dir(spark, "corpus")
    documents = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
