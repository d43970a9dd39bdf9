"""Benchmark passages within training documents, found by winnowing.

A window is a run of `window` consecutive words of a benchmark item (all of a
shorter item). Of the k-word grams within each window, documents and items both
keep the one with the smallest hash, so texts that share a window share such a
fingerprint. Shared fingerprints are joined and extended word by word; every
shared window is found, and nothing else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import lists, map_column, stacked
from cartwheel.llm.bits import bit_table, is_set
from cartwheel.llm.words import ALPHANUMERIC, Words, blocks, mixed, shingles, winnowed, words_of

WINDOW = 10
GRAM = 5

#: Bits of a slot number in the filter that documents' fingerprints pass before the join; its size doesn't depend on the benchmark.
FILTER_BITS = 22

_MARKS = "array<struct<print: bigint, at: int, words: array<bigint>>>"


def _marks(words: Words, window: int, gram: int, short: list[int], keep: np.ndarray | None, whole_items: bool):
    """Fingerprints as (hash, place of the first word, hashes of the words around it, bounds for each text)."""
    n, per_text = len(words.hash), np.diff(words.bounds)
    found: list[tuple[np.ndarray, np.ndarray, int, int]] = []
    values, whole = shingles(words, gram)
    found.append((values, winnowed(values, whole, window - gram + 1, (words.bounds[1:] - gram + 1)[words.text]),
                  window - gram, 2 * window - gram))
    for size in short:
        values, whole = shingles(words, size)
        if whole_items:
            whole = whole & (per_text[words.text] == size)
        found.append((mixed(values + np.uint64(size)), np.flatnonzero(whole), 0, size))
    prints, places, around, sizes = [], [], [], []
    padded = np.concatenate((words.hash, np.zeros(2 * window, np.uint64)))
    for values, at, left, size in found:
        if keep is not None:
            at = at[is_set(keep, values[at])]
        index = at[:, None] + np.arange(-left, size - left)
        text = words.text[at][:, None]
        outside = (index < words.bounds[text]) | (index >= words.bounds[text + 1])
        prints.append(values[at])
        places.append(at)
        around.append(np.where(outside, np.uint64(whole_items), padded[index]).ravel())
        sizes.append(np.full(len(at), size))
    prints, places, sizes = map(np.concatenate, (prints, places, sizes))
    text = words.text[places] if n else places
    around = lists(np.concatenate(around).view(np.int64), np.concatenate(([0], np.cumsum(sizes))))
    order = np.argsort(text, kind="stable")
    marks = pa.StructArray.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array((places - words.bounds[text]).astype(np.int32)), around],
        ["print", "at", "words"]).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(per_text) + 1)), pa.int32()), marks)


def fingerprints(texts: DataFrame, key: str, column: str, window: int = WINDOW, gram: int = GRAM,
                 short: list[int] = [], keep: np.ndarray | None = None, whole_items: bool = False) -> DataFrame:
    """Each text's number of words and its fingerprints, with the words around them.

    `short` lists the sizes below `window` of which every run of words is a
    fingerprint, or only a whole text if `whole_items`. `keep` is a table of
    bits: fingerprints whose bit isn't set are left out.
    """
    def mark(column: pa.Array) -> list[pa.Array]:
        counts, marks = [], []
        for block in blocks(column):
            words = words_of(block, ALPHANUMERIC)
            counts.append(pa.array(np.diff(words.bounds)))
            marks.append(_marks(words, window, gram, short, keep, whole_items))
        return [stacked(counts, pa.int64()), stacked(marks, pa.null())]

    return map_column(texts, [key], column, mark, f"n_words bigint, marks {_MARKS}")


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", column: str = "text",
                       item_key: str = "item_id", item_column: str = "text",
                       window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Every document with its word count and its spans of words that a benchmark item shares.

    Returns the key, `n_words`, and `spans`, an array of (item, first, end) in
    words; overlapping fingerprints give overlapping spans. Words are runs of
    letters and digits with A-Z lower-cased. Null and empty texts have no words
    and no spans; an empty benchmark gives no spans. Keys of documents must be
    unique; null keys count as one document.
    """
    short = sorted(row.size for row in fingerprints(benchmark, item_key, item_column, window, gram)
                   .select(F.col("n_words").alias("size")).where(f"size between 1 and {window - 1}").distinct().collect())
    items = (fingerprints(benchmark, item_key, item_column, window, gram, short, whole_items=True)
             .select(F.col(item_key).alias("item"), F.explode("marks").alias("mark"))
             .select("item", "mark.print", F.col("mark.words").alias("item_words")).distinct())
    keep = bit_table(items, "print", FILTER_BITS)
    marked = fingerprints(documents, key, column, window, gram, short, keep)
    # Documents without fingerprints get a key of their own in the join, so they spread over all tasks.
    rows = (marked.select(F.col(key).alias("key"), "n_words", F.explode_outer("marks").alias("mark"))
            .select("key", "n_words", "mark.at", "mark.words",
                    F.coalesce("mark.print", F.xxhash64("key")).alias("print")))
    steps = F.sequence(F.lit(0), F.lit(window - gram))
    same = F.filter(steps, lambda i: F.slice("words", i + 1, window) == F.slice("item_words", i + 1, window))
    whole = F.size("words") == 2 * window - gram
    first = F.when(whole, F.col("at") - (window - gram) + F.array_min("same")).otherwise(F.col("at"))
    end = (F.when(whole, F.col("at") - (window - gram) + F.array_max("same") + window)
           .otherwise(F.col("at") + F.size("words")))
    hit = F.when(whole, F.size("same") > 0).otherwise(F.col("words") == F.col("item_words"))
    span = F.when(hit, F.struct(F.col("item"), first.cast("int").alias("first"), end.cast("int").alias("end")))
    return (rows.join(items, "print", "left").withColumn("same", same)
            .groupBy("key").agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"))
            .withColumnRenamed("key", key))


def hit_words(spans: str = "spans") -> Column:
    """Number of words that the spans cover, overlaps counted once."""
    bounds = F.array_sort(F.transform(spans, lambda x: F.struct(x["first"].alias("first"), x["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("end"))
    return F.aggregate(bounds, start, lambda done, x: F.struct(
        (done["count"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["first"], done["end"]))).alias("count"),
        F.greatest(done["end"], x["end"]).alias("end")), lambda done: done["count"].cast("bigint"))
