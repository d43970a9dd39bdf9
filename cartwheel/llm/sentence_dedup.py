"""Removal of passages that repeat across or within documents, by sliding spans of sentences and of words.

Every run of a few consecutive sentences is hashed, and so are runs of words
chosen by their hash, which find long passages wherever sentences end. Of each
run that occurs more than once, the first occurrence stays; words that any
other occurrence covers are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import lists, map_column, stacked
from cartwheel.llm.words import Texts, Words, blocks, range_hashes, winnowed, words_of

#: Consecutive sentences in a span.
SPAN = 3

#: Words that a span must have; a few very short sentences say little together.
SPAN_WORDS = 12

#: Words of a passage that is found whatever its sentences are.
LONG_PASSAGE = 50

#: Words in a run. A long passage loses all but LONG_PASSAGE - RUN_WORDS words at each end at most.
RUN_WORDS = 40

_ENDS = np.zeros(256, bool)
_ENDS[[33, 46, 63]] = True


def passage_spans(texts: Texts, span: int, least_words: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts, which of them begin a sentence, and first word, end and hash of each span, in order.

    A sentence ends at a word that ends in . ! or ?, or at a line break. Case
    and white space don't count in hashes. Any LONG_PASSAGE words in a row hold
    a run of RUN_WORDS that is chosen in every text with the same words.
    """
    words = words_of(texts)
    n = len(words.start)
    begins = np.ones(n, bool)
    if not n:
        none = np.zeros(0, np.int64)
        return words, begins, none, none, none.astype(np.uint64)
    lines = np.concatenate(([0], np.cumsum(texts.data == 10)))
    begins[1:] = _ENDS[texts.data[words.end[:-1] - 1]] | (lines[words.start[1:]] > lines[words.end[:-1]])
    begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    first = np.flatnonzero(begins)
    last = np.concatenate((first[1:], [n]))
    end = last[np.minimum(np.arange(len(first)) + span - 1, len(first) - 1)]
    whole = (np.arange(len(first)) + span <= np.searchsorted(first, words.bounds[1:])[words.text[first]]) & (end - first >= least_words)

    at = np.arange(n)
    ends = words.bounds[1:][words.text]
    runs = range_hashes(words.hash, at, np.minimum(at + RUN_WORDS, n))
    chosen = winnowed(runs, at + RUN_WORDS <= ends, LONG_PASSAGE - RUN_WORDS + 1, ends - RUN_WORDS + 1)

    start, end = np.concatenate((first[whole], chosen)), np.concatenate((end[whole], chosen + RUN_WORDS))
    order = np.argsort(start, kind="stable")
    return words, begins, start[order], end[order], range_hashes(words.hash, start[order], end[order])


def _without(text: bytes, found: set[tuple[int, int]], span: int, least_words: int) -> tuple[bytes, int]:
    """The text without the spans found, given as first word and hash, and how many sentences lost words."""
    data = np.frombuffer(text, np.uint8)
    words, begins, start, end, hashes = passage_spans(Texts(0, data, np.array([0, len(text)])), span, least_words)
    gone = np.zeros(len(words.start), bool)
    for a, b, value in zip(start.tolist(), end.tolist(), hashes.view(np.int64).tolist()):
        if (a, value) in found:
            gone[a:b] = True
    if not gone.any():
        return text, 0
    kept = np.repeat(~gone, np.diff(words.start, append=len(text)))
    return data[words.start[0] :][kept].tobytes().rstrip(), len(np.unique(np.cumsum(begins)[gone]))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", column: str = "text",
                             span: int = SPAN, least_words: int = SPAN_WORDS) -> DataFrame:
    """All documents with `column` rid of repeated passages, and `n_sentences_removed`.

    The occurrence in the document with the smallest key stays, the earliest
    within it. A passage is `span` sentences with `least_words` words, or
    LONG_PASSAGE words with any sentences; `n_sentences_removed` counts sentences
    removed in whole or in part. Texts without such a passage, empty and null
    texts stay as they are. Rows repeated with key and text count as one
    document; of several texts with one key, none loses a word that isn't in a
    repeated span. A null key comes first. An existing `n_sentences_removed` is
    replaced.
    """
    def spans_of(column: pa.Array) -> list[pa.Array]:
        places, hashes = [], []
        for block in blocks(column):
            words, _, start, _, values = passage_spans(block, span, least_words)
            ends = np.searchsorted(start, words.bounds)
            places.append(lists((start - words.bounds[words.text[start]]).astype(np.int32), ends))
            hashes.append(lists(values.view(np.int64), ends))
        return [stacked(places, pa.list_(pa.int32())), stacked(hashes, pa.list_(pa.int64()))]

    spans = (map_column(documents.withColumnRenamed(key, "_key"), ["_key"], column, spans_of, "at array<int>, hash array<bigint>")
             .select("_key", F.explode(F.arrays_zip("hash", "at")).alias("span")).select("_key", "span.hash", "span.at"))
    place = F.struct("_key", "at")
    repeated = (spans.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                .where("n > 1").select("hash", "first"))
    gone = (spans.join(repeated, "hash").where(place > F.col("first"))
            .groupBy("_key").agg(F.collect_set(F.struct("at", "hash")).alias("_gone")))

    def remove(column: pa.Array) -> list[pa.Array]:
        texts, counts = [], []
        for row in column:
            text, found = row["text"], row["gone"]
            new, n = text.as_py(), 0
            if found.is_valid and new is not None:
                new, n = _without(new, {(x["at"], x["hash"]) for x in found.as_py()}, span, least_words)
            texts.append(new)
            counts.append(n)
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int32())]

    names = [name for name in documents.columns if name != "n_sentences_removed"]
    rest = [name for name in names if name != column]
    joined = documents.select(*names).alias("d").join(gone.alias("g"), F.col(f"d.{key}").eqNullSafe(F.col("g._key")), "left")
    pair = joined.select(*(F.col(f"d.{name}") for name in rest),
                         F.struct(F.col(f"d.{column}").cast("binary").alias("text"), F.col("g._gone").alias("gone")).alias("_pair"))
    return (map_column(pair, rest, "_pair", remove, "_text string, n_sentences_removed int")
            .withColumnRenamed("_text", column).select(*names, "n_sentences_removed"))
