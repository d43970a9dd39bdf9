"""The best documents for each of many query texts, by their words, found exactly.

Tasks search their documents in blocks. Within a block, a query's short lists
of documents are summed term by term. The sums then form one more list, whose
largest sum bounds it, beside the long lists. Documents are visited in these
lists from the highest bound down, and long lists are only looked up for
documents that can still reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.llm.batches import lists, map_column, stacked
from cartwheel.llm.words import ALPHANUMERIC, Texts, blocks, words_of

#: Documents returned for each query text.
BEST = 10

#: Bytes of text in a block of documents.
BLOCK_BYTES = 4 << 20

#: A list is short if it holds less than one of this many documents of a block.
SHORT = 16

#: Distinct query terms, about, that one search of the documents looks for.
BATCH_TERMS = 2_000_000

#: Weight of a document's length in its score, in percent.
LENGTH_PERCENT = 75

#: Rows of the statistics that hold the number of documents and of terms.
_DOCUMENTS, _TERMS = -1, -2


@dataclass
class Queries:
    """Query texts as places in a sorted vocabulary, with each term's repeats and weight."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int


@dataclass
class Lists:
    """For each term, the block's documents that hold it and what it adds to their scores."""

    size: int
    bounds: np.ndarray
    documents: np.ndarray
    shares: np.ndarray
    most: np.ndarray


def _occurrences(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and count of each vocabulary term in each text, in this order, and each text's number of terms."""
    words = words_of(texts, ALPHANUMERIC)
    size = len(texts.offsets) - 1
    place = np.searchsorted(vocabulary, words.hash)
    place[place == len(vocabulary)] = 0
    known = vocabulary[place] == words.hash if len(vocabulary) else np.zeros(len(place), bool)
    pairs, counts = np.unique(place[known] * size + words.text[known], return_counts=True)
    return pairs // size, pairs % size, counts, np.diff(words.bounds)


def _statistics(documents: DataFrame, column: str, vocabulary: np.ndarray) -> dict[int, int]:
    """Documents that hold each term, by its place; and the numbers of documents with a term and of all terms."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), BLOCK_BYTES):
                terms, _, _, sizes = _occurrences(block, shared.value)
                held[:-2] += np.bincount(terms, minlength=len(held) - 2)
                held[_DOCUMENTS] += np.count_nonzero(sizes)
                held[_TERMS] += sizes.sum()
        places = np.concatenate((np.arange(len(held) - 2), [_TERMS, _DOCUMENTS]))
        some = held > 0
        yield pa.RecordBatch.from_arrays([pa.array(places[some]), pa.array(held[some])], names=["term", "n"])

    counted = documents.select(column).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {row.term: row.n for row in counted.collect()}


def _queries(rows: list[Row], documents: DataFrame, column: str) -> Queries:
    hashes = [np.array(row.terms, np.int64).view(np.uint64) for row in rows]
    vocabulary = np.unique(np.concatenate(hashes))
    found = _statistics(documents, column, vocabulary)
    n = found.get(_DOCUMENTS, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(vocabulary))]
    return Queries(vocabulary, [np.searchsorted(vocabulary, x) for x in hashes], [np.array(row.repeats, np.int64) for row in rows],
                   np.array(weights, np.int64), n, found.get(_TERMS, 0))


def _inverted(texts: Texts, queries: Queries) -> Lists:
    terms, documents, counts, sizes = _occurrences(texts, queries.vocabulary)
    # Python's integers, as the product may exceed 64 bits.
    penalty = [100 - LENGTH_PERCENT + LENGTH_PERCENT * n * queries.documents // max(queries.length, 1) for n in sizes.tolist()]
    shares = queries.weights[terms] * (10**9 * counts // (1000 * counts + 8 * np.array(penalty, np.int64)[documents]))
    bounds = np.searchsorted(terms, np.arange(len(queries.vocabulary) + 1))
    most = np.zeros(len(queries.vocabulary), np.int64)
    held = np.flatnonzero(np.diff(bounds))
    if len(held):
        most[held] = np.maximum.reduceat(shares, bounds[held])
    return Lists(len(sizes), bounds, documents, shares, most)


def search(block: Lists, terms: np.ndarray, repeats: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's documents that score at least `floor` (1 or more) for the terms, and their scores."""
    begins, ends = block.bounds[terms], block.bounds[terms + 1]
    sums, visits = np.zeros(block.size, np.int64), []
    for term, begin, end, times in zip(terms.tolist(), begins.tolist(), ends.tolist(), repeats.tolist()):
        if end == begin:
            continue
        if (end - begin) * SHORT < block.size:
            sums[block.documents[begin:end]] += times * block.shares[begin:end]
        else:
            visits.append((int(block.most[term]) * times, block.documents[begin:end], block.shares[begin:end], times))
    summed = np.flatnonzero(sums)
    if len(summed):
        visits.append((int(sums.max()), summed, sums[summed], 1))
    visits.sort(key=lambda visit: -visit[0])
    # What a document can still gain from each list on.
    rest = np.cumsum([0, *(visit[0] for visit in reversed(visits))])[::-1]
    leading = int(np.count_nonzero(rest[:-1] >= floor))
    if not leading:
        return summed[:0], sums[:0]
    # A document that no leading list holds can't reach the floor.
    seen = np.zeros(block.size, bool)
    for _, documents, _, _ in visits[:leading]:
        seen[documents] = True
    left = np.flatnonzero(seen)
    scores = np.zeros(len(left), np.int64)
    for (_, documents, shares, times), gain in zip(visits, rest[1:]):
        at = np.searchsorted(documents, left)
        at[at == len(documents)] = 0
        scores += np.where(documents[at] == left, times * shares[at], 0)
        able = scores + gain >= floor
        left, scores = left[able], scores[able]
    return left, scores


def _search_batch(rows: list[Row], documents: DataFrame, key: str, column: str, best: int) -> DataFrame:
    """Each task's best documents for each query text, as (query, doc_id, score)."""
    shared = documents.sparkSession.sparkContext.broadcast((_queries(rows, documents, column), [row.query for row in rows]))

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, names = shared.value
        # Score, whether the id is null, and id of the best documents so far.
        found = [np.zeros((3, 0), np.int64) for _ in names]
        for batch in batches:
            ids, nulls = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            for texts in blocks(batch.column(1), BLOCK_BYTES):
                block = _inverted(texts, queries)
                for i, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                    floor = int(found[i][0, -1]) if found[i].shape[1] == best else 1
                    at, scores = search(block, terms, repeats, floor)
                    if len(at):
                        at = at + texts.first
                        held = np.concatenate((found[i], [scores, nulls[at], ids[at]]), axis=1)
                        found[i] = held[:, np.lexsort((held[2], held[1], -held[0]))[:best]]
        scores, nulls, ids = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(names, np.int64), [x.shape[1] for x in found])), pa.array(ids, mask=nulls.astype(bool)), pa.array(scores)],
            names=["query", "doc_id", "score"])

    return (documents.select(F.col(key).cast("bigint"), column)
            .mapInArrow(search_all, "query bigint, doc_id bigint, score bigint"))


def _terms(column: pa.Array) -> list[pa.Array]:
    """Distinct terms of each text, and how often each occurs."""
    terms, repeats = [], []
    for block in blocks(column):
        words = words_of(block, ALPHANUMERIC)
        counted = [np.unique(words.hash[a:b], return_counts=True) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        bounds = np.cumsum([0, *(len(x) for x, _ in counted)])
        terms.append(lists(np.concatenate([x for x, _ in counted]).view(np.int64), bounds))
        repeats.append(lists(np.concatenate([n for _, n in counted]), bounds))
    return [stacked(terms, pa.list_(pa.int64())), stacked(repeats, pa.list_(pa.int64()))]


def best_documents(documents: DataFrame, items: DataFrame, key: str = "doc_id", column: str = "text",
                   item_key: str = "item_id", item_column: str = "text", best: int = BEST) -> DataFrame:
    """The highest-scoring documents for each item's text: the item's key, `rank` from 1, `doc_id` and `score`.

    Terms are runs of letters and digits; A-Z count as a-z, and all characters
    beyond ASCII are letters. A term counts for more the fewer documents have
    it, and with every repeat for less; long documents score lower. All numbers
    are integers, so results don't depend on how documents are dealt out.

    Only documents with a score above 0 are returned. Of equal scores, the
    smaller id ranks first and null ids last. Null and empty texts have no
    terms: such items get no rows, such documents are never found. Rows that
    share an id are ranked each by its own text. Document ids are bigints.
    """
    # Items are searched for in batches, so that a task never holds more than about BATCH_TERMS terms of them.
    described = (map_column(items.select(F.col(item_key).alias("item"), F.col(item_column).alias("text")), ["item"], "text", _terms,
                            "terms array<bigint>, repeats array<bigint>")
                 .where("size(terms) > 0").withColumn("query", F.monotonically_increasing_id()).transform(stored))
    total = described.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = max(1, -(-total // BATCH_TERMS))
    found = None
    for part in range(parts):
        rows = described.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "terms", "repeats").collect()
        if rows:
            batch = _search_batch(rows, documents, key, column, best)
            found = found.unionByName(batch) if found else batch
    if found is None:
        found = documents.sparkSession.createDataFrame([], "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(described.select("query", "item"), "query").select(F.col("item").alias(item_key), "rank", "doc_id", "score")
