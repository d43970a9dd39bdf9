"""Log-likelihood of whole documents under a gated recurrent language model.

All training documents count: their words are counted exactly, and every task
trains the network on its own documents, starting from weights fitted to a
small sample; the tasks' weights are averaged. The network tells the most
frequent words apart. Other words are one outcome to it, divided among them in
proportion to their counts, so probabilities of all words still sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.llm import gru
from cartwheel.llm.batches import lists, map_column, stacked, sum_over_tasks
from cartwheel.llm.words import blocks, words_of

#: Words whose counts every task knows, at most. Counts of rarer ones are joined.
KNOWN = 1 << 17

#: Documents that the first weights are fitted to, about, passes over them, and learning rates then and later.
SAMPLE, PASSES, FIRST_RATE, RATE = 1000, 3, 0.03, 0.01

#: Count added to each word and to one that never occurred.
EXTRA = 0.1

#: Words that a task gathers before it passes their counts on.
GATHERED = 8_000_000

_END, _OTHER = 0, 1


@dataclass
class Model:
    """Known words by hash, with counts and token numbers; totals over all training documents; the network's weights."""

    words: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    texts: int
    total: int
    distinct: int
    others: float
    weights: gru.Weights


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Number of occurrences of each word, as (word, count), with words as hashes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["word", "count"])

        held: list[np.ndarray] = []
        for batch in batches:
            for block in blocks(batch.column(0)):
                held.append(words_of(block).hash)
                if sum(map(len, held)) >= GATHERED:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    return texts.select(column).mapInArrow(gather, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _numbered(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens, each text's range of them, their places among the known words (-1: none), and their hashes."""
    hashes, sizes = [], []
    for block in blocks(column):
        words = words_of(block)
        # The end of each text stands behind its words.
        hashes.append(np.insert(words.hash, words.bounds[1:], 0))
        sizes.append(np.diff(words.bounds) + 1)
    hashes = np.concatenate(hashes)
    bounds = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    place = np.minimum(np.searchsorted(model.words, hashes), max(len(model.words) - 1, 0))
    place = np.where(model.words[place] == hashes, place, -1) if len(model.words) else np.full(len(hashes), -1)
    tokens = np.where(place >= 0, model.tokens[place], _OTHER) if len(model.words) else np.full(len(hashes), _OTHER)
    place[bounds[1:] - 1], tokens[bounds[1:] - 1] = -1, _END
    return tokens, bounds, place, hashes


def train(texts: DataFrame, counts: DataFrame, key: str = "doc_id", column: str = "text") -> Model:
    """A model of all the texts, given their word counts."""
    # Counts on a scale of eighths of a power of two: a few hundred rows.
    level = F.floor(F.log2("count") * 8)
    levels = sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("count").alias("total")).collect(), reverse=True)
    least, held = None, 0
    for row in levels:
        held += row.words
        if held > KNOWN:
            break
        least = row.level
    table = counts.where(level >= F.lit(least)).toArrow()  # at most KNOWN rows
    words, known = table["word"].to_numpy().astype(np.int64).view(np.uint64), table["count"].to_numpy().astype(np.int64)
    order = np.lexsort((words, -known))
    tokens = np.full(len(words), _OTHER)
    frequent = order[: gru.CLASSES * gru.WIDTH - 2]
    tokens[frequent] = np.arange(2, len(frequent) + 2)
    by_hash = np.argsort(words)
    n, total, distinct = texts.count(), sum(r.total for r in levels), sum(r.words for r in levels)
    others = float(total - known[frequent].sum() + EXTRA * (distinct - len(frequent) + 1))
    model = Model(words[by_hash], known[by_hash], tokens[by_hash], n, total + n, distinct + (n > 0), others, gru.fresh(len(frequent) + 2))

    drawn = texts.where(F.pmod(F.xxhash64(key, column), F.lit(1 << 30)) < int(SAMPLE / max(n, SAMPLE) * (1 << 30)))
    sample = pa.array(sorted(row[0] or "" for row in drawn.select(column).limit(2 * SAMPLE).collect()), pa.string())
    trainer = gru.Trainer(model.weights, FIRST_RATE)
    for _ in range(PASSES if len(sample) else 0):
        trainer.learn(*_numbered(model, sample)[:2])
    model.weights = trainer.weights

    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = list(model.weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer, seen = gru.Trainer(shared.value.weights, RATE), 0
        for batch in batches:
            if batch.num_rows:
                tokens, bounds, _, _ = _numbered(shared.value, batch.column(0))
                trainer.learn(tokens, bounds)
                seen += len(tokens)
        # In millions, so that sums stay exact enough.
        return np.append(np.concatenate([trainer.weights[name].ravel() for name in names]), 1) * (seen / 1e6)

    sizes = [model.weights[name].size for name in names]
    summed = sum_over_tasks(texts.select(column), learn, sum(sizes) + 1)
    if summed[-1] > 0:
        parts = np.split(summed[:-1] / summed[-1], np.cumsum(sizes)[:-1])
        model.weights = {name: part.reshape(model.weights[name].shape).astype(np.float32) for name, part in zip(names, parts)}
    return model


def score_texts(documents: DataFrame, training: DataFrame, keep: list[str], key: str = "doc_id", column: str = "text") -> DataFrame:
    """Every document's log10-probability under a model of the training documents.

    Returns the columns to keep, `n_tokens` (words and one end), `n_known`
    (tokens that occur in training), `train_tokens`, `base_score` (each token
    by its count alone) and `score` (the recurrent model). White space
    separates words, and A-Z count as a-z. Null texts count as empty ones,
    which have only an end. Without training documents, all words are unknown.
    """
    counts = count_words(training, column).transform(stored)
    model = train(training, counts, key, column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        tokens, bounds, place, hashes = _numbered(model, column)
        ends = np.zeros(len(tokens), bool)
        ends[bounds[1:] - 1] = True
        logs = np.where(place >= 0, np.log10(model.counts[place] + EXTRA), 0) if len(model.words) else np.zeros(len(tokens))
        logs[ends] = np.log10(model.texts + EXTRA)
        rare = (place < 0) & ~ends
        sums = [np.add.reduceat(x, bounds[:-1]) for x in
                (logs, np.where(tokens == _OTHER, logs, 0), (tokens == _OTHER).astype(np.int64), (~rare & (~ends | (model.texts > 0))).astype(np.int64))]
        likely = gru.log_likelihoods(model.weights, tokens, bounds) / np.log(10)
        return [pa.array(np.diff(bounds)), *map(pa.array, sums), pa.array(likely),
                lists(hashes[rare].view(np.int64), np.concatenate(([0], np.cumsum(np.add.reduceat(rare.astype(np.int64), bounds[:-1])))))]

    scored = (map_column(documents, keep, column, score,
                         "n_tokens bigint, _logs double, _other_logs double, _others bigint, _known bigint, _likely double, _rare array<bigint>")
              .withColumn("_row", F.monotonically_increasing_id()).transform(stored))
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
            .groupBy("_row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + EXTRA)).alias("_rare_logs"), F.count("count").alias("_rare_known")))
    base = float(np.log10(model.total + EXTRA * (model.distinct + 1)))
    logs = F.coalesce("_rare_logs", F.lit(0.0))
    return scored.drop("_rare").join(rare, "_row", "left").select(
        *keep, "n_tokens", (F.col("_known") + F.coalesce("_rare_known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("_logs") + logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("_likely") + F.col("_other_logs") + logs - F.col("_others") * float(np.log10(model.others))).alias("score"))
