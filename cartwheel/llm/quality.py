"""Text quality by random indexing and a small neural network.

Each token has a fixed random index vector. A token's word vector is the sum of
the index vectors of its neighbours in all documents, so tokens used alike have
like vectors. A document is the mean of its tokens' word vectors. A network of
two layers, fitted to labelled documents, turns it into a probability, whose
temperature is set on labelled documents kept apart from the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.llm.batches import map_column, sum_over_tasks
from cartwheel.llm.words import ALPHANUMERIC, Words, blocks, mixed, words_of

#: Components of a vector, neighbours on each side, and slots that tokens share by their hashes.
SIZE, REACH, SLOTS = 32, 2, 1 << 15

#: Labelled documents that the network is fitted to, at most.
SAMPLE = 20_000

HIDDEN, EPOCHS, RATE, RIDGE = 24, 60, 0.01, 1e-4

# Letters and digits form one kind of token, marks another. Case is kept.
_KINDS = np.where(ALPHANUMERIC, 1, 2).astype(np.uint8)
_KINDS[65:91] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_AS_IS = np.arange(256, dtype=np.uint8)


def _index_vectors() -> np.ndarray:
    """For each slot, two components at 1 and two at -1."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    places = np.argsort(rng.random((SLOTS, SIZE)), 1)[:, :4]
    np.put_along_axis(vectors, places, np.array([[1, 1, -1, -1]], np.float32), 1)
    return vectors


def _slots(words: Words) -> np.ndarray:
    return (mixed(words.hash) % np.uint64(SLOTS)).astype(np.int64)


def word_vectors(documents: DataFrame, column: str = "text") -> np.ndarray:
    """Word vectors of length 1 for all slots, from the neighbours of every token of every document."""
    def gather(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        index, total = _index_vectors(), np.zeros((SLOTS, SIZE))
        for batch in batches:
            for block in blocks(batch.column(0)):
                words = words_of(block, _KINDS, _AS_IS)
                slots = _slots(words)
                around = np.zeros((len(slots), SIZE), np.float32)
                for gap in range(1, REACH + 1):
                    same = (words.text[gap:] == words.text[:-gap])[:, None]
                    around[gap:] += index[slots[:-gap]] * same
                    around[:-gap] += index[slots[gap:]] * same
                order = np.argsort(slots, kind="stable")
                used, first = np.unique(slots[order], return_index=True)
                if len(used):
                    total[used] += np.add.reduceat(around[order], first, 0)
        return total.ravel()

    table = sum_over_tasks(documents.select(column), gather, SLOTS * SIZE).reshape(SLOTS, SIZE)
    table -= table.sum(0) / max(np.abs(table).sum(), 1) * np.abs(table).sum(1, keepdims=True)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(documents: DataFrame, keep: list[str], column: str = "text") -> DataFrame:
    """The columns to keep and each document's `vector`: the mean of its word vectors, its length, and 1 for a text with tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(word_vectors(documents, column))

    def pool(column: pa.Array) -> list[pa.Array]:
        pooled = []
        for block in blocks(column):
            words = words_of(block, _KINDS, _AS_IS)
            counts = np.diff(words.bounds)
            full = np.flatnonzero(counts)
            means = np.zeros((len(counts), SIZE + 2))
            if len(full):
                means[full, :SIZE] = np.add.reduceat(shared.value[_slots(words)], words.bounds[full], 0) / counts[full, None]
                means[full, SIZE] = np.linalg.norm(means[full, :SIZE], axis=1)
                means[full, SIZE + 1] = 1
            pooled.append(means)
        values = np.concatenate(pooled)
        return [pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), SIZE + 2).cast(pa.list_(pa.float64()))]

    return map_column(documents, keep, column, pool, "vector array<double>")


@dataclass
class Network:
    """Two layers over standardized vectors; logits are divided by the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.concatenate(((vectors - self.mean) / self.scale, np.ones((len(vectors), 1))), 1)
        hidden = np.concatenate((np.tanh(inputs @ self.first), np.ones((len(vectors), 1))), 1)
        return hidden @ self.second, inputs, hidden

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(vectors)[0] / self.temperature, -500, 500)))


def fit(vectors: np.ndarray, labels: np.ndarray) -> Network:
    """A network for labels 0 and 1, by Adam on the log loss; every fifth document sets the temperature."""
    rng = np.random.default_rng(0)
    n = vectors.shape[1]
    scale = vectors.std(0)
    net = Network(vectors.mean(0), np.where(scale > 1e-9, scale, 1), rng.normal(size=(n + 1, HIDDEN)) / np.sqrt(n), np.zeros(HIDDEN + 1))
    apart = np.arange(len(labels)) % 5 == 4
    train = np.flatnonzero(~apart)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.first, net.second)]
    step = 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            logits, inputs, hidden = net.logits(vectors[batch])
            error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels[batch]) / len(batch)
            back = np.outer(error, net.second[:-1]) * (1 - hidden[:, :-1] ** 2)
            step += 1
            for weights, slope, (m, v) in zip((net.first, net.second), (inputs.T @ back, hidden.T @ error), moments):
                slope = slope + RIDGE * weights
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weights -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if apart.any():
        logits, truth = net.logits(vectors[apart])[0], labels[apart]
        choices = np.geomspace(0.25, 16, 61)
        losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def score_quality(documents: DataFrame, labels: DataFrame, keep: list[str], key: str = "doc_id", column: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """The columns to keep, which include the key, and for every document the probability `score` that its label is 1.

    `labels` has the key and labels 0 and 1; other labels are ignored. The
    network is fitted to at most `sample` of them, drawn by the hash of their
    key; all documents count for word vectors. Null and empty texts get the
    score of a text without tokens. With labels of one value only, or none, the
    score is that value, or 0.5.
    """
    vectors = document_vectors(documents, keep, column).transform(stored)
    truth = labels.select(F.col(key), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)").distinct()
    drawn = (vectors.join(truth, key).select("vector", "_label", F.xxhash64(key).alias("order"))
             .orderBy("order", "vector", "_label").limit(sample).collect())
    values = np.array([row["_label"] for row in drawn])
    net = fit(np.array([row["vector"] for row in drawn]), values) if len(set(values)) == 2 else None
    constant = float(values[0]) if len(values) else 0.5

    def score(column: pa.Array) -> list[pa.Array]:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return [pa.array(net.probabilities(rows) if net else np.full(len(rows), constant))]

    return map_column(vectors, keep, "vector", score, "score double")
