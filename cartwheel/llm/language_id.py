"""Language of documents by a linear-chain conditional random field over their words.

Each word of a sentence gets a language, so text that switches between
languages is followed word by word. Byte trigrams with word edges, affixes and
a lexicon speak for the languages of a word; learned transitions speak for the
languages of neighbours. Forward-backward gives each word's probabilities, and
their mean over the words gives the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import map_column, stacked
from cartwheel.llm.words import SPACED, Texts, Words, blocks, mixed, range_hashes, words_of

#: Training documents of each language, about.
SAMPLE = 400

#: Slots of the feature weights; features share a slot if their hashes do.
SLOTS = 1 << 17

#: Bytes of text that a task looks at together; features take some 70 times as much memory.
TEXT_BYTES = 512 << 10

EPOCHS, RATE, RIDGE = 3, 0.3, 1e-4

#: Language of texts without a letter.
UNKNOWN = "und"

_SENTENCE_ENDS = np.zeros(256, bool)
_SENTENCE_ENDS[[33, 46, 63]] = True


@dataclass
class Model:
    languages: list
    weights: np.ndarray
    transitions: np.ndarray


def _features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the features: one for each byte with its neighbours, then those of whole words; and the words' bytes."""
    n = len(words.start)
    size = words.end - words.start
    first = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(first[-1]) + np.repeat(words.start - first[:-1], size)
    letters = data[at].astype(np.uint64)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[first[:-1][:n]] = 0
    after[first[1:] - 1] = 0
    grams = mixed(before << np.uint64(16) | letters << np.uint64(8) | after)
    prefix = range_hashes(data, words.start, np.minimum(words.start + 4, words.end)) + np.uint64(1)
    suffix = range_hashes(data, np.maximum(words.end - 4, words.start), words.end) + np.uint64(2)
    own = np.stack([mixed(prefix), mixed(suffix), words.hash], 1)
    return (grams % np.uint64(SLOTS)).astype(np.int64), (own % np.uint64(SLOTS)).astype(np.int64), first


def _sentences(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each sentence, longest first."""
    n = len(words.start)
    begins = np.zeros(n + 1, bool)
    begins[1:n] = _SENTENCE_ENDS[data[words.end[:-1] - 1]]
    begins[words.bounds] = True
    first = np.flatnonzero(begins)
    first, size = first[:-1], np.diff(first)
    order = np.argsort(-size, kind="stable")
    return first[order], size[order]


def marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray, size: np.ndarray,
               gradient: np.ndarray | None = None) -> np.ndarray:
    """Probabilities of each word's languages by forward-backward over all sentences at once.

    Adds the expected transitions to `gradient`, if given.
    """
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
    for t, n in enumerate(active):
        at = first[:n] + t
        now = emit[at] if t == 0 else forward[at - 1] @ step * emit[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = emit[at] * backward[at]
        if gradient is not None:
            joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            gradient += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        ahead = ahead @ step.T
        backward[at - 1] = ahead / ahead.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def _scores(weights: np.ndarray, grams: np.ndarray, own: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[grams], first[:-1], 0) + weights[own].sum(1)


def fit(examples: list[tuple[str, str]]) -> Model:
    """A model of labelled texts, by stochastic gradient descent on the likelihood of each word having its text's language."""
    languages = sorted({language for _, language in examples})
    number = {language: i for i, language in enumerate(languages)}
    order = np.random.default_rng(0).permutation(len(examples))
    column = pa.array([examples[i][0] for i in order])
    labels = np.array([number[examples[i][1]] for i in order])
    k = len(languages)
    weights, transitions = np.zeros((SLOTS, k)), np.zeros((k, k))
    squares, steps = np.full((SLOTS, k), 1e-2), np.full((k, k), 1e-2)
    for _ in range(EPOCHS if k > 1 else 0):
        for start in range(0, len(column), 20):
            for block in blocks(column[start : start + 20]):
                words = words_of(block)
                if not len(words.start):
                    continue
                grams, own, bounds = _features(block.data, words)
                first, size = _sentences(block.data, words)
                expected = np.zeros((k, k))
                error = marginals(_scores(weights, grams, own, bounds), transitions, first, size, expected)
                gold = labels[start + block.first + words.text]
                error[np.arange(len(gold)), gold] -= 1
                pairs = np.bincount(gold, minlength=k) - np.bincount(gold[first], minlength=k)
                expected -= np.diag(pairs)
                slots = np.concatenate((grams, own.ravel()))
                parts = np.concatenate((np.repeat(error, np.diff(bounds), 0), np.repeat(error, own.shape[1], 0)))
                used, place = np.unique(slots, return_inverse=True)
                change = np.stack([np.bincount(place, parts[:, i], len(used)) for i in range(k)], 1) / len(gold)
                change += RIDGE * weights[used]
                squares[used] += change**2
                weights[used] -= RATE * change / np.sqrt(squares[used])
                expected = expected / len(gold) + RIDGE * transitions
                steps += expected**2
                transitions -= RATE * expected / np.sqrt(steps)
    return Model(languages, weights.astype(np.float32), transitions)


def _classify(model: Model, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text, as its number, and its mean probability; -1 and 0 for a text without words."""
    words = words_of(texts)
    n = len(texts.offsets) - 1
    best, share = np.full(n, -1), np.zeros(n)
    if len(words.start):
        grams, own, bounds = _features(texts.data, words)
        first, size = _sentences(texts.data, words)
        shares = marginals(_scores(model.weights, grams, own, bounds).astype(float), model.transitions, first, size)
        full = np.flatnonzero(np.diff(words.bounds))
        means = np.add.reduceat(shares, words.bounds[full], 0) / np.diff(words.bounds)[full, None]
        best[full], share[full] = means.argmax(1), means.max(1)
    return best, np.clip(share, 0, 1)


def languages_of(model: Model, column: pa.Array) -> list[pa.Array]:
    """The likeliest language of each text and its mean probability."""
    names, scores = [], []
    for block in blocks(column, TEXT_BYTES):
        best, score = _classify(model, block) if model.languages else (np.full(len(block.offsets) - 1, -1), np.zeros(len(block.offsets) - 1))
        names.append(pa.array([model.languages[i] if i >= 0 else UNKNOWN for i in best], pa.string()))
        scores.append(pa.array(score))
    return [stacked(names, pa.string()), stacked(scores, pa.float64())]


def train(documents: DataFrame, key: str = "doc_id", column: str = "text", language: str = "lang", sample: int = SAMPLE) -> Model:
    """A model of the labelled documents, from about `sample` whole ones of each language, drawn by their key and text.

    Documents without text or language are left out. One task fits the model, to twice the sample at most.
    """
    labelled = documents.where(F.col(column).isNotNull() & F.col(language).isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(language).count().collect()}
    if not counts:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0)))
    share = F.element_at(F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, sample / n))), F.col(language))
    drawn = labelled.where(F.pmod(F.xxhash64(key, column), F.lit(1 << 30)) < share * (1 << 30))

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(sorted(pair for batch in batches for pair in zip(*(x.to_pylist() for x in batch.columns))))
        yield pa.RecordBatch.from_arrays([pa.array([model.languages], pa.list_(pa.string())), pa.array([model.weights.tobytes()]),
                                          pa.array([model.transitions.tobytes()])], names=["languages", "weights", "transitions"])

    kind = "languages array<string>, weights binary, transitions binary"
    row = drawn.select(column, language).limit(2 * sample * len(counts)).coalesce(1).mapInArrow(fit_rows, kind).first()
    k = len(row.languages)
    return Model(row.languages, np.frombuffer(row.weights, np.float32).reshape(SLOTS, k), np.frombuffer(row.transitions).reshape(k, k))


def identify(documents: DataFrame, model: Model, keep: list[str], column: str = "text") -> DataFrame:
    """The columns to keep, then `lang_pred` and its `score` from 0 to 1, for every document.

    Texts that are null or have no letter are `und` with score 0, and so is
    every text if the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    lettered: Column = F.when(F.col(column).rlike(r"\p{L}"), F.col(column))
    return map_column(documents.withColumn("_lettered", lettered), keep, "_lettered",
                      lambda texts: languages_of(shared.value, texts), "lang_pred string, score double")
