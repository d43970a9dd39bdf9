"""Secrets in texts: passwords, tokens and keys, by patterns and by a linear-chain conditional random field.

Patterns find secrets that are assigned to a telling name, access key ids and
long hex strings. The field learns from these how secrets look and what stands
around them, and so finds others too. It tags each token as the beginning of a
secret, inside one or outside, by its shape, the neighbouring words and the kind
of file that the text seems to be. The likeliest tags are found by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.batches import map_column, stacked
from cartwheel.llm.language_id import marginals
from cartwheel.llm.words import Texts, Words, blocks, mixed, words_of

_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Patterns of secrets by kind. An assigned value counts from six characters on.
PATTERNS = {
    "assign": re.compile(_ASSIGN.encode(), re.IGNORECASE),
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(rb"[0-9a-f]{24,}"),
}
LEAST_ASSIGNED = 6

#: Kind of the secrets that only the field finds.
TAGGED = "tagged"

KINDS = [*PATTERNS, TAGGED]

#: Documents with a secret that the field learns from, about, and as many without; and their longest text.
SAMPLE, LONGEST = 1000, 20_000

#: Slots of the feature weights; features share a slot if their hashes do.
SLOTS = 1 << 18

EPOCHS, RATE, RIDGE = 4, 0.3, 3e-3

BEGIN, INSIDE, OUTSIDE = range(3)

# Tokens are runs of letters, digits and +/_.- or of the signs that assign values.
_TOKEN_BYTES = np.zeros(256, np.uint8)
_TOKEN_BYTES[[ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyz+/_.-"]] = 1
_TOKEN_BYTES[128:] = 1
_TOKEN_BYTES[[ord(c) for c in ":="]] = 2

_SIZES = np.array([2, 3, 5, 7, 10, 15, 20, 24, 40])


@dataclass
class Tagger:
    weights: np.ndarray
    transitions: np.ndarray


def pattern_spans(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """Start, end and kind of the patterns' matches in a part of the data; matches of one kind don't overlap."""
    found = []
    for kind, pattern in enumerate(PATTERNS.values()):
        for match in pattern.finditer(data, start, end):
            if not pattern.groups or len(match[2]) >= LEAST_ASSIGNED:
                found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda span: (span[0], span[2]))


def _shapes(data: np.ndarray, words: Words) -> np.ndarray:
    """A number for each token that tells its length and its mix of digits, capitals and other characters."""
    size = words.end - words.start

    def share(of: np.ndarray, edges: list[float]) -> np.ndarray:
        counts = np.concatenate(([0], np.cumsum(of, dtype=np.int32)))
        return np.searchsorted(edges, (counts[words.end] - counts[words.start]) / size)

    digit, upper, lower = ((data >= a) & (data <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
    turns = np.zeros(len(data), bool)
    turns[1:] = (digit[1:] != digit[:-1]) | (upper[1:] != upper[:-1])
    shape = np.searchsorted(_SIZES, size, "right")
    for of, edges in ((digit, [0, 0.3, 0.7, 0.999]), (upper, [0, 0.2, 0.999]), (turns, [0.1, 0.25]),
                      (digit | lower & (data <= 102), [0.999]), (~(digit | upper | lower), [0, 0.5])):
        shape = shape * (len(edges) + 1) + share(of, edges)
    assigns = _TOKEN_BYTES[data[words.start]] == 2
    return np.where(assigns, 100_000 + data[words.start].astype(int), shape)


def _features(texts: Texts, words: Words, hide_words: bool = False) -> np.ndarray:
    """Slots of each token's features."""
    data = texts.data
    shape = _shapes(data, words).astype(np.uint64)
    names = words.hash if not hide_words else np.zeros_like(words.hash)

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        """Each token's neighbour's value, or 1 where the text ends."""
        moved = np.roll(values, -step)
        same = np.roll(words.text, -step) == words.text
        same[len(same) - step if step > 0 else 0 : len(same) if step > 0 else -step] = False
        return np.where(same, moved, np.uint64(1))

    # The kind of file: how much of it is signs and digits, and how long its lines are.
    n = np.maximum(np.diff(texts.offsets), 1)
    signs, lines = (np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[texts.offsets]) for x in ((data < 65) & (data != 32), data == 10))
    file = np.searchsorted([0.02, 0.05, 0.1, 0.2], signs / n) * 5 + np.searchsorted([0.002, 0.01, 0.02, 0.05], lines / n)
    before = np.concatenate(([0], data)).astype(np.uint64)[words.start]
    after = np.concatenate((data, [0])).astype(np.uint64)[words.end]
    wide = np.uint64(1 << 20)
    made = [shape, names, beside(names, -1), beside(names, 1), beside(names, -2), shape * wide + beside(shape, -1),
            shape * wide + beside(shape, 1), shape * wide + beside(shape, -2), before * np.uint64(256) + after,
            shape * wide + file[words.text].astype(np.uint64)]
    return np.stack([mixed(mixed(x + np.uint64(i)) + np.uint64(i)) % np.uint64(SLOTS) for i, x in enumerate(made)], 1).astype(np.int64)


def _lines(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First token and length of each line or sentence, longest first."""
    n = len(words.start)
    breaks = np.concatenate(([0], np.cumsum(data == 10, dtype=np.int32)))
    begins = np.ones(n + 1, bool)
    last = data[words.end[:-1] - 1]
    begins[1:n] = (breaks[words.start[1:]] != breaks[words.end[:-1]]) | np.isin(last, [33, 46, 63])
    begins[words.bounds] = True
    first = np.flatnonzero(begins)
    first, size = first[:-1], np.diff(first)
    order = np.argsort(-size, kind="stable")
    return first[order], size[order]


def viterbi(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The likeliest tags of all lines, which must be sorted by falling size. Nothing is inside a secret that hasn't begun."""
    step = transitions.copy()
    step[OUTSIDE, INSIDE] = -np.inf
    best, back = scores.copy(), np.zeros(scores.shape, np.int8)
    best[first, INSIDE] = -np.inf
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
    for t, n in enumerate(active[1:], 1):
        at = first[:n] + t
        ways = best[at - 1][:, :, None] + step
        back[at] = ways.argmax(1)
        best[at] += ways.max(1)
    tags = np.zeros(len(scores), np.int8)
    ends = first + size - 1
    tags[ends] = best[ends].argmax(1)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        tags[at - 1] = back[at, tags[at]]
    return tags


def _gold(words: Words, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Tags of the tokens by the patterns' matches."""
    tags = np.full(len(words.start), OUTSIDE)
    last = 0
    for start, end, _ in spans:
        a, b = np.searchsorted(words.end, start, "right"), np.searchsorted(words.start, end)
        tags[max(a, last) : b] = INSIDE
        if a >= last:
            tags[a : a + 1] = BEGIN
        last = max(last, b)
    return tags


def fit(texts: list[str]) -> Tagger:
    """A tagger that has learned from the patterns' matches, by stochastic gradient descent on their likelihood.

    Every other pass hides the words themselves, so shapes and surroundings have to tell secrets too.
    """
    column = pa.array([texts[i] for i in np.random.default_rng(0).permutation(len(texts))], pa.string())
    weights, transitions = np.zeros((SLOTS, 3)), np.zeros((3, 3))
    squares, steps = np.full((SLOTS, 3), 1e-2), np.full((3, 3), 1e-2)
    for epoch in range(EPOCHS):
        for block in blocks(column, 1 << 15):
            words = words_of(block, _TOKEN_BYTES)
            if not len(words.start):
                continue
            data = block.data.tobytes()
            spans = [span for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()) for span in pattern_spans(data, a, b)]
            gold, slots = _gold(words, spans), _features(block, words, hide_words=epoch % 2 == 0)
            first, size = _lines(block.data, words)
            expected = np.zeros((3, 3))
            error = marginals(weights[slots].sum(1), transitions, first, size, expected)
            error[np.arange(len(gold)), gold] -= 1
            follows = np.ones(len(gold), bool)
            follows[first] = False
            at = np.flatnonzero(follows)
            np.subtract.at(expected, (gold[at - 1], gold[at]), 1)
            used, place = np.unique(slots, return_inverse=True)
            parts, place = np.repeat(error, slots.shape[1], 0), place.ravel()
            change = np.stack([np.bincount(place, parts[:, i], len(used)) for i in range(3)], 1) + RIDGE * weights[used]
            squares[used] += change**2
            weights[used] -= RATE * change / np.sqrt(squares[used])
            expected = expected + RIDGE * transitions
            steps += expected**2
            transitions -= RATE * expected / np.sqrt(steps)
    return Tagger(weights.astype(np.float32), transitions)


def train(documents: DataFrame, key: str = "doc_id", column: str = "text", sample: int = SAMPLE) -> Tagger | None:
    """A tagger that learns from about `sample` documents with a secret by the patterns and as many without.

    Only texts of up to `LONGEST` characters are drawn, by their key and text,
    and one task fits the tagger. None if no document has such a secret.
    """
    likely = "|".join((f"(?i:{_ASSIGN})", *(PATTERNS[kind].pattern.decode() for kind in ("access", "hex"))))
    short = (documents.select(F.col(key).alias("key"), F.col(column).alias("text")).where(F.length("text") <= LONGEST)
             .withColumn("secret", F.col("text").rlike(likely)))
    counts = {row.secret: row["count"] for row in short.groupBy("secret").count().collect()}
    if not counts.get(True):
        return None
    share = F.when(F.col("secret"), sample / counts[True]).otherwise(sample / counts.get(False, 1))
    drawn = short.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < share * (1 << 30))

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = fit(sorted(text for batch in batches for text in batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([tagger.weights.tobytes()]), pa.array([tagger.transitions.tobytes()])], names=["weights", "transitions"])

    row = drawn.select("text").limit(4 * sample).coalesce(1).mapInArrow(fit_rows, "weights binary, transitions binary").first()
    return Tagger(np.frombuffer(row.weights, np.float32).reshape(SLOTS, 3), np.frombuffer(row.transitions).reshape(3, 3))


def _tagged_spans(tagger: Tagger, texts: Texts) -> list[tuple[int, int]]:
    """Start and end of the secrets that the tagger sees, in order."""
    words = words_of(texts, _TOKEN_BYTES)
    if not len(words.start):
        return []
    slots = _features(texts, words)
    scores = sum(tagger.weights[slots[:, i]] for i in range(slots.shape[1]))
    tags = viterbi(scores.astype(float), tagger.transitions, *_lines(texts.data, words))
    begins = np.flatnonzero(tags == BEGIN)
    others = np.append(np.flatnonzero(tags != INSIDE), len(tags))
    ends = others[np.searchsorted(others, begins, "right")]
    return list(zip(words.start[begins].tolist(), words.end[ends - 1].tolist()))


def find_secrets(documents: DataFrame, tagger: Tagger | None, keep: list[str], column: str = "text") -> DataFrame:
    """The columns to keep, then each document's secrets as `spans`: kind, start and end, in order.

    Places count characters (code points), and the end is the place behind the
    last one. Kinds are those of `PATTERNS`, whose matches may overlap those of
    other kinds, and `tagged` for secrets that only the tagger sees, which
    overlap no match. Null and empty texts have none. Without a tagger, only
    patterns count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind_of_span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def apply(column: pa.Array) -> list[pa.Array]:
        made = []
        for block in blocks(column):
            data, offsets = block.data.tobytes(), block.offsets.tolist()
            found = [pattern_spans(data, a, b) for a, b in zip(offsets[:-1], offsets[1:])]
            if shared.value:
                for start, end in _tagged_spans(shared.value, block):
                    text = int(np.searchsorted(block.offsets, start, "right")) - 1
                    if all(end <= a or b <= start for a, b, _ in found[text]):
                        found[text].append((start, end, len(PATTERNS)))
            characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            made.append(pa.array([[{"kind": KINDS[kind], "start": int(characters[a] - characters[first]), "end": int(characters[b] - characters[first])}
                                   for a, b, kind in sorted(spans, key=lambda span: (span[0], span[2]))]
                                  for spans, first in zip(found, offsets)], pa.list_(kind_of_span)))
        return [stacked(made, pa.list_(kind_of_span))]

    return map_column(documents, keep, column, apply, "spans array<struct<kind: string, start: bigint, end: bigint>>")
