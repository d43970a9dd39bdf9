"""Removal of every byte that a repeated long string covers, by a distributed suffix sort.

Of all suffixes, only those can share `length` bytes with another one whose
neighbourhood is repeated: each stretch of that length contains the gram with
its smallest hash, and equal stretches contain the same one. Suffixes around a
gram that occurs once are left out.

The others are dealt out by that gram. All suffixes around one gram meet in one
partition, so nothing has to be compared across partitions. There they are
sorted by multikey quicksort, one machine word after another, in which only
suffixes that are still equal to a neighbour take part. What is left after
`length` bytes is repeated. Neighbouring suffixes travel as one piece of text,
and equal pieces as one. The gram itself stays behind, as all pieces that are
compared have the same one: equal suffixes have it at the same distance, and the
same bytes on both sides. Around a gram whose pieces are all equal, every suffix
is repeated, and only the pieces' places travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.llm.batches import lists, map_column, stacked
from cartwheel.llm.bits import TABLE_BITS, bit_table, is_set
from cartwheel.llm.words import Texts, blocks, range_hashes, sliding

#: Bytes of a repeated string, and of the grams by which suffixes are picked.
LENGTH, GRAM = 200, 100

#: Bytes of text that a task looks through at once, unless one text has more, and that it sorts at once, unless one gram has.
SEARCHED, SORTED = 512 << 10, 4 << 20


def pieces(texts: Texts, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with a common gram: first suffix, number of suffixes, and place of the gram.

    Every stretch of `length` bytes within a text belongs to one run.
    """
    n, width = len(texts.data), length - gram + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - gram + 1)
    values = range_hashes(texts.data, at, at + gram)
    least = sliding(values, width, np.minimum)
    begins = np.arange(len(least))
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[: len(least)]
    begins = begins[begins + length <= texts.offsets[text + 1]]
    if not len(begins):
        return begins, begins, begins
    # The leftmost smallest gram of each stretch.
    chosen = np.flatnonzero(_minima(values, least, width))
    place = np.searchsorted(chosen, begins)
    wrong = np.flatnonzero(values[chosen[place]] != least[begins])
    while len(wrong):
        place[wrong] += 1
        wrong = wrong[values[chosen[place[wrong]]] != least[begins[wrong]]]
    grams = chosen[place]
    new = np.ones(len(begins), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    return begins[first], np.diff(np.append(first, len(begins))), grams[first]


def _minima(values: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Which values are the smallest of some window."""
    padded = np.zeros(len(values) + width - 1, np.uint64)
    padded[width - 1 : width - 1 + len(least)] = least
    return sliding(padded, width, np.maximum) == values


def around(data: np.ndarray, first: np.ndarray, place: np.ndarray, end: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces from `first` to `end` one after another, each without the gram at its place, and their bounds."""
    start = np.stack((first, place + gram), 1).ravel()
    size = np.stack((place, end), 1).ravel() - start
    bounds = np.concatenate(([0], np.cumsum(size)))
    return data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)], bounds[::2]


def repeated(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes have their first `length` bytes in common with another one of their group, by multikey quicksort."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    left = np.arange(len(suffixes))
    for depth in range(0, max(length, 1), 8):
        # Bytes behind the first `length` don't count.
        behind = 8 * max(depth + 8 - length, 0)
        key = words[suffixes[left] + depth].astype(np.uint64) >> np.uint64(behind) if behind < 64 else np.zeros(len(left), np.uint64)
        order = np.lexsort((key, group))
        left, key, group = left[order], key[order], group[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        alone = new[1:] & new[:-1]
        group = np.cumsum(new[:-1])[~alone]
        left = left[~alone]
        if not len(left):
            break
    result = np.zeros(len(suffixes), bool)
    result[left] = True
    return result


def _sort_suffixes(length: int, gram: int):
    def spans(rows: pa.Table) -> pa.RecordBatch:
        """Repeated stretches of the texts that the pieces come from."""
        texts = rows["piece"].combine_chunks()
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        names, starts = rows["names"].combine_chunks(), rows["starts"].combine_chunks()
        places = np.diff(names.offsets.to_numpy())
        # Equal pieces of several tasks are sorted once.
        _, first, same = np.unique(rows["hash"].to_numpy(), return_index=True, return_inverse=True)
        copies = np.bincount(same, places)
        count = rows["suffixes"].to_numpy()[first]
        owner = np.repeat(np.arange(len(first)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found = copies[owner] > 1
        sorted_here = (rows["differ"].to_numpy()[first])[owner]
        _, number = np.unique(rows["gram"].to_numpy()[first], return_inverse=True)
        distance = rows["before"].to_numpy()[first][owner] - offset
        found[sorted_here] |= repeated(data, (ends[first][owner] + offset)[sorted_here],
                                       (number[owner] * length + distance)[sorted_here], length - gram)
        # Runs of repeated suffixes of a piece, then of every place where it stands.
        begins = found & ~(np.concatenate(([False], found[:-1])) & (offset > 0))
        stops = found & ~(np.concatenate((found[1:], [False])) & (np.concatenate((offset[1:], [0])) > 0))
        run_owner, run_first, run_end = owner[begins], offset[begins], offset[stops] + length
        runs = np.bincount(run_owner, minlength=len(first))
        member = np.repeat(same, places)
        each = runs[member]
        run = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat((np.cumsum(runs) - runs)[member], each)
        name, start = (np.repeat(x.flatten().to_numpy(), each) for x in (names, starts))
        return pa.RecordBatch.from_arrays([pa.array(name), pa.array(start + run_first[run]), pa.array(start + run_end[run])], names=["name", "first", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.nbytes for x in held) < SORTED or not batch.num_rows:
                continue
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            # The last gram may go on in the next batch.
            whole = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if (grams != grams[-1]).any() else 0
            if whole:
                yield spans(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held and sum(x.num_rows for x in held):
            yield spans(pa.Table.from_batches(held))
    return sort


def remove_repeated_strings(documents: DataFrame, key: str = "doc_id", column: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every document without the bytes that a string of `length` bytes covers which also starts anywhere else.

    Returns the key, `n_bytes` of the UTF-8 text, `n_removed`, `n_spans`
    (maximal removed runs) and `kept`, the other bytes. These are binary, as a
    cut may part a character. Matches lie within documents, and are judged on
    the input. Null counts as empty. A repeated row is another document.
    """
    def grams_of(column: pa.Array) -> list[pa.Array]:
        grams, hashes = [], []
        for block in blocks(column, SEARCHED):
            first, count, place = pieces(block, length, gram)
            bounds = np.searchsorted(first, block.offsets)
            grams.append(lists(range_hashes(block.data, place, place + gram).view(np.int64), bounds))
            hashes.append(lists(range_hashes(block.data, first, first + count + length - 1).view(np.int64), bounds))
        return [stacked(grams, pa.list_(pa.int64())), stacked(hashes, pa.list_(pa.int64()))]

    found = (map_column(documents, [], column, grams_of, "gram array<bigint>, hash array<bigint>")
             .select(F.explode(F.arrays_zip("gram", "hash")).alias("piece")).select("piece.*"))
    repeats = (found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("hash") < F.max("hash")).alias("differ"))
               .where("n > 1").select("gram", "differ").transform(stored))
    several, differing = (documents.sparkSession.sparkContext.broadcast(bit_table(rows, "gram", TABLE_BITS))
                          for rows in (repeats, repeats.where("differ")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for block in blocks(batch.column(1), SEARCHED):
                first, count, place = pieces(block, length, gram)
                values = range_hashes(block.data, place, place + gram)
                kept = is_set(several.value, values)
                first, count, place, values = first[kept], count[kept], place[kept], values[kept]
                if not len(first):
                    continue
                text = np.searchsorted(block.offsets, first, "right") - 1
                order = np.argsort(range_hashes(block.data, first, first + count + length - 1), kind="stable")
                hashes = range_hashes(block.data, first[order], (first + count + length - 1)[order])
                bounds = np.append(np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])), len(order))
                one = order[bounds[:-1]]
                # Pieces that are equal wherever their gram stands need no sorting: the gram names them, and their text stays behind.
                differ = is_set(differing.value, values[one])
                sent = one[differ]
                data, bytes_to = around(block.data, first[sent], place[sent], (first + count + length - 1)[sent], gram)
                ends = bytes_to[np.concatenate(([0], np.cumsum(differ)))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(values[one].view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]),
                    pa.array(differ), pa.array((place - first)[one].astype(np.int32)),
                    pa.array(np.where(differ, hashes[bounds[:-1]], values[one]).view(np.int64)), pa.array(count[one]),
                    lists(names[block.first + text[order]], bounds), lists((first - block.offsets[text])[order], bounds),
                ], names=["gram", "piece", "differ", "before", "hash", "suffixes", "names", "starts"])

    named = documents.select(key, column).withColumn("_name", F.xxhash64(key, column))
    spans = (named.select("_name", column)
             .mapInArrow(cut, "gram bigint, piece binary, differ boolean, before int, hash bigint, suffixes bigint, names array<bigint>, starts array<bigint>")
             .repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_sort_suffixes(length, gram), "name bigint, first bigint, end bigint")
             .groupBy("name").agg(F.collect_set(F.struct("first", "end")).alias("spans")))

    def remove(column: pa.Array) -> list[pa.Array]:
        made = []
        for row in column:
            text, found = row["text"].as_py() or b"", row["spans"]
            runs: list[list[int]] = []
            for span in sorted((x["first"], x["end"]) for x in (found.as_py() or [])):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append([*span])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            made.append((len(text), len(text) - len(kept), len(runs), kept))
        return [pa.array(x, kind) for x, kind in zip(zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]

    pair = F.struct(F.col(column).cast("binary").alias("text"), F.col("spans"))
    return map_column(named.join(spans, named["_name"] == spans["name"], "left").select(F.col(key), pair.alias("_pair")),
                      [key], "_pair", remove, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
