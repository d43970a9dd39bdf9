"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Shingles are ordered from rare to frequent. Two similar documents miss few of
each other's shingles, so they must share some of their first ones: it is
enough to index a prefix. Shingles that occur once match nothing and are not
indexed. Rare shingles are indexed one by one. Frequent ones are indexed in
pairs, from a prefix long enough that similar documents share a pair: frequent
shingles are dealt into classes, and a class of which one document has e in its
prefix shares a pair unless e - 1 of them are missing.

Documents that share an index entry are candidates. In a group around one
entry, all are first compared with one of them. In groups that this leaves in
several parts, all pairs are compared by sketches: bit maps of a tenth of the
size that can't differ in more bits than the sets in shingles. Only pairs whose
sketches are close enough are then compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.llm.batches import lists, map_column, stacked
from cartwheel.llm.bits import TABLE_BITS, bit_table, is_set
from cartwheel.llm.words import SPACED, Texts, blocks, mixed, shingles, words_of
from cartwheel.operators.components import connected_components

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE, PERCENT = 5, 75

#: Documents that have a shingle from which on it counts as frequent.
FREQUENT = 64

#: Bits of the number of parts in which shingles are counted.
PART_BITS = 14

#: Documents with fewer shingles than two to this power index frequent shingles one by one.
PAIR_LEVEL = 6

#: Times that groups are compared with one of their documents, each time another, before all pairs are.
ROUNDS = 1

#: Largest groups of a document that are then compared as a whole, and documents in a block of them.
WHOLE_GROUPS, BLOCK = 8, 2048

#: Bytes of sketches that are unpacked at once.
SKETCH_BYTES = 256

#: Shingles that a task gathers before it passes their counts on.
GATHERED = 8_000_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's range of them.

    A text of fewer words than a shingle, but not none, has its whole word sequence as one.
    """
    words = words_of(texts, SPACED)
    values, whole = shingles(words, size)
    values, text = values[whole], words.text[whole]
    counts = np.diff(words.bounds)
    for short in range(1, size):
        at = words.bounds[:-1][counts == short]
        if len(at):
            values = np.concatenate((values, mixed(shingles(words, short)[0][at] + np.uint64(short))))
            text = np.concatenate((text, words.text[at]))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _count_shingles(texts: DataFrame, first: Broadcast, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the shingles that two different texts have at least, and of those that `FREQUENT` have at least.

    `texts` has each text and its row's hash, which `first` knows if the row stands for all copies of the text.
    """
    low = 64 - PART_BITS - 24

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            values = np.repeat(values, np.minimum(counts, FREQUENT))
            parts = (values >> np.uint64(64 - PART_BITS)).astype(np.int32)
            ends = np.searchsorted(parts, np.arange((1 << PART_BITS) + 1)).astype(np.int32) * 3
            # Behind the part's number, three more bytes tell shingles apart well enough.
            rest = np.ascontiguousarray((values >> np.uint64(low)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
            blobs = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(rest)])
            made = pa.RecordBatch.from_arrays([pa.array(np.arange(len(ends) - 1, dtype=np.int32)), blobs], names=["part", "ids"])
            return made.filter(pa.array(np.diff(ends) > 0))

        held: list[np.ndarray] = []
        for batch in batches:
            chosen = is_set(first.value, batch.column(1).to_numpy().view(np.uint64))
            for block in blocks(batch.column(0).filter(pa.array(chosen))):
                held.append(shingle_sets(block, size)[0])
                if sum(map(len, held)) >= GATHERED:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    width = 1 << (TABLE_BITS - PART_BITS)

    def mark(group: pa.Table) -> pa.Table:
        held = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in group["ids"]]).reshape(-1, 3)
        ids = np.pad(held, ((0, 0), (0, 1))).view("<u4").ravel()
        ids, counts = np.unique(ids, return_counts=True)
        slots = (ids >> np.uint32(24 - (TABLE_BITS - PART_BITS))).astype(np.int64)
        tables = []
        for least in (2, FREQUENT):
            table = np.zeros(width, bool)
            table[slots[counts >= least]] = True
            tables.append(np.packbits(table, bitorder="little").tobytes())
        return pa.table({"part": group["part"].slice(0, 1), "shared": [tables[0]], "frequent": [tables[1]]})

    parts = (texts.mapInArrow(gather, "part int, ids binary")
             .groupBy("part").applyInArrow(mark, "part int, shared binary, frequent binary"))
    shared, frequent = (np.zeros((1 << TABLE_BITS) // 8, np.uint8) for _ in range(2))
    # At most two tables of fixed size.
    for row in parts.collect():
        at = row.part * width // 8
        shared[at : at + width // 8] = np.frombuffer(row.shared, np.uint8)
        frequent[at : at + width // 8] = np.frombuffer(row.frequent, np.uint8)
    return shared, frequent


def _pairs(values: np.ndarray, level: int, need: int) -> np.ndarray:
    """Index entries for pairs of a class from the shortest prefix of `values` that can't lose them all to `need` - 1 misses."""
    classes = (mixed(values + np.uint64(level)) % np.uint64(1 << (level - 3))).astype(np.int64)
    order = np.argsort(classes, kind="stable")
    later = np.zeros(len(values), bool)
    later[order[1:]] = classes[order[1:]] == classes[order[:-1]]
    end = int(np.searchsorted(np.cumsum(later), need)) + 1
    order = order[order < end]
    values, classes = values[order], classes[order]
    made = []
    for gap in range(1, len(values)):
        same = classes[gap:] == classes[:-gap]
        if not same.any():
            break
        made.append(mixed(values[:-gap][same] * np.uint64(3) + values[gap:][same]))
    return np.concatenate(made) if made else values[:0]


def index_entries(values: np.ndarray, shared: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a document: any document at least `percent` similar has one of them too.

    `values` are its sorted distinct shingles; the masks say which ones other
    documents may have and which ones are frequent.
    """
    n = len(values)
    need = n - -(-percent * n // 100) + 1 - int(np.count_nonzero(~shared))
    if need <= 0:
        return values[:0]
    rare = values[shared & ~frequent]
    if len(rare) >= need:
        return rare[:need]
    often, need = values[shared & frequent], need - len(rare)
    entries = [rare]
    levels = {(-(-percent * n // 100)).bit_length() - 1, n.bit_length() - 1, (100 * n // percent).bit_length() - 1}
    if min(levels) < PAIR_LEVEL:
        entries.append(often[:need])
    entries += [_pairs(often, level, need) for level in levels if level >= PAIR_LEVEL]
    return np.unique(np.concatenate(entries))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough; very many may have the same b.

    Only the sets needed for b are shuffled, in a join whose hot keys Spark can split.
    """
    pairs = pairs.transform(stored)
    for_b = (sets.join(pairs.select(F.col("b").alias("set")).distinct(), "set")
             .select(F.col("set").alias("b"), F.col("n_shingles").alias("n_b"), F.col("shingles").alias("set_b")))
    for_a = sets.select(F.col("set").alias("a"), F.col("n_shingles").alias("n_a"), F.col("shingles").alias("set_a"))
    pairs = pairs.join(for_b, "b").join(for_a, "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _met_at_centre(groups: DataFrame, turn: int) -> DataFrame:
    """Each set of a group with one chosen set of that group, which many groups share; another one each turn."""
    order = F.xxhash64("set", F.lit(turn)).alias("order")
    centre = groups.groupBy("entry").agg(F.min(F.struct(order, "set", "n_shingles", "component")).alias("centre"))
    return groups.join(centre, "entry").select(
        "set", "n_shingles", "component", F.col("centre.set").alias("other"),
        F.col("centre.n_shingles").alias("other_n"), F.col("centre.component").alias("other_component"))


def sketch(values: np.ndarray) -> bytes:
    """Which slots an odd number of a set's shingles fall into, as bits.

    Two sets differ in at least as many shingles as their sketches do in bits.
    There are four to eight slots for each shingle, a power of two.
    """
    slots = 4 << max(int(len(values) - 1).bit_length(), 1)
    return np.packbits(np.bincount((mixed(values) & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).tobytes()


def _differing_bits(sketches: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers of bits in which the chosen rows differ from each row."""
    differing = np.zeros((len(rows), len(sketches)), np.float32)
    for start in range(0, sketches.shape[1], SKETCH_BYTES):
        bits = np.unpackbits(sketches[:, start : start + SKETCH_BYTES], axis=1).astype(np.float32)
        ones = bits.sum(1)
        differing += ones[rows, None] + ones - 2 * (bits[rows] @ bits.T)
    return differing


def _close_pairs(percent: int, nearest: bool):
    def compare(group: pa.Table) -> pa.Table:
        """Pairs of different components that may be similar by their sketches; for each set only the nearest, if so chosen."""
        node, component, n = (group[name].to_numpy() for name in ("set", "component", "n_shingles"))
        sketches = [np.frombuffer(x.as_buffer(), np.uint8) for x in group["sketch"]]
        length = np.array([len(x) for x in sketches])
        names, inverse, counts = np.unique(component, return_inverse=True, return_counts=True)
        outside = inverse != counts.argmax()
        found = []
        for size in np.unique(length) if len(names) > 1 else ():
            # Larger sketches are folded to this size, up to those of the largest sets that can be similar.
            at = np.flatnonzero((length >= size) & (length * percent <= 200 * size))
            rows = np.flatnonzero(outside[at])
            folded = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, size)) for i in at])
            differing, total = _differing_bits(folded, rows), n[at][rows, None] + n[at]
            close = (100 + percent) * differing <= (100 - percent) * total
            close &= component[at][rows, None] != component[at]
            close &= (length[at][rows, None] == size) | (length[at] == size)
            a, b = np.nonzero(close)
            found.append((at[rows[a]], at[b], differing[a, b] / total[a, b]))
        a, b, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        if nearest:
            order = np.lexsort((node[b], distance, a))
            a, b = a[order], b[order]
            first = np.diff(a, prepend=-1) != 0
            a, b = a[first], b[first]
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})
    return compare


def _close_in_groups(chosen: DataFrame, components: DataFrame, sets: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of sets in different components that share a chosen group and may be similar."""
    now = chosen.join(components, chosen["set"] == components["id"], "left").select(chosen["*"], F.coalesce("component", "set").alias("component"))
    # A group is split into blocks, and each task compares two of them.
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("set"), parts).cast("int"), F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = (now.select("set", "component", "entry", own.alias("own"), other.alias("other"))
             .select("set", "component", "entry", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column")))
    return (dealt.join(sets.select("set", "n_shingles", "sketch"), "set").groupBy("entry", "row", "column")
            .applyInArrow(_close_pairs(percent, nearest), "a bigint, b bigint").distinct())


def _strangers(apart: DataFrame, chosen: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that share a group, but none of those chosen. They are few."""
    # In every group, most sets have been compared within one of the chosen groups. The others still meet everyone.
    compared = chosen.groupBy("set").agg(F.collect_set("entry").alias("compared"))
    members = apart.join(compared, "set").join(components, F.col("set") == F.col("id"), "left")
    members = members.select("set", "entry", "n_shingles", "compared", F.coalesce("component", "set").alias("component"))
    usual = (members.select("entry", F.explode("compared").alias("usual")).groupBy("entry", "usual").count()
             .groupBy("entry").agg(F.max_by("usual", F.struct("count", "usual")).alias("usual")))
    strangers = members.join(usual, "entry").where(~F.array_contains("compared", F.col("usual"))).drop("usual")
    strangers = strangers.toDF(*(f"other_{name}" for name in strangers.columns))
    size = F.col("n_shingles"), F.col("other_n_shingles")
    pairs = members.join(strangers, (F.col("entry") == F.col("other_entry")) & (F.col("component") != F.col("other_component"))
                         & (100 * F.least(*size) >= percent * F.greatest(*size)) & ~F.arrays_overlap("compared", "other_compared"))
    return pairs.select(F.least("set", "other_set").alias("a"), F.greatest("set", "other_set").alias("b")).distinct()


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Components of the distinct sets (set, n_shingles, entries, shingles), as (id, component)."""
    entries = sets.select("set", "n_shingles", F.explode("entries").alias("entry"))
    # Similar documents share many entries. Of groups with the same members, one is enough.
    members = entries.groupBy("entry").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("members")).where("n > 1")
    different = members.groupBy("n", "members").agg(F.min("entry").alias("entry")).select("entry")
    entries = entries.join(different, "entry", "left_semi").transform(stored)
    groups, links = entries.withColumn("component", F.col("set")), None
    for turn in range(ROUNDS):
        met = _met_at_centre(groups, turn)
        near = 100 * F.least("other_n", "n_shingles") >= percent * F.greatest("other_n", "n_shingles")
        pairs = (met.where((F.col("component") != F.col("other_component")) & near)
                 .select(F.col("set").alias("a"), F.col("other").alias("b")).distinct())
        found = _similar(pairs, sets, percent)
        components = connected_components(links.unionByName(found) if links else found)
        # Each set's link to its component says as much as all links so far.
        links = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = (entries.join(components, entries["set"] == components["id"], "left")
                  .select(entries["*"], F.coalesce("component", "set").alias("component")))
    # Of the groups that still hold several components, each set's largest are compared as a whole.
    sizes = groups.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
    apart = groups.drop("component").join(sizes.where("x < y").select("entry", "size"), "entry").transform(stored)
    largest = Window.partitionBy("set").orderBy(F.desc("size"), "entry")
    chosen = apart.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= WHOLE_GROUPS).select("set", "entry", "size").transform(stored)
    # Links to the nearest sets join most of what belongs together, which leaves few pairs.
    components = connected_components(links.unionByName(_similar(_close_in_groups(chosen, components, sets, percent, True), sets, percent)))
    links = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    pairs = _close_in_groups(chosen, components, sets, percent, False).unionByName(_strangers(apart, chosen, components, percent)).distinct()
    return connected_components(links.unionByName(_similar(pairs, sets, percent)))


def similar_documents(documents: DataFrame, key: str = "doc_id", column: str = "text",
                      size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every document with its number of distinct shingles and the component it belongs to.

    Returns the key, `n_shingles` and `component_id`, the smallest key that
    links reach. White space separates words, and A-Z count as a-z. A text of
    fewer words than a shingle has one shingle, all its words. Null and empty
    texts have none, link with nothing and keep their own key. Rows that share
    a key are compared each by its own text. Null keys are left out of the
    smallest key, so a component of null keys alone is null.
    """
    context = documents.sparkSession.sparkContext
    row = F.xxhash64(key, column)
    # One row stands for all copies of a text; the others only get its set's name.
    first = context.broadcast(bit_table(documents.groupBy(F.xxhash64(column)).agg(F.min(row).alias("first")), "first"))
    tables = context.broadcast(_count_shingles(documents.select(column, row), first, size))

    def describe(rows: pa.StructArray) -> list[pa.Array]:
        column, row = rows.flatten()
        chosen = is_set(first.value, row.to_numpy().view(np.uint64))
        counts, names, entries, sets, sketches = [], [], [], [], []
        for block in blocks(column):
            values, bounds = shingle_sets(block, size)
            shared, frequent = (is_set(table, values) for table in tables.value)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(values))))
            n = np.diff(bounds)
            found = [index_entries(values[a:b], shared[a:b], frequent[a:b], percent) if x else values[:0]
                     for a, b, x in zip(bounds[:-1], bounds[1:], chosen[block.first :])]
            indexed = np.array([len(x) > 0 for x in found])
            counts.append(pa.array(n))
            names.append(pa.array(mixed(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)).view(np.int64)))
            entries.append(lists(np.concatenate(found).view(np.int64), np.concatenate(([0], np.cumsum([len(x) for x in found])))))
            # Shingles that no other document has can't be in common.
            compared = shared & np.repeat(indexed, n)
            sets.append(lists(values[compared].view(np.int64), np.concatenate(([0], np.cumsum(compared)))[bounds]))
            sketches.append(pa.array([sketch(values[a:b]) if x else None for a, b, x in zip(bounds[:-1], bounds[1:], indexed)], pa.binary()))
        return [stacked(counts, pa.int64()), stacked(names, pa.int64()),
                stacked(entries, pa.list_(pa.int64())), stacked(sets, pa.list_(pa.int64())), stacked(sketches, pa.binary())]

    described = map_column(documents.select(F.col(key).alias("key"), F.struct(F.col(column).alias("text"), row.alias("row")).alias("row")), ["key"], "row", describe,
                           "n_shingles bigint, set bigint, entries array<bigint>, shingles array<bigint>, sketch binary")
    # Equal sets are compared once. The sets stay where they are, dealt out by their name, for all joins; lost ones are made again.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = (described.where("size(entries) > 0").drop("key").repartition(parts, "set").dropDuplicates(["set"])
            .persist(StorageLevel.MEMORY_AND_DISK))
    components = _linked_sets(sets, percent)
    sets.unpersist()
    placed = (described.select("key", "n_shingles", "set").transform(stored).join(components, F.col("set") == F.col("id"), "left")
              .select("key", "n_shingles", F.coalesce("component", "set").alias("component")))
    least = placed.where("n_shingles > 0").groupBy("component").agg(F.min("key").alias("component_id"))
    return (placed.join(least, "component", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")))
