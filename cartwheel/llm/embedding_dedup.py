"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, by sign flips and fast Hadamard transforms, and
falls into the bucket of the axis direction nearest to it. It is looked up in
its own bucket and in those of the next nearest directions. Vectors that meet
are compared by their exact cosine. With the default settings, two vectors at
the least linked cosine of 0.93 miss each other with a probability below one in
a million; nearer ones meet still more surely.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.llm.batches import map_column
from cartwheel.llm.components import local_roots
from cartwheel.operators.components import connected_components

COSINE = 0.93

#: Independent rotations, and buckets in which a vector is looked up for each.
TABLES, PROBES = 3, 8

#: Directions that name a bucket. Each one more divides buckets by twice the dimension, and asks for more tables.
HASHES = 1

#: Vectors of a bucket that one task compares with as many others; larger buckets are split into such blocks.
BLOCK = 2048


@cache
def _signs(size: int, table: int, turn: int) -> np.ndarray:
    return np.random.default_rng([size, table, turn]).choice([-1.0, 1.0], (3, size))


def _rotated(vectors: np.ndarray, table: int, turn: int) -> np.ndarray:
    n, size = vectors.shape
    for signs in _signs(size, table, turn):
        vectors, width = vectors * signs, 1
        while width < size:
            pairs = vectors.reshape(n, -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            width *= 2
    return vectors / size**1.5


def buckets(vectors: np.ndarray, table: int, probes: int, hashes: int) -> np.ndarray:
    """Buckets of each unit vector, nearest first; the first one is its own."""
    n, dimension = vectors.shape
    size = 1 << max(dimension - 1, 1).bit_length()
    padded = np.zeros((n, size))
    padded[:, :dimension] = vectors
    codes, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1))
    for turn in range(hashes):
        rotated = _rotated(padded, table, turn)
        axes = np.argsort(-np.abs(rotated), 1, kind="stable")[:, :probes]
        along = np.take_along_axis(rotated, axes, 1)
        cost = (np.abs(along[:, :1]) - np.abs(along)) ** 2
        total = (costs[:, :, None] + cost[:, None, :]).reshape(n, -1)
        code = (codes[:, :, None] * 2 * size + (axes * 2 + (along < 0))[:, None, :]).reshape(n, -1)
        best = np.argsort(total, 1, kind="stable")[:, :probes]
        codes, costs = np.take_along_axis(code, best, 1), np.take_along_axis(total, best, 1)
    return codes


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _linker(cosine: float, probes: int, hashes: int):
    def link(group: pa.Table) -> pa.Table:
        """Links within one block: how many other vectors each one is first met by here, and whom it hangs together with."""
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        vectors, table = _unit(group["vector"]), group["bucket_table"][0].as_py()
        asks = group["asks"].to_numpy()
        here, there = np.flatnonzero(~asks), np.flatnonzero(asks)
        links, pairs = np.zeros(len(node), np.int64), [np.zeros((2, 0), np.int64)]
        places = None
        for start in range(0, len(there), 256):
            some = there[start : start + 256]
            i, j = np.nonzero(vectors[here] @ vectors[some].T >= cosine)
            i, j = here[i], some[j]
            i, j = i[node[i] != node[j]], j[node[i] != node[j]]
            if not len(i):
                continue
            pairs.append(np.stack([i, j]))
            if places is None:
                places = [buckets(vectors, t, probes, hashes) for t in range(table + 1)]
            # A pair counts where it meets first: by table, then with the smaller one in its own bucket.
            small, large = np.where(node[i] < node[j], i, j), np.where(node[i] < node[j], j, i)
            met = np.zeros(len(i), bool)
            for t, place in enumerate(places):
                met |= (place[small, :1] == place[large]).any(1) & ((t < table) | (i != small))
                if t < table:
                    met |= (place[large, :1] == place[small]).any(1)
            np.add.at(links, i[~met], copies[j[~met]])
            np.add.at(links, j[~met], copies[i[~met]])
        a, b = np.concatenate(pairs, 1)
        # A vector can stand on both sides of a block.
        _, same = np.unique(node, return_inverse=True)
        first = np.full(same.max() + 1, len(node))
        np.minimum.at(first, same, np.arange(len(node)))
        root = local_roots(len(node), np.concatenate((a, np.arange(len(node)))), np.concatenate((b, first[same])))
        kept = (links > 0) | (root != np.arange(len(node)))
        return pa.table({"node": node[kept], "links": links[kept], "root": node[root][kept]})
    return link


def linked_embeddings(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", label: str = "label",
                      cosine: float = COSINE, tables: int = TABLES, probes: int = PROBES, hashes: int = HASHES,
                      block: int = BLOCK) -> DataFrame:
    """Every vector with its number of links and its component.

    Two vectors are linked if their labels are equal and their cosine is at
    least `cosine`. Returns the key, `n_links` (other rows linked directly) and
    `component_id` (the smallest key that links reach). Vectors that are null,
    empty or zero, or hold null or non-finite components, and vectors without a
    label have no links and keep their own key. Vectors of different lengths
    aren't linked. Equal vectors are linked, and compared with others only once.
    """
    numbers = F.col("vector")
    usable = (F.col("label").isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(column).alias("vector"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    nodes = (rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.xxhash64(F.first("label")).alias("label"), F.count("*").alias("copies")).transform(stored))

    def look_up(column: pa.Array) -> list[pa.Array]:
        sizes = np.diff(column.offsets.to_numpy())
        found = np.zeros((len(column), tables, probes), np.int64)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            unit = _unit(column.take(pa.array(own)))
            for table in range(tables):
                codes = buckets(unit, table, probes, hashes)
                found[own, table] = np.pad(codes, ((0, 0), (0, probes - codes.shape[1])), mode="edge")
        found = pa.ListArray.from_arrays(pa.array(np.arange(0, found[:, :, 0].size + 1, dtype=np.int32) * probes), pa.array(found.ravel()))
        return [pa.ListArray.from_arrays(pa.array(np.arange(0, len(found) + 1, tables, dtype=np.int32)), found)]

    places = (map_column(nodes.withColumn("size", F.size("vector")), ["node", "label", "size"], "vector", look_up, "places array<array<bigint>>")
              .select("node", "label", "size", F.posexplode("places").alias("bucket_table", "codes")))
    bucket = F.xxhash64("label", "size", "bucket_table", "code").alias("bucket")
    own = places.withColumn("code", F.col("codes")[0]).select("node", "bucket_table", bucket, F.lit(False).alias("asks"))
    asked = (places.withColumn("code", F.explode(F.array_distinct("codes")))
             .select("node", "bucket_table", bucket, F.lit(True).alias("asks")))
    met = own.unionByName(asked)
    sizes = met.groupBy("bucket").agg(F.count_if(~F.col("asks")).alias("n_own"), F.count_if("asks").alias("n_asked")).where("n_own > 0 and n_asked > 1")
    # A bucket is a grid of blocks: each of its vectors goes to one row of blocks, each that is looked up to one column.
    spread = lambda n: F.ceil(F.col(n) / block).cast("int")
    dealt = lambda n: F.pmod(F.xxhash64("node"), spread(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), spread(n) - 1)
    grid = (met.join(sizes, "bucket")
            .withColumn("row", F.explode(F.when(F.col("asks"), every("n_own")).otherwise(F.array(dealt("n_own")))))
            .withColumn("column", F.explode(F.when(F.col("asks"), F.array(dealt("n_asked"))).otherwise(every("n_asked"))))
            .drop("n_own", "n_asked"))
    kind = nodes.schema["node"].dataType.simpleString()
    found = (grid.join(nodes.select("node", "vector", "copies"), "node").groupBy("bucket", "row", "column")
             .applyInArrow(_linker(cosine, probes, hashes), f"node {kind}, links bigint, root {kind}").transform(stored))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (nodes.select("node", "copies").join(links, "node", "left")
              .join(components, F.col("node") == F.col("id"), "left")
              .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    joined = rows.select("key", "node").join(placed, "node", "left")
    least = joined.where("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    return joined.join(least, "component", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"))
