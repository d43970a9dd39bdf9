"""Whitening of embeddings: their main directions, each scaled to variance 1.

Tasks reduce their centred rows to a triangle by blockwise QR, and triangles to
one. Its singular values and right singular vectors are the spread and the
directions of all rows. Covariances are never formed, so small directions keep
their accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartwheel.llm.singular_values import principal_axes

#: Components returned for each embedding.
COMPONENTS = 32

#: Entries are counted in whole steps of 1 / SCALE, from an offset that keeps them positive.
SCALE, OFFSET = 64, 1_000_000

#: Tasks that merge the triangles of all others, before the driver merges theirs.
MERGERS = 32

#: Rows of a block that is reduced at once.
BLOCK_ROWS = 4096


def _steps(column: pa.Array) -> np.ndarray:
    """The vectors in whole steps, one a row."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return (np.floor(SCALE * values).astype(np.int64) + OFFSET).reshape(len(column), -1)


def _reduced(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The triangle R with R'R = X'X for all the blocks' rows X."""
    triangle = np.zeros((width, width))
    for block in blocks:
        for start in range(0, len(block), BLOCK_ROWS):
            triangle = np.linalg.qr(np.concatenate((triangle, block[start : start + BLOCK_ROWS])), mode="r")
    return triangle


def _triangle(vectors: DataFrame, rows_of: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """The triangle of the rows that `rows_of` makes of all vectors. The driver gets at most `MERGERS` triangles."""
    def packed(triangle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()])], names=["triangle"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(_reduced((rows_of(batch.column(0)) for batch in batches if batch.num_rows), width))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(_reduced((np.frombuffer(x.as_buffer()).reshape(width, width) for batch in batches for x in batch.column(0)), width))

    merged = vectors.select("vector").mapInArrow(reduce, "triangle binary").repartition(MERGERS).mapInArrow(merge, "triangle binary")
    return _reduced((np.frombuffer(row.triangle).reshape(width, width) for row in merged.collect()), width)


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, and none that is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def whiten(embeddings: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable embedding's coordinates in the main directions of all, each with mean 0 and variance 1.

    Entries c count as floor(64 c). Returns a row for each embedding and
    component, from the widest direction on: the key, `component` from 1, `n`
    (embeddings in all), `deviation` (sum over the dimensions of the squares of
    n times the entry less the sum of all; exact, null if beyond 64 bits),
    `whitened`, `explained` (the component's share of the variance) and
    `identity_error` (how far the covariance of `whitened` is from the identity
    at most, measured).

    Embeddings that are null or empty, or hold null or non-finite entries, are
    left out, and so are those of another length than most. Equal rows and rows
    that share a key all count. Directions without variance can't be whitened
    and have no rows. Entries should be below a million million in size.
    """
    rows = embeddings.select(F.col(key).alias("key"), F.col(column).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = StructType([StructField("key", rows.schema["key"].dataType),
                         *StructType.fromDDL("component int, deviation bigint, whitened double")])
    if lengths is None:
        return _named(embeddings.sparkSession.createDataFrame([], schema), key, 0, np.zeros(1), 0.0)
    width, n = lengths
    rows = rows.where(F.size("vector") == width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_steps(batch.column(0)).sum(0) for batch in batches if batch.num_rows), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["place", "total"])

    sums = np.zeros(width, np.int64)
    for row in rows.select("vector").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row.place] = row.total
    # Whole parts of the means come off first, so that the rest is exact to the last digits.
    whole, rest = sums // n, sums % n

    def centred(vectors: pa.Array) -> np.ndarray:
        return (_steps(vectors) - whole) - rest / n

    values, axes = principal_axes(_triangle(rows, centred, width), components)
    k = axes.shape[1]
    scaled = axes / np.sqrt(values[:k] / n)
    spread = _triangle(rows, lambda vectors: centred(vectors) @ scaled, k) if k else np.zeros((0, 0))
    error = float(np.abs(spread.T @ spread / n - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if k else 0, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                away = n * (_steps(part.column(1)) - whole) - rest
                large = (away.astype(float) ** 2).sum(1) >= 2.0**63
                places = np.repeat(np.arange(part.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(places)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                     pa.array((away**2).sum(1)[places], mask=large[places]), pa.array((centred(part.column(1)) @ scaled).ravel())],
                    names=schema.names)

    return _named(rows.mapInArrow(project, schema), key, n, values[: max(k, 1)] / (values.sum() or 1), error)


def _named(projected: DataFrame, key: str, n: int, shares: np.ndarray, error: float) -> DataFrame:
    share = F.element_at(F.array(*(F.lit(float(x)) for x in shares)), F.col("component"))
    return projected.select(F.col("key").alias(key), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                            share.alias("explained"), F.lit(error).alias("identity_error"))
