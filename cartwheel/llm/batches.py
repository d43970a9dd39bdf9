"""Functions over a column, applied to one Arrow batch after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_column(rows: DataFrame, keep: Sequence[str], column: str,
               function: Callable[[pa.Array], list[pa.Array]], added: str) -> DataFrame:
    """Each row's columns `keep`, then the columns `added` that `function` makes of `column`.

    `function` gets the column's values of a batch and returns an array for each
    added column, in the same order. Kept columns pass through unchanged, so
    `added` should not repeat their names.
    """
    new = StructType.fromDDL(added)
    schema = StructType([*(rows.schema[name] for name in keep), *new])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = function(batch.column(len(keep)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.names)

    picked = rows.select(*(rows[name] for name in keep), F.col(column).alias("_value"))
    return picked.mapInArrow(apply, schema)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Values as one list for each pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def stacked(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """The parts' values in one array."""
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def sum_over_tasks(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, parts: int = 64) -> np.ndarray:
    """The sum of the arrays of `size` numbers that `make` forms of each task's batches.

    Arrays are cut into parts, which tasks add up one by one, so no task and
    not the driver holds more than a few of them, however many tasks there are.
    """
    edges = np.linspace(0, size, parts + 1).astype(int)
    schema = "part int, sums binary"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = make(batches).astype(np.float32)
        sums = [x.tobytes() for x in np.split(total, edges[1:-1])]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(sums, pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_buffer(), np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                                         names=["part", "sums"])

    result = np.zeros(size)
    for row in rows.mapInArrow(gather, schema).repartition(parts, "part").mapInArrow(add, schema).collect():
        result[edges[row.part] : edges[row.part + 1]] += np.frombuffer(row.sums)
    return result
