"""Tables of bits that tell which hashes may occur. Their size is fixed, so every task can have one.

When a table fills up, more hashes pass that needn't; none is ever missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a slot number: 8 MB for a table.
TABLE_BITS = 26


def is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's slot is set, which its leading bits name."""
    slots = (hashes >> np.uint64(64 - (len(table) * 8).bit_length() + 1)).astype(np.int64)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def bit_table(rows: DataFrame, column: str, bits: int = TABLE_BITS) -> np.ndarray:
    """A table with the slots of the column's 64-bit hashes set. The driver gets no more than the table."""
    slot = F.shiftrightunsigned(column, 64 - bits) + 1
    maps = rows.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in maps.collect():
        table[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table
