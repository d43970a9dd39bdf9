"""Mixing of sources to target weights by proportionate fair scheduling.

Each source deals its documents out in blocks. The k-th block of a source with
weight w may not come before slot floor(k / w) and must come before slot
ceil((k + 1) / w); of the blocks that may come, the one with the earliest
deadline comes next. So at every point of the mix, each source that still has
documents is less than one block away from its weight.

Weights are whole parts of a period, whose schedule repeats. Only one period
is laid out beforehand; each document then works out its own place from its
rank within its source.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents in a block.
BLOCK = 16

#: Slots of the repeated schedule; weights are rounded to its parts.
PERIOD = 10_000

#: Parts into which each source is split to rank its documents.
RANK_PARTS = 1024

#: Weights without a target: shares of documents to this power, which lifts small sources.
SMOOTHING = 0.7


def whole_parts(weights: list[float], period: int = PERIOD) -> list[int]:
    """Weights as whole numbers that sum to the period, each at least 1, by largest remainders."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources don't fit a period of {period} slots; group them or choose a longer one")
    if any(not w > 0 for w in weights):
        raise ValueError("weights must be above 0")
    free, total = period - len(weights), sum(weights)
    exact = [free * w / total for w in weights]
    parts = [int(x) for x in exact]
    for i in sorted(range(len(weights)), key=lambda i: parts[i] - exact[i])[: free - sum(parts)]:
        parts[i] += 1
    return [x + 1 for x in parts]


def one_period(parts: list[int]) -> list[list[int]]:
    """Slots of each source's blocks in one period, earliest deadline first among the released blocks."""
    period = sum(parts)
    released: list[list[tuple[int, int]]] = [[] for _ in range(period)]
    for source, n in enumerate(parts):
        for k in range(n):
            released[k * period // n].append((-(-(k + 1) * period // n), source))
    slots: list[list[int]] = [[] for _ in parts]
    waiting: list[tuple[int, int]] = []
    for slot in range(period):
        for block in released[slot]:
            heapq.heappush(waiting, block)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                key: str = "doc_id", block: int = BLOCK, period: int = PERIOD) -> DataFrame:
    """All documents in mixed order, with `mix_position` (unique, ascending) and `mix_balanced`.

    `weights` names the target weight of each source; they need not sum to 1.
    By default, a source weighs its number of documents to the power
    `SMOOTHING`. Every document comes exactly once, in random but repeatable
    order within its source. A source that has run out leaves its slots empty;
    `mix_balanced` is true before the first one does, where all weights hold.
    A null source is a source of its own. A source without a weight raises
    ValueError, as do more sources than slots in a period. An empty table gives
    an empty mix. Columns that already have the added names are replaced.
    """
    spark = documents.sparkSession
    counts = {row[0]: row[1] for row in documents.groupBy(source).count().limit(period + 1).collect()}
    if weights is None:
        weights = {name: n**SMOOTHING for name, n in counts.items()}
    if missing := [name for name in counts if name not in weights]:
        raise ValueError(f"no weight for sources {missing[:5]}")
    names = sorted(counts, key=lambda name: (name is None, name))
    parts = whole_parts([weights[name] for name in names], period) if names else []
    slots = one_period(parts)
    full = min((-(-counts[name] // block) // n * period + own[-(-counts[name] // block) % n]
                for name, n, own in zip(names, parts, slots)), default=0)
    numbers = spark.createDataFrame([(name, i) for i, name in enumerate(names)],
                                    f"name {documents.schema[source].dataType.simpleString()}, number int")
    schedule = spark.createDataFrame(list(enumerate(slots)), "number int, slots array<int>")

    # Rank of each document in its source: its rank in one of many parts, and the sizes of the parts before.
    # Ranking and the join share one shuffle of the documents. Both broadcast tables have at most `period` numbers.
    dealt = (documents.select(F.struct("*").alias("document"), F.col(source).alias("source"), F.col(key).alias("key"),
                              F.pmod(F.xxhash64(key), F.lit(RANK_PARTS)).alias("part"))
             .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))))
    sizes = dealt.groupBy("number", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.select("number", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
              .join(F.broadcast(schedule), "number"))
    within = Window.partitionBy("number", "part").orderBy(F.xxhash64("key", F.lit(1)), "key")
    placed = dealt.withColumn("row", F.row_number().over(within) - 1).join(starts, ["number", "part"])
    rank, n = F.col("start") + F.col("row"), F.size("slots")
    turn = F.floor(rank / block)
    slot = F.floor(turn / n) * period + F.element_at("slots", (turn % n + 1).cast("int"))
    kept = [F.col("document")[name].alias(name) for name in documents.columns if name not in ("mix_position", "mix_balanced")]
    return (placed.withColumn("mix_position", slot * block + rank % block)
            .select(*kept, "mix_position", (F.col("mix_position") < full * block).alias("mix_balanced"))
            .orderBy("mix_position"))
