"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as (id, component).

    `links` has two columns of ids, `a` and `b`, numbers or text; direction,
    order, repeats and loops don't matter. Ids without a link to another id are
    left out. Each round ties all neighbours of an id to the smallest of them,
    first the larger ones and then the smaller ones, until every id hangs on
    the smallest of its component. Rounds are kept in the checkpoint folder.

    A round shuffles the edges three times and never adds any. Edges of known
    components, each id's to its component, need no further round.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).transform(stored)
    ordered = Window.partitionBy("a").orderBy("b")
    while True:
        ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
        ids = (edges.select(F.explode(ends).alias("end")).groupBy("end.id")
               .agg(F.min("end.other").alias("least"), F.max("end.other").alias("most")))
        # An id is settled if it is smaller than all its neighbours, or has only one.
        if ids.where("least < id and least < most").isEmpty():
            return ids.select("id", F.least("id", "least").alias("component"))
        larger = edges.join(ids, F.col("b") == F.col("id")).select("a", F.least("id", "least").alias("b"))
        smaller = larger.select("a", "b", F.min("b").over(ordered).alias("least"), F.lag("b").over(ordered).alias("before"))
        edges = (smaller.where("before is null or before < b")
                 .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
                 .transform(stored))
