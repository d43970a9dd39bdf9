"""Frequent ways through the shop's categories before a purchase."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.functions.derived import is_type

STEP_TYPES = ["view", "add_to_cart"]


def buying_journeys(events: DataFrame, current_products: DataFrame) -> DataFrame:
    """Each session with a purchase and its ``steps`` before the first one, in order.

    A step is a view or cart event, written as its type and the current
    category of its product; events without a category are left out. Sessions
    without a step keep an empty list.
    """
    placed = events.where("session_id is not null").select("session_id", "event_type", "product_id", F.struct("event_timestamp", "event_id").alias("at"))
    bought = placed.where(is_type("event_type", "purchase")).groupBy("session_id").agg(F.min("at").alias("bought")).transform(stored)
    category = current_products.where("category_id is not null").select("product_id", "category_id")
    steps = (placed.where(F.col("event_type").isin(STEP_TYPES)).join(bought, "session_id").where("at < bought").join(category, "product_id")
             .select("session_id", F.struct("at", F.concat_ws(" ", "event_type", "category_id").alias("step")).alias("placed")))
    listed = steps.groupBy("session_id").agg(F.sort_array(F.collect_list("placed"))["step"].alias("steps"))
    return bought.select("session_id").join(listed, "session_id", "left").withColumn("steps", F.coalesce("steps", F.array().cast("array<string>")))


def frequent_paths(journeys: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Paths of any length that at least this share of the journeys contain.

    A journey contains a path if its steps include the path's in that order,
    with or without others between. Paths grow step by step over the journeys
    that contain their beginning, on the whole cluster.
    """
    from pyspark.ml.fpm import PrefixSpan
    sequences = journeys.select(F.transform("steps", lambda step: F.array(step)).alias("sequence")).transform(stored)
    total = sequences.count()
    if not total:
        return journeys.sparkSession.createDataFrame([], "path string, steps int, sessions bigint, share double")
    # Half a journey less than needed, as a share times a count may come out a little too large.
    least = max(math.ceil(total * least_share - 1e-9), 1) - 0.5
    found = PrefixSpan(minSupport=least / total, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    steps = F.flatten("sequence")
    return found.select(F.array_join(steps, " > ").alias("path"), F.size(steps).alias("steps"), F.col("freq").alias("sessions"),
                        (F.col("freq") / F.lit(total)).alias("share"))
