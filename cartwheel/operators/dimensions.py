"""Current rows of versioned dimensions and the product hierarchy.

Dimensions keep several versions per key.  The current row is the one with
the newest ``updated_at``; a null ``updated_at`` ranks below every timestamp
and ties go to the larger ``version_id``.  Keys compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import stored

USER_COLUMNS = ["user_id", "user_name", "email", "region_id", "updated_at", "version_id"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category_id", "price", "brand",
                   "updated_at", "version_id"]
SESSION_COLUMNS = ["session_id", "user_id", "start_time", "device_type", "updated_at",
                   "version_id"]
CATEGORY_COLUMNS = ["category_id", "category_name", "parent_category_id"]
REGION_COLUMNS = ["region_id", "country", "state", "city", "postal_code"]


def latest_by_key(df: DataFrame, keys: list[str], order: str = "updated_at",
                  tie_break: str = "version_id") -> DataFrame:
    """Keep exactly one newest row per key.

    ``row_number() == 1`` over the key is planned by Spark as a window group
    limit: each map task keeps only its local newest row per key before the
    shuffle, so the exchange carries at most one row per key and task.
    Applying it to its own output changes nothing and input order is irrelevant.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(),
                                          F.col(tie_break).desc_nulls_last())
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def latest_user(dim_user: DataFrame) -> DataFrame:
    return latest_by_key(dim_user.select(*USER_COLUMNS), ["user_id"])


def latest_product(dim_product: DataFrame) -> DataFrame:
    return latest_by_key(dim_product.select(*PRODUCT_COLUMNS), ["product_id"])


def latest_session(dim_session: DataFrame) -> DataFrame:
    return latest_by_key(dim_session.select(*SESSION_COLUMNS), ["session_id"])


def static_dimension(df: DataFrame, columns: list[str]) -> DataFrame:
    """A dimension without versions (category tree, regions), taken as it is:
    no filter and no de-duplication, so a repeated id repeats joined rows."""
    return df.select(*columns)


def category_parent(category: DataFrame) -> DataFrame:
    """Each category row with the name of its parent category.

    Children are preserved: a root (null parent) or a missing parent id gives
    a null ``parent_category_name``; a parent id with several rows repeats the
    child row once per parent row.
    """
    child = static_dimension(category, CATEGORY_COLUMNS)
    parent = category.select(F.col("category_id").alias("_parent_id"),
                             F.col("category_name").alias("parent_category_name"))
    return child.join(parent,
                      child["parent_category_id"] == parent["_parent_id"], "left").drop("_parent_id")


def product_hierarchy(current_products: DataFrame, category: DataFrame) -> DataFrame:
    """Current products with category name, parent id and parent name.

    One row per product and matching category row; a product with no match
    (or a null category id) keeps one row with null category columns.  The
    tree is resolved one level up only.
    """
    cats = category_parent(category)
    return (current_products.join(cats, "category_id", "left")
            .select("product_id", "product_name", "category_id", "category_name",
                    "parent_category_id", "parent_category_name", "price", "brand"))


def versions_as_of(events: DataFrame, dimension: DataFrame, key: str, columns: list[str],
                   ids: list[str] | None = None, at: str = "event_timestamp",
                   order: str = "updated_at", tie_break: str = "version_id") -> DataFrame:
    """For each event, the dimension version that was current at the event's
    time: the newest ``order`` not after ``at`` (a null ``order`` ranks below
    every time), ties to the larger ``tie_break``.  Returns ``ids`` plus
    ``columns`` for events with such a version.

    Each event meets only the versions of its own key (a handful per key),
    and the choice is a per-event ``max_by`` with map-side partial
    aggregation, so no window has to hold a hot key's events.
    """
    ids = ids or ["event_id"]
    versions = dimension.select(key, order, tie_break, *columns)
    candidates = (events.select(*ids, key, at).join(versions, key)
                  .where(F.col(order).isNull() | (F.col(order) <= F.col(at))))
    chosen = F.max_by(F.struct(*columns), F.struct(order, tie_break)).alias("_v")
    return candidates.groupBy(*ids).agg(chosen).select(*ids, "_v.*")


def categories_above(category: DataFrame) -> DataFrame:
    """Every category with itself and each category above it, as
    ``category_id`` and ``above``, once however many ways lead there.

    Parents without a row of their own are ignored, and a cycle puts each of
    its categories above the others.  Each round doubles the length of the ways
    that are covered, until no new pair turns up.
    """
    own = category.select("category_id").distinct()
    parents = category.select("category_id", F.col("parent_category_id").alias("above"))
    known = parents.join(own.select(F.col("category_id").alias("above")), "above", "left_semi").select("category_id", "above")
    ways = own.select("category_id", F.col("category_id").alias("above")).union(known).distinct().transform(stored)
    found, before = ways.count(), 0
    while found > before:
        onward = ways.select(F.col("category_id").alias("above"), F.col("above").alias("further"))
        ways = ways.join(onward, "above").select("category_id", F.col("further").alias("above")).distinct().transform(stored)
        found, before = ways.count(), found
    return ways
