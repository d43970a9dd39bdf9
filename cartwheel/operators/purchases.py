"""What customers bought, left in their carts, and came for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.operators.dimensions import categories_above


def abandoned_carts(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per user and product, the last time in the cart if no purchase followed.

    ``users`` and ``products`` are current rows.  One aggregation finds the
    last cart row and the last purchase of each pair.
    """
    is_cart = F.col("event_type") == "add_to_cart"
    cart = F.when(is_cart, F.struct("event_timestamp", "event_id", "session_id"))
    last = (events.where("user_id is not null and product_id is not null and event_type in ('add_to_cart', 'purchase')")
            .groupBy("user_id", "product_id")
            .agg(F.max(cart).alias("cart"), F.max(F.when(~is_cart, F.col("event_timestamp"))).alias("bought_at"))
            .where("cart is not null and (bought_at is null or bought_at < cart.event_timestamp)"))
    return (last.join(users.select("user_id", "email"), "user_id", "left")
            .join(products.select("product_id", "product_name", "price"), "product_id", "left")
            .select("user_id", "product_id", F.col("cart.event_timestamp").alias("carted_at"), "cart.session_id",
                    "email", "product_name", "price"))


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Purchases credited to the latest event with a campaign of the same user, itself included.

    Events are followed hour by hour.  The last campaign of each hour is handed
    on to later ones, so a user with very many events is spread over tasks.
    """
    touch = F.when(F.col("campaign_code") != "", F.struct("event_timestamp", "event_id", "campaign_code"))
    rows = events.select("event_id", "user_id", "event_type", "event_timestamp", "campaign_code", "total_price",
                         touch.alias("touch"), F.floor(F.unix_seconds("event_timestamp") / 3600).alias("hour"))
    alone = rows.where("user_id is null and event_type = 'purchase'").withColumn("credit", F.col("touch"))
    known = rows.where("user_id is not null")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (known.groupBy("user_id", "hour").agg(F.max("touch").alias("touch"))
              .select("user_id", "hour", F.max("touch").over(earlier).alias("before")))
    within = (Window.partitionBy("user_id", "hour").orderBy("event_timestamp", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (known.withColumn("own", F.max("touch").over(within)).where("event_type = 'purchase'")
                .join(before, ["user_id", "hour"]).withColumn("credit", F.coalesce("own", "before")))
    columns = ["event_id", "user_id", "campaign_code", "total_price", F.col("credit.campaign_code").alias("credited_campaign"),
               F.col("credit.event_id").alias("touch_event_id"), F.col("credit.event_timestamp").alias("touched_at")]
    return credited.select(*columns).unionByName(alone.select(*columns))


def bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products with common buyers: how many, and their share of all buyers of either."""
    bought = (events.where("event_type = 'purchase' and user_id is not null and product_id is not null")
              .select("user_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    a = bought.select("user_id", F.col("product_id").alias("product_a"))
    b = bought.select("user_id", F.col("product_id").alias("product_b"))
    shared = (a.join(b, "user_id").where("product_a < product_b")
              .groupBy("product_a", "product_b").agg(F.count("*").alias("shared_buyers")))
    for side in "ab":
        shared = shared.join(buyers.toDF(f"product_{side}", f"buyers_{side}"), f"product_{side}")
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("shared_buyers")
    return shared.select("product_a", "product_b", "shared_buyers", "buyers_a", "buyers_b",
                         (F.col("shared_buyers") / either).alias("similarity"))


def category_tree_revenue(events: DataFrame, products: DataFrame, category: DataFrame) -> DataFrame:
    """Purchases and revenue of every category with all below it.

    ``products`` are the current product rows.  Purchases are summed by product
    before they meet the tree, so a hot product costs one row per task.  A
    purchase counts once in each category.  Purchases whose product has no
    known category form a row without an id.
    """
    sold = (events.where(F.col("event_type") == "purchase").groupBy("product_id")
            .agg(F.count("*").alias("purchases"), F.sum("total_price").alias("revenue")))
    names = category.groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    own = (sold.join(products.select("product_id", "category_id"), "product_id", "left")
           .join(names.select("category_id", F.col("category_id").alias("own")), "category_id", "left")
           .groupBy("own").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")).transform(stored))
    above = categories_above(category)
    itself = F.when(F.col("own") == F.col("above"), F.col("purchases"))
    totals = (above.join(own, F.col("category_id") == F.col("own"), "left").groupBy("above")
              .agg(F.coalesce(F.sum(itself), F.lit(0)).alias("own_purchases"),
                   F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.sum("revenue").alias("revenue"))
              .withColumnRenamed("above", "category_id").join(names, "category_id"))
    unknown = own.where("own is null").select(F.col("own").alias("category_id"), F.lit(None).cast("string").alias("category_name"),
                                              F.col("purchases").alias("own_purchases"), "purchases", "revenue")
    columns = ["category_id", "category_name", "own_purchases", "purchases"]
    return (totals.select(*columns, "revenue").unionByName(unknown)
            .select(*columns, F.col("revenue").cast("decimal(22,2)").alias("revenue")))
