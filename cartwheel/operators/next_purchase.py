"""How soon customers buy again.

The model gives the chance that a customer who hasn't bought since some date
buys on the next day, for each of the days after it. It learns from customers
as they stood on earlier dates: each is followed from day to day until they buy
or the known events end. So customers who haven't come back yet count for the
days on which they could have.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.functions.derived import is_type
from cartwheel.functions.times import ts_lit, unix_day

DAYS = 7

# Days before the cutoff from which on customers are followed for training.
TRAINING_STARTS = [14, 10, 7, 4]

TRAITS = ["events", "purchases", "spend", "recent_purchases", "days_since_seen", "days_since_purchase"]


def _customers(daily: DataFrame, starts: list[int]) -> DataFrame:
    """Customers with a purchase before each start (a day number), their
    traits then, and the day after it on which they next bought (from 1)."""
    start = F.explode(F.array(*(F.lit(x) for x in starts)))
    rows = daily.withColumn("start", start)
    before, bought = F.col("day") < F.col("start"), F.col("purchases") > 0
    seen = rows.groupBy("user_id", "start").agg(
        F.sum(F.when(before, F.col("events"))).alias("events"),
        F.sum(F.when(before, F.col("purchases"))).alias("purchases"),
        F.sum(F.when(before, F.col("spend"))).alias("spend"),
        F.coalesce(F.sum(F.when(before & (F.col("day") >= F.col("start") - DAYS), F.col("purchases"))), F.lit(0)).alias("recent_purchases"),
        (F.col("start") - F.max(F.when(before, F.col("day")))).alias("days_since_seen"),
        (F.col("start") - F.max(F.when(before & bought, F.col("day")))).alias("days_since_purchase"),
        (F.min(F.when(~before & bought, F.col("day"))) - F.col("start") + 1).alias("bought_on"))
    return seen.where("purchases > 0").withColumns({name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in TRAITS})


def _fit(followed: DataFrame) -> tuple[list[float], list[float]]:
    """Weights of the traits, and the base of each day."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    inputs = F.array(*TRAITS, *((F.col("day") == day).cast("double") for day in range(1, DAYS + 1)))
    rows = followed.select(inputs.alias("inputs"), F.col("label").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    # Worth one customer's day: keeps the fit defined if nobody, or everybody, bought.
    prior = followed.sparkSession.createDataFrame([([0.0] * (len(TRAITS) + DAYS), label, weight) for label, weight in ((1.0, 0.1), (0.0, 0.9))],
                                                  "inputs array<double>, label double, weight double")
    model = LogisticRegression(weightCol="weight", regParam=0.0001, maxIter=50).fit(
        rows.unionByName(prior).withColumn("features", array_to_vector("inputs")))
    weights = [float(x) for x in model.coefficients]
    return weights[: len(TRAITS)], [model.intercept + x for x in weights[len(TRAITS):]]


def predict_next_purchase(events: DataFrame, cutoff: datetime) -> DataFrame:
    """The probability that each customer buys within 1 to 7 days from the cutoff, a UTC midnight.

    Customers have a purchase before the cutoff; null users are left out. Only
    events before the cutoff are used.
    """
    buys = is_type("event_type", "purchase")
    daily = (events.where((F.col("event_timestamp") < ts_lit(cutoff)) & F.col("user_id").isNotNull())
             .groupBy("user_id", unix_day(F.col("event_timestamp")).alias("day"))
             .agg(F.count("*").alias("events"), F.count_if(buys).alias("purchases"),
                  F.coalesce(F.sum(F.when(buys, F.col("total_price"))).cast("double"), F.lit(0.0)).alias("spend")).transform(stored))
    end = int(cutoff.timestamp()) // 86400
    last = F.least(F.lit(DAYS), F.lit(end) - F.col("start"), F.coalesce("bought_on", F.lit(DAYS)))
    followed = (_customers(daily, [end - x for x in TRAINING_STARTS]).withColumn("day", F.explode(F.sequence(F.lit(1), last)))
                .withColumn("label", F.coalesce(F.col("day") == F.col("bought_on"), F.lit(False))))
    weights, bases = _fit(followed)

    leaning = sum((F.col(name) * weight for name, weight in zip(TRAITS, weights)), F.lit(0.0))
    stays, by_day = F.lit(0.0), []
    for day, base in enumerate(bases, 1):
        stays = stays - F.log1p(F.exp(F.col("leaning") + base))
        by_day.append(F.struct(F.lit(day).alias("day"), (-F.expm1(stays)).alias("buy_probability")))
    return _customers(daily, [end]).select("user_id", leaning.alias("leaning")).select("user_id", F.inline(F.array(*by_day)))
