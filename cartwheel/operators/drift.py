"""Shifts of a day's event mix and prices against the week before.

Prices are kept as one quantile sketch for each date, of about 30 KB however
many purchases there are. Sketches of several dates can be merged, so every
event is read once and not again for the dates that compare with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.functions.derived import is_type
from cartwheel.functions.times import utc_date

BASELINE_DAYS = 7

# Size of a price sketch (ranks are off by about 0.3% at most), and the steps
# in which two price distributions are compared.
SKETCH_SIZE, STEPS = 1000, 400


def unit_price() -> Column:
    """Price paid for one piece; null for rows that aren't a priced purchase."""
    priced = is_type("event_type", "purchase") & (F.col("quantity") > 0)
    return F.when(priced, F.round(F.col("total_price") / F.col("quantity"), 2)).cast("double")


def largest_gap(one: str, other: str) -> Column:
    """Largest difference between the shares of two sketches' values at or below any value."""
    ranks = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))
    # As the ranks are evenly spaced, the share up to a value is that of the quantiles up to it.
    both = F.struct(*(F.kll_sketch_get_quantile_double(sketch, ranks).alias(name) for name, sketch in (("a", one), ("b", other))))

    def gap(pair: Column) -> Column:
        def share(side: str, value: Column) -> Column:
            return F.size(F.filter(pair[side], lambda x: x <= value)) / STEPS
        return F.array_max(F.transform(F.array_union(pair["a"], pair["b"]), lambda value: F.abs(share("a", value) - share("b", value))))

    return F.transform(F.array(both), gap)[0]


def event_drift(events: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """How far each UTC date's events differ from those of the ``days`` dates before.

    ``mix_drift`` is half the summed difference of the event types' shares (a
    null type is one of them), ``price_drift`` the largest difference between
    the shares of unit prices up to any price; it is null if the date or its
    baseline has no price. Both lie between 0 and 1. Dates without a baseline
    are left out.
    """
    daily = (events.where("event_timestamp is not null")
             .groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), "event_type")
             .agg(F.count("*").alias("events"), F.count(unit_price()).alias("priced"),
                  F.kll_sketch_agg_double(unit_price(), F.lit(SKETCH_SIZE)).alias("prices")).transform(stored))
    later = F.explode(F.sequence(F.date_add("event_date", 1), F.date_add("event_date", days)))
    before = daily.withColumn("event_date", later)

    mix = (daily.select("event_date", "event_type", "events", F.lit(0).cast("bigint").alias("earlier"))
           .unionByName(before.select("event_date", "event_type", F.lit(0).cast("bigint").alias("events"), F.col("events").alias("earlier")))
           .groupBy("event_date", "event_type").agg(F.sum("events").alias("events"), F.sum("earlier").alias("earlier")))
    date = Window.partitionBy("event_date")
    mix = (mix.select("event_date", "events", "earlier", F.sum("events").over(date).alias("all"), F.sum("earlier").over(date).alias("all_earlier"))
           .where("`all` > 0 and all_earlier > 0").groupBy("event_date")
           .agg(F.sum("events").alias("events"), (F.sum(F.abs(F.col("events") / F.col("all") - F.col("earlier") / F.col("all_earlier"))) / 2).alias("mix_drift")))

    own = daily.where("priced > 0").select("event_date", "prices")
    baseline = before.where("priced > 0").groupBy("event_date").agg(F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("earlier_prices"))
    gaps = own.join(baseline, "event_date").select("event_date", largest_gap("prices", "earlier_prices").alias("price_drift"))
    return mix.join(gaps, "event_date", "left").select("event_date", "events", "mix_drift", "price_drift")
