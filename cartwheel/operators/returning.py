"""Users who come back, counted from one small summary for each date.

A summary is a theta sketch of the date's users: at most about 130 KB however
many there are.  Sketches can be joined and intersected, so old events are
never read again, and late ones are added to what is stored.  At this size an
estimate is off by less than 1% as a rule.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.config import stored
from cartwheel.functions.times import utc_date
from cartwheel.sources import sinks

# Hashes that a summary keeps, as a power of two.
SUMMARY_BITS = 14

_SUMMARIES = "event_date date, users binary"


def summarize_users(events: DataFrame) -> DataFrame:
    """One summary (``users``) per UTC date with active users; null users are
    left out."""
    # Sketches skip empty text, so every id gets a leading character.
    user = F.concat(F.lit("="), F.col("user_id"))
    return (events.where("user_id is not null").groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
            .agg(F.theta_sketch_agg(user, SUMMARY_BITS).alias("users")))


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries in a folder, none if it doesn't exist yet."""
    try:
        return spark.read.schema(_SUMMARIES).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SUMMARIES)


def add_events(events: DataFrame, folder: str) -> None:
    """Add events to the summaries in a folder.

    Only the summaries of the events' dates are written again.  Adding the same
    events twice changes nothing, so a run that failed can be repeated.
    """
    new = summarize_users(events).transform(stored)
    old = stored_summaries(events.sparkSession, folder).join(new.select("event_date"), "event_date", "left_semi")
    both = new.unionByName(old).groupBy("event_date").agg(F.theta_union_agg("users", SUMMARY_BITS).alias("users"))
    # Stored first, as it is read from the folders that it replaces.
    sinks.write_partitioned(both.transform(stored), folder, ["event_date"])


def returning_users(summaries: DataFrame) -> DataFrame:
    """For every two dates with users, about how many each had and how many
    were active on both."""
    dates = summaries.select("event_date")
    last = dates.agg(F.max("event_date")).first()[0]
    later = F.explode(F.sequence(F.date_add("event_date", 1), F.col("last")))
    pairs = (dates.withColumn("last", F.lit(last).cast("date")).where("event_date < last")
             .select(F.col("event_date").alias("first_date"), later.alias("later_date")))
    first, second = (summaries.select(F.col("event_date").alias(f"{side}_date"), F.col("users").alias(side)) for side in ("first", "later"))
    both = pairs.join(first, "first_date").join(second, "later_date")
    return both.select("first_date", "later_date", F.theta_sketch_estimate("first").alias("first_users"),
                       F.theta_sketch_estimate("later").alias("later_users"),
                       F.theta_sketch_estimate(F.theta_intersection("first", "later")).alias("returning_users"))
