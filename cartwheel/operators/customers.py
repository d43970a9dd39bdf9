"""Per-user behaviour: segments, retention cohorts and churn.

Every measure is one grouped aggregation per user (partial aggregation keeps
a hot user to one row per map task), so the reports scale with the number of
users, not with their activity.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.derived import engagement_score, is_type
from cartwheel.functions.times import ts_lit, unix_day, utc_monday

BUYER = "buyer"
CART_ABANDONER = "cart_abandoner"
BROWSER = "browser"
OTHER = "other"

MODEL_FEATURES = ["events", "purchases", "spend", "engagement", "recency_seconds"]


def _spend(rows: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(rows, F.col("total_price"))),
                      F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


def segment_users(events: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Recency, purchases, spend, engagement and a behaviour segment per user
    over ``as_of - lookback < event_timestamp <= as_of``."""
    end = ts_lit(as_of)
    ts = F.col("event_timestamp")
    rows = events.where((ts > ts_lit(as_of - lookback)) & (ts <= end)
                        & F.col("user_id").isNotNull())
    buy = is_type("event_type", "purchase")
    per = rows.groupBy("user_id").agg(
        F.max("event_timestamp").alias("_last"),
        F.count_if(buy).alias("purchases"),
        _spend(buy).alias("spend"),
        F.sum(engagement_score("event_type")).cast("bigint").alias("engagement"),
        F.count_if(is_type("event_type", "add_to_cart")).alias("_carts"),
        F.count_if(is_type("event_type", "view")).alias("_views"))
    segment = (F.when(F.col("purchases") > 0, F.lit(BUYER))
               .when(F.col("_carts") > 0, F.lit(CART_ABANDONER))
               .when(F.col("_views") > 0, F.lit(BROWSER))
               .otherwise(F.lit(OTHER)))
    return per.select("user_id",
                      (F.unix_seconds(end) - F.unix_seconds("_last")).alias("recency_seconds"),
                      "purchases", "spend", "engagement", segment.alias("segment"))


def retention(events: DataFrame, event_type: str, period: str = "day") -> DataFrame:
    """Cohorts by the period of each user's first ``event_type`` row and the
    share of each cohort active again at each later period offset.

    Activity is first reduced to distinct (user, period) pairs; the cohort of
    each user is the minimum over their pairs, and the cohort size is the
    number of members active at offset 0.
    """
    ts = F.col("event_timestamp")
    if period == "day":
        bucket = F.date_from_unix_date(unix_day(ts))
        names = ("cohort_date", "day_offset")
        step = 1
    elif period == "week":
        bucket = utc_monday(ts)
        names = ("cohort_week", "week_offset")
        step = 7
    else:
        raise ValueError(f"unknown period {period!r}")
    active = (events.where(is_type("event_type", event_type) & F.col("user_id").isNotNull())
              .select("user_id", bucket.alias("period")).distinct())
    # A user's rows here are their distinct active periods (bounded by the
    # days or weeks the table spans), so a window per user stays small even
    # for a hot user.
    first = F.min("period").over(Window.partitionBy("user_id"))
    per_offset = (active.withColumn("cohort", first)
                  .select("cohort", (F.date_diff("period", "cohort") / step).cast("int").alias("offset"))
                  .groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active_users")))
    # Every member is active at offset 0, so that row holds the cohort size.
    size = F.max(F.when(F.col("offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return (per_offset.withColumn("cohort_users", size)
            .select(F.col("cohort").alias(names[0]), F.col("offset").alias(names[1]),
                    "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def churn_features(events: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Behaviour before ``cutoff`` per user and the churn label: 1 when the
    user makes no purchase in ``[cutoff, cutoff + horizon)``.

    One pass: rows before the end of the horizon are aggregated once with
    conditional measures for the two periods.
    """
    start, end = ts_lit(cutoff), ts_lit(cutoff + horizon)
    ts = F.col("event_timestamp")
    before = ts < start
    buy = is_type("event_type", "purchase")
    rows = events.where((ts < end) & F.col("user_id").isNotNull())
    per = rows.groupBy("user_id").agg(
        F.count_if(before).alias("events"),
        F.count_if(before & buy).alias("purchases"),
        _spend(before & buy).alias("spend"),
        F.sum(F.when(before, engagement_score("event_type")).otherwise(0)).cast("bigint")
        .alias("engagement"),
        F.max(F.when(before, ts)).alias("_last"),
        F.count_if(~before & buy).alias("_later_purchases"))
    return (per.where(F.col("events") > 0)
            .select("user_id", "events", "purchases", "spend", "engagement",
                    (F.unix_seconds(start) - F.unix_seconds("_last")).alias("recency_seconds"),
                    F.when(F.col("_later_purchases") > 0, 0).otherwise(1).cast("int").alias("churned")))


def _model_inputs(features: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    logged = features.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_log_{c}")
               for c in MODEL_FEATURES])
    return VectorAssembler(inputCols=[f"_log_{c}" for c in MODEL_FEATURES],
                           outputCol="features").transform(logged)


def train_churn_model(training: DataFrame, max_iter: int = 50):
    """Fit a logistic regression of ``churned`` on log-scaled features.

    Training is distributed (each iteration aggregates gradients across
    partitions); only the model coefficients reach the driver.
    """
    from pyspark.ml.classification import LogisticRegression
    lr = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=max_iter,
                            regParam=0.001)
    return lr.fit(_model_inputs(training).withColumn("churned", F.col("churned").cast("double")))


def score_churn(model, features: DataFrame) -> DataFrame:
    """Churn probability per user from a fitted model."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(_model_inputs(features))
    return scored.select("user_id", "churned",
                         vector_to_array("probability")[1].alias("churn_probability"))


def churn_scores(events: DataFrame, train_cutoff: datetime, score_cutoff: datetime,
                 horizon: timedelta) -> DataFrame:
    """Train on the earlier cutoff, score users at the later one."""
    model = train_churn_model(churn_features(events, train_cutoff, horizon))
    return score_churn(model, churn_features(events, score_cutoff, horizon))


def evaluate_churn(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Ranking and calibration metrics of scored users against their labels.

    Rows of (metric, value): area under the ROC and precision-recall curves,
    Brier score, log loss, base rate and mean probability, plus the observed
    churn rate and mean probability in each of ``bins`` equal-width
    probability bins (``calibration_bin_<k>_observed`` / ``_predicted``).
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    labelled = scored.select(F.col("churned").cast("double").alias("label"),
                             F.col("churn_probability").alias("p"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label")
    auc_roc = ev.setMetricName("areaUnderROC").evaluate(labelled)
    auc_pr = ev.setMetricName("areaUnderPR").evaluate(labelled)
    eps = 1e-15
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    summary = labelled.agg(
        F.count(F.lit(1)).cast("double").alias("scored_users"),
        F.avg("label").alias("base_rate"),
        F.avg("p").alias("mean_probability"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier_score"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"))
    spark = scored.sparkSession
    head = spark.createDataFrame([("auc_roc", float(auc_roc)), ("auc_pr", float(auc_pr))],
                                 "metric string, value double")
    stacked = summary.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
        for c in ["scored_users", "base_rate", "mean_probability", "brier_score", "log_loss"]])))
    bin_no = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    calib = (labelled.groupBy(bin_no.alias("b"))
             .agg(F.avg("label").alias("observed"), F.avg("p").alias("predicted"))
             .select(F.inline(F.array(
                 F.struct(F.concat(F.lit("calibration_bin_"), F.col("b"), F.lit("_observed")).alias("metric"),
                          F.col("observed").alias("value")),
                 F.struct(F.concat(F.lit("calibration_bin_"), F.col("b"), F.lit("_predicted")).alias("metric"),
                          F.col("predicted").alias("value"))))))
    return head.unionByName(stacked).unionByName(calib)
