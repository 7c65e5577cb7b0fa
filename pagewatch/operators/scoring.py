"""Scoring accounts by how bot-like their page creation looks.

Per account, behaviour features are aggregated from the archive (never the
bot flag, the groups or the name): burstiness (how many creations share a
second or a minute), spread over wikis and hours of the day, the kind of
pages created, comment habits, account age and edit count. A logistic
regression (Spark ML, trained on the cluster) learns from accounts whose
flag is known; every account gets the predicted probability of being a bot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.functions.time import parse_event_time

FEATURES = (
    "log_events", "burst_share", "minute_burst_share", "max_per_second", "distinct_second_ratio",
    "domain_ratio", "hour_spread", "main_namespace_share", "redirect_share", "minor_share",
    "log_mean_len", "empty_comment_share", "log_mean_comment", "log_edit_count", "log_age_days",
)


def account_features(archive: DataFrame, min_events: int = 20) -> DataFrame:
    """One row per user_id with at least `min_events` events: label (or null) and features."""
    rows = archive.select(
        F.col("performer.user_id").alias("user_id"),
        F.col("performer.user_is_bot").alias("flag"),
        F.col("meta.domain").alias("domain"),
        parse_event_time(F.col("rev_timestamp")).alias("ts"),
        "page_namespace", "page_is_redirect", "rev_minor_edit", "rev_len", "comment",
        F.col("performer.user_edit_count").alias("edit_count"),
        parse_event_time(F.col("performer.user_registration_dt")).alias("registered"),
    ).filter(F.col("user_id").isNotNull())
    per_second = rows.groupBy("user_id", F.date_trunc("second", "ts").alias("sec")).agg(F.count("*").alias("n"))
    seconds = per_second.groupBy("user_id").agg(
        F.sum(F.when((F.col("n") >= 2) & F.col("sec").isNotNull(), F.col("n")).otherwise(0)).alias("_burst"),
        F.max("n").alias("max_per_second"),
        F.count_if(F.col("sec").isNotNull()).alias("_seconds"),
    )
    per_minute = rows.groupBy("user_id", F.date_trunc("minute", "ts").alias("m")).agg(F.count("*").alias("n"))
    minutes = per_minute.groupBy("user_id").agg(
        F.sum(F.when((F.col("n") >= 3) & F.col("m").isNotNull(), F.col("n")).otherwise(0)).alias("_mburst")
    )
    base = rows.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.max(F.col("flag").cast("int")).alias("_any_bot"),
        F.count("flag").alias("_flags"),
        F.countDistinct("domain").alias("_domains"),
        F.countDistinct(F.hour("ts")).alias("_hours"),
        F.avg((F.col("page_namespace") == 0).cast("double")).alias("main_namespace_share"),
        F.avg(F.col("page_is_redirect").cast("double")).alias("redirect_share"),
        F.avg(F.col("rev_minor_edit").cast("double")).alias("minor_share"),
        F.avg("rev_len").alias("_mean_len"),
        F.avg((F.coalesce(F.length("comment"), F.lit(0)) == 0).cast("double")).alias("empty_comment_share"),
        F.avg(F.coalesce(F.length("comment"), F.lit(0))).alias("_mean_comment"),
        F.max("edit_count").alias("_edits"),
        F.max((F.unix_seconds("ts") - F.unix_seconds("registered")) / F.lit(86400.0)).alias("_age"),
    ).filter(F.col("events") >= min_events)
    joined = base.join(seconds, "user_id").join(minutes, "user_id")
    label = F.when(F.col("_any_bot") == 1, F.lit(1.0)).when(F.col("_flags") > 0, F.lit(0.0))
    feats = joined.select(
        "user_id", label.alias("label"),
        F.log1p("events").alias("log_events"),
        (F.col("_burst") / F.col("events")).alias("burst_share"),
        (F.col("_mburst") / F.col("events")).alias("minute_burst_share"),
        F.log1p("max_per_second").alias("max_per_second"),
        (F.col("_seconds") / F.col("events")).alias("distinct_second_ratio"),
        (F.col("_domains") / F.col("events")).alias("domain_ratio"),
        (F.col("_hours") / F.lit(24.0)).alias("hour_spread"),
        "main_namespace_share", "redirect_share", "minor_share",
        F.log1p(F.greatest(F.col("_mean_len"), F.lit(0.0))).alias("log_mean_len"),
        "empty_comment_share",
        F.log1p("_mean_comment").alias("log_mean_comment"),
        F.log1p(F.greatest(F.col("_edits").cast("double"), F.lit(0.0))).alias("log_edit_count"),
        F.log1p(F.greatest(F.col("_age"), F.lit(0.0))).alias("log_age_days"),
    )
    return feats.fillna(0.0, subset=list(FEATURES))


def bot_scores(features: DataFrame, train_filter=None) -> DataFrame:
    """Per account, the probability of being a bot learned from labeled accounts.

    `train_filter` selects the training accounts among labeled ones (all by default).
    """
    labeled = features.filter(F.col("label").isNotNull())
    if train_filter is not None:
        labeled = labeled.filter(train_filter)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(labeled)
    scored = model.transform(features)
    return scored.select("user_id", vector_to_array("probability")[1].alias("bot_score"))
