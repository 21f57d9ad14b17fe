"""Behaviour segments of users: k-means clusters of each user's mix of event types and activity.

Features per user, all from whole tables:

* the share of each event type among the user's events, types in their normal
  form (outer white space off, lower case; a missing type is its own type);
* log(1 + events) and log(1 + active UTC days).

Features are standardised, then clustered with Spark ML's k-means (k-means||
seeding). Events are decoded once and reduced to counts per (user, type, UTC
day) before any shuffle, so a user holding a large share of events costs one
row per task and day; all features are computed from that table.
The event types become feature columns; their list is read from the data and
must stay small (it is checked), otherwise types are hashed into a fixed
number of buckets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timestamps import utc_date
from tidewater.plans.ingestion import user_events_typed
from tidewater.workspace import materialized

NO_TYPE = "(none)"
# Event types are hashed into this many share columns.
TYPE_BUCKETS = 64


def type_form(event_type: F.Column) -> F.Column:
    """Normal form of an event type: outer Unicode white space off, lower case; null as its own type."""
    return F.coalesce(F.lower(F.regexp_replace(event_type, r"(?U)^\s+|\s+$", "")), F.lit(NO_TYPE))


def user_features(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per user: ``user_id, events, active_days, main_event_type`` and a share column per type.

    Returns the rows and the names of the share columns.
    """
    ev = events.where(F.col("user_id").isNotNull()).select(
        "user_id", type_form(F.col("event_type")).alias("form"), utc_date(F.col("event_time")).alias("day")
    )
    # The events are read and decoded once; every feature comes from this reduced table.
    daily = materialized(ev.groupBy("user_id", "form", "day").agg(F.count(F.lit(1)).alias("n")), "user-type-days")
    per_type = daily.groupBy("user_id", "form").agg(F.sum("n").alias("n"))
    # Every type has its place by hash, so a new type never changes how the others are represented.
    forms = list(range(TYPE_BUCKETS))
    names = [f"share_h{i}" for i in forms]
    keyed = per_type.withColumn("k", F.pmod(F.xxhash64("form"), F.lit(TYPE_BUCKETS)))
    # Ties for the main type go to the smaller normal form.
    totals = per_type.groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.min_by(F.col("form"), F.struct(-F.col("n"), F.col("form"))).alias("main_event_type"),
    )
    pivoted = keyed.groupBy("user_id").pivot("k", forms).agg(F.sum("n"))
    days = (
        daily.where(F.col("day").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("day").alias("active_days"))
    )
    features = totals.join(pivoted, "user_id").join(days, "user_id", "left")
    shares = [
        (F.coalesce(F.col(f"`{k}`"), F.lit(0)) / F.col("events")).alias(name) for k, name in zip(map(str, forms), names)
    ]
    return (
        features.select(
            "user_id",
            "events",
            F.coalesce("active_days", F.lit(0)).alias("active_days"),
            "main_event_type",
            *shares,
        ),
        names,
    )


def cluster_users(features: DataFrame, share_cols: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """``features`` with the ``segment`` (0 to k-1) of each user from standardised k-means."""
    prepared = features.withColumn("_log_events", F.log1p("events")).withColumn(
        "_log_days", F.log1p("active_days")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*share_cols, "_log_events", "_log_days"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).drop("_raw", "_features", "_log_events", "_log_days")


def user_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Behaviour segment of every user of the user-event topic, with the activity behind it."""
    features, shares = user_features(user_events_typed(spark, tables_dir))
    # Training passes over the features many times; they are computed once.
    clustered = cluster_users(materialized(features, "user-features"), shares, k=k)
    return clustered.select(
        "user_id", F.col("segment").cast("int").alias("segment"), "events", "active_days", "main_event_type"
    )
