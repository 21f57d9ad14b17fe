"""What users do over time: the page that led to a purchase, and how many come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timestamps import MICROS_PER_HOUR, utc_date
from tidewater.plans.ingestion import user_events_typed
from tidewater.plans.topic_reports import page_views
from tidewater.workspace import materialized


def attribute_purchases_to_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each purchase to the page its user viewed last before it, or to none.

    Of views at the same time, the one with the lower partition and then the lower offset counts.
    """
    events = user_events_typed(spark, tables_dir).where("event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL")
    purchases = events.select("partition", "offset", F.col("user_id").cast("long"), F.col("event_time").alias("at"))
    seen = page_views(spark, tables_dir).where("user_id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL")
    views = seen.select("partition", "offset", "user_id", F.col("ts").alias("at"), "url")
    return with_last_view(purchases, views).select(
        "partition",
        "offset",
        F.col("user_id").cast("int").alias("user_id"),
        F.col("at").alias("event_time"),
        F.col("view.at").alias("view_time"),
        F.col("view.url").alias("url"),
    ).select("partition", "offset", "user_id", "event_time", "url", "view_time")


def with_last_view(purchases: DataFrame, views: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """``purchases`` (partition, offset, user_id, at) with ``view``: the user's latest of ``views`` up to then.

    Rows are ordered within an hour of a user only. What is carried over from earlier hours is one row per
    user and hour, so a very active user's history is never sorted in one task.
    """
    view = F.struct("at", (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), "url")
    both = purchases.withColumn("view", F.lit(None)).unionByName(
        views.select("partition", "offset", "user_id", "at", view.alias("view"))
    )
    hour = F.floor(F.unix_micros("at") / F.lit(bucket_micros))
    rows = materialized(both.withColumn("hour", hour), "purchases-and-views")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("view").alias("last"))
    carried = hours.select("user_id", "hour", F.max("last").over(earlier).alias("carried"))
    # The frame takes in rows of equal time, so a view at the moment of the purchase counts.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("own", F.max("view").over(so_far)).where("view IS NULL")
    return found.join(carried, ["user_id", "hour"]).select(
        "partition", "offset", "user_id", "at", F.coalesce("own", "carried").alias("view")
    )


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in each week (from Monday, UTC), how many are active in each later week."""
    events = user_events_typed(spark, tables_dir).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    day = utc_date(F.col("event_time"))
    weeks = events.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count("*").alias("users"))
    cohort_users = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", cohort_users).withColumn("share", F.col("users") / F.col("cohort_users"))


FUNNEL_DAYS = 7


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with page views: how many of its viewers went on to fill a cart, and then bought, within a week."""
    events = user_events_typed(spark, tables_dir).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    return funnel(events.select("user_id", "event_type", F.unix_micros("event_time").alias("at"), utc_date(F.col("event_time")).alias("day")))


def funnel(events: DataFrame) -> DataFrame:
    """``day``, ``viewers``, ``carted`` and ``bought`` from ``events`` (user_id, event_type, at in microseconds, day).

    A user's week starts at the first page view of a day. An ``add_to_cart`` after it and a ``purchase`` after that
    count if they lie within the week. Each user's events are cut into spans of one week, and a span is looked at
    together with the next one only, so a very active user's history is never sorted in one task.
    """
    week = FUNNEL_DAYS * 24 * MICROS_PER_HOUR
    span = F.floor(F.col("at") / F.lit(week))
    views = events.where("event_type = 'page_view'").groupBy("user_id", "day").agg(F.min("at").alias("at"))
    views = views.select("user_id", "day", "at", F.lit("view").alias("kind"), span.alias("span"))
    later = events.where("event_type IN ('add_to_cart', 'purchase')").select("user_id", "at", F.col("event_type").alias("kind")).distinct()
    later = later.select("user_id", F.lit(None).cast("date").alias("day"), "at", "kind", F.explode(F.array(span, span - 1)).alias("span"))
    # Latest first, so that each frame only adds to the one before it.
    after = Window.partitionBy("user_id", "span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    in_cart = F.col("kind") == "add_to_cart"
    steps = views.unionByName(later).withColumn("purchase", F.min(F.when(F.col("kind") == "purchase", F.col("at"))).over(after))
    steps = steps.withColumn("carted_at", F.min(F.when(in_cart, F.col("at"))).over(after))
    steps = steps.withColumn("bought_at", F.min(F.when(in_cart, F.col("purchase"))).over(after))
    return steps.where("kind = 'view'").groupBy("day").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("carted_at") <= F.col("at") + week).alias("carted"),
        F.count_if(F.col("bought_at") <= F.col("at") + week).alias("bought"),
    )


# DuckDB: the funnel over typed user events.
PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_type, event_time AS t FROM user_events_typed
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT user_id, CAST(t AS DATE) AS day, min(t) AS t FROM e WHERE event_type = 'page_view' GROUP BY ALL),
c AS (SELECT v.user_id, v.day, v.t, min(e.t) AS cart FROM v LEFT JOIN e ON e.user_id = v.user_id
      AND e.event_type = 'add_to_cart' AND e.t > v.t AND e.t <= v.t + INTERVAL 168 HOUR GROUP BY ALL)
SELECT day, count(*) AS viewers, count(cart) AS carted,
       count(*) FILTER (EXISTS (SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.event_type = 'purchase'
                                AND e.t > c.cart AND e.t <= c.t + INTERVAL 168 HOUR)) AS bought
FROM c GROUP BY day
"""
