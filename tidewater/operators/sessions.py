"""Sessionisation that stays balanced when one user holds a large share of events.

A session starts at a user's first event and wherever the gap to the previous
event (in event time) exceeds the timeout. A plain per-user window would sort
each user's whole history in one task; instead events are windowed per
(user, time bucket), and only one summary row per (user, bucket) is windowed
per user to carry gaps and session numbers across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timestamps import MICROS_PER_HOUR


def number_sessions(
    events: DataFrame,
    user_col: str,
    time_col: str,
    timeout_micros: int,
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """``events`` with a ``session`` column: the 1-based session number within its user.

    Rows with a null user or time are dropped. A gap of exactly the timeout
    continues the session; equal times stay together.
    """
    ev = events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull()).withColumn(
        "_us", F.unix_micros(F.col(time_col))
    )
    ev = ev.withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_micros)))
    in_bucket = Window.partitionBy(user_col, "_bucket").orderBy("_us")
    prev = F.lag("_us").over(in_bucket)
    ev = ev.withColumn("_first", prev.isNull()).withColumn(
        "_gap_start", prev.isNotNull() & ((F.col("_us") - prev) > F.lit(timeout_micros))
    )
    summary = ev.groupBy(user_col, "_bucket").agg(
        F.min("_us").alias("_min"),
        F.max("_us").alias("_max"),
        F.sum(F.col("_gap_start").cast("long")).alias("_inner_starts"),
    )
    by_user = Window.partitionBy(user_col).orderBy("_bucket")
    prev_max = F.lag("_max").over(by_user)
    summary = summary.withColumn(
        "_edge_start", (prev_max.isNull() | ((F.col("_min") - prev_max) > F.lit(timeout_micros))).cast("long")
    )
    summary = summary.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_edge_start") + F.col("_inner_starts")).over(
                by_user.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(user_col, "_bucket", "_edge_start", "_before")
    joined = ev.join(summary, [user_col, "_bucket"])
    starts_here = F.when(F.col("_first"), F.col("_edge_start")).otherwise(F.col("_gap_start").cast("long"))
    # A range frame gives rows with equal times the same count, whatever their order among ties.
    running = F.sum(starts_here).over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = joined.withColumn("session", F.col("_before") + running)
    return numbered.drop("_us", "_bucket", "_first", "_gap_start", "_edge_start", "_before")
