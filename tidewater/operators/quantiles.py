"""Exact medians per key without gathering a key's values in one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a sort per key puts a whole key in one task. Instead the values
are counted per (key, bucket of values), which Spark pre-aggregates before the
shuffle; a running count over the buckets of each key finds the one or two
buckets holding the middle ranks, and only the values in those buckets are
counted again, per distinct value, to pick the middle values exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.workspace import broadcast_if_small

# Target buckets (two per key at most) that may be broadcast.
MAX_BROADCAST_TARGETS = 1_000_000


def _running(counts: DataFrame, partition: list[str], order: str, start: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(start, F.coalesce(F.sum("_n").over(w), F.lit(0)))


def _holds(rank):
    """Whether the row's run of ``_n`` ranks from ``_start`` contains ``rank``."""
    return (rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_n"))


def exact_median(values: DataFrame, key: str, value: str, bucket_width: float) -> DataFrame:
    """``key, median``: the median of the non-null ``value`` per ``key``.

    For an even count it is the mean of the two middle values. ``bucket_width``
    sets the first-level buckets (in units of ``value``); any width gives the
    exact answer, a width that spreads the values evenly gives the fastest.
    Keys without values get no row.
    """
    v = values.where(F.col(value).isNotNull()).select(
        key, F.col(value).cast("double").alias("_v"), F.floor(F.col(value) / F.lit(bucket_width)).alias("_b")
    )
    buckets = _running(v.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n")), [key], "_b", "_start")
    buckets = buckets.withColumn("_total", F.sum("_n").over(Window.partitionBy(key)))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    targets = buckets.where(_holds(lo) | _holds(hi)).select(
        key, "_b", F.col("_start").alias("_bstart"), lo.alias("_lo"), hi.alias("_hi")
    )
    picked = v.join(broadcast_if_small(targets, MAX_BROADCAST_TARGETS), [key, "_b"])
    distinct = picked.groupBy(key, "_b", "_bstart", "_lo", "_hi", "_v").agg(F.count(F.lit(1)).alias("_n"))
    distinct = _running(distinct, [key, "_b"], "_v", "_in").withColumn("_start", F.col("_bstart") + F.col("_in"))
    return distinct.groupBy(key).agg(
        ((F.max(F.when(_holds(F.col("_lo")), F.col("_v"))) + F.max(F.when(_holds(F.col("_hi")), F.col("_v")))) / 2).alias(
            "median"
        )
    )
