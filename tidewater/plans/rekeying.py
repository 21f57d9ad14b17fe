"""Copying a keyless topic into one that is keyed by user, so that each user's events stay in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import decode_json
from tidewater.functions.timestamps import MICROS_PER_HOUR
from tidewater.plans.ingestion import USER_EVENT_SCHEMA, archive_of
from tidewater.sources.topics import topic_records
from tidewater.workspace import fresh_dir, materialized

REKEYED_SCHEMA = (
    "from_partition INT, from_offset BIGINT, key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def rekey_by_user(records: DataFrame, output_dir: str, topic: str, partitions: int = 12) -> DataFrame:
    """Write ``records`` as the archive of a new ``topic`` keyed by the payload's ``user_id``; returns its rows.

    All records of a key go to one partition; those without a user are spread over all. Offsets start at 0, have no
    gaps and follow the broker's time, then the old partition and offset, which the archive keeps beside the
    envelope. Records are put in order within an hour only; how many came in earlier hours is added from counts.
    """
    user = decode_json(F.col("value"), USER_EVENT_SCHEMA)["user_id"].cast("string")
    place = F.when(F.col("key").isNull(), F.xxhash64("from_partition", "from_offset")).otherwise(F.xxhash64("key"))
    rows = records.select(
        F.col("partition").alias("from_partition"), F.col("offset").alias("from_offset"), user.alias("key"), "value", "timestamp", "timestampType"
    )
    hour = F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_HOUR)).alias("hour")
    rows = materialized(rows.select("*", F.pmod(place, F.lit(partitions)).cast("int").alias("partition"), hour), "rekeyed-records")
    earlier = Window.partitionBy("partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("partition", "hour").agg(F.count("*").alias("n"))
    starts = hours.select("partition", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    in_order = Window.partitionBy("partition", "hour").orderBy("timestamp", "from_partition", "from_offset")
    numbered = rows.withColumn("place", F.row_number().over(in_order)).join(starts, ["partition", "hour"])
    numbered.select(
        "from_partition",
        "from_offset",
        F.col("key").cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("start") + F.col("place") - 1).alias("offset"),
        "timestamp",
        "timestampType",
    ).write.parquet(output_dir)
    return records.sparkSession.read.schema(REKEYED_SCHEMA).parquet(output_dir)


def rekey_topic_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-event topic keyed by user: each record's old and new position, key, time and payload."""
    records = topic_records(spark, archive_of(tables_dir), "acct.user-events")
    rekeyed = rekey_by_user(records, fresh_dir(spark, "rekeyed-topic"), "acct.user-events-by-user")
    return rekeyed.select("from_partition", "from_offset", F.col("key").cast("string").alias("key"), "partition", "offset", "timestamp", "value")
