"""Reports over the archive of broker records: volume and offsets, keyed-topic
compaction, heartbeats, and the user-event and page-view analytics.

A record is (topic, partition, offset); archive repeats count once. User events
are decoded with ``user_id INT, event_type STRING, timestamp STRING`` and given
a parsed event time; page views with their nested schema. Days and hours are
UTC. Aggregations are combinable (counts, sums, min/max, sketches), so hot
users and hot keys are reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import decode_json
from tidewater.functions.timestamps import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    parse_instant,
    utc_date,
    utc_trunc,
)
from tidewater.operators.sessions import number_sessions
from tidewater.plans.ingestion import archive_of, decode_records, user_events_typed
from tidewater.sources.topics import RECORD_KEY, archive_reader, topic_copies, topic_records
from tidewater.workspace import materialized

USER_EVENTS_TOPIC = "acct.user-events"
PAGE_VIEWS_TOPIC = "web.page-views"
HEARTBEAT_TOPIC = "ops.heartbeat"

# Payload schemas of the page-view and heartbeat topics.
PAGE_VIEW_SCHEMA = (
    "user_id BIGINT, url STRING, referrer STRING, ts TIMESTAMP, duration_ms INT, tags ARRAY<STRING>, "
    "geo STRUCT<country: STRING, city: STRING>, attrs MAP<STRING,STRING>, price DECIMAL(10,2)"
)
HEARTBEAT_SCHEMA = "service STRING, ts BIGINT, ok BOOLEAN"

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE


def archive_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the archive by position and time, with ``bytes`` (null for a tombstone) and ``keyed``.

    Payloads are reduced to their length in the scan, so removing archive repeats shuffles no payload.
    """
    records = archive_reader(spark, archive_of(tables_dir))
    sizes = records.select(
        *RECORD_KEY,
        "timestamp",
        F.octet_length("value").cast("long").alias("bytes"),
        F.col("key").isNotNull().alias("keyed"),
    )
    return sizes.dropDuplicates(list(RECORD_KEY))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded page views with their position and broker time. Repeats are removed from the decoded rows."""
    records = topic_copies(spark, archive_of(tables_dir), PAGE_VIEWS_TOPIC)
    views = decode_records(records, PAGE_VIEW_SCHEMA, keep=("partition", "offset", "timestamp"))
    return views.dropDuplicates(["partition", "offset"])


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, gaps, time range and tombstones."""
    recs = archive_positions(spark, tables_dir)
    agg = recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("bytes").isNull()).alias("tombstones"),
    )
    return agg.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
        "first_time",
        "last_time",
        "tombstones",
    )


def topic_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, payload bytes and keyed records per topic partition and UTC hour."""
    recs = archive_positions(spark, tables_dir)
    return recs.groupBy("topic", "partition", utc_trunc(F.col("timestamp"), MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.count_if("keyed").alias("keyed"),
    )


def compact_keyed_topic(spark: SparkSession, tables_dir: str, topic: str = PAGE_VIEWS_TOPIC) -> DataFrame:
    """Log compaction: the latest record of each (partition, key); a tombstone deletes its key.

    ``max_by`` over the offset is combined map-side, so a hot key ships one
    candidate per task, not its whole history. Archive repeats change nothing.
    """
    recs = topic_copies(spark, archive_of(tables_dir), topic).where(F.col("key").isNotNull())
    latest = recs.groupBy("partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("r")
    )
    return latest.where(F.col("r.value").isNotNull()).select(
        "partition",
        F.col("key").cast("string").alias("key"),
        F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.value").cast("string").alias("value"),
    )


# Epoch milliseconds of the years 1 to 9999; a time in another unit lies outside and names no hour.
READABLE_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def service_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeats, failures and unknown states per service and UTC hour of the beat's own time."""
    recs = topic_copies(spark, archive_of(tables_dir), HEARTBEAT_TOPIC)
    decoded = decode_records(recs, HEARTBEAT_SCHEMA, keep=("partition", "offset")).dropDuplicates(["partition", "offset"])
    beats = decoded.where(F.col("service").isNotNull() & F.col("ts").between(*READABLE_MILLIS))
    hour = utc_trunc(F.timestamp_millis(F.col("ts")), MICROS_PER_HOUR)
    return beats.groupBy("service", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("beats"),
        F.sum((F.col("ok") == F.lit(False)).cast("long")).alias("failures"),
        F.sum(F.col("ok").isNull().cast("long")).alias("unknown"),
    ).select("service", "hour", F.coalesce("beats", F.lit(0)).alias("beats"),
             F.coalesce("failures", F.lit(0)).alias("failures"), F.coalesce("unknown", F.lit(0)).alias("unknown"))


def event_type_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw spelling of an event type under its normal form (outer white space off, lower case)."""
    ev = user_events_typed(spark, tables_dir).where(F.col("event_type").isNotNull())
    form = F.lower(F.regexp_replace(F.col("event_type"), r"(?U)^\s+|\s+$", ""))
    return ev.groupBy(form.alias("form"), F.col("event_type").alias("spelling")).agg(
        F.count(F.lit(1)).alias("events")
    )


def dedupe_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per distinct payload (byte-equal values): the earliest delivered copy.

    The earliest copy is a combinable ``min_by`` over (broker time, partition,
    offset); the payload is decoded once per distinct value, after the merge.
    """
    recs = topic_records(spark, archive_of(tables_dir), USER_EVENTS_TOPIC).where(F.col("value").isNotNull())
    first = recs.groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("f"),
        F.count(F.lit(1)).alias("copies"),
    )
    decoded = first.select(
        F.col("f.partition").alias("partition"),
        F.col("f.offset").alias("offset"),
        F.col("f.timestamp").alias("broker_time"),
        "copies",
        decode_json(F.col("value"), "user_id INT, event_type STRING, timestamp STRING").alias("d"),
    )
    return decoded.select(
        "partition",
        "offset",
        "broker_time",
        "copies",
        F.col("d.user_id").alias("user_id"),
        F.col("d.event_type").alias("event_type"),
        parse_instant(F.col("d.timestamp")).alias("event_time"),
    )


def _lag_micros() -> F.Column:
    return F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))


def event_lateness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per whole hour of lag between event time and broker time (negative when early)."""
    ev = user_events_typed(spark, tables_dir).where(F.col("event_time").isNotNull())
    lag = ev.withColumn("lag", _lag_micros())
    bucket = ((F.col("lag") - F.pmod(F.col("lag"), F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")
    return lag.groupBy(bucket.alias("bucket_hours")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        (F.max("lag") / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_seconds"),
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each user's events, split at gaps of more than 30 minutes of event time."""
    events = user_events_typed(spark, tables_dir).select("user_id", "event_type", "event_time")
    ev = materialized(events, "typed-events")  # numbering sessions reads the events twice
    numbered = number_sessions(ev, "user_id", "event_time", SESSION_GAP_MICROS)
    return numbered.groupBy("user_id", "session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("event_type") == "login").cast("long")).alias("logins"),
        F.countDistinct("event_type").alias("distinct_types"),
    ).select(
        "user_id",
        "session_start",
        "session_end",
        "events",
        F.coalesce("logins", F.lit(0)).alias("logins"),
        "distinct_types",
    )


def active_users_daily_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per topic and UTC broker day (HyperLogLog++, about 1% error)."""
    ue = user_events_typed(spark, tables_dir).select(
        F.lit(USER_EVENTS_TOPIC).alias("topic"), F.col("broker_time").alias("t"), F.col("user_id").cast("long").alias("u")
    )
    pv = page_views(spark, tables_dir).select(
        F.lit(PAGE_VIEWS_TOPIC).alias("topic"), F.col("timestamp").alias("t"), F.col("user_id").alias("u")
    )
    users = ue.unionByName(pv).where(F.col("u").isNotNull())
    return users.groupBy("topic", utc_date(F.col("t")).alias("day")).agg(
        F.approx_count_distinct("u", rsd).cast("double").alias("users_approx")
    )


def frequent_users_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all user events, with their counts and share.

    Counts per user are exact and combined map-side, so even the hottest user
    costs one row per task in the shuffle; the report keeps users at or over the
    threshold.
    """
    ev = user_events_typed(spark, tables_dir).where(F.col("user_id").isNotNull())
    per_user = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_user.agg(F.sum("n")).first()[0] or 0
    return per_user.where(F.col("n") >= F.lit(share * total)).select(
        "user_id",
        F.col("n").cast("double").alias("est_events"),
        (F.col("n") / F.lit(float(total))).alias("share"),
    )


def lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of broker-minus-event-time lag per topic."""
    ue = user_events_typed(spark, tables_dir).select(
        F.lit(USER_EVENTS_TOPIC).alias("topic"), "broker_time", "event_time"
    )
    pv = page_views(spark, tables_dir).select(
        F.lit(PAGE_VIEWS_TOPIC).alias("topic"), F.col("timestamp").alias("broker_time"), F.col("ts").alias("event_time")
    )
    lags = ue.unionByName(pv).where(F.col("event_time").isNotNull()).select(
        "topic", (_lag_micros() / F.lit(float(MICROS_PER_SECOND))).alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = lags.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("topic", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def top_users_by_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active users of each UTC event day, ties to the smaller user id.

    Per-(day, user) counts are aggregated first; the per-day ``row_number``
    filter then runs as a partial top-k before the shuffle.
    """
    ev = user_events_typed(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    counts = ev.groupBy(utc_date(F.col("event_time")).alias("day"), "user_id").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("user_id").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "user_id", "events"
    )


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events, first and last event time, logins, logouts and events without a time."""
    ev = user_events_typed(spark, tables_dir).where(F.col("user_id").isNotNull())
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.when(F.col("event_type") == "login", 1)).alias("logins"),
        F.count(F.when(F.col("event_type") == "logout", 1)).alias("logouts"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("no_time"),
    )


# The path of a URL: after any scheme and host, before any query or fragment.
URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"


def page_view_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct users and mean duration per UTC day and page path."""
    pv = page_views(spark, tables_dir).where(F.col("url").isNotNull() & F.col("ts").isNotNull())
    path = F.regexp_extract(F.col("url"), URL_PATH, 1)
    path = F.when(path == "", "/").otherwise(path)
    return pv.groupBy(utc_date(F.col("ts")).alias("day"), path.alias("path")).agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("user_id").alias("users"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def page_view_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced views, exact decimal revenue and distinct users per country (null country its own row)."""
    pv = page_views(spark, tables_dir).where(F.col("price").isNotNull())
    return pv.groupBy(F.col("geo.country").alias("country")).agg(
        F.count(F.lit(1)).alias("priced_views"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.countDistinct("user_id").alias("users"),
    )


def page_view_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each tag over page views, and the distinct records carrying it."""
    pv = page_views(spark, tables_dir)
    tags = pv.select("partition", "offset", F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("partition", "offset").alias("records"),
    )


# DuckDB statements of the envelope-only reports over ``topic_messages``, used as independent checks.
_RECORDS = "(SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM topic_messages)"

PARTITION_OFFSET_RANGES_SQL = f"""
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min("timestamp") AS first_time,
       max("timestamp") AS last_time, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM {_RECORDS} GROUP BY topic, "partition"
"""

TOPIC_HOURLY_COUNTS_SQL = f"""
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, count(key) AS keyed
FROM {_RECORDS} GROUP BY ALL
"""

COMPACT_KEYED_TOPIC_SQL = f"""
SELECT "partition", decode(key) AS key, "offset", "timestamp", decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM {_RECORDS} WHERE topic = 'web.page-views' AND key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""
