"""Event-time analytics of the user-event topic as streams.

* Per-minute counts keep one small state row per (minute, event type, user) with
  no watermark, so late events still update their minute and every record
  counts. Minutes are added up on reading, which makes distinct users exact
  without ever holding the users of a busy minute in one row.
* Windowed counts with a watermark drop events that arrive more than the
  allowed delay behind the latest event time seen, and free the state of
  closed windows.
* Sessions close once the watermark passes their last event plus the gap, and
  are appended to the output exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.ingestion import typed_user_events
from tidewater.streaming.control import with_trigger
from tidewater.streaming.updates import UpdateLog, latest_rows

MINUTE_COUNTS_KEYS = ("minute", "event_type", "user_id")
MINUTE_COUNTS_SCHEMA = "minute TIMESTAMP, event_type STRING, user_id INT, events BIGINT"
WINDOW_COUNTS_KEYS = ("window_start", "window_end", "event_type")
WINDOW_COUNTS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, event_type STRING, events BIGINT"
SESSION_SCHEMA = "user_id INT, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, logins BIGINT"


def user_event_stream(records: DataFrame, topic: str) -> DataFrame:
    """Typed user events of ``topic`` from a stream of envelope records."""
    return typed_user_events(records.where(F.col("topic") == topic))


def minute_counts(events: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Events per UTC minute, event type and user; events without a time are left out.

    With no ``allowed_lateness`` every event counts, however late, and the
    state of every minute is kept. With one (for example ``"6 hours"``) the
    state of minutes older than that behind the latest event time is freed,
    and events for those minutes are dropped.
    """
    timed = events.where(F.col("event_time").isNotNull())
    if allowed_lateness is not None:
        timed = timed.withWatermark("event_time", allowed_lateness)
    # Grouping on the window itself lets the watermark drop late rows and free closed minutes.
    counts = timed.groupBy(F.window("event_time", "1 minute").alias("w"), "event_type", "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(F.col("w.start").alias("minute"), "event_type", "user_id", "events")


def start_minute_counts(
    events: DataFrame,
    log_dir: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    until_idle: bool = False,
    allowed_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`minute_counts` over a stream of typed events, logging changed minutes to ``log_dir``."""
    writer = (
        minute_counts(events, allowed_lateness)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateLog(log_dir, MINUTE_COUNTS_KEYS))
        .option("checkpointLocation", checkpoint)
        .queryName("minute-counts")
    )
    return with_trigger(writer, trigger_seconds, until_idle).start()


def current_minute_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Events and distinct users per minute and event type, from the log of :func:`start_minute_counts`."""
    per_user = latest_rows(spark, log_dir, MINUTE_COUNTS_KEYS, MINUTE_COUNTS_SCHEMA)
    return per_user.groupBy("minute", "event_type").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users")
    )


def windowed_counts(events: DataFrame, window: str = "10 minutes", watermark: str = "1 hour") -> DataFrame:
    """Events per event-time window and type; events later than ``watermark`` behind the stream are dropped."""
    timed = events.where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark)
    counts = timed.groupBy(F.window("event_time", window).alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events"
    )


def start_windowed_counts(
    events: DataFrame,
    log_dir: str,
    checkpoint: str,
    window: str = "10 minutes",
    watermark: str = "1 hour",
    trigger_seconds: int = 10,
    until_idle: bool = False,
) -> StreamingQuery:
    """Maintain :func:`windowed_counts`, logging changed windows to ``log_dir`` as they update."""
    writer = (
        windowed_counts(events, window, watermark)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateLog(log_dir, WINDOW_COUNTS_KEYS))
        .option("checkpointLocation", checkpoint)
        .queryName("windowed-counts")
    )
    return with_trigger(writer, trigger_seconds, until_idle).start()


def current_windowed_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    return latest_rows(spark, log_dir, WINDOW_COUNTS_KEYS, WINDOW_COUNTS_SCHEMA)


def closed_sessions(events: DataFrame, gap: str = "30 minutes", watermark: str = "1 hour") -> DataFrame:
    """Sessions per user on event time, split at gaps longer than ``gap``.

    A session window extended by one microsecond makes a gap of exactly
    ``gap`` continue the session, as in the batch sessionisation. A session
    is final once the watermark passes its end.
    """
    timed = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
    )
    sessions = timed.groupBy("user_id", F.session_window("event_time", f"{gap} 1 microsecond").alias("s")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "login", 1)).alias("logins"),
    )
    return sessions.select("user_id", "session_start", "session_end", "events", "logins")


def start_sessions(
    events: DataFrame,
    output_dir: str,
    checkpoint: str,
    gap: str = "30 minutes",
    watermark: str = "1 hour",
    trigger_seconds: int = 10,
    until_idle: bool = False,
) -> StreamingQuery:
    """Append each closed session once to Parquet files in ``output_dir``."""
    writer = (
        closed_sessions(events, gap, watermark)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName("sessions")
    )
    return with_trigger(writer, trigger_seconds, until_idle).start(output_dir)


def session_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(SESSION_SCHEMA).parquet(output_dir)
