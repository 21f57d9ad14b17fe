"""The streaming jobs run over the data folder's tables, each until it has read all input.

The archive and line tables are watched as file streams; every run uses a new
output folder and checkpoint under the session's shared checkpoint folder. The
same starters run continuously with a processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.first_arrivals import first_arrivals
from tidewater.plans.ingestion import USER_EVENTS_CONFIG, archive_of, configured
from tidewater.plans.replay import REPLAY_TOPIC
from tidewater.plans.topic_reports import USER_EVENTS_TOPIC
from tidewater.sinks.topics import TopicSink
from tidewater.sources.files import stream_location
from tidewater.sources.topics import archive_reader
from tidewater.streaming.control import run
from tidewater.streaming.events import current_minute_counts, start_minute_counts, user_event_stream
from tidewater.streaming.ingest import ingest_until_idle, ingested_rows
from tidewater.streaming.lines import (
    current_word_counts,
    published_messages,
    start_replay,
    start_word_count,
)
from tidewater.workspace import fresh_dir


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` read as a file stream with a declared schema."""
    path, options = stream_location(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spark.readStream.schema(schema).options(**options).parquet(path)


def ingest_topic_stream(spark: SparkSession, tables_dir: str, config_name: str = USER_EVENTS_CONFIG) -> DataFrame:
    """The ingestion stream of one configured source over the archive, run until idle; the rows it wrote."""
    config = configured(spark, tables_dir, config_name)
    out = fresh_dir(spark, "ingest-stream")
    ingest_until_idle(spark, config, out, archive_path=archive_of(tables_dir))
    return ingested_rows(spark, config, out)


def event_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute event counts by type, maintained by a stream over the archive."""
    records = archive_reader(spark, archive_of(tables_dir), streaming=True).where(F.col("topic") == USER_EVENTS_TOPIC)
    events = user_event_stream(first_arrivals(records), USER_EVENTS_TOPIC)
    log_dir, checkpoint = fresh_dir(spark, "minute-counts"), fresh_dir(spark, "minute-counts-checkpoint")
    run(start_minute_counts(events, log_dir, checkpoint, until_idle=True))
    return current_minute_counts(spark, log_dir)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word count over the ``text_lines`` table read as a stream of lines."""
    lines = table_stream(spark, tables_dir, "text_lines", "file_name STRING, line_no INT, value STRING")
    log_dir, checkpoint = fresh_dir(spark, "word-count"), fresh_dir(spark, "word-count-checkpoint")
    run(start_word_count(lines, log_dir, checkpoint, until_idle=True))
    return current_word_counts(spark, log_dir)


def replay_event_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the ``event_lines`` files as a stream into an archive topic; the published records."""
    lines = table_stream(spark, tables_dir, "event_lines", "file_name STRING, line_no INT, line STRING")
    sink = TopicSink(REPLAY_TOPIC, archive_path=fresh_dir(spark, "replay-stream-topic"))
    published_dir = fresh_dir(spark, "replay-stream-published")
    run(
        start_replay(
            lines,
            sink,
            published_dir,
            fresh_dir(spark, "replay-stream-rejects"),
            fresh_dir(spark, "replay-stream-checkpoint"),
            until_idle=True,
        )
    )
    return published_messages(spark, published_dir)
