"""Replaying JSON Lines files into a topic, and the reports on their validation.

Every line is classified once as blank, valid or rejected by the strict
validator; valid lines are re-serialised and published as keyless messages,
rejected lines go to a quarantine table with the parse error. Blank, valid
and rejected lines together are all lines, each exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.jsonlines import REJECTED, VALID, check_json_line
from tidewater.functions.records import decode_json
from tidewater.functions.text import strip_one_cr
from tidewater.functions.timestamps import parse_instant, utc_date
from tidewater.plans.ingestion import USER_EVENT_SCHEMA, ingest_batch
from tidewater.sinks.files import write_partitioned
from tidewater.sinks.guards import path_exists
from tidewater.sinks.topics import TopicSink, write_topic
from tidewater.sources.configs import SourceConfig
from tidewater.sources.tables import read_table
from tidewater.workspace import fresh_dir, materialized

REPLAY_TOPIC = "user-events-json"


def read_jsonl_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of JSON Lines files: ``file_name, line_no, line`` (1-based, line without its line feed).

    Large files are read by several tasks. Lines are numbered within each split
    first, and the lines of earlier splits are then added, so line numbers are
    exact. A byte order mark at the start of a file is not part of its first
    line. A missing file fails the read.
    """
    read = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n")
    lines = materialized(
        read.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        ),
        "json-lines",
    )
    splits = lines.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")
    numbered = lines.join(splits.select("file_name", "split", shift.alias("shift")), ["file_name", "split"])
    return numbered.select("file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (file_name, line_no, line) with status, value, error and top-level members."""
    checked = lines.select("file_name", "line_no", "line", check_json_line(F.col("line")).alias("c"))
    return checked.select("file_name", "line_no", "line", "c.status", "c.value", "c.error", "c.members")


def replay_lines(
    lines: DataFrame, sink: TopicSink, rejects_dir: str, batch: str | None = None, register_dir: str | None = None
) -> DataFrame:
    """Publish each valid line as one keyless message and write rejected lines to ``rejects_dir``.

    Returns every line classified (status, value, error). Repeated lines give
    repeated messages. The write to the sink returns only after every message
    has been delivered. A ``batch`` that an archive topic has taken before adds nothing to it.

    ``register_dir`` keeps the names of replayed files, each under the batch that replayed it. Files that
    another batch has replayed are left out.
    """
    if register_dir is not None:
        lines = _not_replayed(lines, register_dir, batch)
    checked = materialized(classify_lines(lines), "replay-checked")
    write_topic(published(checked).select("value"), sink, batch)
    rejected_rows(checked).write.mode("overwrite").parquet(rejects_dir)
    if register_dir is not None:
        checked.select("file_name").distinct().write.mode("overwrite").parquet(f"{register_dir}/replay={quote(batch or uuid4().hex)}")
    return checked


def _not_replayed(lines: DataFrame, register_dir: str, batch: str | None) -> DataFrame:
    """The ``lines`` of files that no batch but ``batch`` has in the register."""
    if not path_exists(lines.sparkSession, register_dir):
        return lines
    register = lines.sparkSession.read.schema("file_name STRING, replay STRING").parquet(register_dir)
    others = register if batch is None else register.where(F.col("replay") != batch)
    return lines.join(others.select("file_name"), "file_name", "left_anti")


def published(checked: DataFrame) -> DataFrame:
    """The records a replay publishes: ``file_name, line_no, value`` of the valid lines."""
    return checked.where(F.col("status") == VALID).select("file_name", "line_no", "value")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rejected lines with their error; the line without one trailing carriage return."""
    return checked.where(F.col("status") == REJECTED).select(
        "file_name", "line_no", strip_one_cr(F.col("line")).alias("line"), "error"
    )


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_lines").select("file_name", "line_no", "line")


def replay_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the ``event_lines`` files into an archive topic; returns the published records."""
    sink = TopicSink(REPLAY_TOPIC, archive_path=fresh_dir(spark, "replay-topic"))
    return published(replay_lines(event_lines(spark, tables_dir), sink, fresh_dir(spark, "replay-rejects")))


def event_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of malformed lines, with the parse error, written and read back."""
    path = fresh_dir(spark, "line-rejects")
    rejected_rows(classify_lines(event_lines(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def event_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank, valid and rejected lines, and distinct re-serialised values."""
    checked = classify_lines(event_lines(spark, tables_dir))
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status") == VALID, 1)).alias("valid"),
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("rejected"),
        F.countDistinct("value").alias("distinct_values"),
    )


def jsonl_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level member names of valid object lines, with their JSON kinds, lines and files."""
    checked = classify_lines(event_lines(spark, tables_dir)).where(F.col("members").isNotNull())
    members = checked.select("file_name", F.explode("members").alias("m"))
    return members.groupBy(F.col("m.name").alias("name"), F.col("m.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
    )


def typed_lines(valid_objects: DataFrame) -> DataFrame:
    """Valid object lines decoded as user events, with event time and UTC event date."""
    d = valid_objects.select("file_name", "line_no", decode_json(F.col("value"), USER_EVENT_SCHEMA).alias("d"))
    t = parse_instant(F.col("d.timestamp"))
    return d.select(
        "file_name",
        "line_no",
        F.col("d.user_id").alias("user_id"),
        F.col("d.event_type").alias("event_type"),
        F.col("d.timestamp").alias("timestamp"),
        t.alias("event_time"),
        utc_date(t).alias("event_date"),
    )


def land_lines_by_date(lines: DataFrame, output_dir: str, quarantine_dir: str) -> None:
    """Land valid object lines as typed Parquet partitioned by event date, replacing the dataset;
    rejected lines go to ``quarantine_dir``."""
    checked = materialized(classify_lines(lines), "land-checked")
    objects = checked.where((F.col("status") == VALID) & F.col("members").isNotNull())
    write_partitioned(typed_lines(objects), output_dir, ("event_date",))
    rejected_rows(checked).write.mode("overwrite").parquet(quarantine_dir)


def land_event_lines_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "lines-by-date")
    land_lines_by_date(event_lines(spark, tables_dir), out, fresh_dir(spark, "lines-quarantine"))
    return spark.read.schema(
        "file_name STRING, line_no INT, user_id INT, event_type STRING, timestamp STRING, "
        "event_time TIMESTAMP, event_date DATE"
    ).parquet(out)


def replay_and_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: replay the valid lines into an archive topic, then ingest that topic."""
    archive = fresh_dir(spark, "roundtrip-topic")
    replay_lines(event_lines(spark, tables_dir), TopicSink(REPLAY_TOPIC, archive_path=archive), fresh_dir(spark, "roundtrip-rejects"))
    config = SourceConfig(
        source_id="replayed",
        source_type="archive",
        bootstrap_servers="",
        topic=REPLAY_TOPIC,
        starting_offsets="earliest",
        json_schema=USER_EVENT_SCHEMA,
    )
    return ingest_batch(spark, config, fresh_dir(spark, "roundtrip-ingest"), archive_path=archive)
