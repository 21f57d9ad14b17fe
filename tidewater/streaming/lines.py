"""Streams of text lines: a running word count, and the JSON Lines replay.

The word count keeps one state row per distinct token; each micro-batch only
adds the counts of its own lines to the tokens it touches, so the result does
not depend on the order in which files arrive or where batches are cut.

The replay validates each new file's lines exactly as the batch replay does,
publishes the valid records, logs what it published and quarantines the
rejected lines. The checkpoint records which files are done, so a restart does
not republish them. A register of replayed files, if it is given one, also
tells it which files a batch replay or another stream has published before.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import strip_one_cr
from tidewater.operators.tokens import count_tokens
from tidewater.plans.replay import published, read_jsonl_files, replay_lines
from tidewater.sinks.topics import TopicSink
from tidewater.streaming.control import with_trigger
from tidewater.streaming.updates import BATCH_COLUMN, UpdateLog, latest_rows

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"
PUBLISHED_SCHEMA = "file_name STRING, line_no INT, value STRING"
REJECTED_SCHEMA = "file_name STRING, line_no INT, line STRING, error STRING"

def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files landing in ``folder``, as ``file_name, value``; files are read once."""
    files = spark.readStream.text(folder, lineSep="\n")
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), strip_one_cr(F.col("value")).alias("value")
    )


def start_word_count(
    lines: DataFrame, log_dir: str, checkpoint: str, trigger_seconds: int = 10, until_idle: bool = False
) -> StreamingQuery:
    """Keep running token counts of a stream of lines (column ``value``) in the checkpoint.

    Each micro-batch logs the new totals of the tokens it touched to ``log_dir``.
    """
    writer = (
        count_tokens(lines)
        .writeStream.outputMode("update")
        .foreachBatch(UpdateLog(log_dir, ("word",)))
        .option("checkpointLocation", checkpoint)
        .queryName("word-count")
    )
    return with_trigger(writer, trigger_seconds, until_idle).start()


def current_word_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    return latest_rows(spark, log_dir, ("word",), WORD_COUNT_SCHEMA)


def jsonl_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON Lines files landing in ``folder``, by ``path`` alone; their contents are read when they are replayed."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return spark.readStream.format("binaryFile").schema(schema).load(folder).select("path")


class ReplayBatch:
    """``foreachBatch`` function of the replay: publish, log and quarantine the lines of one micro-batch.

    New files are read in splits by several tasks, as in the batch replay. The published log and the quarantine
    are written per batch, replacing the batch's folder, so a batch run again writes them once. An archive topic
    takes each batch once; a broker topic may get a batch's messages twice (at-least-once delivery). ``name`` tells
    this stream's batches from those of other jobs.
    """

    def __init__(self, sink: TopicSink, published_dir: str, rejects_dir: str, name: str, register_dir: str | None = None) -> None:
        self.sink = sink
        self.published_dir = published_dir.rstrip("/")
        self.rejects_dir = rejects_dir.rstrip("/")
        self.name = name
        self.register_dir = register_dir

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        batch = f"{self.name}-{batch_id}"
        if arrived.columns == ["path"]:
            paths = [row.path for row in arrived.collect()]  # the names of this trigger's new files
            if not paths:
                return
            arrived = read_jsonl_files(arrived.sparkSession, paths)
        checked = replay_lines(arrived, self.sink, f"{self.rejects_dir}/{BATCH_COLUMN}={batch_id}", batch, self.register_dir)
        published(checked).write.mode("overwrite").parquet(f"{self.published_dir}/{BATCH_COLUMN}={batch_id}")


def start_replay(
    lines: DataFrame,
    sink: TopicSink,
    published_dir: str,
    rejects_dir: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    until_idle: bool = False,
    register_dir: str | None = None,
) -> StreamingQuery:
    """Replay a stream into ``sink`` as it arrives: files (``path``), or lines (``file_name, line_no, line``).

    With ``register_dir``, files that its register holds are left out, and those replayed here are added.
    """
    name = sha256(checkpoint.encode("utf-8")).hexdigest()[:16]
    writer = (
        lines.writeStream.foreachBatch(ReplayBatch(sink, published_dir, rejects_dir, name, register_dir))
        .option("checkpointLocation", checkpoint)
        .queryName("replay")
    )
    return with_trigger(writer, trigger_seconds, until_idle).start()


def published_messages(spark: SparkSession, published_dir: str) -> DataFrame:
    """Every record the replay stream has published: ``file_name, line_no, value``."""
    return spark.read.schema(f"{PUBLISHED_SCHEMA}, {BATCH_COLUMN} BIGINT").parquet(published_dir).drop(BATCH_COLUMN)


def quarantined_lines(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return spark.read.schema(f"{REJECTED_SCHEMA}, {BATCH_COLUMN} BIGINT").parquet(rejects_dir).drop(BATCH_COLUMN)
