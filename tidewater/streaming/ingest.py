"""Continuous config-driven topic ingestion into JSON Lines files.

Same decoding as the batch snapshot: one row per record, a payload that does
not fit the schema gives nulls, nothing is deduplicated, windowed or reordered.
Each micro-batch appends its rows as new files; the file sink's log, kept with
the output, lists the committed files, so readers of the folder never see a
half-written batch and a batch run again after a failure is not listed twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.records import schema_of
from tidewater.plans.ingestion import JSON_TIME_OPTIONS, decode_records
from tidewater.sinks.guards import path_exists, refuse_new_checkpoint_over_sink
from tidewater.sources.configs import SourceConfig
from tidewater.sources.files import read_json
from tidewater.sources.topics import read_topic
from tidewater.streaming.control import run, with_trigger

CHECKPOINT_SUBDIR = "_checkpoint"


def checkpoint_of(output_dir: str) -> str:
    """The stream's checkpoint, kept inside its output folder."""
    return f"{output_dir.rstrip('/')}/{CHECKPOINT_SUBDIR}"


def first_starting_offsets(spark: SparkSession, config: SourceConfig, checkpoint: str) -> str:
    """The starting offsets of the stream's first run, kept in its checkpoint.

    An archive has no positions of its own to go on from, so its reader applies them on every run; a
    configuration changed since then must not leave out records.
    """
    kept = f"{checkpoint}/starting-offsets"
    if path_exists(spark, f"{checkpoint}/offsets") and path_exists(spark, kept):
        return spark.read.schema("value STRING").parquet(kept).first()["value"]
    spark.createDataFrame([(config.starting_offsets,)], "value STRING").write.mode("overwrite").parquet(kept)
    return config.starting_offsets


def start_ingest_stream(
    spark: SparkSession,
    config: SourceConfig,
    output_dir: str,
    archive_path: str | None = None,
    trigger_seconds: int = 10,
    until_idle: bool = False,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Subscribe to the configured topic and append each micro-batch's decoded rows to ``output_dir``.

    The configured starting offsets apply only to the first run; later runs go
    on from the checkpoint. Refuses to start a new checkpoint over a folder that
    already holds a stream's sink log, since that sink would skip the new
    batches as already written.
    """
    checkpoint = checkpoint_of(output_dir)
    refuse_new_checkpoint_over_sink(spark, output_dir, checkpoint)
    if archive_path is not None or config.source_type == "archive":
        config = replace(config, starting_offsets=first_starting_offsets(spark, config, checkpoint))
    records = read_topic(
        spark,
        config,
        archive_path=archive_path,
        streaming=True,
        max_offsets_per_trigger=max_offsets_per_trigger,
        max_files_per_trigger=max_files_per_trigger,
    )
    rows = decode_records(records, config.json_schema)
    writer = (
        rows.writeStream.format("json")
        .outputMode("append")
        .options(**JSON_TIME_OPTIONS)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest-{config.source_id}")
    )
    return with_trigger(writer, trigger_seconds, until_idle).start(output_dir)


def ingest_until_idle(
    spark: SparkSession, config: SourceConfig, output_dir: str, archive_path: str | None = None
) -> int:
    """Run the ingestion stream over everything available now, then stop; returns the rows in the folder."""
    run(start_ingest_stream(spark, config, output_dir, archive_path=archive_path, until_idle=True))
    return ingested_rows(spark, config, output_dir).count()


def ingested_rows(spark: SparkSession, config: SourceConfig, output_dir: str) -> DataFrame:
    """The committed rows of an ingestion stream's output folder."""
    return read_json(spark, output_dir, schema_of(config.json_schema), **JSON_TIME_OPTIONS)
