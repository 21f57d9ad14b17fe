"""Bringing stored ingestion output up to date after its payload schema has changed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import decode_json, schema_of
from tidewater.plans.ingestion import USER_EVENTS_CONFIG, archive_of, configured, ddl_of, decode_records
from tidewater.sinks.files import write_partitioned
from tidewater.sources.configs import SourceConfig
from tidewater.sources.topics import read_topic, refuse_latest_for_batch
from tidewater.workspace import fresh_dir, materialized

POSITION = ("partition", "offset")
#: Stored rows lie in one folder per partition and this many offsets; only folders with changed records are rewritten.
BLOCK_OFFSETS = 1_000_000
BLOCK_KEYS = ("partition", "block")
CHANGED_USER_EVENT_SCHEMA = "user_id BIGINT, event_type STRING, timestamp STRING, device STRUCT<os: STRING, app: STRING>"


def _block() -> Column:
    return F.floor(F.col("offset") / BLOCK_OFFSETS).cast("int")


def store_records(records: DataFrame, json_schema: str, output_dir: str) -> None:
    """Write every record's decoded fields with its position, replacing ``output_dir``."""
    rows = decode_records(records, json_schema, keep=POSITION).withColumn("block", _block())
    write_partitioned(rows, output_dir, BLOCK_KEYS)


def stored_records(spark: SparkSession, json_schema: str, output_dir: str) -> DataFrame:
    """The stored rows read by ``json_schema``; fields that older files lack are null."""
    rows = spark.read.schema(f"offset BIGINT, {ddl_of(schema_of(json_schema))}, partition INT, block INT").parquet(output_dir)
    return rows.select(*POSITION, *(f.name for f in schema_of(json_schema).fields))


def changed_records(records: DataFrame, old_schema: str, new_schema: str) -> DataFrame:
    """Position and fields by ``new_schema`` of the ``records`` that it decodes differently from ``old_schema``.

    Null equals null, and a field that the old schema lacks counts as null there.
    """
    before = {f.name for f in schema_of(old_schema).fields}
    both = records.select(*POSITION, decode_json(F.col("value"), old_schema).alias("old"), decode_json(F.col("value"), new_schema).alias("new"))
    differs = F.lit(False)
    fields = schema_of(new_schema).fields
    for f in fields:
        old = F.col("old")[f.name].cast(f.dataType) if f.name in before else F.lit(None).cast(f.dataType)
        differs = differs | ~F.col("new")[f.name].eqNullSafe(old)
    return both.where(differs).select(*POSITION, *(F.col("new")[f.name].alias(f.name) for f in fields))


def reingest(spark: SparkSession, old: SourceConfig, new: SourceConfig, stored_dir: str, archive_path: str | None = None) -> DataFrame:
    """Replace the stored rows of ``old`` that ``new``'s schema decodes differently; returns the new rows.

    The new schema and offsets are checked before anything is read. Only folders that hold a changed record are
    written again.
    """
    schema_of(new.json_schema)
    refuse_latest_for_batch(new)
    changed = materialized(changed_records(read_topic(spark, new, archive_path), old.json_schema, new.json_schema), "changed-records")
    blocks = changed.select("partition", _block().alias("block")).distinct()
    stored = stored_records(spark, new.json_schema, stored_dir).withColumn("block", _block())
    kept = stored.join(F.broadcast(blocks), list(BLOCK_KEYS), "left_semi").join(changed, list(POSITION), "left_anti")
    rewritten = materialized(kept.unionByName(changed.withColumn("block", _block())), "rewritten-records")
    write_partitioned(rewritten, stored_dir, BLOCK_KEYS, dynamic=True)
    return changed


def reingest_after_schema_change(spark: SparkSession, tables_dir: str, new_schema: str = CHANGED_USER_EVENT_SCHEMA) -> DataFrame:
    """Ingest user events by their configured schema, then bring the output up to date with ``new_schema``."""
    old = configured(spark, tables_dir, USER_EVENTS_CONFIG)
    stored, archive = fresh_dir(spark, "stored-events"), archive_of(tables_dir)
    store_records(read_topic(spark, old, archive), old.json_schema, stored)
    return reingest(spark, old, replace(old, json_schema=new_schema), stored, archive)
