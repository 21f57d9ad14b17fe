"""Backfill a topic from its archive, then follow the live topic from where the archive ends."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.records import schema_of
from tidewater.plans.ingestion import ddl_of, decode_records
from tidewater.sources.configs import SourceConfig
from tidewater.sources.topics import read_topic
from tidewater.streaming.control import with_trigger

POSITION = ("partition", "offset")


def backfill(spark: SparkSession, archive: SourceConfig, output_dir: str) -> str:
    """Replace ``output_dir`` with the archive's decoded records; returns the offsets at which to go on.

    Archives are exported from the oldest record on without gaps at the end, so the live topic goes on
    after the highest archived offset of each partition.
    """
    records = read_topic(spark, archive)
    decode_records(records, archive.json_schema, keep=POSITION).write.mode("overwrite").parquet(output_dir)
    ends = spark.read.parquet(output_dir).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    return json.dumps({archive.topic: {str(e["partition"]): e["last"] + 1 for e in ends}}) if ends else "earliest"


def follow(
    spark: SparkSession,
    live: SourceConfig,
    starting_offsets: str,
    output_dir: str,
    checkpoint: str,
    archive_path: str | None = None,
    until_idle: bool = False,
) -> StreamingQuery:
    """Append the live topic's decoded records from ``starting_offsets`` on to ``output_dir``."""
    config = replace(live, starting_offsets=starting_offsets)
    records = read_topic(spark, config, archive_path=archive_path, streaming=True)
    rows = decode_records(records, live.json_schema, keep=POSITION)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer.queryName(f"follow-{live.source_id}"), until_idle=until_idle).start(output_dir)


def whole_topic(spark: SparkSession, config: SourceConfig, backfill_dir: str, live_dir: str) -> DataFrame:
    """Every record taken so far, once, with the ``source`` it came from."""
    schema = f"partition INT, offset BIGINT, {ddl_of(schema_of(config.json_schema))}"
    parts = [
        spark.read.schema(schema).parquet(path).withColumn("source", F.lit(source))
        for path, source in ((backfill_dir, "archive"), (live_dir, "live"))
    ]
    fields = [f.name for f in schema_of(config.json_schema).fields]
    return parts[0].unionByName(parts[1]).select(*POSITION, "source", *fields)
