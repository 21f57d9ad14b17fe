"""Config-driven topic ingestion: decode each record's JSON payload by the
configured schema, flatten it, and land it as JSON Lines or Parquet.

One decoder serves batch and stream. Each message gives exactly one row: a
payload that is not a JSON object gives all nulls, a member of the wrong type
nulls that field only. The envelope is dropped before flattening, so payload
fields may reuse envelope names such as ``timestamp``.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.records import (
    CORRUPT_FIELD,
    decode_json,
    decode_json_checked,
    readable_text,
    schema_of,
)
from tidewater.functions.timestamps import parse_instant, utc_date
from tidewater.sinks.files import write_json, write_partitioned
from tidewater.sinks.guards import refuse_batch_over_stream
from tidewater.sources.configs import SourceConfig, check_config, config_body, load_config
from tidewater.sources.files import read_json
from tidewater.sources.tables import read_table
from tidewater.sources.topics import StartingOffsetsError, read_topic, topic_copies
from tidewater.workspace import fresh_dir

# Timestamps in written JSON: ISO 8601 in UTC with microseconds and a Z.
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

USER_EVENTS_CONFIG = "user_events.yml"
PAGE_VIEWS_CONFIG = "page_views.yml"
HEARTBEAT_CONFIG = "heartbeat.yml"
USER_EVENT_SCHEMA = "user_id INT, event_type STRING, timestamp STRING"


def ddl_of(schema: StructType) -> str:
    """A StructType written back as a DDL field list."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def decode_records(records: DataFrame, json_schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened payload fields of each record, in schema order, after the ``keep`` envelope columns.

    The payload is parsed once; every field is read from that one struct.
    """
    parsed = records.select(*keep, decode_json(F.col("value"), json_schema).alias("_data"))
    fields = [f.name for f in schema_of(json_schema).fields]
    return parsed.select(*keep, *[F.col("_data")[f].alias(f) for f in fields])


def ingest_batch(
    spark: SparkSession,
    config: SourceConfig,
    output_dir: str,
    archive_path: str | None = None,
    num_files: int | None = None,
    force: bool = False,
) -> DataFrame:
    """Snapshot the configured topic into ``output_dir`` as JSON Lines, replacing it.

    Each run rereads the topic from its starting offsets and replaces the whole
    folder; null fields are left out of the lines. ``num_files`` limits the
    number of files (1 gives a single file); by default the write is parallel.
    Refuses ``latest`` offsets, and refuses to overwrite a streaming output
    unless ``force``. Returns the rows of the folder, which are read when they are used.
    """
    refuse_batch_over_stream(spark, output_dir, force)
    records = read_topic(spark, config, archive_path=archive_path)
    rows = decode_records(records, config.json_schema)
    write_json(rows, output_dir, num_files=num_files, **JSON_TIME_OPTIONS)
    return read_json(spark, output_dir, schema_of(config.json_schema), **JSON_TIME_OPTIONS)


def archive_of(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/topic_messages.parquet"


def configured(spark: SparkSession, tables_dir: str, config_name: str) -> SourceConfig:
    """Load and validate one file of ``source_configs`` before anything is read."""
    return load_config(config_body(spark, tables_dir, config_name))


def ingest_topic_batch(spark: SparkSession, tables_dir: str, config_name: str = USER_EVENTS_CONFIG) -> DataFrame:
    """Batch ingestion of one configured source from the archive, into a fresh output folder."""
    config = configured(spark, tables_dir, config_name)
    return ingest_batch(spark, config, fresh_dir(spark, "ingest-batch"), archive_path=archive_of(tables_dir))


def ingest_page_views_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingestion of the page-view topic with its nested schema."""
    return ingest_topic_batch(spark, tables_dir, PAGE_VIEWS_CONFIG)


def quarantine_split(records: DataFrame, json_schema: str) -> DataFrame:
    """Decoded rows with ``bad`` (payload null, not an object, or a member of the wrong type)
    and ``raw`` (the payload text of bad records, invalid bytes as U+FFFD)."""
    parsed = records.select(
        "topic", "partition", "offset", "value", decode_json_checked(F.col("value"), json_schema).alias("_d")
    )
    fields = [f.name for f in schema_of(json_schema).fields]
    bad = F.col("value").isNull() | F.col("_d").isNull() | F.col(f"_d.{CORRUPT_FIELD}").isNotNull()
    return parsed.select(
        "topic",
        "partition",
        "offset",
        bad.alias("bad"),
        F.when(bad & F.col("value").isNotNull(), readable_text(F.col("value"))).alias("raw"),
        *[F.col("_d")[f].alias(f) for f in fields],
    )


def ingest_with_quarantine(
    spark: SparkSession,
    config: SourceConfig,
    output_dir: str,
    quarantine_dir: str,
    archive_path: str | None = None,
) -> DataFrame:
    """Snapshot the topic, writing good rows to ``output_dir`` and bad records, with their
    position and payload, to ``quarantine_dir``. Returns both read back, flagged."""
    split = quarantine_split(read_topic(spark, config, archive_path=archive_path), config.json_schema)
    fields = [f.name for f in schema_of(config.json_schema).fields]
    write_json(split.where(~F.col("bad")).drop("bad", "raw"), output_dir, **JSON_TIME_OPTIONS)
    write_json(split.where(F.col("bad")).drop("bad"), quarantine_dir, **JSON_TIME_OPTIONS)
    pos = "topic STRING, partition INT, offset BIGINT"
    payload = ddl_of(schema_of(config.json_schema))
    good = read_json(spark, output_dir, f"{pos}, {payload}", **JSON_TIME_OPTIONS)
    quarantined = read_json(spark, quarantine_dir, f"{pos}, raw STRING, {payload}", **JSON_TIME_OPTIONS)
    return good.select(
        "topic", "partition", "offset", F.lit(False).alias("bad"), F.lit(None).cast("string").alias("raw"), *fields
    ).unionByName(quarantined.select("topic", "partition", "offset", F.lit(True).alias("bad"), "raw", *fields))


def ingest_quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    config = configured(spark, tables_dir, USER_EVENTS_CONFIG)
    return ingest_with_quarantine(
        spark, config, fresh_dir(spark, "ingest-good"), fresh_dir(spark, "ingest-quarantine"), archive_of(tables_dir)
    )


def typed_user_events(records: DataFrame) -> DataFrame:
    """User-event records with decoded fields and a parsed event time.

    Columns: partition, offset, broker_time, user_id, event_type, event_time.
    Tombstones are dropped; payloads that decode to all nulls are kept.
    """
    live = records.where(F.col("value").isNotNull())
    parsed = live.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        decode_json(F.col("value"), USER_EVENT_SCHEMA).alias("_d"),
    )
    return parsed.select(
        "partition",
        "offset",
        "broker_time",
        F.col("_d.user_id").alias("user_id"),
        F.col("_d.event_type").alias("event_type"),
        parse_instant(F.col("_d.timestamp")).alias("event_time"),
    )


def user_events_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user events of the archive: the shared input of the event reports.

    Archive repeats are removed once the payloads are decoded, so no payload is shuffled.
    """
    return typed_user_events(topic_copies(spark, archive_of(tables_dir), "acct.user-events")).dropDuplicates(["partition", "offset"])


def land_by_ingest_date(events: DataFrame, output_dir: str) -> None:
    """Write typed events as Parquet partitioned by the UTC date of broker time.

    Dynamic overwrite: a later batch replaces only the dates it contains.
    """
    keyed = events.withColumn("ingest_date", utc_date(F.col("broker_time")))
    write_partitioned(keyed, output_dir, ("ingest_date",), dynamic=True)


def ingest_events_partitioned_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "events-by-day")
    land_by_ingest_date(user_events_typed(spark, tables_dir), out)
    return spark.read.schema(
        "partition INT, offset BIGINT, broker_time TIMESTAMP, user_id INT, event_type STRING, "
        "event_time TIMESTAMP, ingest_date DATE"
    ).parquet(out)


def ingest_all_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every configuration file first, then run the batch ingestion of each valid one
    into its own folder, and report per file: error, topic, rows written and all-null rows.

    One failing file does not stop the others. The per-file runs are a loop over
    configuration files, which are few; each run is a distributed job. Null fields are left out
    of the written lines, so an all-null row is an empty object and nothing is parsed to count it.
    """
    configs = read_table(spark, tables_dir, "source_configs").select("config_name", "body").collect()
    checked = [(r["config_name"], *check_config(r["body"])) for r in configs]
    report = []
    for name, error, config in checked:
        if error is not None:
            report.append((name, error, None, None, None))
            continue
        try:
            out = fresh_dir(spark, "ingest-config")
            ingest_batch(spark, config, out, archive_path=archive_of(tables_dir))
        except (StartingOffsetsError, ValueError, PySparkException) as e:
            report.append((name, str(e), None, None, None))
            continue
        counts = spark.read.text(out).agg(F.count("*").alias("n"), F.count_if(F.col("value") == "{}").alias("z")).first()
        report.append((name, None, config.topic, counts["n"], counts["z"]))
    return spark.createDataFrame(
        report, "config_name STRING, error STRING, topic STRING, records BIGINT, all_null BIGINT"
    )
