"""Message-topic sources: a Kafka subscription, or an archive of broker records.

Both give the broker's envelope, ``key, value, topic, partition, offset,
timestamp, timestampType``. The archive is Parquet with those columns, as
exported from the broker, in one folder or in folders below it; it serves
backfills, replays and offline runs. A record is named by (topic, partition,
offset); overlapping exports repeat records whole, and one copy of each counts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.first_arrivals import first_arrivals
from tidewater.operators.slots import parted
from tidewater.sources.configs import SourceConfig
from tidewater.sources.files import stream_location
from tidewater.workspace import materialized

ENVELOPE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
RECORD_KEY = ("topic", "partition", "offset")
EARLIEST, LATEST = -2, -1


class StartingOffsetsError(ValueError):
    """The starting offsets cannot be used for this kind of read."""


def kafka_options(config: SourceConfig, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Connector options of a configured source."""
    opts = {
        "kafka.bootstrap.servers": config.bootstrap_servers,
        "subscribe": config.topic,
        "startingOffsets": config.starting_offsets,
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def starting_positions(starting_offsets: str, topic: str) -> dict[int, int] | str:
    """``"earliest"``, ``"latest"`` or a map partition -> first offset (-2 earliest, -1 latest)."""
    text = starting_offsets.strip()
    if text in ("earliest", "latest"):
        return text
    try:
        spec = json.loads(text)
    except json.JSONDecodeError as e:
        raise StartingOffsetsError(f"starting offsets are neither earliest, latest nor JSON: {text!r}") from e
    if not isinstance(spec, dict) or not isinstance(spec.get(topic, {}), dict):
        raise StartingOffsetsError(f"starting offsets JSON must map topics to partitions: {text!r}")
    return {int(p): int(o) for p, o in spec.get(topic, {}).items()}


def refuse_latest_for_batch(config: SourceConfig) -> None:
    """A snapshot has no end to start from; ``latest`` (or -1 for a partition) is refused."""
    pos = starting_positions(config.starting_offsets, config.topic)
    if pos == "latest" or (isinstance(pos, dict) and LATEST in pos.values()):
        raise StartingOffsetsError("latest is not allowed for a batch read")


def _offset_filter(config: SourceConfig) -> Column | None:
    pos = starting_positions(config.starting_offsets, config.topic)
    if pos == "earliest":
        return None
    if pos == "latest":
        raise StartingOffsetsError("latest is not allowed for an archive read")
    cond = None
    for partition, first in sorted(pos.items()):
        if first == EARLIEST:
            continue
        if first == LATEST:
            raise StartingOffsetsError("latest is not allowed for an archive read")
        clause = (F.col("partition") != partition) | (F.col("offset") >= first)
        cond = clause if cond is None else cond & clause
    return cond


def one_copy_each(records: DataFrame) -> DataFrame:
    """Batch ``records`` without archive repeats: one row per (topic, partition, offset).

    The positions alone are counted first. Only records that may be repeated then have their payloads shuffled.
    Jobs that need few fields of the payload do better to decode first and remove repeats from the narrow rows.
    """
    counted = records.groupBy(*RECORD_KEY).agg(F.count("*").alias("copies"))
    repeated = materialized(counted.where("copies > 1").select(*RECORD_KEY), "repeated-records")
    if repeated.isEmpty():
        return records
    single, rest = parted(records, repeated, *RECORD_KEY)
    return single.unionByName(rest.dropDuplicates(list(RECORD_KEY)))


def read_archive(spark: SparkSession, archive_path: str, streaming: bool = False) -> DataFrame:
    """All records of an archive, every topic, archive repeats removed."""
    records = archive_reader(spark, archive_path, streaming)
    return first_arrivals(records) if streaming else one_copy_each(records)


def archive_reader(
    spark: SparkSession, archive_path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The archive's envelope rows as stored, copies included; a stream watches the folder for new files.

    ``max_files_per_trigger`` splits a large backlog into micro-batches of at
    most that many files, oldest first, so a backfill is not one huge batch.
    """
    if not streaming:
        return spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(archive_path)
    path, options = stream_location(spark, archive_path)
    options["recursiveFileLookup"] = "true"
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(ENVELOPE_SCHEMA).options(**options).parquet(path)


def read_topic(
    spark: SparkSession,
    config: SourceConfig,
    archive_path: str | None = None,
    streaming: bool = False,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the configured topic from its starting offsets, in the envelope schema.

    With ``archive_path``, or a config of source type ``archive``, whose servers
    are the archive's path, the records come from a Parquet archive, the topic and
    starting offsets applied as filters that Spark pushes into the scan;
    otherwise from the broker through the Kafka connector, which must be on the
    classpath (``org.apache.spark:spark-sql-kafka-0-10_2.13``). Batch reads
    refuse ``latest``. A stream takes at most ``max_offsets_per_trigger``
    broker records, or ``max_files_per_trigger`` archive files, per micro-batch.
    """
    if not streaming:
        refuse_latest_for_batch(config)
    if config.source_type not in ("kafka", "archive"):
        raise ValueError(f"unknown source_type {config.source_type!r}: it is kafka or archive")
    if archive_path is None and config.source_type == "archive":
        archive_path = config.bootstrap_servers
    if archive_path is None:
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**kafka_options(config, max_offsets_per_trigger)).load()
    raw = archive_reader(spark, archive_path, streaming, max_files_per_trigger).where(F.col("topic") == config.topic)
    cond = _offset_filter(config)
    if cond is not None:
        raw = raw.where(cond)
    return first_arrivals(raw) if streaming else one_copy_each(raw)


def topic_copies(spark: SparkSession, archive_path: str, topic: str) -> DataFrame:
    """All rows of one topic of an archive, repeats included."""
    return archive_reader(spark, archive_path).where(F.col("topic") == topic)


def topic_records(spark: SparkSession, archive_path: str, topic: str) -> DataFrame:
    """All records of one topic of an archive, one row per (partition, offset)."""
    return one_copy_each(topic_copies(spark, archive_path, topic))
