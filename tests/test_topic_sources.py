import datetime
import json

import pytest

from tidewater.plans.ingestion import ingest_batch
from tidewater.sinks.topics import TopicSink, write_topic
from tidewater.sources.configs import SourceConfig
from tidewater.sources.topics import (
    ENVELOPE_SCHEMA,
    StartingOffsetsError,
    kafka_options,
    read_topic,
    starting_positions,
)

UTC = datetime.timezone.utc


def config(offsets="earliest", topic="t"):
    return SourceConfig("s", "kafka", "broker-1:9092,broker-2:9092", topic, offsets, "a INT")


def test_connector_options():
    assert kafka_options(config()) == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "t",
        "startingOffsets": "earliest",
    }
    assert kafka_options(config(), max_offsets_per_trigger=500)["maxOffsetsPerTrigger"] == "500"


def test_starting_positions():
    assert starting_positions(" earliest ", "t") == "earliest"
    assert starting_positions("latest", "t") == "latest"
    assert starting_positions('{"t": {"0": 5, "1": -2}, "u": {"0": 1}}', "t") == {0: 5, 1: -2}
    assert starting_positions('{"u": {"0": 1}}', "t") == {}
    with pytest.raises(StartingOffsetsError):
        starting_positions("from-the-start", "t")
    with pytest.raises(StartingOffsetsError):
        starting_positions('{"t": [1, 2]}', "t")


def _archive(spark, path):
    t = datetime.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    rows = [
        (None, json.dumps({"a": p * 10 + o}).encode(), topic, p, o, t, 0)
        for topic in ("t", "u")
        for p in (0, 1)
        for o in range(4)
    ]
    rows.append(rows[0])  # an archive copy of a record
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(path)


def test_archive_read_applies_topic_and_starting_offsets(spark, tmp_dir):
    path = f"{tmp_dir}/archive"
    _archive(spark, path)
    got = {(r["partition"], r["offset"]) for r in read_topic(spark, config('{"t": {"0": 2, "1": -2}}'), path).collect()}
    assert got == {(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)}
    assert read_topic(spark, config(), path).count() == 8


def test_batch_reads_refuse_latest(spark, tmp_dir):
    path = f"{tmp_dir}/archive"
    _archive(spark, path)
    with pytest.raises(StartingOffsetsError):
        ingest_batch(spark, config("latest"), f"{tmp_dir}/out", archive_path=path)
    with pytest.raises(StartingOffsetsError):
        read_topic(spark, config('{"t": {"0": -1}}'), path)


def test_topic_sink_needs_a_target(spark):
    values = spark.createDataFrame([("x",)], "value STRING")
    with pytest.raises(ValueError):
        write_topic(values, TopicSink("t"))
