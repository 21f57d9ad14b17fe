"""Unusual records keep their values and never stop a job. All inputs are made up for the tests."""

import json

from pyspark.sql import functions as F
from tidewater.functions.jsonlines import check_json_line
from tidewater.plans.topic_reports import service_health_hourly
from tidewater.sinks.topics import TopicSink, write_topic
from tidewater.sources.configs import check_config
from tidewater.sources.topics import archive_reader


def test_json_lines_with_surrogate_names_and_huge_integers(spark):
    lines = ['{"\\ud800": 1}', '{"n": ' + "9" * 5000 + "}", '{"n": 1}']
    rows = spark.createDataFrame([(x,) for x in lines], "line STRING").select(check_json_line(F.col("line")).alias("c"))
    got = rows.select("c.*").collect()
    assert [r.status for r in got] == ["valid"] * 3
    assert got[0].members[0]["name"] == "\\ud800"
    assert "9" * 5000 in got[1].value


def test_yaml_dates_in_configs_are_read_as_text():
    body = "data_sources:\n- source_id: {}\n  source_type: kafka\n  json_schema: a INT\n  kafka_config: {{bootstrap_servers: h, topic: t}}"
    assert check_config(body.format("2020-01-02"))[1].source_id == '"2020-01-02"'
    assert check_config(body.format("2020-02-31"))[0] is not None


def test_heartbeat_in_nanoseconds_names_no_hour(spark, tmp_dir):
    beats = [{"service": "s", "ts": 1_700_000_000_000, "ok": True}, {"service": "s", "ts": 1_700_000_000_000_000_000, "ok": True}]
    rows = [(None, json.dumps(b).encode(), "ops.heartbeat", 0, i, 0) for i, b in enumerate(beats)]
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestampType INT"
    spark.createDataFrame(rows, schema).withColumn("timestamp", F.current_timestamp()).write.parquet(f"{tmp_dir}/topic_messages.parquet")
    assert [r.beats for r in service_health_hourly(spark, tmp_dir).collect()] == [1]


def test_a_second_replay_adds_to_the_archive(spark, tmp_dir):
    sink = TopicSink("t", archive_path=f"{tmp_dir}/archive")
    values = spark.createDataFrame([(str(i),) for i in range(6)], "value STRING")
    for _ in range(2):
        write_topic(values, sink)
    stored = archive_reader(spark, sink.archive_path)
    assert stored.select("partition", "offset").distinct().count() == 12
