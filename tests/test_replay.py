import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.jsonlines import check_line
from tidewater.plans import replay


# Made-up lines covering the validator's edge cases.
LINES = [
    ("", "blank", None),
    (" \t \x0b\r", "blank", None),
    ('{"a": 1, "a": 2, "b": -3.5e2}', "valid", '{"a": 2, "b": -350.0}'),
    ("[1, NaN, Infinity, -Infinity]", "valid", "[1, NaN, Infinity, -Infinity]"),
    ('"café \U0001f600"', "valid", '"caf\\u00e9 \\ud83d\\ude00"'),
    ("12345678901234567890", "valid", "12345678901234567890"),
    ("null", "valid", "null"),
    ('  {"k":true}  ', "valid", '{"k": true}'),
    ('{"n":1}{"n":2}', "rejected", None),
    ('{"a":1,}', "rejected", None),
    ("{'a': 1}", "rejected", None),
    ("// comment", "rejected", None),
    ('{"a": 1', "rejected", None),
    ("bare", "rejected", None),
]


@pytest.mark.parametrize("line,status,value", LINES)
def test_check_line(line, status, value):
    got = check_line(line)
    assert got[0] == status
    assert got[1] == value
    assert (got[2] is not None) == (status == "rejected")


def test_classification_on_executors_matches_the_helper(spark):
    df = spark.createDataFrame([("f", i + 1, l) for i, (l, _, _) in enumerate(LINES)], "file_name STRING, line_no INT, line STRING")
    got = {r["line_no"]: (r["status"], r["value"]) for r in replay.classify_lines(df).collect()}
    assert got == {i + 1: (s, v) for i, (_, s, v) in enumerate(LINES)}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_blank_valid_rejected_cover_all_lines(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    audit = replay.event_lines_audit(spark, tables).collect()
    n = replay.event_lines(spark, tables).count()
    assert sum(r["lines"] for r in audit) == n
    for r in audit:
        assert r["blank"] + r["valid"] + r["rejected"] == r["lines"]
    valid = replay.replay_event_lines(spark, tables).count()
    rejects = replay.event_line_rejects(spark, tables).count()
    assert valid == sum(r["valid"] for r in audit)
    assert rejects == sum(r["rejected"] for r in audit)
    assert replay.replay_and_ingest(spark, tables).count() == valid


def test_replay_publishes_one_message_per_valid_line(spark, tmp_dir):
    from tidewater.sinks.topics import TopicSink
    from tidewater.sources.topics import ENVELOPE_SCHEMA

    df = spark.createDataFrame([("f", i + 1, l) for i, (l, _, _) in enumerate(LINES)], "file_name STRING, line_no INT, line STRING")
    archive = os.path.join(tmp_dir, "topic")
    replay.replay_lines(df, TopicSink("t", archive_path=archive), os.path.join(tmp_dir, "rejects"))
    msgs = spark.read.schema(ENVELOPE_SCHEMA).parquet(archive)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    assert sorted(r[0] for r in msgs.select(F.col("value").cast("string")).collect()) == sorted(
        v for _, s, v in LINES if s == "valid"
    )
    assert msgs.select("partition", "offset").distinct().count() == msgs.count()


def test_missing_file_fails(spark, tmp_dir):
    with pytest.raises(Exception):
        replay.read_jsonl_files(spark, os.path.join(tmp_dir, "nope.jsonl")).collect()


def test_read_jsonl_files_numbers_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "a.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"a": 1}\n\n[2]\r\n')
    got = [(r["line_no"], r["line"]) for r in replay.read_jsonl_files(spark, path).orderBy("line_no").collect()]
    assert got == [(1, '{"a": 1}'), (2, ""), (3, "[2]\r")]
