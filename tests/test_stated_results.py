"""Jobs over typed events and current employees against the SQL that states their results."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.gitignore import pattern_regex
from tidewater.plans import ingestion, reingestion, rekeying


def test_a_rekeyed_topic_keeps_records_and_order(spark, odd_dir):
    before = {(r.partition, r.offset): r for r in ingestion.topic_copies(spark, ingestion.archive_of(odd_dir), "acct.user-events").collect()}
    users = {(r.partition, r.offset): r.user_id for r in ingestion.user_events_typed(spark, odd_dir).collect()}
    rows = rekeying.rekey_topic_by_user(spark, odd_dir).collect()
    assert len(rows) == len(before)
    for r in rows:
        old = before[r.from_partition, r.from_offset]
        user = users.get((r.from_partition, r.from_offset))
        assert (r.timestamp, r.value, r.key) == (old.timestamp, old.value, None if user is None else str(user))
    assert len({(r.key, r.partition) for r in rows if r.key}) == len({r.key for r in rows if r.key})
    for p in range(12):
        own = sorted((r for r in rows if r.partition == p), key=lambda r: (r.timestamp, r.from_partition, r.from_offset))
        assert [r.offset for r in own] == list(range(len(own)))


def test_reingestion_replaces_what_decodes_differently(spark, tmp_path):
    # Made-up payloads: an id too large for INT, a device, a quoted id, a tombstone, and one that does not change.
    payloads = [{"user_id": 3_000_000_000}, {"user_id": 1, "device": {"os": "x"}}, {"user_id": "5"}, None, {"user_id": 2}]
    rows = [(None, p and json.dumps(p).encode(), "t", i % 2, i, 0) for i, p in enumerate(payloads)]
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestampType INT"
    archive, stored = str(tmp_path / "archive"), str(tmp_path / "stored")
    spark.createDataFrame(rows, schema).selectExpr("*", "current_timestamp() AS timestamp").write.parquet(archive)
    old = ingestion.SourceConfig("s", "archive", archive, "t", "earliest", ingestion.USER_EVENT_SCHEMA)
    new = ingestion.SourceConfig("s", "archive", archive, "t", "earliest", reingestion.CHANGED_USER_EVENT_SCHEMA)
    reingestion.store_records(reingestion.read_topic(spark, old), old.json_schema, stored)
    changed = reingestion.reingest(spark, old, new, stored).collect()
    assert {(r.offset, r.user_id) for r in changed} == {(0, 3_000_000_000), (1, 1)}
    whole = ingestion.decode_records(reingestion.read_topic(spark, new), new.json_schema, keep=("partition", "offset"))
    now = reingestion.stored_records(spark, new.json_schema, stored)
    assert sorted(map(repr, now.collect())) == sorted(map(repr, whole.collect()))
    assert reingestion.reingest(spark, new, new, stored).count() == 0


@pytest.mark.parametrize(("pattern", "path", "ignored"), [("a[!b]c", "a/c", False), ("a[+-9]c", "a/c", False), ("a[!b]c", "axc", True), ("[[:digit:]x].py", "7.py", True), ("[[:digit:]x].py", "a.py", False)])
def test_a_set_of_characters_never_matches_a_slash(spark, pattern, path, ignored):
    found = spark.createDataFrame([(path,)], "p STRING").where(F.col("p").rlike(pattern_regex(pattern)[0])).count()
    assert bool(found) is ignored
