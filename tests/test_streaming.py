import datetime
import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidewater.operators.first_arrivals import first_arrivals
from tidewater.operators.tokens import count_tokens
from tidewater.plans.ingestion import ingest_batch
from tidewater.plans.replay import REPLAY_TOPIC, classify_lines, published, read_jsonl_files
from tidewater.sinks.guards import OutputConflictError, refuse_new_checkpoint_over_sink
from tidewater.sinks.topics import TopicSink
from tidewater.sources.configs import SourceConfig
from tidewater.sources.topics import ENVELOPE_SCHEMA, archive_reader, read_archive
from tidewater.streaming import events as sev
from tidewater.streaming import ingest as sing
from tidewater.streaming import lines as slines
from tidewater.streaming.control import run

TOPIC = "acct.user-events"
UTC = datetime.timezone.utc


def at(hh, mm, ss=0):
    return datetime.datetime(2026, 3, 2, hh, mm, ss, tzinfo=UTC)


def record(partition, offset, payload, broker=None):
    value = None if payload is None else (payload if isinstance(payload, bytes) else json.dumps(payload).encode())
    return (None, value, TOPIC, partition, offset, broker or at(12, 0), 0)


def event(user, kind, t):
    return {"user_id": user, "event_type": kind, "timestamp": t.strftime("%Y-%m-%dT%H:%M:%SZ") if t else None}


def land(spark, rows, folder):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(folder)


def user_events(spark, folder):
    records = archive_reader(spark, folder, streaming=True).where(F.col("topic") == TOPIC)
    return sev.user_event_stream(first_arrivals(records), TOPIC)


CONFIG = SourceConfig(
    source_id="events",
    source_type="kafka",
    bootstrap_servers="archive",
    topic=TOPIC,
    starting_offsets="earliest",
    json_schema="user_id INT, event_type STRING, timestamp STRING",
)


def test_ingest_stream_restarts_without_loss_or_repeats(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    first = [record(0, i, event(i, "login", at(10, i))) for i in range(5)]
    # A copy of offset 4 arrives again with the second part, plus a payload that is not an object.
    second = [record(0, 4, event(4, "login", at(10, 4))), record(0, 5, b"[1,2]"), record(1, 0, event(9, "x", None))]
    land(spark, first, landing)
    counts = [sing.ingest_until_idle(spark, CONFIG, out, archive_path=landing)]
    land(spark, second, landing)
    counts.append(sing.ingest_until_idle(spark, CONFIG, out, archive_path=landing))
    counts.append(sing.ingest_until_idle(spark, CONFIG, out, archive_path=landing))
    assert counts == [5, 7, 7]
    rows = sing.ingested_rows(spark, CONFIG, out).collect()
    assert sorted(tuple(r) for r in rows if r["user_id"] is not None) == sorted(
        [(i, "login", f"2026-03-02T10:0{i}:00Z") for i in range(5)] + [(9, "x", None)]
    )
    assert sum(1 for r in rows if tuple(r) == (None, None, None)) == 1


def test_changed_starting_offsets_do_not_touch_a_running_stream(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    first = replace(CONFIG, starting_offsets=json.dumps({TOPIC: {"0": 1}}))
    later = replace(CONFIG, starting_offsets=json.dumps({TOPIC: {"0": 9}}))
    land(spark, [record(0, i, event(i, "login", None)) for i in range(3)], landing)
    assert sing.ingest_until_idle(spark, first, out, archive_path=landing) == 2
    land(spark, [record(0, 3, event(3, "login", None))], landing)
    assert sing.ingest_until_idle(spark, later, out, archive_path=landing) == 3


def test_ingest_stream_refuses_a_new_checkpoint_over_its_output(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    land(spark, [record(0, 0, event(1, "login", at(10, 0)))], landing)
    sing.ingest_until_idle(spark, CONFIG, out, archive_path=landing)
    with pytest.raises(OutputConflictError):
        refuse_new_checkpoint_over_sink(spark, out, f"{tmp_dir}/other-checkpoint")
    with pytest.raises(OutputConflictError):
        ingest_batch(spark, CONFIG, out, archive_path=landing)


def minute(h, m):
    return datetime.datetime(2026, 3, 2, h, m)


def test_minute_counts_update_late_minutes_and_survive_restart(spark, tmp_dir):
    landing, log_dir, ck = f"{tmp_dir}/landing", f"{tmp_dir}/log", f"{tmp_dir}/ck"
    parts = [
        [
            record(0, 0, event(1, "login", at(10, 0, 5))),
            record(0, 1, event(2, "login", at(10, 0, 50))),
            record(0, 2, event(1, "page_view", at(10, 1))),
            record(0, 3, event(None, None, at(10, 1, 30))),
            record(0, 4, event(3, "login", None)),
        ],
        # Late events for minute 10:00, a repeated user, and a tombstone.
        [
            record(1, 0, event(1, "login", at(10, 0, 20))),
            record(1, 1, event(4, "login", at(10, 0, 59))),
            record(1, 2, None),
            record(0, 2, event(1, "page_view", at(10, 1))),
        ],
    ]
    for part in parts:
        land(spark, part, landing)
        run(sev.start_minute_counts(user_events(spark, landing), log_dir, ck, until_idle=True))
    got = {tuple(r) for r in sev.current_minute_counts(spark, log_dir).collect()}
    assert got == {
        (minute(10, 0), "login", 4, 3),
        (minute(10, 1), "page_view", 1, 1),
        (minute(10, 1), None, 1, 0),
    }


def test_windowed_counts_drop_events_behind_the_watermark(spark, tmp_dir):
    landing, log_dir, ck = f"{tmp_dir}/landing", f"{tmp_dir}/log", f"{tmp_dir}/ck"
    parts = [
        [record(0, 0, event(1, "login", at(10, 0))), record(0, 1, event(1, "login", at(12, 0)))],
        # The watermark is now 11:00: 10:05 is too late, 11:30 is not.
        [record(0, 2, event(2, "login", at(10, 5))), record(0, 3, event(2, "login", at(11, 30)))],
    ]
    for part in parts:
        land(spark, part, landing)
        run(sev.start_windowed_counts(user_events(spark, landing), log_dir, ck, until_idle=True))
    got = {(r["window_start"].hour, r["window_start"].minute, r["events"]) for r in sev.current_windowed_counts(spark, log_dir).collect()}
    assert got == {(10, 0, 1), (12, 0, 1), (11, 30, 1)}


def test_sessions_close_once_the_watermark_passes(spark, tmp_dir):
    landing, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    parts = [
        [
            record(0, 0, event(1, "login", at(9, 0))),
            record(0, 1, event(1, "page_view", at(9, 30))),  # a gap of exactly 30 minutes continues
            record(0, 2, event(1, "logout", at(10, 1))),  # 31 minutes: a new session
            record(0, 3, event(2, "login", at(9, 10))),
        ],
        [record(0, 4, event(3, "login", at(12, 0)))],
    ]
    for part in parts:
        land(spark, part, landing)
        run(sev.start_sessions(user_events(spark, landing), out, ck, until_idle=True))
    got = sorted((r["user_id"], r["session_start"].time().isoformat(), r["events"], r["logins"]) for r in sev.session_rows(spark, out).collect())
    # User 3's session is still open at 12:00 and is not emitted yet.
    assert got == [(1, "09:00:00", 2, 1), (1, "10:01:00", 1, 0), (2, "09:10:00", 1, 1)]


def test_word_count_stream_equals_batch_whatever_the_arrival(spark, tmp_dir, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/text_lines.parquet").select("file_name", "line_no", "value")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, log_dir, ck = f"{tmp_dir}/landing", f"{tmp_dir}/log", f"{tmp_dir}/ck"
    # Files arrive newest name first, in three parts, with a restart after each.
    order = list(reversed(names))
    for chunk in (order[: len(order) // 3], order[len(order) // 3 : len(order) // 2], order[len(order) // 2 :]):
        lines.where(F.col("file_name").isin(chunk)).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("file_name STRING, line_no INT, value STRING").parquet(landing)
        run(slines.start_word_count(stream, log_dir, ck, until_idle=True))
    stream = spark.readStream.schema("file_name STRING, line_no INT, value STRING").parquet(landing)
    run(slines.start_word_count(stream, log_dir, ck, until_idle=True))
    got = sorted(map(tuple, slines.current_word_counts(spark, log_dir).collect()))
    assert got == sorted(map(tuple, count_tokens(lines).collect()))


def test_replay_stream_publishes_each_file_once(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    # Made-up JSON Lines files: valid records, a blank line, a malformed line, CRLF endings.
    files = {
        "a.jsonl": '{"user_id": 1, "event_type": "login"}\n\n{"user_id": 2,\n',
        "b.jsonl": '{"b":1}\r\n{"b":1}\r\n',
    }
    sink = TopicSink(REPLAY_TOPIC, archive_path=f"{tmp_dir}/topic")
    pub, rej, ck = f"{tmp_dir}/published", f"{tmp_dir}/rejects", f"{tmp_dir}/ck"
    for name, text in files.items():
        with open(f"{landing}/{name}", "w", newline="") as f:
            f.write(text)
        run(slines.start_replay(slines.jsonl_file_stream(spark, landing), sink, pub, rej, ck, until_idle=True))
    run(slines.start_replay(slines.jsonl_file_stream(spark, landing), sink, pub, rej, ck, until_idle=True))
    got = sorted(map(tuple, slines.published_messages(spark, pub).collect()))
    want = sorted(map(tuple, published(classify_lines(read_jsonl_files(spark, landing))).collect()))
    assert got == want and len(got) == 3
    assert read_archive(spark, sink.archive_path).count() == 3
    rejected = slines.quarantined_lines(spark, rej).collect()
    assert [(os.path.basename(r["file_name"]), r["line_no"]) for r in rejected] == [("a.jsonl", 3)]


def test_backlog_is_split_into_micro_batches_without_loss(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    for part in range(3):
        land(spark, [record(part, i, event(part * 10 + i, "login", at(10, i))) for i in range(4)], landing)
    query = sing.start_ingest_stream(spark, CONFIG, out, archive_path=landing, until_idle=True, max_files_per_trigger=1)
    run(query)
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) >= 3
    assert sing.ingested_rows(spark, CONFIG, out).count() == 12


def test_minute_counts_with_allowed_lateness_drop_older_minutes(spark, tmp_dir):
    landing, log_dir, ck = f"{tmp_dir}/landing", f"{tmp_dir}/log", f"{tmp_dir}/ck"
    parts = [
        [record(0, 0, event(1, "login", at(10, 0))), record(0, 1, event(1, "login", at(13, 0)))],
        # The watermark is 12:00: the 10:00 minute is closed, 12:30 is still open.
        [record(0, 2, event(2, "login", at(10, 0, 30))), record(0, 3, event(2, "login", at(12, 30)))],
    ]
    for part in parts:
        land(spark, part, landing)
        run(sev.start_minute_counts(user_events(spark, landing), log_dir, ck, until_idle=True, allowed_lateness="1 hour"))
    got = {(r["minute"].hour, r["minute"].minute, r["events"]) for r in sev.current_minute_counts(spark, log_dir).collect()}
    assert got == {(10, 0, 1), (13, 0, 1), (12, 30, 1)}


def test_interrupt_stops_a_continuous_stream_cleanly(spark, tmp_dir):
    import signal
    import threading

    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    land(spark, [record(0, i, event(i, "login", at(10, i))) for i in range(3)], landing)
    query = sing.start_ingest_stream(spark, CONFIG, out, archive_path=landing, trigger_seconds=1)
    timer = threading.Timer(8, lambda: os.kill(os.getpid(), signal.SIGINT))
    timer.start()
    try:
        run(query, timeout_seconds=120)
    finally:
        timer.cancel()
    assert not query.isActive
    assert sing.ingested_rows(spark, CONFIG, out).count() == 3


def test_update_log_keeps_the_latest_row_and_rewrites_a_repeated_batch_once(spark, tmp_dir):
    from tidewater.streaming.updates import UpdateLog, latest_rows

    log = UpdateLog(f"{tmp_dir}/log")
    schema = "word STRING, count BIGINT"
    log(spark.createDataFrame([("a", 1), ("b", 2), (None, 1)], schema), 0)
    log(spark.createDataFrame([("a", 3)], schema), 1)
    # Batch 1 runs again after a failure, with the same rows.
    log(spark.createDataFrame([("a", 3)], schema), 1)
    got = sorted(map(tuple, latest_rows(spark, f"{tmp_dir}/log", ("word",), schema).collect()), key=repr)
    assert got == sorted([("a", 3), ("b", 2), (None, 1)], key=repr)
    assert spark.read.parquet(f"{tmp_dir}/log").count() == 4


def test_snapshots_spare_readers_the_old_batches_of_an_update_log(spark, tmp_dir):
    from tidewater.streaming.updates import SNAPSHOTS, UpdateLog, latest_rows

    path, schema = f"{tmp_dir}/log", "word STRING, count BIGINT"
    log = UpdateLog(path, ("word",), every=3)
    want = {}
    for batch in range(14):
        rows = {f"w{batch % 5}": batch, None: -batch}
        want |= rows
        log(spark.createDataFrame(list(rows.items()), schema).coalesce(1), batch)
    snapshots = sorted(int(n) for n in os.listdir(f"{path}/{SNAPSHOTS}") if n.isdigit())
    assert snapshots[0] == 2 and snapshots[-1] >= 8
    # A snapshot that was not finished does not count.
    os.makedirs(f"{path}/{SNAPSHOTS}/13")
    current = latest_rows(spark, path, ("word",), schema)
    assert {r.word: r["count"] for r in current.collect()} == want
    read = {f.split("/log/")[1].rsplit("/", 1)[0] for f in current.inputFiles()}
    assert read == {f"{SNAPSHOTS}/{snapshots[-1]}", *(f"batch={b}" for b in range(snapshots[-1] + 1, 14))}
    assert latest_rows(spark, f"{tmp_dir}/none", ("word",), schema).count() == 0
