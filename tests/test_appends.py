"""Batches of messages in an archive, and records that a stream lets through once."""

import random

import numpy as np
import pytest

from tidewater.operators.first_arrivals import is_seen, with_offsets
from tidewater.operators.slots import SLOTS, roughly_in, without
from tidewater.sinks import appends
from tidewater.sinks.appends import append_once
from tidewater.sinks.topics import TopicSink
from tidewater.plans.replay import REPLAY_TOPIC, replay_lines
from tidewater.sources.topics import archive_reader, one_copy_each
from tidewater.streaming.control import run
from tidewater.streaming.lines import jsonl_file_stream, start_replay


def _values(spark, n, tag):
    return spark.createDataFrame([(f"{tag}{i}",) for i in range(n)], "value STRING").repartition(3)


def _stored(spark, path):
    rows = archive_reader(spark, path).collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    return sorted(r.value.decode() for r in rows)


def test_each_batch_is_appended_once(spark, tmp_dir):
    path = f"{tmp_dir}/archive"
    assert append_once(_values(spark, 7, "a"), path, "t", 3, "first/batch")
    assert append_once(_values(spark, 5, "b"), path, "t", 2, "second")
    assert not append_once(_values(spark, 7, "a"), path, "t", 3, "first/batch")
    assert append_once(_values(spark, 0, "c"), path, "t", 3, "empty")
    assert _stored(spark, path) == sorted([f"a{i}" for i in range(7)] + [f"b{i}" for i in range(5)])
    assert sorted(r.offset for r in archive_reader(spark, path).collect()) == list(range(12))


def test_a_batch_that_failed_keeps_its_offsets(spark, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/archive"

    def fail(*_):
        raise OSError("made up for the test: the disk is full")

    with monkeypatch.context() as broken:
        broken.setattr(appends, "_numbered", fail)
        with pytest.raises(OSError):
            append_once(_values(spark, 4, "a"), path, "t", 3, "a")
    append_once(_values(spark, 3, "b"), path, "t", 3, "b")
    append_once(_values(spark, 4, "a"), path, "t", 3, "a")
    assert {r.value.decode()[0]: r.offset // 4 for r in archive_reader(spark, path).collect()} == {"a": 0, "b": 1}
    assert len(_stored(spark, path)) == 7


def test_appends_go_on_after_an_exported_archive(spark, tmp_dir):
    path = f"{tmp_dir}/archive"
    append_once(_values(spark, 4, "a"), f"{tmp_dir}/other", "t", 1, "a")
    archive_reader(spark, f"{tmp_dir}/other").write.parquet(path)
    append_once(_values(spark, 2, "b"), path, "t", 1, "b")
    assert _stored(spark, path) == ["a0", "a1", "a2", "a3", "b0", "b1"]


def test_batch_and_streamed_replays_share_an_archive(spark, tmp_dir, tmp_path):
    # Made-up JSON Lines: six records, one blank and one damaged line, in two files; the first has a byte order mark.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.jsonl").write_bytes(b'\xef\xbb\xbf{"n": 1}\n{"n": 1}\n\n{"n": 2}\n')
    (landing / "b.jsonl").write_text('{"n": 3}\n{"n":\n{"n": 4}\n{"n": 5}')
    sink = TopicSink(REPLAY_TOPIC, archive_path=f"{tmp_dir}/topic")
    lines = spark.createDataFrame([("c", i, f'{{"n": {i}}}') for i in range(6)], "file_name STRING, line_no INT, line STRING")
    for _ in range(2):
        replay_lines(lines, sink, f"{tmp_dir}/rejects", batch="backlog")
    for _ in range(2):
        run(start_replay(jsonl_file_stream(spark, str(landing)), sink, f"{tmp_dir}/p", f"{tmp_dir}/r", f"{tmp_dir}/ck", until_idle=True))
    assert len(_stored(spark, sink.archive_path)) == 12
    run(start_replay(jsonl_file_stream(spark, str(landing)), sink, f"{tmp_dir}/p2", f"{tmp_dir}/r2", f"{tmp_dir}/ck2", until_idle=True))
    assert len(_stored(spark, sink.archive_path)) == 18  # a new checkpoint is a new stream, which knows no register


def test_seen_offsets_are_kept_as_ranges():
    draw = random.Random(7)
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for _ in range(200):
        offsets = np.array(draw.sample(range(500), draw.randrange(1, 9)))
        assert is_seen(offsets, ranges).tolist() == [o in seen for o in offsets.tolist()]
        new = offsets[~is_seen(offsets, ranges)]
        if len(new):
            ranges = with_offsets(ranges, new)
        seen |= set(offsets.tolist())
        assert len(ranges) == sum(o - 1 not in seen for o in seen)
    assert {o for a, b in ranges.tolist() for o in range(a, b + 1)} == seen


def test_repeats_go_without_shuffling_single_records(spark, tmp_dir):
    path = f"{tmp_dir}/archive"
    append_once(_values(spark, 60, "a"), path, "t", 3, "a")
    archive_reader(spark, path).where("offset % 5 = 0").write.parquet(f"{path}/again")
    records = archive_reader(spark, path)
    assert records.count() == 72
    assert sorted(r.offset for r in one_copy_each(records).collect()) == list(range(60))


def test_slots_decide_by_key_and_keep_columns(spark):
    rows = spark.createDataFrame([(i, "x") for i in range(50)] + [(None, "x")], "k INT, slot STRING")
    listed = spark.createDataFrame([(i,) for i in range(0, 50, 7)] + [(99,)], "k INT")
    left = without(rows, listed, "k")
    assert left.columns == rows.columns and SLOTS > 50
    assert {r.k for r in left.collect()} == {None} | {i for i in range(50) if i % 7}
    assert {r.k for r in roughly_in(rows, listed, "k").collect()} >= set(range(0, 50, 7))
