"""Jobs over a small made-up archive, with results worked out by hand."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.plans import erasure, ingestion, replay, topic_reports, user_journeys
from tidewater.sources.configs import validate_source_configs
from tidewater.sources.topics import ENVELOPE_SCHEMA


def at(text):
    return datetime.datetime.fromisoformat(text)


LOGIN = '{"user_id":1,"event_type":"login","timestamp":"2026-03-02T09:00:00Z"}'
# Made-up records: partition, offset, broker time, payload.
USER_EVENTS = [
    (0, 0, "2026-03-02 10:30:00", LOGIN),
    (0, 0, "2026-03-02 10:30:00", LOGIN),  # the archive repeats a record
    (1, 0, "2026-03-02 09:30:00", LOGIN),  # the producer sent it twice
    (0, 1, "2026-03-02 12:00:30", '{"user_id":1,"event_type":" Login","timestamp":"2026-03-02 12:00:00"}'),
    (0, 2, "2026-03-02 13:00:00", None),
    (0, 3, "2026-03-02 13:00:00", "oops"),
    (1, 1, "2026-03-09 09:59:00", '{"user_id":2,"event_type":"purchase","timestamp":"2026-03-09T10:00:00Z"}'),
    (1, 2, "2026-03-09 23:00:00", '{"user_id":1,"event_type":"logout","timestamp":"2026-03-10T00:00:00+01:00"}'),
]
PAGE_VIEWS = [
    (0, 0, "2026-03-09 09:01:00", '{"user_id":2,"url":"https://x.test/a?b=1","ts":"2026-03-09T09:00:00Z","duration_ms":10,'
     '"tags":["t","t",null],"geo":{"country":"DE"},"price":1.50}'),
    (0, 1, "2026-03-09 10:01:00", '{"user_id":2,"url":"/a#f","ts":"2026-03-09T10:00:00Z","duration_ms":20,"price":2.25,"geo":null}'),
    (0, 2, "2026-03-09 11:01:00", '{"user_id":1,"url":"https://x.test","ts":"2026-03-09T11:00:00Z","duration_ms":"5","tags":[]}'),
]
CONFIG = "data_sources:\n- source_id: s\n  source_type: kafka\n  json_schema: '{}'\n  kafka_config: {{bootstrap_servers: h, topic: {}{}}}"
CONFIGS = [
    ("user_events.yml", CONFIG.format(ingestion.USER_EVENT_SCHEMA, "acct.user-events", "")),
    ("page_views.yml", CONFIG.format(topic_reports.PAGE_VIEW_SCHEMA, "web.page-views", "")),
    ("empty.yml", "data_sources: []"),
    ("other.yml", "sources: 1"),
    ("schema.yml", CONFIG.format("a NOTYPE", "web.page-views", "")),
]
LINES = [
    ("f", 1, '{"user_id": 1, "timestamp": "2026-03-02T23:30:00-01:00"}'),
    ("f", 2, "[1]"),
    ("f", 3, "bad"),
    ("g", 1, '{"user_id": "x", "user_id": 2.5}'),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (b"2" if o == 2 and topic.startswith("web") else None, v and v.encode(), topic, p, o, at(t), 0)
        for topic, records in (("acct.user-events", USER_EVENTS), ("web.page-views", PAGE_VIEWS))
        for p, o, t, v in records
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/topic_messages.parquet")
    spark.createDataFrame(CONFIGS, "config_name STRING, body STRING").write.parquet(f"{folder}/source_configs.parquet")
    spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING").write.parquet(f"{folder}/event_lines.parquet")
    return folder


NINE, NOON, TEN = at("2026-03-02 09:00:00"), at("2026-03-02 12:00:00"), at("2026-03-09 10:00:00")
LATE = at("2026-03-09 23:00:00")
MARCH_2, MARCH_9 = datetime.date(2026, 3, 2), datetime.date(2026, 3, 9)
TYPED = [
    (0, 0, at("2026-03-02 10:30:00"), 1, "login", NINE),
    (0, 1, at("2026-03-02 12:00:30"), 1, " Login", NOON),
    (0, 3, at("2026-03-02 13:00:00"), None, None, None),
    (1, 0, at("2026-03-02 09:30:00"), 1, "login", NINE),
    (1, 1, at("2026-03-09 09:59:00"), 2, "purchase", TEN),
    (1, 2, LATE, 1, "logout", LATE),
]
EXPECTED = [
    (ingestion.user_events_typed, TYPED),
    (ingestion.ingest_events_partitioned_by_day, [(*r, r[2].date()) for r in TYPED]),
    (topic_reports.event_lateness_histogram, [(-1, 1, 1, -60.0), (0, 3, 1, 1800.0), (1, 1, 1, 5400.0)]),
    (
        topic_reports.event_type_spellings,
        [("login", "login", 2), ("login", " Login", 1), ("purchase", "purchase", 1), ("logout", "logout", 1)],
    ),
    (
        topic_reports.dedupe_user_events,
        [(p, o, t, 2 if (p, o) == (1, 0) else 1, *r) for p, o, t, *r in TYPED if (p, o) != (0, 0)],
    ),
    (topic_reports.top_users_by_events, [(MARCH_2, 1, 1, 3), (MARCH_9, 1, 1, 1), (MARCH_9, 2, 2, 1)]),
    (topic_reports.user_activity_summary, [(1, 4, NINE, LATE, 2, 1, 0), (2, 1, TEN, TEN, 0, 0, 0)]),
    (topic_reports.page_view_daily_stats, [(MARCH_9, "/a", 2, 1, 15.0), (MARCH_9, "/", 1, 1, None)]),
    (topic_reports.page_view_revenue_by_country, [("DE", 1, Decimal("1.50"), 1), (None, 1, Decimal("2.25"), 1)]),
    (topic_reports.page_view_tag_counts, [("t", 2, 1)]),
    (user_journeys.attribute_purchases_to_pages, [(1, 1, 2, TEN, "/a#f", TEN)]),
    (user_journeys.weekly_user_retention, [(MARCH_2, 0, 1, 1, 1.0), (MARCH_2, 1, 1, 1, 1.0), (MARCH_9, 0, 1, 1, 1.0)]),
    (replay.jsonl_key_inventory, [("user_id", "integer", 1, 1), ("timestamp", "string", 1, 1), ("user_id", "number", 1, 1)]),
    (
        replay.land_event_lines_by_date,
        [
            ("f", 1, 1, None, "2026-03-02T23:30:00-01:00", at("2026-03-03 00:30:00"), datetime.date(2026, 3, 3)),
            ("g", 1, None, None, None, None, None),
        ],
    ),
]


@pytest.mark.parametrize("job,rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_job_gives_the_rows_worked_out_by_hand(spark, tables, norm, job, rows):
    assert norm(job(spark, tables).collect()) == norm(rows)


def test_lag_quantiles(spark, tables):
    got = {r.topic: tuple(r)[1:] for r in topic_reports.lag_quantiles_approx(spark, tables).collect()}
    assert got["web.page-views"] == (3, 60.0, 60.0, 60.0)
    assert got["acct.user-events"] == (5, 30.0, 5400.0, 5400.0)


def test_page_views_keep_nested_values(spark, tables):
    rows = sorted(ingestion.ingest_page_views_batch(spark, tables).collect(), key=lambda r: r.ts)
    assert [(r.duration_ms, r.tags, r.price) for r in rows] == [
        (10, ["t", "t", None], Decimal("1.50")), (20, None, Decimal("2.25")), (None, [], None),
    ]
    assert [r.geo and r.geo.country for r in rows] == ["DE", None, None]


def test_bad_payloads_go_to_quarantine(spark, tables):
    rows = ingestion.ingest_quarantine_bad_payloads(spark, tables).collect()
    assert len(rows) == 7
    assert {(r.partition, r.offset): r.raw for r in rows if r.bad} == {(0, 2): None, (0, 3): "oops"}


def test_configs_are_checked_and_run_apart(spark, tables):
    checked = {r.config_name: (r.valid, r.error, r.topic, r.starting_offsets) for r in validate_source_configs(spark, tables).collect()}
    assert checked["user_events.yml"] == (True, None, "acct.user-events", "earliest")
    assert checked["empty.yml"] == (False, "'data_sources' must be a non-empty list", None, None)
    assert checked["other.yml"] == (False, "Invalid configuration file structure: missing 'data_sources'", None, None)
    ran = {r.config_name: (r.error is None, r.topic, r.records, r.all_null) for r in ingestion.ingest_all_configs(spark, tables).collect()}
    assert ran == {
        "user_events.yml": (True, "acct.user-events", 7, 2),
        "page_views.yml": (True, "web.page-views", 3, 0),
        **{name: (False, None, None, None) for name in ("empty.yml", "other.yml", "schema.yml")},
    }


def test_erasing_a_user_keeps_all_other_records(spark, tables):
    left = erasure.erase_user_from_archive(spark, tables, user_id=2)
    got = sorted((r.partition, r.offset) for r in left.collect())
    assert got == [(0, 0), (0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 2)]


def test_payloads_that_name_a_user(spark):
    # made-up payloads, damaged ones among them
    named = [b'{"user_id":7}', b"{'user_id' :\n\"7\"", b'\xff{"a":{"user_id": 7.5}}', b'{} {"user_id":7']
    others = [b'{"user_id":77}', b'{"user_id":17}', b'{"USER_ID":7}', b"{\"user_id':7}", b'{"my_user_id":7}', None]
    rows = spark.createDataFrame([(None, v) for v in named + others] + [(b"7", None), (b"77", None)], "key BINARY, value BINARY")
    assert [r[0] for r in rows.coalesce(1).select(erasure.belongs_to(7)).collect()] == [True] * 4 + [False] * 6 + [True, False]


def test_json_lines_are_numbered_across_splits(spark, tmp_dir):
    texts = [f'{{"n": {i}}}' if i % 7 else "" for i in range(2000)]
    with open(f"{tmp_dir}/a.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join(texts) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(f"{tmp_dir}/a.jsonl").rdd.getNumPartitions() > 1
        got = replay.read_jsonl_files(spark, f"{tmp_dir}/a.jsonl").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.line) for r in got] == list(enumerate(texts, 1))
