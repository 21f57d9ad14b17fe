import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.operators.sessions import number_sessions
from tidewater.plans import ingestion, topic_reports


SQL_CASES = [
    ("partition_offset_ranges", topic_reports.partition_offset_ranges, topic_reports.PARTITION_OFFSET_RANGES_SQL),
    ("topic_hourly_counts", topic_reports.topic_hourly_counts, topic_reports.TOPIC_HOURLY_COUNTS_SQL),
    ("compact_keyed_topic", topic_reports.compact_keyed_topic, topic_reports.COMPACT_KEYED_TOPIC_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_envelope_reports_match_duckdb(spark, sf_dir, duckdb_rows, norm, name, fn, sql):
    assert norm(fn(spark, sf_dir).collect()) == norm(duckdb_rows(sf_dir, sql, ["topic_messages"]))


def _sessions_by_loop(rows, gap):
    by_user = {}
    for r in rows:
        if r["user_id"] is None or r["event_time"] is None:
            continue
        by_user.setdefault(r["user_id"], []).append((r["event_time"], r["event_type"]))
    out = []
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for t, et in evs:
            if cur is None or t - cur["end"] > gap:
                cur = {"user": user, "start": t, "end": t, "n": 0, "logins": 0, "types": set()}
                out.append(cur)
            cur["end"] = t
            cur["n"] += 1
            cur["logins"] += et == "login"
            if et is not None:
                cur["types"].add(et)
    return sorted((s["user"], s["start"], s["end"], s["n"], s["logins"], len(s["types"])) for s in out)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_sessions_equal_a_plain_loop(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    typed = ingestion.user_events_typed(spark, tables).collect()
    got = sorted(tuple(r) for r in topic_reports.user_sessions(spark, tables).collect())
    assert got == _sessions_by_loop(typed, datetime.timedelta(minutes=30))


def test_session_edges_across_buckets(spark):
    # Made-up events: gaps of exactly 30 minutes continue a session, even across an hour edge.
    t0 = datetime.datetime(2026, 3, 2, 0, 45)
    rows = [
        (1, t0), (1, t0 + datetime.timedelta(minutes=30)), (1, t0 + datetime.timedelta(minutes=61)),
        (1, t0 + datetime.timedelta(minutes=61)), (1, t0 + datetime.timedelta(hours=5)),
        (2, t0), (None, t0), (3, None),
    ]
    df = spark.createDataFrame(rows, "u INT, t TIMESTAMP")
    got = sorted((r["u"], r["t"], r["session"]) for r in number_sessions(df, "u", "t", 30 * 60 * 10**6).collect())
    assert [s for _, _, s in got] == [1, 1, 2, 2, 3, 1]


def test_frequent_users_threshold(spark, sf_dir):
    typed = ingestion.user_events_typed(spark, sf_dir).where(F.col("user_id").isNotNull())
    n = typed.count()
    counts = {r[0]: r[1] for r in typed.groupBy("user_id").count().collect()}
    got = {r["user_id"]: r["est_events"] for r in topic_reports.frequent_users_approx(spark, sf_dir).collect()}
    for u, c in counts.items():
        if c >= 0.01 * n:
            assert u in got and abs(got[u] - c) <= 0.1 * c
        if c < 0.005 * n:
            assert u not in got


def test_active_users_within_error(spark, sf_dir):
    got = {(r["topic"], r["day"]): r["users_approx"] for r in topic_reports.active_users_daily_approx(spark, sf_dir).collect()}
    ue = ingestion.user_events_typed(spark, sf_dir).where(F.col("user_id").isNotNull())
    exact = {
        (topic_reports.USER_EVENTS_TOPIC, r[0]): r[1]
        for r in ue.groupBy(F.to_date("broker_time")).agg(F.countDistinct("user_id")).collect()
    }
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.05 * value
