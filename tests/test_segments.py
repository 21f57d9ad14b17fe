import datetime
import math

import pandas as pd
from pyspark.sql import functions as F

from tidewater.plans import segments
from tidewater.plans.ingestion import user_events_typed

UTC = datetime.timezone.utc
SCHEMA = "user_id INT, event_type STRING, event_time TIMESTAMP"


def at(day, hour):
    return datetime.datetime(2026, 3, day, hour, 0, tzinfo=UTC)


def brute_force_features(rows):
    pdf = pd.DataFrame(rows, columns=["user_id", "event_type", "event_time"])
    pdf = pdf[pdf.user_id.notna()]
    pdf["form"] = pdf.event_type.map(lambda t: "(none)" if t is None else t.strip().lower())
    out = {}
    for user, g in pdf.groupby("user_id"):
        counts = g.form.value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        days = g.event_time.dropna().map(lambda t: t.date()).nunique()
        out[int(user)] = (len(g), days, top, {k: v / len(g) for k, v in counts.items()})
    return out


def test_features_match_brute_force(spark):
    # Made-up events: spellings of one type, a null type, a null user, a hot user and a missing time.
    rows = [
        (1, "login", at(1, 1)), (1, " LOGIN", at(1, 2)), (1, "page_view", at(2, 1)),
        (2, None, at(1, 1)), (2, "purchase", None),
        (None, "login", at(1, 1)),
    ] + [(3, "page_view", at(d % 5 + 1, 3)) for d in range(40)] + [(3, "add_to_cart", at(3, 3))]
    events = spark.createDataFrame(rows, SCHEMA)
    features, names = segments.user_features(events)
    got = {r["user_id"]: r for r in features.collect()}
    want = brute_force_features(rows)
    assert set(got) == set(want)
    for user, (n, days, top, shares) in want.items():
        r = got[user]
        assert (r["events"], r["active_days"], r["main_event_type"]) == (n, days, top)
        used = sorted(r[name] for name in names if r[name])
        assert all(math.isclose(a, b) for a, b in zip(used, sorted(shares.values()), strict=True))


def test_another_event_type_leaves_the_others_features_alone(spark):
    # Made-up events of 70 types; the last type is only added in the second run.
    rows = [(u, f"type {u}", at(1, 1)) for u in range(70)]
    before, after = ({r["user_id"]: r for r in segments.user_features(spark.createDataFrame(x, SCHEMA))[0].collect()} for x in (rows[:-1], rows))
    assert all(after[u] == before[u] for u in before)


def test_clusters_separate_distinct_behaviours(spark):
    # Made-up users: browsers with many page views over many days, and buyers with one purchase each.
    rows = [(u, "page_view", at(d + 1, 1)) for u in range(20) for d in range(6)]
    rows += [(100 + u, "purchase", at(1, u % 24)) for u in range(20)]
    events = spark.createDataFrame(rows, SCHEMA)
    features, names = segments.user_features(events)
    clustered = segments.cluster_users(features, names, k=2).select("user_id", "segment").collect()
    seg = {r["user_id"]: r["segment"] for r in clustered}
    assert len({seg[u] for u in range(20)}) == 1
    assert len({seg[100 + u] for u in range(20)}) == 1
    assert seg[0] != seg[100]


def test_every_user_of_the_topic_gets_one_segment(spark, odd_dir):
    result = segments.user_behavior_clusters(spark, odd_dir)
    users = user_events_typed(spark, odd_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    assert result.count() == users.count() == result.select("user_id").distinct().count()
    assert result.where(F.col("segment").isNull()).count() == 0
