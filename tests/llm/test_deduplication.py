"""Exact and near duplicates, and packing on small made-up texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates
from tidewater.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tidewater.llm.near_duplicates import OrderMinHash, aligned_share, drop_near_duplicates, joining_links, near_duplicate_classes
from tidewater.llm.packing import best_fit, pack

DOC = "doc_id BIGINT, text STRING, source STRING, kept STRING"


@pytest.mark.parametrize("digest", [None, lambda t: F.length(t).cast("string")], ids=["sha256", "clashing"])
def test_exact_duplicates_keep_the_largest_id(spark, digest):
    texts = {1: "abc", 2: "abd", 3: "abc", 4: None, 5: "", 6: "abc ", 7: "x" * 100_000}
    docs = spark.createDataFrame([(i, t, "s", "own") for i, t in texts.items()], DOC)
    rows = mark_exact_duplicates(docs, digest).collect() if digest else mark_exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_exact_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert mark_exact_duplicates(spark.createDataFrame([], DOC)).count() == 0
    twice = spark.createDataFrame([(1, "a", "s", "own")] * 2 + [(None, "a", None, None)], DOC)
    assert sorted(r.kept for r in mark_exact_duplicates(twice).collect()) == [False, False, True]


def test_dropping_keeps_columns_and_one_text_each(spark):
    docs = spark.createDataFrame([(1, "a", "s", "x"), (2, "a", "t", "y"), (3, "b", None, None)], DOC)
    left = drop_exact_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == [(2, "a", "t", "y"), (3, "b", None, None)]


def test_dropping_exact_copies_decides_by_row(spark):
    # id 1 stands for two texts, one of them a copy; the other rows repeat an id and a text, or have no id
    rows = [(1, "a", "s", "x"), (1, "only here", "s", "x"), (2, "a", "s", "x")]
    rows += [(3, "b", "s", "x")] * 3 + [(None, "b", "s", "x"), (None, "c", "s", "x"), (None, "c", "s", "x")]
    left = drop_exact_duplicates(spark, spark.createDataFrame(rows, DOC), "").collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("a", 2), ("b", 3), ("c", None), ("only here", 1)]


def test_dropping_near_copies_decides_by_row(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(50)) for w in "vw")
    rows = [(5, f"{text} more", "s", "x"), (5, other, "s", "x"), (4, text, "s", "x"), (4, text, "s", "x")]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, DOC), "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(4, text), (5, other)]


def _brute_share(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *row[1:]] if not b else _next(row, x, b)
    return row[-1] / max(len(a), len(b), 1)


def _next(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[j]))
    return out


def test_alignment_equals_the_full_table():
    draw = random.Random(4)
    for _ in range(300):
        a = [b"%d" % draw.randrange(6) for _ in range(draw.randrange(1, 40))]
        b = [w for w in a if draw.random() > 0.1]
        for _ in range(draw.randrange(4)):
            b.insert(draw.randrange(len(b) + 1), b"new")
        want = _brute_share(a, b)
        assert aligned_share(a, b) == (pytest.approx(want) if want >= 0.8 else 0.0)


def test_near_duplicates_join_edited_texts_only(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = {i: draw.choices(words, k=draw.randrange(60, 400)) for i in range(0, 400, 10)}
    rows = [(i, " ".join(t)) for i, t in base.items()]
    for i, t in base.items():
        edited = list(t)
        edited[len(t) // 2] = "changed"
        rows.append((i + 1, " ".join(edited).upper()))
        rows.append((i + 2, " ".join(draw.sample(t, len(t)))))  # the same words in another order
    rows += [(1000, None), (1001, ""), (1002, "!?"), (1003, "one two"), (1004, "One, two!"), (None, "one two")]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    want = {i: i - i % 10 if i % 10 == 1 else i for i, _ in rows if i is not None and i < 1000}
    assert got == want | {1000: 1000, 1001: 1000, 1002: 1002, 1003: 1003, 1004: 1003, None: None}


def test_near_duplicates_are_found_behind_an_unlike_first_text(spark, monkeypatch):
    # one sketch for all texts: the first one is like neither of the two that belong together
    monkeypatch.setattr(OrderMinHash, "sketch", lambda self, folded: np.zeros(1, np.int64))
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, "something else"), (2, text), (3, f"{text} more")], "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {1: 1, 2: 2, 3: 2}


def test_near_duplicates_are_found_between_unlike_texts(spark, monkeypatch):
    # one sketch for all texts: neither the first nor the last is like any of the pairs between them
    monkeypatch.setattr(OrderMinHash, "sketch", lambda self, folded: np.zeros(1, np.int64))
    texts = [" ".join(f"{w}{i}" for i in range(50)) for w in "abcdef"]
    rows = [(10 * i, t) for i, t in enumerate(texts)] + [(10 * i + 1, f"{t} more") for i, t in enumerate(texts) if 0 < i < 5]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 10 for i, _ in rows}


def test_near_duplicates_drop_all_but_the_first(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "s", "x"), (2, f"{text} more", "s", "y"), (None, text, "s", "z")], DOC)
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.kept for r in left.collect()) == ["x", "z"]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    # the fullest bin that has room for the last piece holds its source, the next one its cluster
    assert best_fit([8, 7, 6, 2], ["a", "b", "c", "a"], [1, 2, 3, 2], 10) == [0, 1, 2, 2]
    assert best_fit([5, 5, 5, 0], [None] * 4, [None] * 4, 10) == [0, 0, 1, 1]


def test_packing_loses_nothing_and_keeps_conflicts_apart(spark):
    draw = random.Random(1)
    docs = [(i, draw.choice([0, 5, 30, 99, 100, 101, 250]), draw.choice(["a", "b", None]), i % 50) for i in range(500)]
    docs += [(None, None, None, None)] * 2
    frame = spark.createDataFrame(docs, "doc_id BIGINT, length BIGINT, source STRING, cluster BIGINT")
    rows = pack(frame, capacity=100, group_pieces=200).collect()
    length, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        length[r.doc_id] += r.length
        bins[r.sequence].append(r)
    assert length == {i: n or 0 for i, n, _, _ in docs}
    of = {d[0]: d for d in docs}
    for packed in bins.values():
        assert sum(r.length for r in packed) <= 100
        spans = sorted((r.offset, r.offset + r.length) for r in packed)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        for column in (2, 3):
            values = [of[r.doc_id][column] for r in packed if of[r.doc_id][column] is not None]
            assert len(values) == len(set(values))
    assert pack(frame.limit(0)).count() == 0


def test_repeated_rows_are_packed_in_many_groups(spark):
    docs = spark.range(3_000).selectExpr("7L AS doc_id", "10L AS length", "'a' AS source", "1L AS cluster")
    rows = pack(docs, capacity=100, group_pieces=100).collect()
    assert len({r.sequence for r in rows}) == len(rows) == 3_000
    groups = Counter(r.sequence >> 32 for r in rows)
    assert len(groups) == 30 and max(groups.values()) < 200


def test_near_duplicates_are_found_among_many_texts_with_one_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 4)
    draw = random.Random(11)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = {}
    for i in range(0, 600, 2):
        own = [f"w{draw.randrange(10**6)}" for _ in range(60)]
        texts[i] = f"{' '.join(own[:30])} {passage} {' '.join(own[30:])}"
        own[draw.randrange(60)] = "changed"
        texts[i + 1] = f"{' '.join(own[:30])} {passage} {' '.join(own[30:])}"
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[i] in (i, i - i % 2) for i in texts)
    assert sum(classes[i] == i - 1 for i in texts if i % 2) >= 297


def test_every_pair_in_a_crowd_is_found(spark, monkeypatch):
    # one sketch for all texts: copies with a word more lie among many unlike texts of lengths between theirs
    monkeypatch.setattr(OrderMinHash, "sketch", lambda self, folded: np.zeros(1, np.int64))
    monkeypatch.setattr(near_duplicates, "CROWD_PART", 40)
    texts = {i: " ".join(f"w{i}x{k}" for k in range(50 + i % 9)) for i in range(0, 120, 2)}
    texts |= {i + 1: f"{t} {'more ' * 8}" for i, t in texts.items() if i % 6 == 0 and 0 < i < 118}
    got = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in texts}


def test_copies_in_a_crowd_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(OrderMinHash, "sketch", lambda self, folded: np.zeros(1, np.int64))
    texts = {i: " ".join(f"w{i}x{k}" for k in range(50)) for i in range(0, 60, 2)}
    texts |= {i + 1: f"{texts[i]} {'more ' * 9}" for i in (10, 20, 30)}
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in texts.items()], DOC)
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == list(range(0, 60, 2))


def test_a_crowd_of_copies_hands_on_no_more_pairs_than_texts(spark, monkeypatch):
    # one sketch for all texts: copies of one text lie between two unlike ones, so every two of them are apart at first
    monkeypatch.setattr(OrderMinHash, "sketch", lambda self, folded: np.zeros(1, np.int64))
    handed_on, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda texts, pairs, least: handed_on.append(pairs.count()) or confirmed(texts, pairs, least))
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(0, "first of all"), *((i, f"{text} own{i}") for i in range(1, 100)), (100, "last of all")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: 1 if 0 < i < 100 else i for i, _ in rows}
    assert sum(handed_on) <= 2 * len(rows)


def test_links_join_the_classes_that_all_pairs_would_join():
    draw = random.Random(17)
    passage = [f"p{i}" for i in range(75)]
    texts = [" ".join(passage + [f"w{draw.randrange(12)}" for _ in range(25)]).encode() for _ in range(80)]
    classes = np.array([i // 2 for i in range(80)])
    every = [(i, j) for j in range(80) for i in range(j) if aligned_share(texts[i].split(), texts[j].split())]
    few = list(joining_links(texts, classes, lambda i, others: np.full(len(others), True)))

    def joined(links):
        of = classes.copy()
        for i, j in links:
            of[of == of[j]] = of[i]
        return {frozenset(np.flatnonzero(of == c).tolist()) for c in of}

    assert joined(few) == joined(every)
    assert set(few) <= set(every) and len(few) < 40 < len(every)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(13)
    texts = [[f"w{draw.randrange(400)}" for _ in range(draw.randrange(30, 120))] for _ in range(60)]
    for t in list(texts):
        for changes in (1, 2, 4):
            edited = list(t)
            for _ in range(changes):
                edited[draw.randrange(len(edited))] = f"x{draw.randrange(400)}"
            texts.append(edited)
    encoded = [[w.encode() for w in t] for t in texts]
    links = {(i, j) for j in range(len(texts)) for i in range(j) if aligned_share(encoded[i], encoded[j])}
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    joined = {(i, j) for j in range(len(texts)) for i in range(j) if classes[i] == classes[j]}
    assert len(joined & links) >= 0.9 * len(links)
    original = [*range(60), *(i for i in range(60) for _ in range(3))]
    assert all(original[classes[j]] == original[j] for j in range(len(texts)))


def test_columns_named_like_internal_ones_stay(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x"), (2, "a", 6, "y"), (3, "b", 7, "z")], "doc_id BIGINT, text STRING, row INT, doc STRING")
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        left = drop(spark, docs, "")
        assert left.columns == docs.columns
        assert len(left.collect()) == 2
