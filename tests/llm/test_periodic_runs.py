"""Periodic runs against a comparison of every word with every later one, on small made-up texts."""

import hashlib
import random
import re

import pytest

from tidewater.llm import periodic_runs
from tidewater.llm.periodic_runs import run_report, runs_by_text, with_periodic_runs

DOCS = "doc_id BIGINT, text STRING"


def _brute(text):
    """Every run as (start, period, length)."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            if len(stretch) >= max(6, 4 * q) and not any(
                all(a == b for a, b in zip(stretch, stretch[d:])) for d in range(1, q)
            ):
                found.append((i, q, len(stretch)))
            i = j + 1
    return sorted(found)


def _collapsed(text, runs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts(n, seed=9):
    draw = random.Random(seed)
    made = []
    for _ in range(n):
        words = []
        while len(words) < draw.randrange(10, 300):
            block = draw.choices(["a", "b", "c", "é", "\x1f", " "], k=draw.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 16, 31]))
            words += (block * draw.randrange(1, 9))[: draw.randrange(1, 200)]
        made.append(draw.choice([" ", "\t", "\n ", "\x0b"]).join(words))
    return made


@pytest.mark.parametrize("tile_words", [1024, 16], ids=["usual tiles", "small tiles"])
def test_runs_equal_a_comparison_of_all_words(spark, monkeypatch, tile_words):
    monkeypatch.setattr(periodic_runs, "_TILE_WORDS", tile_words)
    texts = [*_texts(300), None, "", " \n", "a a a a a", "a a a a a a", "ab " * 3_000, "x y z " * 700 + "end"]
    rows = with_periodic_runs(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        runs = _brute(r.text)
        assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.collapsed == _collapsed(r.text, runs)


def test_long_period_in_a_long_text(spark):
    draw = random.Random(1)
    block = [f"w{draw.randrange(10**6)}" for _ in range(5_000)]
    text = " ".join([*block[:77], "x", *block * 4, *block[:1234], "y"])
    found = runs_by_text(spark.createDataFrame([(text,)] * 3 + [("one word",)], "text STRING")).collect()
    assert [[tuple(x) for x in r.runs] for r in found] == [[(78, 5_000, 21_234)]]


def test_other_columns_and_repeated_rows_stay(spark):
    rows = [(1, "a " * 9, "own", "slot")] * 2 + [(None, "b", None, None)]
    docs = spark.createDataFrame(rows, f"{DOCS}, key STRING, _slot STRING")
    found = with_periodic_runs(docs)
    assert found.columns == [*docs.columns, "runs", "collapsed"]
    assert sorted((r.doc_id or 0, r.key, r.collapsed) for r in found.collect()) == [(0, None, "b"), (1, "own", "a"), (1, "own", "a")]
    assert with_periodic_runs(docs.limit(0)).count() == 0
    assert with_periodic_runs(with_periodic_runs(docs)).columns == found.columns


def test_report_names_the_longest_run(spark):
    texts = {1: "a a a a a a x b b b b b b", 2: "none", 3: None, 4: "a b " * 5 + "c " * 10}
    got = {r.doc_id: r for r in run_report(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    assert tuple(got[1])[:6] == (1, 2, 0, 6, 1, 6000)
    assert tuple(got[2])[:6] == (2, 0, None, None, None, None)
    assert tuple(got[4])[:6] == (4, 2, 0, 10, 2, 5000)
    for i, text in texts.items():
        runs = _brute(text)
        lines = "".join(f"{s},{n},{q}\n" for s, q, n in runs)
        assert got[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got[i].collapsed_sha256 == hashlib.sha256(_collapsed(text, runs).encode()).hexdigest()
