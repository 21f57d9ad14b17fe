"""Phrases against a count of every word sequence of small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import phrases
from tidewater.llm.phrases import collocations, frequent_phrases

DOCS = "lang STRING, text STRING"


def _brute(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def _texts(n, seed=4):
    draw = random.Random(seed)
    words = ["New", "york", "é", "été", "of", "the", "THE", "x\x00", "1", "don't", "😀"]
    gaps = [" "] * 8 + ["\t", "  ", ". ", ",", "\n", "\x0b", " ;", "?"]
    made = []
    for _ in range(n):
        parts = [w + draw.choice(gaps) for w in draw.choices(words, weights=range(11, 0, -1), k=draw.randrange(60))]
        made.append((draw.choice(["en", "fr", None, "und"]), "".join(parts)))
    return [*made, ("en", None), ("en", ""), ("fr", " .. "), ("de", "one"), ("en", "new york " * 50)]


@pytest.mark.parametrize("share", [phrases.HOT_SHARE, 0.01, 2.0], ids=["usual", "many hot prefixes", "no hot prefix"])
def test_collocations_equal_a_count_of_every_sequence(spark, monkeypatch, share):
    monkeypatch.setattr(phrases, "HOT_SHARE", share)
    monkeypatch.setattr(phrases, "_BLOCK_BYTES", 300)
    rows = _texts(400)
    got = collocations(spark.createDataFrame(rows, DOCS).repartition(5), least=6, top=70)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = _brute(rows, 6, 70)
    assert len(want) > 150
    assert sorted(tuple(r) for r in got.collect()) == want


def test_ties_go_to_the_smaller_phrase_in_byte_order(spark):
    rows = [("en", "b c. B d. é f. a\x7f g. a g")] * 3
    got = collocations(spark.createDataFrame(rows, DOCS), least=3, top=9).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows, 3, 9)


def test_no_texts_have_no_phrases(spark):
    for rows in ([], [("en", None)], [("en", "a b")]):
        assert collocations(spark.createDataFrame(rows, DOCS)).count() == 0
    found, totals = frequent_phrases(spark.createDataFrame([("en", "a b a b")], DOCS), least=2)
    assert {(r.phrase, r.f) for r in found.collect()} == {("a", 2), ("b", 2), ("a b", 2)}
    assert [tuple(r) for r in totals.collect()] == [("en", 4)]
