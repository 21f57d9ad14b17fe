"""Benchmark passages, licenses and secrets against brute-force searches of small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm.decontamination import drop_contaminated, find_items, hit_words
from tidewater.llm.license_scan import LICENSES, PHRASES, SENTENCES, with_licenses
from tidewater.llm.secret_scan import find_secrets, likelihood_ratio, random_strings, with_secrets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def _places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


@pytest.mark.parametrize("block_words", [100_000, 40], ids=["one pass", "several passes"])
def test_benchmark_passages_equal_a_search_for_every_window(spark, block_words):
    draw = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma", "été", "42", "x"]
    items = [(f"q{i}", " ".join(draw.choices(vocabulary, k=draw.choice([0, 1, 3, 10, 14])))) for i in range(12)]
    items += [("null", None), (None, "no id here"), ("q0", "repeated id")]
    texts = [", ".join(draw.choices(vocabulary, k=draw.randrange(60))) for _ in range(40)]
    texts += [f"Before -- {t!s}\nafter" for _, t in items] + [None, "", "?!", "xx alphabet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    found = find_items(docs, benchmark, block_words=block_words).withColumn("n_hit", hit_words()).collect()
    assert len(found) == len(texts)
    for r in found:
        words, hit, owners = _words(r.text), set(), set()
        for item, text in items:
            own = _words(text)
            for window in [own[i : i + 10] for i in range(max(1, len(own) - 9))] if own else []:
                for at in _places(words, window):
                    hit.update(range(at, at + len(window)))
                    owners |= {item} - {None}
        assert (r.hits.n_words, r.n_hit, set(r.hits["items"])) == (len(words), len(hit), owners)
        spanned = [w for s in r.hits.spans for w in _words(r.text[s.start : s.end])]
        assert spanned == [w for i, w in enumerate(words) if i in hit]


def test_contaminated_documents_go_and_columns_stay(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("a", passage)], "item_id STRING, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"so: {passage.upper()}", "h"), (2, "one two three four five", "h"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, hits STRING")
    left = drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == rows[1:]
    assert drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_license_phrases_equal_a_search_and_overlaps_are_resolved(spark):
    draw = random.Random(8)
    parts = ["gnu", "General", "public", "license", "apache", "cc", "BY", "mit", "é", "version", "2", "by-cc"]
    texts = [draw.choice([" ", "-", ".\n"]).join(draw.choices(parts, k=draw.randrange(50))) for _ in range(60)]
    texts += ["a\x01b \x01", "\x01", "MIT License MIT license", "GNU General Public License", "écc by", "cc\tby", None, "", "!"]
    rows = with_licenses(spark.createDataFrame([(t, 1) for t in texts], "text STRING, licenses INT")).collect()
    for r in rows:
        words = _words(r.text)
        want = sorted((at, label) for phrase, label in PHRASES.items() for at in _places(words, phrase.split()))
        assert (r.licenses.n_words, [tuple(p) for p in r.licenses.phrases]) == (len(words), want)
    one = spark.createDataFrame([("Licensed under the Apache License, Version 2.0. See BSD-3-Clause license",)], "text STRING")
    assert {d.label for d in with_licenses(one).first().licenses.detections} >= {"apache-2.0"}
    assert "apache" not in {d.label for d in with_licenses(one).first().licenses.detections}


def test_license_texts_are_known_without_their_names(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:",
        "bsd-3-clause": "Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above",
        "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "": "Permission is granted to any person obtaining a copy of this book.",
    }
    rows = with_licenses(spark.createDataFrame(list(texts.items()), "label STRING, text STRING")).collect()
    assert {r.label: [d.label for d in r.licenses.detections] for r in rows} == {label: [label] if label else [] for label in texts}


def test_every_sentence_of_a_license_is_found_alone(spark):
    cases = [(label, t) for label, pattern in SENTENCES for t in sorted(_alternatives(pattern))]
    rows = with_licenses(spark.createDataFrame(cases, "label STRING, text STRING")).collect()
    assert [(r.label, r.text) for r in rows if r.label not in {d.label for d in r.licenses.detections}] == []


def _alternatives(pattern):
    """Every text that ``pattern`` stands for, with gaps left empty."""
    pattern = pattern.replace(".{0,40}", "").replace(".{0,20}", "").replace("[1-4]", "(?:1|4)").replace("[123]", "(?:1|3)").replace("[cs]", "(?:c|s)")
    part = re.search(r"\(\?:([^()]*)\)(\??)|([^()])\?", pattern)
    if not part:
        return {pattern}
    inner = re.search(r"([^()|])\?", part[1] or "")
    if inner:
        at = part.start(1) + inner.start()
        return {t for x in (inner[1], "") for t in _alternatives(pattern[:at] + x + pattern[at + 2 :])}
    choices = [part[3], ""] if part[3] else part[1].split("|") + [""] * bool(part[2])
    return {t for x in choices for t in _alternatives(pattern[: part.start()] + x + pattern[part.end() :])}


def test_every_alternative_of_every_license_is_found_alone(spark):
    cases = set()
    for label, name, spdx, address in ((x[0], *x[-3:]) for x in LICENSES):
        for pattern in (name, address, f"spdx license identifier {spdx}", f"released under the {name}"):
            cases |= {(label, t) for t in _alternatives(pattern)}
    rows = with_licenses(spark.createDataFrame(sorted(cases), "label STRING, text STRING")).collect()
    assert [(r.label, r.text) for r in rows if r.label not in {d.label for d in r.licenses.detections}] == []


# All credentials below are made up for these tests.
PATTERNS = {
    "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def test_credentials_equal_a_plain_pattern_search():
    draw = random.Random(6)
    parts = ["password", "PassWord", "api_key", "apikey", "token", "ſecret", "secret", '"', ": ", "=", " ", "é", "😀"]
    parts += ["AKIA", "AKIAABCDEFGH2345", "0123456789abcdef" * 2, "abc", "hunter2hunter2", "\n", "x" * 20]
    flat = likelihood_ratio(["ab"], [1]) * 0 - 1  # takes no string for random
    for _ in range(2_000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        want = [
            (m.start(), list(PATTERNS).index(kind), m.end())
            for kind, (pattern, group, least) in PATTERNS.items()
            for m in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if kind == "assign" else 0))
            if len(m[group]) >= least
        ]
        assert find_secrets(text, flat) == [(list(PATTERNS)[k], a, b) for a, k, b in sorted(want)]


def test_random_strings_are_found_inside_longer_runs():
    # Made up: none of these strings opens anything.
    words = "customer shipping invoice address total handler validation factory session manager update service".split()
    known = [f"{a}{s}{b.title()}{s}{c}" for s in "/_" for a in words for b in words for c in words]
    seen = random_strings(6_000)
    ratio = likelihood_ratio(seen + known, [1] * len(seen) + [0] * len(known))
    draw = random.Random(12)
    path = "com/api/internal/customers/accounts/session/"
    access = "AKIAABCDEFGH2345"
    for before, after in (("", ""), (path, ""), (path * 3, "/update/service/handler"), (f"{access}/", ""), ("", f"={access}")):
        hits = 0
        for _ in range(200):
            token = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
            spans = [(a, b) for kind, a, b in find_secrets(before + token + after, ratio) if kind == "random"]
            at = len(before)
            hits += len(spans) == 1 and abs(spans[0][0] - at) <= 6 and abs(spans[0][1] - at - 24) <= 6
        assert hits >= 180
    assert find_secrets(path * 3, ratio) == []
    token = "q7Zk2Xw9Lp4Vt8Rb3Nj6"
    long = f"{path}{token}/" * 5_000
    assert len(find_secrets(long, ratio)) == 5_000


def test_random_strings_are_told_from_identifiers(spark):
    words = "customer shipping invoice address total handler validation factory session manager update service".split()
    known = [f"{a}_{b}_{c}" for a in words for b in words for c in words]
    plain = known[::60]
    seen = random_strings(6_000)
    ratio = likelihood_ratio(seen + known, [1] * len(seen) + [0] * len(known))
    unseen = random_strings(90, seed=77)
    texts = [f"see {s} there" for s in unseen] + [f"see {p} there" for p in plain] + [None, ""]
    rows = with_secrets(spark.createDataFrame([(t,) for t in texts], "text STRING").coalesce(1), ratio)
    found = [bool(r.secrets.spans) for r in rows.select("secrets").collect()]
    assert sum(found[:90]) >= 85
    assert not any(found[90:])
    assert rows.where(F.lit(False)).count() == 0
