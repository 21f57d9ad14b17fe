"""Secret scanning: known credential forms, and strings that look random rather than written.

Three forms are found by pattern: values assigned to names like ``password``,
cloud access keys, and long hexadecimal runs. For everything else two Markov
models of characters, one trained on random strings and one on ordinary
identifiers, each give a stretch of a long token its likelihood; a stretch that
is clearly likelier as a random string is reported too, also within a path or
beside a known form.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import text_sample
from tidewater.sources.tables import read_table
from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

KINDS = ("assign", "access", "hex", "random")
SPANS = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 10_000_000
RANDOM_LENGTH = 20
#: Mean log-likelihood ratio per character from which ``RANDOM_LENGTH`` characters count as random.
RATIO = 0.7
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")


def random_strings(n: int, seed: int = 5) -> list[str]:
    """``n`` strings of random characters: hexadecimal, base 64, and capitals with digits, in turn."""
    draw = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = ("0123456789abcdef", f"{letters}{letters.upper()}0123456789+/", f"{letters.upper()}0123456789")
    return ["".join(draw.choices(alphabets[i % 3], k=draw.randint(20, 64))) for i in range(n)]


def transitions(strings: Iterable[str]) -> np.ndarray:
    """Log probabilities of each ASCII character after each other one in ``strings``, smoothed by one count."""
    counts = np.ones((128, 128))
    for s in strings:
        codes = np.frombuffer(s.encode("ascii", "replace"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def likelihood_ratio(strings: Sequence[str], labels: Sequence[int]) -> np.ndarray:
    """Per pair of characters, how much likelier it is in a random string (label 1) than in an identifier (0)."""
    return transitions(s for s, y in zip(strings, labels, strict=True) if y) - transitions(
        s for s, y in zip(strings, labels, strict=True) if not y
    )


def random_stretches(token: str, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of ``token`` made of windows of ``RANDOM_LENGTH`` that look random.

    The ends are trimmed to where the stretch is at its most random, as far as a whole window is left.
    """
    width = RANDOM_LENGTH - 1  # pairs in a window
    codes = np.frombuffer(token.encode("ascii", "replace"), np.uint8)
    sums = np.append(0, np.cumsum(ratio[codes[:-1], codes[1:]] - RATIO))
    first = np.flatnonzero(sums[width:] >= sums[: len(sums) - width])
    if not len(first):
        return []
    found = []
    for windows in np.split(first, np.flatnonzero(np.diff(first) > width + 1) + 1):
        low, high = int(windows[0]), int(windows[-1]) + width
        start = low + int(sums[low : min(low + width, high - width) + 1].argmin())
        least = max(high - width, start + width)
        found.append((start, least + int(sums[least : high + 1].argmax()) + 1))
    return found


def find_secrets(text: str | None, ratio: np.ndarray) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every secret in ``text``, by start and then by kind.

    Spans of one kind do not overlap. Random-looking stretches are reported between the patterns' spans.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    assigned = sorted((start, end) for _, start, end in found)
    passed = 0
    for run in _RUN.finditer(text):
        token, at = run[0], run.start()
        inside = [("access", m.start() + at, m.end() + at) for m in _ACCESS.finditer(token) if len(m[0]) >= 16]
        inside += [("hex", m.start() + at, m.end() + at) for m in _HEX.finditer(token) if len(m[0]) >= 32]
        found += inside
        while passed < len(assigned) and assigned[passed][1] <= at:
            passed += 1
        taken = [(start, end) for _, start, end in inside]
        taken += takewhile(lambda span: span[0] < run.end(), islice(assigned, passed, None))
        free = at
        for start, end in [*sorted(taken), (run.end(), run.end())]:
            if start - free >= RANDOM_LENGTH:
                found += [("random", free + a, free + b) for a, b in random_stretches(text[free:start], ratio)]
            free = max(free, end)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def labelled_strings(docs: DataFrame) -> tuple[list[str], list[int]]:
    """Random strings, and as many identifiers from a sample of ``docs``.

    The sample has about ``SAMPLE_ROWS`` texts with ``SAMPLE_CHARS`` characters at most. Identifiers are the
    longest tokens without a digit, since those are what a random string could be confused with.
    """
    sample = text_sample(docs, SAMPLE_ROWS, SAMPLE_CHARS).select("text").toPandas()
    words = {w for t in sample["text"] for w in re.findall(r"[A-Za-z_-]{6,}", t)}
    plain = sorted(words, key=lambda w: (-len(w), w))[:20_000]
    strange = random_strings(max(2_000, len(plain)))
    return strange + plain, [1] * len(strange) + [0] * len(plain)


def with_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``docs`` with ``secrets``: a struct of ``spans`` (kind, start, end) in each ``text``, in code points.

    A column of that name is replaced, all others pass through. Null and empty texts have no spans.
    """

    @F.pandas_udf(SPANS)
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame({"spans": [find_secrets(t, ratio) for t in texts]})

    return docs.withColumn("secrets", secrets("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, likelihood_ratio(*labelled_strings(docs))).select("doc_id", F.col("secrets.spans").alias("s"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("s", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("s").alias("spans"),
    )
