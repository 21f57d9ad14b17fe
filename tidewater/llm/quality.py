"""Text quality from compression: does a text look more like good or like bad writing?

Two zstandard dictionaries are trained, one on labelled good texts and one on
bad ones. A text is compressed with either; it shrinks more with the dictionary
of its own kind. The difference of the two sizes over their sum, together with
how far the text shrinks at all (endless repetition all but vanishes), is turned
into a probability by a logistic calibration on labelled texts that the
dictionaries have not seen.

A text is compressed in pieces, so that the dictionary counts throughout a long
text and not only at its start; every byte of the text is in some piece.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import labelled_sample
from tidewater.sources.tables import read_table
from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 40_000_000
PIECE_BYTES = 2048
THRESHOLD = 0.7


@dataclass
class QualityModel:
    """Dictionaries of either kind (empty for none) and the calibration: knots per feature, weights and bias."""

    good: bytes
    bad: bytes
    knots: list[np.ndarray]
    weights: np.ndarray

    def scorer(self):
        """A function from texts to their scores, 0 to 1; higher is better writing."""
        measure = _measure(self.good, self.bad)

        def score(texts: Sequence[str | None]) -> np.ndarray:
            found = np.array([measure(t) for t in texts]).reshape(len(texts), 3)
            return 1 / (1 + np.exp(-np.clip(_spread(found, self.knots) @ self.weights, -30, 30)))

        return score


def fit_quality(texts: Sequence[str], labels: Sequence[int], dictionary_bytes: int = 110_000) -> QualityModel:
    """Train the dictionaries on every other text and calibrate on the rest.

    Lines that stand in texts of both kinds (boilerplate, shared passages) say nothing about quality and
    are left out of the dictionaries.
    With too few texts to train a dictionary, that kind goes without one and the calibration rests on the
    other sizes. Without texts of both labels every text scores near the share of label 1.
    """
    train = _own_lines(texts[::2], labels[::2])
    held = [(t, y) for t, y in zip(texts[1::2], labels[1::2], strict=True)] or train
    good, bad = (_dictionary([t for t, y in train if y == kind], dictionary_bytes) for kind in (1, 0))
    measure = _measure(good, bad)
    found = np.array([measure(t) for t, _ in held]).reshape(len(held), 3)
    y = np.array([label for _, label in held], dtype=np.float64)
    knots = [np.unique(np.quantile(x, np.linspace(0, 1, 13))) if len(held) else np.zeros(1) for x in found.T]
    x = _spread(found, knots)
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 0.3 * np.eye(len(w))
        w = w - np.linalg.solve(slope, x.T @ (p - y) + 0.3 * w)
    return QualityModel(good, bad, knots, w)


def _own_lines(texts: Sequence[str], labels: Sequence[int]) -> list[tuple[str, int]]:
    """The labelled texts without the lines that occur under both labels."""
    lines = {kind: {line for t, y in zip(texts, labels, strict=True) if y == kind for line in t.split("\n")} for kind in (0, 1)}
    shared = lines[0] & lines[1]
    return [("\n".join(x for x in t.split("\n") if x not in shared), y) for t, y in zip(texts, labels, strict=True)]


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary from all pieces of ``texts``, their ends as much as their starts; may be empty."""
    raw = [t.encode("utf-8") for t in texts if t]
    pieces = [b[i : i + PIECE_BYTES] for b in raw for i in range(0, len(b), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples
        return b""


def _measure(good: bytes, bad: bytes):
    """A function from a text to its size difference, its size with the good dictionary, and its length."""
    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    by_kind = [
        zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d) if d else None, **plain)
        for d in (good, bad)
    ]

    def measure(text: str | None) -> tuple[float, float, float]:
        raw = (text or "").encode("utf-8")
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, max(len(raw), 1), PIECE_BYTES)]
        a, b = (sum(len(c.compress(p)) for p in pieces) for c in by_kind)
        return (a - b) / (a + b), a / (len(raw) + 20), float(np.log(len(raw) + 20))

    return measure


def _spread(found: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Each feature as its weights on the two knots around it, so that a linear model can follow any curve."""
    columns = [np.ones((len(found), 1))]
    for x, at in zip(found.T, knots, strict=True):
        columns.append(np.stack([np.interp(x, at, row) for row in np.eye(len(at))], axis=1))
    return np.hstack(columns)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the ``quality`` (0 to 1) of each ``text``.

    A column of that name is replaced, all others pass through. A null text counts as empty, and an empty
    text gets the score that the calibration gives to the shortest texts. Repeated rows get equal scores.
    """

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series(score(texts.tolist()), dtype="float64")

    return docs.withColumn("quality", quality("text"))


def _held_out() -> Column:
    """True for the quarter of documents that never serves for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier fitted on a sample of the labelled ``docs`` that are not held out.

    At most about ``SAMPLE_ROWS`` texts with ``SAMPLE_CHARS`` characters are taken.
    """
    sample = labelled_sample(docs.where(~_held_out()), labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS).toPandas()
    sample = sample.sort_values(["text", "label"]).sample(frac=1, random_state=1)
    return fit_quality(sample["text"].tolist(), sample["label"].tolist())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's writing quality with a classifier trained on labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    scored = with_quality(docs, learn_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
