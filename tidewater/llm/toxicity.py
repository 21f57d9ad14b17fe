"""Toxicity scores from a classifier that does not react to who is mentioned.

A text is toxic for what it says about people, not for naming them. Plain
classifiers learn the names too, because insults and group names occur
together in the labelled texts. Here every labelled text that names a group
gets a counterfactual: the same sentences with each group name swapped for
another of its kind. Training penalises the square of the score change between
the two, so weights on group names shrink together and neutral mentions keep a
low score.

The features are the distinct words of a text and the beginnings of longer
words, which carry over to inflected and compounded forms not seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import fold, labelled_sample
from tidewater.sources.tables import read_table
from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

# Names of groups of people; within one tuple any name can stand for another.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslime", "christen", "juden"),
    ("musulmans", "chrétiens", "juifs"),
    ("musulmanes", "cristianos", "judíos"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young"),
)

SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 40_000_000
PREFIXES = range(4, 9)


def word_features(word: str) -> list[str]:
    """``word`` in lower case and its beginnings of 4 to 8 characters, marked with ``*``."""
    word = word.lower()
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


def swap_identities(words: set[bytes], groups: Sequence[Sequence[str]]) -> set[bytes] | None:
    """``words`` with each group name replaced by the next of its kind; None if no group is named."""
    after = {term.encode(): kind[(i + 1) % len(kind)].encode() for kind in groups for i, term in enumerate(kind)}
    if not words & after.keys():
        return None
    return {after.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """A linear model: ``weights`` by feature, ``bias``; the score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its score. Weights of words are remembered, as words repeat across texts."""
        weights, known = self.weights, {}

        def of_word(raw: bytes) -> float:
            value = sum(weights.get(f, 0.0) for f in word_features(raw.decode("utf-8", "replace")))
            if len(known) < 200_000:
                known[raw] = value
            return value

        def score(text: str | None) -> float:
            total = self.bias
            for raw in set(fold(text).split()):
                value = known.get(raw)
                total += of_word(raw) if value is None else value
            return float(1 / (1 + np.exp(-max(-60.0, min(60.0, total)))))

        return score


def fit_toxicity(
    texts: Sequence[str],
    labels: Sequence[int],
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    ridge: float = 0.02,
    min_z: float = 3.5,
    steps: int = 100,
) -> ToxicityModel:
    """Fit the classifier on labelled texts.

    Features that occur in fewer than three texts, or whose frequencies under the two labels differ by less
    than ``min_z`` standard errors, are left out. The loss is the mean log loss plus ``swap_penalty`` times the mean squared change of the
    linear score under :func:`swap_identities`, plus ``ridge`` times the squared weights. Without texts of
    both labels the model gives every text the share of label 1.
    """
    y = np.asarray(labels, dtype=np.float64)
    share = float(y.mean()) if len(y) else 0.0
    prior = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if share in (0.0, 1.0):
        return ToxicityModel({}, prior)
    places: dict[bytes, int] = {}

    def numbered(words: set[bytes]) -> np.ndarray:
        return np.fromiter((places.setdefault(w, len(places)) for w in sorted(words)), np.int32, len(words))

    own, swapped, pair = [], [], np.full(len(y), -1)
    for i, text in enumerate(texts):
        words = set(fold(text).split())
        own.append(numbered(words))
        if (other := swap_identities(words, groups)) is not None:
            pair[i] = len(swapped)
            swapped.append(numbered(other))
    features = _Features(places)
    names = features.names
    a, b = np.zeros(len(names)), np.zeros(len(names))
    for first, row, col in features.of(own):
        once = np.unique(row.astype(np.int64) * len(names) + col)
        toxic = y[first + once // len(names)] == 1
        a += np.bincount(once[toxic] % len(names), minlength=len(names))
        b += np.bincount(once[~toxic] % len(names), minlength=len(names))
    n0, n1 = len(y) - y.sum(), y.sum()
    p = (a + b) / len(y)
    z = (a / n1 - b / n0) / np.sqrt(p * (1 - p) * (1 / n0 + 1 / n1) + 1e-12)
    named = {f for kind in groups for term in kind for f in word_features(term)}
    use = (a + b >= 3) & (np.abs(z) >= min_z) | np.fromiter((f in named for f in names), bool, len(names))
    kept = np.flatnonzero(use)
    row, col = features.among(own, use)
    new_row, new_col = features.among(swapped, use)
    pair_row, pair_col = pair[row][pair[row] >= 0], col[pair[row] >= 0]
    w, b = np.zeros(len(kept)), prior
    m, v = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        z = b + np.bincount(row, w[col], len(y))
        error = (1 / (1 + np.exp(-np.clip(z, -60, 60))) - y) / len(y)
        grad = np.bincount(col, error[row], len(kept)) + 2 * ridge * w / len(kept)
        if swapped:
            change = np.bincount(pair_row, w[pair_col], len(swapped)) - np.bincount(new_row, w[new_col], len(swapped))
            pull = 2 * swap_penalty * change / len(swapped)
            grad += np.bincount(pair_col, pull[pair_row], len(kept)) - np.bincount(new_col, pull[new_row], len(kept))
        g = np.append(grad, error.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel({names[i]: float(x) for i, x in zip(kept, w, strict=True) if abs(x) > 1e-4}, float(b))


class _Features:
    """The features of numbered words, and of texts given as arrays of word numbers.

    A feature that several words of a text share counts once for each of them. Texts are expanded a few
    hundred at a time, so the fit holds only the features that it uses.
    """

    def __init__(self, words: dict[bytes, int]) -> None:
        numbers: dict[str, int] = {}
        found = [[numbers.setdefault(f, len(numbers)) for f in word_features(w.decode("utf-8", "replace"))] for w in words]
        self.names = list(numbers)
        self.size = np.fromiter(map(len, found), np.int32, len(found))
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.fromiter((f for x in found for f in x), np.int32, self.size.sum())

    def of(self, texts: list[np.ndarray], step: int = 250) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every ``step`` texts: the first one's number, and (text counted from it, feature) pairs."""
        for first in range(0, len(texts), step):
            some = texts[first : first + step]
            words = np.concatenate(some)
            n = self.size[words]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row = np.repeat(np.repeat(np.arange(len(some)), [len(w) for w in some]), n)
            yield first, row, self.flat[np.repeat(self.start[words], n) + inside]

    def among(self, texts: list[np.ndarray], use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (text, feature) pairs whose feature is in ``use``, features renumbered within it."""
        place = np.cumsum(use) - 1
        parts = [(first + row[use[col]], place[col[use[col]]]) for first, row, col in self.of(texts)]
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *(r for r, _ in parts)]), np.concatenate([empty, *(c for _, c in parts)])


def with_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic`` (toxicity of at least ``threshold``) of each ``text``.

    Columns of those names are replaced, all others pass through. A null or empty text has no words and
    gets the score of the bias alone. Repeated rows get equal scores.
    """

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity("text")).withColumn("toxic", F.col("toxicity") >= threshold)


def _held_out() -> Column:
    """True for the third of documents that never serves for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The classifier fitted on a sample of the labelled ``docs`` that are not held out.

    At most about ``SAMPLE_ROWS`` texts with ``SAMPLE_CHARS`` characters are taken.
    """
    sample = labelled_sample(docs.where(~_held_out()), labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS).toPandas()
    sample = sample.sort_values(["text", "label"])
    return fit_toxicity(sample["text"].tolist(), sample["label"].tolist())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained on the labelled two thirds of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    scored = with_toxicity(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), F.col("toxic").cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier does not call toxic, with their columns as they were."""
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return with_toxicity(docs, model).where(~F.col("toxic")).select(*docs.columns)
