"""Language identification with character models smoothed by interpolated Kneser-Ney.

One model per language gives the probability of each character after the three
before it. The counts of all four-character sequences come from every training
text; shorter contexts are weighted by how many different characters they were
seen with. Sequences are packed into 64-bit numbers and kept in sorted arrays,
so a lookup is a binary search. A text gets the language whose model needs the
fewest bits per character, and is rejected if even that one needs many more
than it does for texts of its own language.

Every sequence of the training texts counts, however many there are. All that
the models know about a sequence, but for its last character alone, concerns
the character before the last; so the tables are split by that character into
blocks of bounded size, and a corpus with many blocks is scored block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table
from tidewater.workspace import materialized, ship_with_udfs

ship_with_udfs(__name__)

ORDER = 4
DISCOUNT = 0.75
#: Costs in one block (sequences times languages), 8 bytes each; only a single character's sequences may exceed it.
BLOCK_COSTS = 16_000_000
UNKNOWN = "und"


def _letter(code: int) -> int:
    """The lower-case letter for a character's code, 65535 for letters beyond the basic plane, 32 for all else."""
    c = chr(code)
    return 32 if not c.isalpha() else ord(c.lower()[0]) if code < 0xFFFF else 0xFFFF


_LETTERS = np.array([_letter(code) for code in range(0x10000)], np.uint16)


def sequences(text: str | None) -> np.ndarray:
    """Every character of ``text`` with the three before it, as one number each; empty without a letter.

    Letters are lower-cased, and whatever stands between words is one space.
    """
    codes = np.frombuffer(f"   {text or ''} ".encode("utf-32-le"), np.uint32)
    letters = _LETTERS[np.minimum(codes, 0xFFFF)]
    if len(codes) and codes.max() > 0xFFFE:
        letters[codes > 0xFFFE] = [_letter(int(c)) for c in codes[codes > 0xFFFE]]
    space = letters == 32
    if space.all():
        return np.zeros(0, np.int64)
    space[1:] &= space[:-1]
    space[:3] = False  # the start counts as three spaces
    c = letters[~space].astype(np.int64)
    return c[:-3] << 48 | c[1:-2] << 32 | c[2:-1] << 16 | c[3:]


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order, and how often each occurs."""
    ranked = np.sort(values)
    first = np.flatnonzero(np.append(len(ranked) > 0, ranked[1:] != ranked[:-1]))
    return ranked[first], np.diff(np.append(first, len(ranked)))


@dataclass
class CharacterModel:
    """Kneser-Ney probabilities of one language from counts of its sequences of four characters."""

    tables: list[tuple[np.ndarray, ...]]
    letters: int

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray, last: np.ndarray, before: np.ndarray) -> CharacterModel:
        """Tables per order, longest first: sequences with their counts, contexts with their totals and variety.

        ``last`` are all characters of the language and ``before`` how many different ones precede each, which
        the sequences of one block do not tell.
        """
        tables = []
        for order in range(ORDER, 0, -1):
            if order == 1:
                grams, counts = last, before
            contexts, first = np.unique(grams >> 16, return_index=True)
            variety = np.diff(np.append(first, len(grams)))
            totals = np.add.reduceat(counts, first) if len(grams) else counts
            tables.append((grams, counts.astype(np.float64), contexts, totals.astype(np.float64), variety))
            if order > 2:  # a shorter sequence counts once for each character seen before it
                grams, counts = tally(grams & ((1 << 16 * (order - 1)) - 1))
        return cls(tables, len(last))

    def probability(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        """The probability of the last character of each sequence after the others."""
        if level == ORDER:
            return np.full(len(grams), 1 / (self.letters + 1))
        known, counts, contexts, totals, variety = self.tables[level]
        shorter = self.probability(grams & ((1 << 16 * (ORDER - 1 - level)) - 1), level + 1)
        if not len(known):
            return shorter
        at = np.minimum(np.searchsorted(contexts, grams >> 16), len(contexts) - 1)
        seen = contexts[at] == grams >> 16
        total = np.where(seen, totals[at], 1.0)
        place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        count = np.where(known[place] == grams, counts[place], 0.0)
        own = np.maximum(count - DISCOUNT, 0) / total
        return np.where(seen, own + DISCOUNT * variety[at] / total * shorter, shorter)


@dataclass
class Block:
    """What all languages' models say about sequences whose character before the last is from ``low`` to ``high``.

    The costs of the sequences seen in training are worked out once, the others when they are met.
    """

    low: int
    high: int
    known: np.ndarray
    costs: np.ndarray
    models: list[CharacterModel]

    @classmethod
    def fit(cls, low: int, high: int, models: list[CharacterModel]) -> Block:
        known, _ = tally(np.concatenate([m.tables[0][0] for m in models]))
        return cls(low, high, known, np.stack([-np.log(m.probability(known)) for m in models], axis=1), models)

    def packed(self) -> tuple:
        """The block as plain arrays, which executors can read without this module."""
        return self.low, self.high, self.known, self.costs, [(m.tables, m.letters) for m in self.models]

    @classmethod
    def unpacked(cls, low: int, high: int, known: np.ndarray, costs: np.ndarray, models: list[tuple]) -> Block:
        return cls(low, high, known, costs, [CharacterModel(*m) for m in models])

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """The sum of the costs of those of ``grams`` that belong to the block, in each language."""
        middle = grams >> 16 & 0xFFFF
        grams, n = tally(grams[(middle >= self.low) & (middle <= self.high)])
        if not len(self.known):
            new = np.ones(len(grams), bool)
            total = np.zeros(len(self.models))
        else:
            at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
            new = self.known[at] != grams
            total = n[~new] @ self.costs[at[~new]]
        if new.any():
            total = total + [-np.log(m.probability(grams[new])) @ n[new] for m in self.models]
        return total


@dataclass
class LanguageModel:
    """The languages, their models as broadcast blocks, and the calibration.

    That is the sharpness of the score, and the highest accepted cross-entropy of each language.
    """

    languages: list[str]
    blocks: list[Broadcast]
    sharpness: float = 10.0
    accepted: list[float] = field(default_factory=list)


def count_sequences(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n``: occurrences of every sequence in all texts of each language.

    A task adds up what it reads and sends each sequence on once per batch.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = tally(np.concatenate([sequences(t) for t in texts]))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    rows = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return rows.mapInPandas(counted, "lang STRING, gram BIGINT, n BIGINT").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, block_costs: int = BLOCK_COSTS) -> LanguageModel | None:
    """The models of all languages that label a text in ``docs``; None if there is none with a letter.

    Counts cover all rows and all sequences. The driver holds one block of about ``block_costs`` costs at a time.
    Score and rejection are calibrated on all texts: the score so that it is right on average, the rejection so
    that one in a thousand texts is rejected.
    """
    middle = F.shiftright("gram", 16).bitwiseAND(0xFFFF).cast("int")
    counts = materialized(count_sequences(docs).withColumn("middle", middle), "sequence-counts")
    pairs = counts.select("lang", "middle", F.col("gram").bitwiseAND(0xFFFF).alias("last")).distinct()
    letters = {lang: rows for lang, rows in pairs.groupBy("lang", "last").count().orderBy("lang", "last").toPandas().groupby("lang")}
    if not letters:
        return None
    sizes = counts.groupBy("middle").count().orderBy("middle").toPandas()
    sizes["block"] = (sizes["count"].cumsum() - 1) * len(letters) // block_costs
    lows = [0, *sizes.groupby("block")["middle"].min().tolist()[1:]]
    blocks = []
    for low, high in zip(lows, [*(x - 1 for x in lows[1:]), 0xFFFF], strict=True):
        part = counts.where(F.col("middle").between(low, high)).select("lang", "gram", "n").toPandas().sort_values("gram")
        models = []
        for lang, known in letters.items():
            own = part[part["lang"] == lang]
            models.append(CharacterModel.fit(*(x.to_numpy(np.int64) for x in (own["gram"], own["n"], known["last"], known["count"]))))
        blocks.append(docs.sparkSession.sparkContext.broadcast(Block.fit(low, high, models).packed()))
    model = LanguageModel(list(letters), blocks)
    costs = with_cross_entropy(docs.where("lang IS NOT NULL").select("text", "lang"), model).where("language IS NOT NULL")
    _calibrate(model, materialized(costs.select("lang", "language"), "training-costs"))
    return model


def _calibrate(model: LanguageModel, found: DataFrame) -> None:
    """Set sharpness and limits from the cross-entropies of all texts of ``found`` (lang, language)."""
    least = F.array_min("language")
    right = F.element_at("language", F.array_position(F.array(*(F.lit(x) for x in model.languages)), F.col("lang")).cast("int"))
    choices = [2.0**k for k in range(-2, 8)]

    def loss(sharpness: float) -> Column:
        weights = F.transform("language", lambda x: F.exp((least - x) * sharpness))
        return F.avg(F.log(F.aggregate(weights, F.lit(0.0), lambda total, x: total + x)) + (right - least) * sharpness)

    losses = found.agg(*(loss(x).alias(f"loss{i}") for i, x in enumerate(choices))).first()
    if losses[0] is None:
        return
    model.sharpness = min(zip(losses, choices, strict=True))[1]
    best = found.groupBy(F.array_position("language", least).cast("int").alias("at"))
    limits = {r["at"]: r["limit"] + 0.1 for r in best.agg(F.percentile_approx(least, 0.999, 100_000).alias("limit")).collect()}
    model.accepted = [limits.get(i + 1, float("inf")) for i in range(len(model.languages))]


def with_cross_entropy(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``: each ``text``'s cross-entropy per language, in nats per character.

    It is null for a text without letters. Between two blocks the rows are written, so that no executor
    holds more than one block.
    """
    docs = docs.withColumn("language", F.lit(None).cast("array<double>"))
    for i, block in enumerate(model.blocks):
        if i:
            docs = materialized(docs, "language-costs")
        docs = docs.withColumn("language", _added(block)("text", "language"))
    return docs


def _added(block: Broadcast):
    @F.pandas_udf("array<double>")
    def added(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        own = Block.unpacked(*block.value)
        for texts, sums in batches:
            out = []
            for text, before in zip(texts, sums, strict=True):
                grams = sequences(text)
                cost = own.cost(grams) / len(grams) if len(grams) else None
                out.append(cost if before is None or cost is None else cost + before)
            yield pd.Series(out, dtype=object)

    return added


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``language``: the predicted ``lang``, its ``score`` and whether it is ``accepted``.

    A column of that name is replaced, all others pass through. A text that is null or has no letter is
    ``und`` with score 0; so is every text if there is no model. Ties go to the first language by name.
    """
    kind = "struct<lang: string, score: double, accepted: boolean>"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")).cast(kind)
    if model is None:
        return docs.withColumn("language", unknown)
    least = F.array_min("language")
    at = F.array_position("language", least).cast("int")
    weights = F.transform("language", lambda x: F.exp((least - x) * model.sharpness))
    limits = F.array(*(F.lit(x) for x in model.accepted or [float("inf")] * len(model.languages)))
    found = F.struct(
        F.element_at(F.array(*(F.lit(x) for x in model.languages)), at).alias("lang"),
        (1 / F.aggregate(weights, F.lit(0.0), lambda total, x: total + x)).alias("score"),
        (least <= F.element_at(limits, at)).alias("accepted"),
    ).cast(kind)
    return with_cross_entropy(docs, model).withColumn("language", F.when(F.col("language").isNull(), unknown).otherwise(found))


def _held_out() -> Column:
    """True for the quarter of documents that never serves for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models trained on three quarters of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    found = with_language(docs, fit_languages(docs.where(~_held_out())))
    return found.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
