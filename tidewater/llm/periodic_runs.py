"""Periodic runs: stretches of a text in which the same words come round again and again.

A run repeats its first q words at least four times over; q is its period. The
periods are searched in octaves, P to 2P - 1 for every power of two P. For each
octave a document is cut into overlapping tiles. A tile matters if 2P words at
one of its boundaries, which lie P words apart, recur P to 2P - 1 words later;
every run of the octave passes such a boundary. Only tiles that matter are
spread over the cluster, where each is solved by itself: as a Z-function does
from a boundary, it tells how far the words go on matching those one period
later, both ways. What a tile finds ends at its edges, so the pieces then meet
by document and period and are stitched into whole runs.

Copies of a text share one key, so their tiles are solved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.slots import roughly_in, without
from tidewater.workspace import materialized, ship_with_udfs

ship_with_udfs(__name__)

RUNS = "ARRAY<STRUCT<start: BIGINT, period: BIGINT, length: BIGINT>>"
LEAST_WORDS, LEAST_PERIODS = 6, 4
_TILE_WORDS = 1024
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _prime_factors(n: int) -> list[int]:
    factors, p = [], 2
    while p * p <= n:
        if n % p == 0:
            factors.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return [*factors, n] if n > 1 else factors


def _recurring(names: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """The boundaries whose words recur within the octave's periods, and the smallest period of each.

    ``names`` numbers the windows of 2 x ``octave`` words, equal ones alike. Boundaries that recur sooner belong
    to a smaller octave and are left out.
    """
    rows = -(-(len(names) - octave) // octave)
    later = np.full(rows * octave, -1)
    later[: len(names) - octave] = names[octave:]
    same = later.reshape(rows, octave) == names[: rows * octave : octave, None]
    at = np.flatnonzero(same.any(axis=1))
    periods = octave + same[at].argmax(axis=1)
    at = at * octave
    sooner = np.zeros(len(at), bool)
    for period in np.unique(periods):
        of = np.flatnonzero(periods == period)
        for factor in _prime_factors(int(period)):
            sooner[of] |= names[at[of] + period // factor] == names[at[of]]
    return at[~sooner], periods[~sooner]


def tiles(text: str | None) -> Iterator[tuple[int, int, bytes]]:
    """The tiles of ``text`` that matter: a period, the tile's first word, and its words as 32-bit numbers."""
    words = (text or "").encode("utf-8").split()
    if len(words) < LEAST_WORDS:
        return
    names = codes = pd.factorize(np.array(words, dtype=object))[0]
    octave = 1
    while LEAST_PERIODS * octave <= len(codes):
        names = pd.factorize(names[:-octave] * len(codes) + names[octave:])[0]  # windows twice as long
        if names.max() + 1 == len(names):
            return  # no window recurs, so no longer one does
        at, periods = _recurring(names, octave)
        tile = at // max(_TILE_WORDS, 8 * octave)
        order = np.lexsort((at, periods, tile))
        at, periods, tile = at[order], periods[order], tile[order]
        ends = np.flatnonzero(np.append((tile[1:] != tile[:-1]) | (periods[1:] != periods[:-1]), True)) if len(at) else at
        for first, last in zip(np.append(0, ends[:-1] + 1), ends, strict=False):
            start, period = max(0, int(at[first]) - octave), int(periods[first])
            yield period, start, codes[start : at[last] + 3 * octave + period].astype(np.int32).tobytes()
        octave *= 2
        names = names[: len(codes) - octave + 1]


def matches(period: int, words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``words`` that equal the words ``period`` later and have no smaller period.

    Only those of at least twice the octave's first period are given.
    """
    same = (words[:-period] == words[period:]).view(np.int8)
    edges = np.flatnonzero(np.diff(same, prepend=0, append=0))
    found = []
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if high - low >= 2 << period.bit_length() - 1:
            block = words[low : low + period]
            if not any((block[period // f :] == block[: -(period // f)]).all() for f in _prime_factors(period)):
                found.append((low, high))
    return found


def _text_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def runs_by_text(texts: DataFrame) -> DataFrame:
    """``key`` (SHA-256) and ``runs`` of each distinct text of ``texts`` (text) that has runs.

    Runs have at least six words and four periods; they are as long as they can be and in order of ``start`` and
    ``period``. Words are what white space (ASCII) separates, counted from 0.
    """

    @F.pandas_udf("ARRAY<STRUCT<period: BIGINT, start: BIGINT, words: BINARY>>")
    def tiled(column: pd.Series) -> pd.Series:
        return column.map(lambda t: [{"period": p, "start": s, "words": w} for p, s, w in tiles(t)])

    @F.pandas_udf("ARRAY<STRUCT<low: BIGINT, high: BIGINT>>")
    def matched(periods: pd.Series, starts: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"low": start + low, "high": start + high} for low, high in matches(period, np.frombuffer(w, np.int32))]
                for period, start, w in zip(periods, starts, words, strict=True)
            ]
        )

    cut = texts.select(_text_key(F.col("text")).alias("key"), F.inline(tiled("text")))
    spread = cut.groupBy("key", "period", "start").agg(F.any_value("words").alias("words"))
    pieces = spread.select("key", "period", F.inline(matched("period", "start", "words")))
    in_order = Window.partitionBy("key", "period").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("starts", F.when(F.col("low") <= reached, 0).otherwise(1))
    stitched = pieces.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = stitched.groupBy("key", "period", "run").agg(F.min("low").alias("start"), F.max("high").alias("high"))
    whole = whole.withColumn("length", F.col("high") - F.col("start") + F.col("period"))
    whole = whole.where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))
    return whole.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """The words of ``text`` but for those from each of ``starts`` to before the end beside it, with single spaces."""
    words = text.encode("utf-8").split()
    kept = np.ones(len(words), bool)
    for start, end in zip(starts, ends, strict=True):
        kept[start:end] = False
    return b" ".join(w for w, k in zip(words, kept.tolist(), strict=True) if k).decode("utf-8")


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of each ``text``, and ``collapsed``, the text with each run cut to one period.

    Columns of these names are replaced, all others pass through, repeated rows too. A null or empty text has no
    runs and collapses to an empty text. Only texts that have runs are shuffled to bring both together.
    """

    @F.pandas_udf("string")
    def collapsed(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([collapse(*x) for x in zip(texts, starts, ends, strict=True)], dtype=object)

    found = materialized(runs_by_text(docs.select("text")), "periodic-runs")
    rows = docs.select(F.struct("*").alias("doc"), _text_key(F.col("text")).alias("key"))
    plain = F.btrim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), _WHITE_SPACE, " "))
    without_runs = without(rows, found, "key").select("doc", F.array().cast(RUNS).alias("runs"), plain.alias("collapsed"))
    repeats = F.transform("runs", lambda r: r["start"] + r["period"]), F.transform("runs", lambda r: r["start"] + r["length"])
    with_runs = roughly_in(rows, found, "key").join(found, "key").select("doc", "runs", collapsed("doc.text", *repeats).alias("collapsed"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")]
    return without_runs.unionByName(with_runs).select(*own, "runs", "collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of runs, its longest run, and digests of all runs and of
    the collapsed text.

    Of runs of equal length the first one counts, and of those the one of the smallest period. Without a run its
    columns are null.
    """
    found = with_periodic_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.expr("1000 * best.length DIV -best.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
