"""Phrase mining: word sequences that occur far more often together than apart.

Counting follows the stripes pattern. For every prefix a task keeps the words
that follow it with their counts, a stripe; the stripes of a prefix are then
added up word by word. One structure so gives the extensions of a phrase, the
count of every prefix, and the most frequent longer phrase that contains it.

Phrases grow by one word at a time. A phrase can only be frequent if both its
first and its last words are, so each pass counts the sequences whose parts
were frequent in the pass before. Which ones were is told by a bitmap of fixed
size; it lets a few others through, which their exact counts then sort out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table
from tidewater.workspace import materialized, ship_with_udfs

ship_with_udfs(__name__)

LONGEST = 4
STRIPES = "lang STRING, prefix STRING, slice INT, next ARRAY<STRING>, n ARRAY<INT>"
#: The bitmap of frequent phrases has this many bits: 8 MB, whatever the size of the corpus.
SLOT_BITS = 26
#: A prefix with at least this share of all words has its stripes cut into slices, which are added up apart.
HOT_SHARE, SLICES = 1 / 500, 256
_BLOCK_BYTES = 6_000_000
_WORD_GAP, _PIECE_END = 32, 10
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else _WORD_GAP if c == 9 else _PIECE_END if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _chained(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word each."""
    mixed = (hashes ^ words) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def _hashed(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def phrase_slots(langs: pd.Series, phrases: pd.Series) -> pd.Series:
    """The bit of each phrase in the bitmap of frequent phrases. All ``phrases`` have equally many words."""
    columns = zip(*(p.encode("utf-8").split(b" ") for p in phrases), strict=True)
    hashes = reduce(_chained, map(_hashed, map(list, columns)), _hashed([x.encode("utf-8") for x in langs]))
    return pd.Series((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))


def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in lower case with one kind of gap between words and one between pieces, cut between pieces."""
    text = b"\n".join(texts).translate(_FOLD)
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + _BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def stripes(block: bytes, lang: str, length: int, frequent: np.ndarray | None, hot: list[str]) -> pa.RecordBatch | None:
    """The stripes of one block of text: for each prefix of ``length`` - 1 words, the next words and their counts.

    Sequences with a part whose bit in ``frequent`` is not set are left out.
    """
    text = np.frombuffer(block, np.uint8)
    inside = (text != _WORD_GAP) & (text != _PIECE_END)
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < length:
        return None
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    codes, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    word_hashes = _hashed(known.to_pylist())
    piece = np.cumsum(text == _PIECE_END, dtype=np.int32)[starts]
    at = np.flatnonzero(piece[: len(piece) - length + 1] == piece[length - 1 :])
    if frequent is not None:
        hashes = np.full(len(codes) - length + 2, _hashed([lang.encode("utf-8")])[0])
        for i in range(length - 1):
            hashes = _chained(hashes, word_hashes[codes[i : len(codes) - length + 2 + i]])
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        often = (frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = at[often[at] & often[at + 1]]
    if not len(at):
        return None
    prefix = np.zeros(len(at), np.int64)
    for i in range(length - 1):
        prefix = pd.factorize(prefix * len(known) + codes[at + i])[0]
    pairs, first, counts = np.unique(prefix * len(known) + codes[at + length - 1], return_index=True, return_counts=True)
    prefix, following = pairs // len(known), pairs % len(known)
    heads = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
    names = pa.array([""] * len(heads), pa.binary())
    if length > 1:
        parts = [known.take(pa.array(codes[at[first[heads]] + i])) for i in range(length - 1)]
        names = pc.binary_join_element_wise(*parts, b" ")
    names = names.cast(pa.string())
    large = np.ones(1, bool) if length == 1 else pc.is_in(names, pa.array(hot, pa.string())).to_numpy(zero_copy_only=False)
    of = np.cumsum(np.append(False, prefix[1:] != prefix[:-1]))
    slices = np.where(large[of], word_hashes[following] % np.uint64(SLICES), 0).astype(np.int64)
    order = np.lexsort((slices, of))
    of, slices, following, counts = of[order], slices[order], following[order], counts[order]
    rows = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (slices[1:] != slices[:-1])))
    bounds = pa.array(np.append(rows, len(of)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(rows), pa.string()),
            names.take(pa.array(of[rows])),
            pa.array(slices[rows].astype(np.int32)),
            pa.ListArray.from_arrays(bounds, known.take(pa.array(following)).cast(pa.string())),
            pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32))),
        ],
        names=["lang", "prefix", "slice", "next", "n"],
    )


def _counts(texts: DataFrame, length: int, frequent: np.ndarray | None, hot: dict[str, list[str]]) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the sequences of ``length`` words in ``texts`` (lang, text) that ``frequent`` allows."""

    def striped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
                for block in _blocks(own.to_pylist()):
                    found = stripes(block, lang, length, frequent, hot.get(lang, []))
                    if found is not None:
                        yield found

    # The stripes of a prefix meet in one task, which adds them up without another shuffle.
    met = texts.mapInArrow(striped, STRIPES).repartition("lang", "prefix", "slice")
    entries = met.select("lang", "prefix", "slice", F.inline(F.arrays_zip("next", "n")))
    added = entries.groupBy("lang", "prefix", "slice", "next").agg(F.sum("n").alias("f"))
    return added.select("lang", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "f")


def _frequent_bits(phrases: DataFrame) -> np.ndarray:
    """The bitmap of ``phrases`` (lang, phrase), put together in blocks of 4 KB by Spark."""
    slot = F.pandas_udf(phrase_slots, "bigint")("lang", "phrase") + 1
    blocks = phrases.select(F.bitmap_bucket_number(slot).alias("block"), F.bitmap_bit_position(slot).alias("bit"))
    bits = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    for row in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        start = (row.block - 1) * len(row.bits)
        bits[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``length`` and ``f`` of all phrases with at least ``least`` occurrences, and ``lang`` with ``n``.

    ``n`` is the number of words in the language. A-Z count as a-z, a phrase lies between two of the marks
    ``. , ; : ! ?`` and line ends, and occurrences may overlap. A null text is empty; a null language is ``und``.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    often = F.when(F.col("f") >= least, F.col("phrase"))
    # The rare words of a language are added up in one row, whose phrase is null.
    words = _counts(texts, 1, None, {}).groupBy("lang", often.alias("phrase")).agg(F.sum("f").alias("f"))
    words = materialized(words, "frequent-words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    levels = [words.where("phrase IS NOT NULL")]
    for length in range(2, longest + 1):
        hot: dict[str, list[str]] = {}
        for row in levels[-1].where(F.col("f") >= n_words * HOT_SHARE).collect():  # 1 / HOT_SHARE rows at most
            hot.setdefault(row.lang, []).append(row.phrase)
        found = _counts(texts, length, _frequent_bits(levels[-1]), hot).where(F.col("f") >= least)
        levels.append(materialized(found, f"frequent-phrases-of-{length}"))
    numbered = [level.withColumn("length", F.lit(i + 1)) for i, level in enumerate(levels)]
    return reduce(DataFrame.unionByName, numbered), totals


def _words(phrase: str, count: Column) -> Column:
    """The first ``count`` words of ``phrase``, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language of ``docs`` (lang, text), best first from ``rank`` 1.

    ``a`` is a phrase's count, at least ``least``; ``l`` and ``r`` are those of its parts where it holds together
    worst, and ``score`` is 2,000,000 a / (l + r) there, rounded down. ``n`` is the number of words in the language.
    A phrase is left out if ``share`` percent of its occurrences lie within one longer phrase that is frequent too.
    """
    phrases, totals = frequent_phrases(docs, least)
    counts = phrases.select("lang", "phrase", "f")
    whole = phrases.where("length > 1").withColumnRenamed("f", "a")
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _words("phrase", F.col("cut")).alias("first"), _words("phrase", F.col("cut") - F.col("length")).alias("rest")
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", exact)
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("w"))
    # The most frequent longer phrase around a phrase is one word longer: any longer one holds such a phrase.
    around = phrases.where("length > 2").select(
        "lang", "f", F.explode(F.array(_words("phrase", F.col("length") - 1), _words("phrase", 1 - F.col("length")))).alias("phrase")
    )
    around = around.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = worst.select("lang", "phrase", "w.*").join(around, ["lang", "phrase"], "left")
    own = own.where(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {share} * CAST(a AS DECIMAL(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
