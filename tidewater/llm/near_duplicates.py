"""Near duplicates by Order MinHash and alignment.

A text is seen as the sequence of its 5-word shingles, each labelled with how
often it has occurred before. An Order MinHash sketch hashes all of them, takes
the three smallest and keeps them in text order, so two texts share a sketch
only if they have the same shingles in the same order: the chance follows their
edit similarity. Texts that share one of 24 sketches are candidates; they are
aligned word by word within the band that the required similarity leaves, and
are near duplicates if at least 0.8 of the longer text's words line up.

Texts under one sketch are first compared with the first and the last of them,
which joins a family of copies with as many comparisons as it has texts. What
is then still in different classes is compared pair by pair. Texts that quote
one long passage share sketches in crowds without being copies. A crowd is
compared where its texts lie together, each pair under the first sketch it
shares: texts are aligned only if they have enough words in common and no link
has joined their classes yet. So no class is lost, and only links that join
classes are handed on, not pairs with their texts. The comparisons themselves
still grow with the square of a crowd. Classes are the connected components of
the confirmed links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.row_ids import with_row_ids
from tidewater.llm.words import fold
from tidewater.operators.components import components
from tidewater.operators.slots import roughly_in, without
from tidewater.sources.tables import read_table
from tidewater.workspace import materialized, ship_with_udfs

ship_with_udfs(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
PICKED = 3
#: More texts than this under one sketch, if not all of one class, are compared where they lie together.
CROWD = 8
#: About so many texts of a crowd are held at a time, twice.
CROWD_PART = 1_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on all bits before."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class OrderMinHash:
    """Sketches texts; holds the random multipliers and the powers for hashing spans of a text."""

    def __init__(self, sketches: int = SKETCHES, picked: int = PICKED, shingle_words: int = SHINGLE_WORDS) -> None:
        self.picked, self.shingle_words = picked, shingle_words
        self.factors = _mixed(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def _grow(self, n: int) -> None:
        size = max(n, 2 * len(self.powers), 1 << 14)
        steps = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        for s in steps:
            s[0] = 1
        self.powers, self.inverse = (np.multiply.accumulate(s) for s in steps)

    def shingles(self, folded: bytes) -> np.ndarray:
        """Hashes of the shingles of words with single spaces between, in order; repeats differ by occurrence."""
        text = np.frombuffer(folded, np.uint8)
        if len(text) >= len(self.powers):
            self._grow(len(text) + 1)
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.powers[: len(text)], out=total[1:])
        gaps = np.flatnonzero(text == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(text))
        k = min(self.shingle_words, len(starts))
        starts, ends = starts[: len(starts) - k + 1], ends[k - 1 :]
        hashes = _mixed((total[ends] - total[starts]) * self.inverse[starts])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        same = np.append(False, ranked[1:] == ranked[:-1])
        if same.any():
            places = np.arange(len(ranked))
            first = np.maximum.accumulate(np.where(same, 0, places))
            hashes[order] = _mixed(ranked + (places - first).astype(np.uint64) * np.uint64(_BASE))
        return hashes

    def sketch(self, folded: bytes) -> np.ndarray:
        """One number per sketch; texts agree on it if their smallest shingles are equal and in equal order."""
        hashes = self.shingles(folded)
        picked = min(self.picked, len(hashes))
        out = np.empty(len(self.factors), np.uint64)
        rows = max(1, 4_000_000 // len(hashes))  # bounds the table of products for very long texts
        for i in range(0, len(out), rows):
            ranks = hashes[None, :] * self.factors[i : i + rows, None]
            every = np.arange(len(ranks))
            places = np.empty((len(ranks), picked), np.int64)
            for j in range(picked):
                places[:, j] = ranks.argmin(axis=1)
                ranks[every, places[:, j]] = np.uint64(0xFFFFFFFFFFFFFFFF)
            places.sort(axis=1)
            key = self.factors[i : i + rows].copy()
            for j in range(picked):
                key = _mixed(key * np.uint64(_BASE) + hashes[places[:, j]])
            out[i : i + rows] = key
        return out.view(np.int64)


def aligned_share(a: list[bytes], b: list[bytes], least: float = SIMILARITY) -> float:
    """Share of the longer word sequence that lines up with the other, in order; 0.0 if below ``least``.

    A share of ``least`` leaves few words unmatched, so no word can line up further off its own place than
    that. Only matches within this band are looked at, all words of ``b`` at once as bits of a number.
    """
    longer = max(len(a), len(b))
    if not longer:
        return 1.0
    if min(len(a), len(b)) < least * longer:
        return 0.0
    head, tail, most = 0, 0, min(len(a), len(b))
    while head < most and a[head] == b[head]:
        head += 1
    while tail < most - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    common = head + tail
    if a and b:
        band = int((1 - least) * longer) + 1
        places: dict[bytes, int] = {}
        for j, word in enumerate(b):
            places[word] = places.get(word, 0) | 1 << j
        full = (1 << len(b)) - 1
        window, rest = (1 << 2 * band + 1) - 1, full
        for i, word in enumerate(a):
            match = places.get(word, 0)
            if match:
                match &= window << i - band if i >= band else window >> band - i
                step = rest & match
                rest = (rest + step | rest - step) & full
        common += len(b) - rest.bit_count()
    share = common / longer
    return share if share >= least else 0.0


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (doc_id, text): the smallest id of its class.

    Texts with the same words are duplicates whatever their case and punctuation. A text without words, null
    counting as empty, is a duplicate only of identical texts. Texts of fewer than five words are one
    shingle. Rows that repeat an id count as further copies of it; a null id stays a class of its own.
    """

    @F.pandas_udf("digest STRING, sketches ARRAY<BIGINT>, words INT")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashing = OrderMinHash()
        for texts in batches:
            folded = [b" ".join(fold(t).split()) for t in texts]
            whole = [f or b"\n" + (t or "").encode("utf-8") for f, t in zip(folded, texts, strict=True)]
            yield pd.DataFrame(
                {
                    "digest": [blake2b(w, digest_size=16).hexdigest() for w in whole],
                    "sketches": [hashing.sketch(f) if f else None for f in folded],
                    "words": [len(f.split()) for f in folded],
                }
            )

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = materialized(texts.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*"), "sketches")
    firsts = materialized(
        sketches.groupBy("digest").agg(F.min(F.struct("doc_id", "sketches", "words")).alias("f")).select("digest", "f.*"),
        "distinct-texts",
    )
    buckets = firsts.select(F.col("doc_id").alias("a"), F.explode("sketches").alias("sketch"))
    ends = materialized(
        buckets.groupBy("sketch").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high"), "bucket-ends"
    )
    # The last text is compared with all but the first, whose own comparisons cover it.
    others = F.when(F.col("a") == F.col("low"), F.array()).when(F.col("a") == F.col("high"), F.array("low"))
    pairs = materialized(
        buckets.join(ends, "sketch").select("a", F.explode(others.otherwise(F.array("low", "high"))).alias("b")).distinct(),
        "candidates",
    )
    links = materialized(_confirmed(texts, pairs, least), "links-to-ends")
    roots = components(links)
    between = buckets.join(ends, "sketch").where("a <> low AND a <> high").select("sketch", "a")
    more = materialized(_links_between_classes(between, firsts, texts, roots, least), "links-between-classes")
    if not more.isEmpty():
        roots = components(links.unionByName(more))
    classes = materialized(
        firsts.join(roots, firsts["doc_id"] == roots["node"], "left").select(
            "digest", F.coalesce("root", "doc_id").alias("class_id")
        ),
        "classes",
    )
    marked = sketches.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")
    return marked.unionByName(docs.where("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id")))


def _links_between_classes(buckets: DataFrame, firsts: DataFrame, texts: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all classes of ``roots`` between which two texts under one sketch of ``buckets`` line up."""
    classed = buckets.join(roots.withColumnRenamed("node", "a"), "a", "left")
    mixed = materialized(classed.select("sketch", "a", F.coalesce("root", "a").alias("class")), "texts-by-sketch")
    sizes = mixed.groupBy("sketch").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    sizes = materialized(sizes.where("low < high").select("sketch", "n"), "sketches-of-many-classes")
    crowded = sizes.where(F.col("n") > CROWD)
    pairs = materialized(_pairs(mixed.join(sizes.where(F.col("n") <= CROWD), "sketch", "left_semi"), firsts, least), "candidates-apart")
    links = _confirmed(texts, pairs, least)
    if crowded.isEmpty():
        return links
    return links.unionByName(_links_in_crowds(mixed.join(crowded, "sketch", "left_semi"), firsts, texts, least))


def word_bag(words: list[bytes]) -> np.ndarray:
    """How many of ``words`` fall into each of a number of slots, a power of two that is at least their number."""
    slots = max(256, 1 << len(words).bit_length())
    return np.bincount([crc32(w) & slots - 1 for w in words], minlength=slots).astype("<u4")


def joining_links(
    texts: list[bytes], classes: np.ndarray, may_meet: Callable[[int, np.ndarray], np.ndarray], least: float = SIMILARITY
) -> Iterator[tuple[int, int]]:
    """Places (i, j) of ``texts`` that line up: enough of them to join all ``classes`` that have such a pair.

    ``may_meet`` tells which of the places given to it are to be compared with one place. Common words are
    counted by slots first. Slots never hide a common word, so every pair with a share of ``least`` is aligned
    unless other links have joined its classes before; the likeliest pairs come first.
    """
    bags = [word_bag(t.split()) for t in texts]
    slots = min(map(len, bags))
    table = np.stack([b.reshape(-1, slots).sum(axis=0) for b in bags])
    words = table.sum(axis=1).astype(np.int64)
    table = table.astype(np.uint8 if table.max() < 256 else np.uint32)
    classes = np.unique(classes, return_inverse=True)[1]
    for i in range(len(texts) - 1):
        fitting = np.minimum(words[i], words[i + 1 :]) >= least * np.maximum(words[i], words[i + 1 :])
        others = i + 1 + np.flatnonzero(fitting & (classes[i + 1 :] != classes[i]))
        others = others[may_meet(i, others)]
        shares = np.minimum(table[i], table[others]).sum(axis=1, dtype=np.int64) / np.maximum(words[i], words[others])
        for k in np.argsort(-shares, kind="stable")[: np.count_nonzero(shares >= least)]:
            j = others[k]
            if classes[i] != classes[j] and aligned_share(texts[i].split(), texts[j].split(), least):
                classes[classes == classes[j]] = classes[i]
                yield i, j


def _links_in_crowds(mixed: DataFrame, firsts: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all classes of ``mixed`` (sketch, a, class) between which two texts under one sketch line up.

    Texts are put into bands by length, so that fitting ones are in the same or in neighbouring bands. Two
    neighbouring bands are compared together, in parts of bounded size that are paired with each other.
    """

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        sketch, upper = rows["sketch"].iloc[0], rows["upper"].iloc[0]
        sketches, bands, parts = np.stack(rows["sketches"]), rows["band"].to_numpy(), rows["part"].to_numpy()
        one_part = rows["low"].iloc[0] == rows["high"].iloc[0]

        def may_meet(i: int, others: np.ndarray) -> np.ndarray:
            """Whether the pair belongs here: it meets in other parts, bands and sketches too."""
            first_shared = sketches[i][(sketches[others] == sketches[i]).argmax(axis=1)]
            here = (first_shared == sketch) & (np.maximum(bands[others], bands[i]) == upper)
            return here if one_part else here & (parts[others] != parts[i])

        links = list(joining_links([fold(t) for t in rows["text"]], rows["class"].to_numpy(), may_meet, least))
        ids = rows["a"].to_numpy()
        return pd.DataFrame({"a": ids[[i for i, _ in links]], "b": ids[[j for _, j in links]]})

    involved = roughly_in(texts, mixed.select(F.col("a").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    band = F.floor(F.log(F.greatest("words", F.lit(1))) / (1e-9 - float(np.log(least))))
    sketched = firsts.select(F.col("doc_id").alias("a"), "sketches", band.alias("band"))
    placed = mixed.join(sketched, "a").withColumn("upper", F.explode(F.array("band", F.col("band") + 1)))
    placed = materialized(placed, "crowds")
    ends = F.max("band").alias("band"), F.min("class").alias("low"), F.max("class").alias("high")
    sizes = placed.groupBy("sketch", "upper").agg(F.count("*").alias("n"), *ends)
    sizes = sizes.where("band = upper AND low < high").select("sketch", "upper", F.ceil(F.col("n") / CROWD_PART).alias("parts"))
    dealt = placed.join(sizes, ["sketch", "upper"]).withColumn("part", F.pmod(F.xxhash64("a"), "parts"))
    dealt = dealt.join(involved.select(F.col("doc_id").alias("a"), "text"), "a")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    kind = mixed.schema["a"].dataType.simpleString()
    return dealt.groupBy("sketch", "upper", "low", "high").applyInPandas(linked, f"a {kind}, b {kind}")


def _pairs(mixed: DataFrame, firsts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of texts of ``mixed`` (sketch, a, class) with one sketch, different classes and fitting lengths."""
    first = mixed.join(firsts.select(F.col("doc_id").alias("a"), "words"), "a")
    second = first.select("sketch", *(F.col(c).alias(f"{c}_b") for c in ("a", "class", "words")))
    fitting = F.least("words", "words_b") >= F.lit(least) * F.greatest("words", "words_b")
    return first.join(second, "sketch").where(fitting & F.expr("class < class_b")).select("a", F.col("a_b").alias("b")).distinct()


def _confirmed(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts line up. The join on ``b``, which may be in many pairs, comes last."""

    @F.pandas_udf("boolean")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series([aligned_share(fold(x).split(), fold(y).split(), least) > 0 for x, y in zip(a, b, strict=True)], dtype=bool)

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    involved = materialized(roughly_in(texts, ids, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    first = involved.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = involved.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    with_text = materialized(pairs.join(first, "a"), "candidates-with-text")
    return with_text.join(second, "b").where(alike("text_a", "text_b")).select("a", "b")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document is the one that stands for it."""
    classes = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate class, one with the smallest id, with the columns as they were.

    Rows are told apart by a number of their own, so ids may be repeated or shared by texts. Rows with a
    null id all stay.
    """
    rows = with_row_ids(docs)
    named = rows.where("doc.doc_id IS NOT NULL").select("doc.doc_id", "doc.text", "row")
    classes = near_duplicate_classes(named.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    members = materialized(named.select("row", "doc_id").join(classes, "row"), "class-members")
    firsts = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    dropped = materialized(members.select("row").join(firsts, "row", "left_anti"), "dropped")
    return without(rows, dropped, "row").select("doc.*")
