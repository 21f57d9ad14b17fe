"""Find benchmark questions and answers inside training documents.

Every run of ten consecutive words of a benchmark item is a window; an item of
fewer words is one window itself. All windows go into one Aho-Corasick
automaton, which finds every occurrence of every window in a single pass over a
document. Both sides are folded to words with single spaces first, so case,
punctuation and line breaks do not hide a passage; hits are mapped back to
offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import fold
from tidewater.sources.tables import read_table
from tidewater.workspace import materialized, ship_with_udfs

ship_with_udfs(__name__)

WINDOW_WORDS = 10
#: Words of benchmark items in one automaton, which then takes about 200 MB; further items get passes of their own.
BLOCK_WORDS = 100_000
HITS = "n_words BIGINT, words ARRAY<STRUCT<first: INT, last: INT>>, spans ARRAY<STRUCT<start: INT, end: INT>>, items ARRAY<STRING>"
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def windows_of(text: str | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """The windows of an item: runs of ``size`` words, or all words if there are fewer; none without words."""
    words = fold(text).split()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def build_automaton(items: Sequence[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """The automaton over the windows of ``items`` (id, text); a window's value is its words and item ids.

    Windows are delimited by spaces on both sides, so that they only match whole words. An item without an
    id is found like any other but adds no id.
    """
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for window in windows_of(text, size):
            owners.setdefault(window, set()).update([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, len(window) + 2, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The number of words of ``text``, the hit runs of words (first and last, merged), and the items found."""
    words = fold(text).split()
    if not words or not len(automaton):
        return len(words), [], set()
    folded = f" {b' '.join(words).decode('latin-1')} "  # one character per byte
    runs, items, at, before = [], set(), 0, 0
    for end, (n, length, ids) in automaton.iter(folded):
        start = end - length + 1
        if start >= at:
            before += folded.count(" ", at, start)
            first = before
            at = start
        else:
            first = before - folded.count(" ", start, at)
        runs.append((first, first + n - 1))
        items.update(ids)
    return len(words), merge_runs(runs), items


def merge_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``runs`` of words (first and last) in order, with overlapping and adjoining ones joined."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def text_spans(text: str, runs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end (exclusive) in ``text`` of each run of words."""
    places = [m.span() for m in _WORD.finditer(text)] if runs else []
    return [(places[first][0], places[last][1]) for first, last in runs]


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``hits``: number of words, runs of hit words, their spans in ``text``, and the items found.

    ``items`` holds ``item_id`` and ``text``. Null or empty texts have no words and no hits; repeated rows
    get equal hits; other columns pass through, and a column ``hits`` is replaced. Items are taken in blocks
    of about ``block_words`` words, so that an automaton of bounded size serves benchmarks of any size; each
    further block is one more pass over the documents.
    """
    columns = [c for c in docs.columns if c != "hits"]
    found, passes = docs.select(*columns), 0
    for block in _blocks(items, block_words):
        if passes:
            found = materialized(found, "hits")
        found = found.withColumn("hits", _scanner(block, size)("text", *(["hits"] if passes else [])))
        passes += 1
    return found


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``block_words`` words, at least one block."""
    block: list[tuple[str | None, str | None]] = []
    words, given = 0, False
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        words += len(fold(row[1]).split())
        if words >= block_words:
            yield block
            block, words, given = [], 0, True
    if block or not given:
        yield block


def _scanner(block: list[tuple[str | None, str | None]], size: int):
    """The column function that scans texts for the items of ``block`` and adds the hits of earlier blocks."""

    def results(texts: pd.Series, earlier: list[dict] | None, automaton: ahocorasick.Automaton) -> pd.DataFrame:
        rows = []
        for i, text in enumerate(texts):
            n, runs, items = scan(text, automaton)
            if earlier is not None:
                old = earlier[i]
                items |= set(old["items"])
                runs = merge_runs([*runs, *((r["first"], r["last"]) for r in old["words"])])
            rows.append((n, runs, text_spans(text, runs) if runs else [], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "words", "spans", "items"])

    @F.pandas_udf(HITS)
    def first_pass(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(block, size)
        for texts in batches:
            yield results(texts, None, automaton)

    @F.pandas_udf(HITS)
    def later_pass(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(block, size)
        for texts, earlier in batches:
            yield results(texts, earlier.to_dict("records"), automaton)

    return lambda *columns: (first_pass if len(columns) == 1 else later_pass)(*columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_items(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "hits")
    return hits.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        (F.size("hits.words") > 0).alias("contaminated"),
    )


def hit_words():
    """Number of words inside hits, each counted once however many passages cover it."""
    return F.aggregate(
        "hits.words",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("to")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(r["first"] - 1, a["to"]))).alias("n"),
            F.greatest(a["to"], r["last"]).alias("to"),
        ),
        lambda a: a["n"],
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were."""
    whole = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_all"))
    found = find_items(whole, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits.words") == 0).select("_all.*")
