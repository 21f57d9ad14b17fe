"""Words as the text operators see them, and sampling of labelled documents.

A word is a run of ASCII letters, digits and any characters beyond ASCII.
Only A-Z are lower-cased, so the folding never changes the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def fold(text: str | None) -> bytes:
    """The UTF-8 bytes of ``text`` with A-Z lower-cased and each other ASCII character a space; null is empty."""
    return (text or "").encode("utf-8").translate(_FOLD)


def drawn(share: float, *keys: str) -> Column:
    """True for about ``share`` of the distinct values of ``keys``, the same ones on every run.

    The hash is compared at 40 bits, so that a few thousand rows can be drawn from any number of them.
    """
    return F.pmod(F.xxhash64(*keys, F.lit(7)), F.lit(1 << 40)) < int(share * (1 << 40))


def text_sample(docs: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """A random sample of ``docs`` (doc_id, text) without null texts: whole texts, about ``max_rows`` of them
    with ``max_chars`` characters at most.

    Rows are drawn by id and text together, so of a large group of copies only the same share is taken.
    """
    texts = docs.where("text IS NOT NULL")
    n, chars = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    return texts.where(drawn(min(1.0, max_rows / max(n, 1), max_chars / max(chars, 1)), "doc_id", "text"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of a random sample of the labelled documents, for fitting a classifier.

    The sample is drawn by a hash of ``doc_id``, so it is the same on every run. Its share is chosen so that
    about ``max_rows`` documents with ``max_chars`` characters are taken at most, which bounds what one
    process must hold; smaller inputs are taken whole. Rows without a text or label are left out.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    sizes = texts.select("doc_id", F.length("text").alias("n")).join(marked, "doc_id")
    n, chars = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = min(1.0, max_rows / max(n, 1), max_chars / max(chars, 1))
    some = drawn(share, "doc_id")
    return texts.where(some).join(marked.where(some), "doc_id").select("text", "label")
