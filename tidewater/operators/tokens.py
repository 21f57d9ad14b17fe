"""Tokenising and counting steps over DataFrames of text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import TOKEN_SEPARATORS, split_tokens


def token_array(text: Column, pattern: str = TOKEN_SEPARATORS, keep_empty: bool = False) -> Column:
    """Tokens of ``text`` in order, as an array; empty pieces dropped unless ``keep_empty``."""
    pieces = split_tokens(text, pattern)
    return pieces if keep_empty else F.filter(pieces, lambda t: t != "")


def explode_tokens(
    lines: DataFrame,
    text_col: str = "value",
    pattern: str = TOKEN_SEPARATORS,
    keep_empty: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per token occurrence, column ``word``, plus the ``carry`` columns of its line.

    Split and explode stay inside one whole-stage-codegen span; the empty-token
    filter runs after the explode so it is codegen'd too.
    """
    words = lines.select(*carry, F.explode(split_tokens(F.col(text_col), pattern)).alias("word"))
    return words if keep_empty else words.where(F.col("word") != "")


def count_tokens(
    lines: DataFrame,
    text_col: str = "value",
    pattern: str = TOKEN_SEPARATORS,
    keep_empty: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Exact token frequencies ``(*by, word, count)``.

    A partial (map-side) count runs before the shuffle on the key, so a very
    frequent token costs one row per task in the exchange, not one per use.
    """
    words = explode_tokens(lines, text_col, pattern, keep_empty, carry=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def bigrams(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per adjacent token pair within a line: ``first``, ``second``."""
    toks = token_array(F.col(text_col))
    pairs = F.arrays_zip(
        F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))).alias("first"),
        F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))).alias("second"),
    )
    return lines.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
