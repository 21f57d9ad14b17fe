"""Text-corpus jobs: word counts, line counts as the original script wrote them,
and the reports built on token counts (top words, bigrams, inverted index, tf-idf,
duplicate lines, per-file audit).

Tokens are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Case, accents and punctuation are
kept. Every job reads whole lines; nothing is sampled or cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import BACKSLASH_S_RUN, code_points, is_blank, strip_one_cr
from tidewater.operators.tokens import bigrams, count_tokens, explode_tokens, token_array
from tidewater.sinks.files import write_csv
from tidewater.sources.files import read_csv, read_lines
from tidewater.sources.tables import read_table
from tidewater.workspace import materialized

COUNT_SCHEMA = "word STRING, count BIGINT"


def word_count_job(
    spark: SparkSession,
    text_paths: str | Sequence[str],
    output_dir: str,
    as_written: bool = False,
) -> DataFrame:
    """Count tokens of the text files at ``text_paths`` and replace ``output_dir`` with headed CSV.

    ``as_written`` reproduces the original script exactly: its pattern reaches
    the regex engine as a backslash followed by one or more letters s, and
    empty pieces are kept, so it mostly counts identical lines. Returns the
    counts read back from the CSV.
    """
    lines = read_lines(spark, text_paths)
    if as_written:
        counts = count_tokens(lines, pattern=BACKSLASH_S_RUN, keep_empty=True)
    else:
        counts = count_tokens(lines)
    write_csv(counts, output_dir)
    return read_csv(spark, output_dir, schema=COUNT_SCHEMA, exact=True)


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``text_lines`` table: one row per line with its file name and line number."""
    return read_table(spark, tables_dir, "text_lines")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties to the smaller word; ranks 1 to ``k``.

    The limit is the report itself. Spark plans it as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its best ``k`` and only those
    reach the final merge.
    """
    counts = count_tokens(corpus_lines(spark, tables_dir))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate vocabulary size (HyperLogLog++) with the exact token total, in one pass.

    ``rsd`` 0.005 keeps the estimate well within 2% of the exact count; each
    task ships one fixed-size sketch instead of its distinct words.
    """
    words = explode_tokens(corpus_lines(spark, tables_dir))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_approx"),
        F.count(F.lit(1)).alias("tokens"),
    )


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token frequencies per file: ``file_name, word, count``."""
    return count_tokens(corpus_lines(spark, tables_dir), by=("file_name",))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of adjacent token pairs within a line; pairs never span lines."""
    pairs = bigrams(corpus_lines(spark, tables_dir))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token: the sorted files that contain it, their number, and its total count.

    Counts are first combined per (word, file), so the second aggregation sees
    one row per file a word occurs in, not one per occurrence.
    """
    per_file = word_count_per_file(spark, tables_dir)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("count").alias("count"),
        F.array_sort(F.collect_list("file_name")).alias("files"),
    )


def tf_idf_top_terms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words of each file with the highest tf-idf, ties to the smaller word.

    tf = count in file / tokens in file; idf = ln(N / df) with N the files that
    have tokens. File totals and document frequencies are aggregated (map-side
    combined) and joined back rather than computed with windows, so a very large
    file is never summed in one task. The per-file top-k is a ``row_number``
    filter, which Spark turns into a partial top-k before the shuffle.
    """
    per_file = materialized(word_count_per_file(spark, tables_dir), "words-per-file")
    file_tokens = per_file.groupBy("file_name").agg(F.sum("count").alias("file_tokens"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = file_tokens.count()
    scored = (
        per_file.join(file_tokens, "file_name")
        .join(doc_freq, "word")
        .select(
            "file_name",
            "word",
            (
                (F.col("count") / F.col("file_tokens"))
                * F.log(F.lit(float(max(n_files, 1))) / F.col("df"))
            ).alias("score"),
        )
    )
    by_file = Window.partitionBy("file_name").orderBy(F.col("score").desc(), F.col("word").asc())
    return (
        scored.withColumn("rank", F.row_number().over(by_file).cast("int"))
        .where(F.col("rank") <= k)
        .select("file_name", "rank", "word", "score")
    )


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that occur more than once, with where they first occur.

    One trailing carriage return is removed before comparing. The first
    occurrence is the smallest (file_name, line_no), found with a combinable
    ``min`` over a struct, so no group is ever sorted or collected.
    """
    lines = corpus_lines(spark, tables_dir).where(~is_blank(F.col("value")))
    keyed = lines.select(
        strip_one_cr(F.col("value")).alias("value"),
        "file_name",
        F.struct("file_name", "line_no").alias("at"),
    )
    grouped = keyed.groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("file_name").alias("files"),
        F.min("at").alias("first"),
    )
    return grouped.where(F.col("occurrences") > 1).select(
        "value",
        "occurrences",
        "files",
        F.col("first.file_name").alias("first_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and longest line in code points."""
    lines = corpus_lines(spark, tables_dir)
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_blank(F.col("value")), 1).otherwise(0)).cast("long").alias("blank_lines"),
        F.sum(F.size(token_array(F.col("value")))).cast("long").alias("tokens"),
        F.max(code_points(strip_one_cr(F.col("value")))).cast("long").alias("max_line_chars"),
    )
    distinct = (
        explode_tokens(lines, carry=("file_name",))
        .groupBy("file_name")
        .agg(F.countDistinct("word").alias("distinct_tokens"))
    )
    return per_line.join(distinct, "file_name", "left").select(
        "file_name",
        "lines",
        "blank_lines",
        "tokens",
        F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"),
        "max_line_chars",
    )


# DuckDB statements of the same results over the ``text_lines`` table, used as
# independent checks. RE2's \s is ASCII-only, so Unicode white space is spelt out.
_TOKENS = r"""(SELECT file_name, line_no, unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word
               FROM text_lines)"""
_UNICODE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM {_TOKENS} WHERE word <> '' GROUP BY word
"""

LINE_COUNT_AS_WRITTEN_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(regexp_replace(value, '\r$', ''), '\\s+')) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, count(*) AS count FROM {_TOKENS} WHERE word <> '' GROUP BY file_name, word
"""

BIGRAM_COUNTS_SQL = r"""
WITH t AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks FROM text_lines
), p AS (
  SELECT toks[i] AS first, toks[i + 1] AS second
  FROM t, range(1, len(toks)) r(i)
)
SELECT first, second, count(*) AS count FROM p GROUP BY first, second
"""

INVERTED_INDEX_SQL = f"""
SELECT word, count(*) AS file_count, sum(c)::BIGINT AS count, list_sort(list(file_name)) AS files
FROM (SELECT word, file_name, count(*) AS c FROM {_TOKENS} WHERE word <> '' GROUP BY word, file_name)
GROUP BY word
"""

DUPLICATE_LINES_SQL = f"""
WITH l AS (
  SELECT regexp_replace(value, '\\r$', '') AS value, file_name, line_no FROM text_lines
  WHERE NOT regexp_full_match(value, '{_UNICODE_SPACE}*')
)
SELECT value, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM l GROUP BY value HAVING count(*) > 1
"""

CORPUS_FILE_STATS_SQL = f"""
WITH l AS (
  SELECT file_name, value,
         len(list_filter(regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '')) AS n
  FROM text_lines
), d AS (
  SELECT file_name, count(DISTINCT word) AS distinct_tokens FROM {_TOKENS} WHERE word <> '' GROUP BY file_name
)
SELECT l.file_name, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '{_UNICODE_SPACE}*')) AS blank_lines,
       sum(n)::BIGINT AS tokens, coalesce(any_value(d.distinct_tokens), 0) AS distinct_tokens,
       max(length(regexp_replace(value, '\\r$', '')))::BIGINT AS max_line_chars
FROM l LEFT JOIN d USING (file_name) GROUP BY l.file_name
"""

TF_IDF_TOP_TERMS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_FILE_SQL}),
f AS (SELECT file_name, sum(count) AS total FROM c GROUP BY file_name),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
n AS (SELECT count(*) AS n FROM f),
s AS (
  SELECT c.file_name, c.word, (c.count / f.total) * ln(n.n / d.df) AS score
  FROM c JOIN f USING (file_name) JOIN d USING (word), n
),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM s)
SELECT file_name, CAST(rank AS INT) AS rank, word, score FROM r WHERE rank <= 5
"""
