import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import corpus


CASES = [
    ("word_count", None, corpus.WORD_COUNT_SQL),
    ("top_words", corpus.top_words, corpus.TOP_WORDS_SQL),
    ("word_count_per_file", corpus.word_count_per_file, corpus.WORD_COUNT_PER_FILE_SQL),
    ("bigram_counts", corpus.bigram_counts, corpus.BIGRAM_COUNTS_SQL),
    ("inverted_index", corpus.inverted_index, corpus.INVERTED_INDEX_SQL),
    ("duplicate_lines", corpus.duplicate_lines, corpus.DUPLICATE_LINES_SQL),
    ("corpus_file_stats", corpus.corpus_file_stats, corpus.CORPUS_FILE_STATS_SQL),
    ("tf_idf_top_terms", corpus.tf_idf_top_terms, corpus.TF_IDF_TOP_TERMS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_duckdb(spark, sf_dir, odd_dir, duckdb_rows, norm, name, fn, sql, which):
    tables = sf_dir if which == "sf" else odd_dir
    if fn is None:
        got = corpus.count_tokens(corpus.corpus_lines(spark, tables))
    else:
        got = fn(spark, tables)
    expected = duckdb_rows(tables, sql, ["text_lines"])
    assert norm(got.collect()) == norm(expected)


def test_word_count_job_reads_files_and_writes_csv(spark, tmp_dir):
    # Made-up lines covering blank lines, tabs, vertical tab, no-break space, CRLF and a backslash-s.
    text = "Hello, world  hello\n\n\tit's\x0bthe end \r\nthe\\s end\n"
    src = os.path.join(tmp_dir, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write(text)
    out = os.path.join(tmp_dir, "out")
    got = {r["word"]: r["count"] for r in corpus.word_count_job(spark, src, out).collect()}
    assert got == {"Hello,": 1, "world": 1, "hello": 1, "it's": 1, "the end": 1, "the\\s": 1, "end": 1}
    assert any(name.endswith(".csv") for name in os.listdir(out))
    # A second run replaces the folder instead of appending.
    again = corpus.word_count_job(spark, src, out)
    assert again.count() == len(got)


def test_word_count_as_written_counts_pieces(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("a b\n\nx\\sy\\sss\nA b\na b\r\n")
    got = {r["word"]: r["count"] for r in corpus.word_count_job(spark, src, os.path.join(tmp_dir, "o"), as_written=True).collect()}
    # Pieces: "a b" twice (CR stripped), "" from the blank line and the cut at the end, x, y, "A b".
    assert got == {"a b": 2, "": 2, "x": 1, "y": 1, "A b": 1}


def test_counts_sum_to_token_total(spark, sf_dir):
    lines = corpus.corpus_lines(spark, sf_dir)
    total = corpus.count_tokens(lines).agg(F.sum("count")).first()[0]
    approx = corpus.distinct_words_approx(spark, sf_dir).first()
    exact_distinct = corpus.count_tokens(lines).count()
    assert approx["tokens"] == total
    assert abs(approx["distinct_approx"] - exact_distinct) <= 0.02 * exact_distinct


def test_counts_do_not_depend_on_partitioning(spark, sf_dir):
    lines = corpus.corpus_lines(spark, sf_dir)
    a = corpus.count_tokens(lines).collect()
    b = corpus.count_tokens(lines.repartition(17)).collect()
    assert sorted(a) == sorted(b)
