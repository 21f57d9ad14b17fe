"""Decide, for every changed path, which ignore rule applies to it.

The ignore files are a small table. Each line is cleaned and translated to a
Java regex once (a Python helper over that small table only); the patterns of
a repository are gathered into one ordered array, broadcast behind a size
check, and evaluated per path inside the JVM with Spark's higher-order
functions. The big side is never exploded by patterns and never shuffled for
this step.

The rule of a path is the last pattern, in list order, that matches it: the
repository's own lines in line order, then the built-in extension patterns.
A path is ignored when that rule exists and is not a negation (``!``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.gitignore import (
    BUILTIN_PATTERNS,
    NORMALIZE_PREFIX_REGEX,
    clean_line,
    safe_pattern_regex,
)
from tidewater.workspace import broadcast_if_small, ship_with_udfs

ship_with_udfs(__name__)

# Repositories whose pattern arrays may be broadcast; more fall back to a shuffle join.
MAX_BROADCAST_REPOS = 200_000

CLEANED_TYPE = StructType([StructField("pattern", StringType()), StructField("regex", StringType())])
PATTERN_TYPE = "struct<line_no:int,pattern:string,regex:string>"


def _clean_batch(lines: pd.Series) -> pd.DataFrame:
    patterns = [clean_line(v) for v in lines]
    return pd.DataFrame({"pattern": patterns, "regex": [safe_pattern_regex(p) for p in patterns]})


def pattern_lines(ignore_rules: DataFrame) -> DataFrame:
    """One row per pattern line of the ignore files: ``repo, line_no, pattern, regex``.

    ``pattern`` is the stripped line; blank lines and comments are dropped. A
    negation keeps its ``!`` in ``pattern``; ``regex`` matches the pattern
    without it, and is null for a line the gitignore rules reject.
    """
    cleaned = F.pandas_udf(_clean_batch, CLEANED_TYPE)(F.col("line"))
    rows = ignore_rules.select("repo", "line_no", cleaned.alias("c")).dropDuplicates(["repo", "line_no"])
    return rows.where(F.col("c.pattern").isNotNull()).select(
        "repo", "line_no", F.col("c.pattern").alias("pattern"), F.col("c.regex").alias("regex")
    )


def repo_pattern_arrays(ignore_rules: DataFrame) -> DataFrame:
    """``repo, patterns``: each repository's valid patterns as an array in line order."""
    valid = pattern_lines(ignore_rules).where(F.col("regex").isNotNull())
    return valid.groupBy("repo").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "pattern", "regex"))).alias("patterns")
    )


def normalized_path(path: Column) -> Column:
    """The path as the matcher sees it: one leading ``/`` or ``./`` removed."""
    return F.regexp_replace(path, NORMALIZE_PREFIX_REGEX, "")


def builtin_rule(path: Column, patterns: tuple[str, ...] = BUILTIN_PATTERNS) -> Column:
    """The last built-in pattern matching ``path``, or null.

    The regexes are literals, so Spark compiles each once per task.
    """
    rule = F.lit(None).cast("string")
    for p in patterns:
        rule = F.when(F.regexp_like(path, F.lit(safe_pattern_regex(p))), F.lit(p)).otherwise(rule)
    return rule


def last_match(path: Column, patterns: Column) -> Column:
    """The last struct of ``patterns`` whose regex matches ``path``, or null."""
    return F.aggregate(
        patterns,
        F.lit(None).cast(PATTERN_TYPE),
        lambda acc, p: F.when(F.regexp_like(path, p["regex"]), p).otherwise(acc),
    )


def with_repo_patterns(files: DataFrame, repo_col: str, ignore_rules: DataFrame) -> DataFrame:
    """``files`` with a ``_patterns`` column: its repository's pattern array (empty if none)."""
    arrays = broadcast_if_small(
        repo_pattern_arrays(ignore_rules).withColumnRenamed("repo", "_repo"), MAX_BROADCAST_REPOS
    )
    joined = files.join(arrays, files[repo_col] == arrays["_repo"], "left").drop("_repo")
    return joined.withColumn(
        "_patterns", F.coalesce(F.col("patterns"), F.array().cast(f"array<{PATTERN_TYPE}>"))
    ).drop("patterns")


def with_ignore_rule(
    files: DataFrame,
    path_col: str,
    repo_col: str | None = None,
    ignore_rules: DataFrame | None = None,
    keep_patterns: bool = False,
) -> DataFrame:
    """``files`` with ``rule`` (the deciding pattern or null), ``rule_line`` and ``ignored``.

    ``rule_line`` is the repository line number of the rule, null when a
    built-in pattern decides or nothing matches. Without ``ignore_rules`` only
    the built-in patterns apply. ``keep_patterns`` keeps the repository's
    pattern array as ``_patterns`` for callers that also need every match.
    """
    path = normalized_path(F.col(path_col))
    builtin = builtin_rule(path)
    if ignore_rules is None:
        out = files.withColumn("rule", builtin).withColumn("rule_line", F.lit(None).cast("int"))
    else:
        with_arrays = with_repo_patterns(files, repo_col, ignore_rules)
        own = last_match(path, F.col("_patterns"))
        out = (
            with_arrays.withColumn("_own", own)
            .withColumn("rule", F.coalesce(builtin, F.col("_own.pattern")))
            .withColumn("rule_line", F.when(builtin.isNull(), F.col("_own.line_no")))
            .drop("_own")
        )
        if not keep_patterns:
            out = out.drop("_patterns")
    return out.withColumn("ignored", F.col("rule").isNotNull() & ~F.col("rule").startswith("!"))


def matching_lines(path: Column, patterns: Column) -> Column:
    """Line numbers of every pattern in ``patterns`` whose regex matches ``path``."""
    return F.transform(F.filter(patterns, lambda p: F.regexp_like(path, p["regex"])), lambda p: p["line_no"])
