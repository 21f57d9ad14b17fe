"""Change-request jobs: review bundles, ignore decisions and repository reports.

A review bundle is the text a reviewer (or a review model) reads for one change
request: the diffs of its files in listing order, skipping files the
repository's ignore rules exclude, replacing over-long patches with a note, and
cut off once a character budget is spent. ``bundle_change_files`` builds the
bundles of all changes at once; the other jobs report on the same inputs.

``change_files`` may list a row twice; every job counts a (change_id, position)
once. Copies are collapsed on narrow columns (ids, names, lengths), so patch
texts are not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.bundles import ITEM_LIMIT, block_length, block_text, body_length, pack_bundles
from tidewater.operators.components import components
from tidewater.operators.ignore_rules import matching_lines, normalized_path, pattern_lines, with_ignore_rule
from tidewater.operators.quantiles import exact_median
from tidewater.sources.tables import read_table
from tidewater.workspace import broadcast_if_small, materialized

# change_requests rows that may be broadcast to the file side; more use a shuffle join.
MAX_BROADCAST_CHANGES = 2_000_000

MICROS_PER_HOUR = 3_600_000_000


def file_entries(change_files: DataFrame) -> DataFrame:
    """One row per (change_id, position): filename, additions, deletions and patch length."""
    return change_files.groupBy("change_id", "position", "filename").agg(
        F.max("additions").alias("additions"),
        F.max("deletions").alias("deletions"),
        F.max(body_length(F.col("patch"))).alias("patch_len"),
    )


def with_change(files: DataFrame, change_requests: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """``files`` with the named ``change_requests`` columns of their change; ``how`` as in a join."""
    changes = broadcast_if_small(change_requests.select("change_id", *columns), MAX_BROADCAST_CHANGES)
    return files.join(changes, "change_id", how)


def flagged_files(
    spark: SparkSession, tables_dir: str, extra: list[str] | None = None, how: str = "inner"
) -> DataFrame:
    """Distinct file rows with their repo, ``rule``, ``rule_line`` and ``ignored``."""
    files = with_change(
        file_entries(read_table(spark, tables_dir, "change_files")),
        read_table(spark, tables_dir, "change_requests"),
        ["repo", *(extra or [])],
        how,
    )
    return with_ignore_rule(files, "filename", "repo", read_table(spark, tables_dir, "ignore_rules"))


def path_ignore_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per changed file: whether review skips it, and the pattern that decided.

    A file whose change is unknown has no repository rules, only the built-in patterns.
    """
    return flagged_files(spark, tables_dir, how="left").select(
        F.col("change_id").cast("long"), F.col("position").cast("int"), "filename", "ignored", "rule"
    )


def bundle_change_files(
    spark: SparkSession, tables_dir: str, item_limit: int = ITEM_LIMIT, budget: int = 150_000
) -> DataFrame:
    """``change_id, bundle, truncated``: the review text of every change request.

    Block lengths come from patch lengths, so deciding what is kept moves no
    patch text; the kept blocks are then joined to their texts, which are
    built (and over-long patches replaced) before the shuffle.
    """
    entries = flagged_files(spark, tables_dir).select(
        "change_id",
        "position",
        block_length(F.col("filename"), F.col("patch_len"), item_limit).alias("length"),
        "ignored",
    )
    blocks = read_table(spark, tables_dir, "change_files").select(
        "change_id", "position", block_text(F.col("filename"), F.col("patch"), item_limit).alias("block")
    )
    return pack_bundles(entries, blocks, "change_id", "position", budget).select(
        F.col("change_id").cast("long"), "bundle", "truncated"
    )


def bundle_named_texts(
    texts: DataFrame,
    group: str = "group",
    position: str = "position",
    name: str = "name",
    body: str = "body",
    item_limit: int = ITEM_LIMIT,
    budget: int = 150_000,
) -> DataFrame:
    """``group, bundle, truncated`` for any table of named texts, with the built-in ignore patterns only.

    The same packing as the change bundles: items in ``position`` order per
    ``group``, ``name`` in the header and ``body`` as the patch. A null group
    is a group of its own.
    """
    flagged = with_ignore_rule(texts.select(group, position, name, body), name)
    entries = flagged.select(
        group,
        position,
        block_length(F.col(name), body_length(F.col(body)), item_limit).alias("length"),
        "ignored",
    )
    blocks = texts.select(group, position, block_text(F.col(name), F.col(body), item_limit).alias("block"))
    return pack_bundles(entries, blocks, group, position, budget)


def change_size_summary(spark: SparkSession, tables_dir: str, item_limit: int = ITEM_LIMIT) -> DataFrame:
    """Per change request: files, lines added and removed, and files review skips or omits."""
    per_change = (
        flagged_files(spark, tables_dir)
        .groupBy("change_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("additions").alias("additions"),
            F.sum("deletions").alias("deletions"),
            F.count_if(F.col("ignored")).alias("ignored_files"),
            F.count_if(F.col("patch_len") == 0).alias("no_patch"),
            F.count_if(F.col("patch_len") > item_limit).alias("oversized"),
        )
    )
    changes = read_table(spark, tables_dir, "change_requests").select("change_id", "repo", "number", "state")
    out = changes.join(per_change, "change_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        F.col("change_id").cast("long"),
        "repo",
        F.col("number").cast("int"),
        "state",
        *[
            F.coalesce(F.col(c).cast("long"), zero).alias(c)
            for c in ("files", "additions", "deletions", "ignored_files", "no_patch", "oversized")
        ],
    )


def patch_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated additions and deletions of each file against the +/- lines of its patch.

    Lines are counted with one regex pass over the patch inside the JVM; the
    counts (not the patches) are what copies are collapsed on.
    """
    files = read_table(spark, tables_dir, "change_files").where(F.length("patch") > 0)
    counted = files.select(
        F.col("change_id").cast("long").alias("change_id"),
        F.col("position").cast("int").alias("position"),
        F.col("additions").cast("int").alias("additions"),
        F.col("deletions").cast("int").alias("deletions"),
        F.regexp_count(F.col("patch"), F.lit(r"(?dm)^\+")).cast("long").alias("patch_added"),
        F.regexp_count(F.col("patch"), F.lit(r"(?dm)^-")).cast("long").alias("patch_removed"),
    ).dropDuplicates(["change_id", "position"])
    return counted.withColumn(
        "consistent",
        (F.col("patch_added") == F.col("additions")) & (F.col("patch_removed") == F.col("deletions")),
    )


def file_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (repo, filename): changes touching it, merged ones, lines changed, last change time.

    Aggregated first per (repo, filename, change) and then per file, both
    partially on the map side, so a hot file does not gather its rows in one task.
    """
    files = with_change(
        file_entries(read_table(spark, tables_dir, "change_files")),
        read_table(spark, tables_dir, "change_requests"),
        ["repo", "state", "created_at"],
    )
    per_change = files.groupBy("repo", "filename", "change_id").agg(
        F.sum("additions").alias("additions"),
        F.sum("deletions").alias("deletions"),
        F.max(F.col("state") == "merged").alias("merged"),
        F.max("created_at").alias("created_at"),
    )
    return per_change.groupBy("repo", "filename").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("merged")).alias("merged_changes"),
        F.sum("additions").cast("long").alias("additions"),
        F.sum("deletions").cast("long").alias("deletions"),
        F.max("created_at").alias("last_changed"),
    )


def cochange_file_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of files changed together; each labelled by its smallest filename.

    Each file is linked with the smallest file of every change it is in, so a
    change with many files adds one link per file, not one per pair.
    """
    files = materialized(
        with_change(
            read_table(spark, tables_dir, "change_files").select("change_id", "filename").distinct(),
            read_table(spark, tables_dir, "change_requests"),
            ["repo"],
        ).select("change_id", F.struct("repo", "filename").alias("file")),
        "changed-files",
    )
    smallest = files.groupBy("change_id").agg(F.min("file").alias("b"))
    roots = components(files.join(smallest, "change_id").select(F.col("file").alias("a"), "b"))
    labels = materialized(
        files.select("file").distinct().join(roots, F.col("file") == F.col("node"), "left").select(
            "file.repo", "file.filename", F.coalesce("root.filename", "file.filename").alias("component")
        ),
        "file-components",
    )
    sizes = labels.groupBy("repo", "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["repo", "component"]).select("repo", "filename", "component", "size")


def suggest_reviewers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` reviewers for each open change: the authors with most merged changes in its folders.

    An author scores one point for each merged change in each folder that the open change touches. Changes
    that touch the same folders share one ranking, so a folder that most changes touch is ranked once.

    Most authors of a folder are never scored: the totals of each folder's best authors give a score to beat,
    and whoever reaches it in n folders has at least an n-th of it in one of them.
    """
    folder = F.regexp_extract("filename", r"(?s)^(.*)/", 1)
    folders = read_table(spark, tables_dir, "change_files").select("change_id", folder.alias("folder")).distinct()
    changes = read_table(spark, tables_dir, "change_requests").select("change_id", "repo", "author", "state").distinct()
    touched = materialized(changes.where("state IN ('merged', 'open')").join(folders, "change_id"), "touched-folders")
    merged = touched.where("state = 'merged' AND author IS NOT NULL").groupBy("repo", "folder", F.col("author").alias("reviewer"))
    experience = materialized(merged.agg(F.count("*").alias("merged")), "experience")
    opened = touched.where("state = 'open'").groupBy("change_id", "repo", "author").agg(
        F.array_sort(F.collect_set("folder")).alias("folders")
    )
    # A set of folders is named by the first change that touches it.
    places = materialized(opened.groupBy("repo", "folders").agg(F.min("change_id").alias("place")), "folder-sets")
    listed = places.select("repo", "place", F.size("folders").alias("n"), F.explode("folders").alias("folder"))

    def best_first(*group: str, by: str = "score") -> Column:
        return F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(by), "reviewer"))

    def scored(authors: DataFrame) -> DataFrame:
        """The best of ``authors`` (repo, place, reviewer); one more than needed, as the change's own author drops out."""
        each = authors.distinct().join(listed, ["repo", "place"]).join(experience, ["repo", "folder", "reviewer"])
        totals = each.groupBy("repo", "place", "reviewer").agg(F.sum("merged").alias("score"))
        return totals.withColumn("place_rank", best_first("repo", "place")).where(F.col("place_rank") <= k + 1)

    leaders = experience.withColumn("lead", best_first("repo", "folder", by="merged")).where(F.col("lead") <= k + 1)
    leading = scored(listed.join(leaders, ["repo", "folder"]).select("repo", "place", "reviewer"))
    to_beat = materialized(leading.where(F.col("place_rank") == k + 1).select("repo", "place", F.col("score").alias("least")), "scores-to-beat")
    limits = listed.join(to_beat, ["repo", "place"], "left").withColumn("least", F.coalesce("least", F.lit(0)))
    able = limits.join(experience, ["repo", "folder"]).where(F.col("merged") * F.col("n") >= F.col("least"))
    best = scored(able.select("repo", "place", "reviewer")).join(places, ["repo", "place"])
    others = opened.join(best, ["repo", "folders"]).where(~F.col("author").eqNullSafe(F.col("reviewer")))
    ranked = others.withColumn("rank", best_first("change_id")).where(F.col("rank") <= k)
    return ranked.select("change_id", "rank", "reviewer", "score")


def ignore_rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ignore-file pattern: changed files it matches, and files it decides.

    A rule with zero matches is dead. Matches are found per file with one
    filter over the repository's pattern array and counted with map-side
    pre-aggregation.
    """
    rules = read_table(spark, tables_dir, "ignore_rules")
    files = with_change(
        file_entries(read_table(spark, tables_dir, "change_files")),
        read_table(spark, tables_dir, "change_requests"),
        ["repo"],
    )
    flagged = with_ignore_rule(files, "filename", "repo", rules, keep_patterns=True)
    path = normalized_path(F.col("filename"))
    matches = (
        flagged.select("repo", F.explode(matching_lines(path, F.col("_patterns"))).alias("line_no"))
        .groupBy("repo", "line_no")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    decisive = (
        flagged.where(F.col("rule_line").isNotNull())
        .groupBy("repo", F.col("rule_line").alias("line_no"))
        .agg(F.count(F.lit(1)).alias("decisive"))
    )
    lines = pattern_lines(rules).select("repo", "line_no", "pattern")
    zero = F.lit(0).cast("long")
    return (
        lines.join(matches, ["repo", "line_no"], "left")
        .join(decisive, ["repo", "line_no"], "left")
        .select(
            "repo",
            F.col("line_no").cast("int"),
            "pattern",
            F.coalesce(F.col("matches"), zero).alias("matches"),
            F.coalesce(F.col("decisive"), zero).alias("decisive"),
        )
    )


def merge_time_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: change requests, merged and open ones, median and longest hours to merge."""
    changes = read_table(spark, tables_dir, "change_requests")
    hours = F.when(
        (F.col("state") == "merged") & F.col("merged_at").isNotNull(),
        (F.unix_micros("merged_at") - F.unix_micros("created_at")) / F.lit(MICROS_PER_HOUR),
    )
    timed = changes.select("repo", "state", hours.alias("hours"))
    counts = timed.groupBy("repo").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_if(F.col("state") == "open").alias("open"),
        F.max("hours").alias("max_hours"),
    )
    medians = exact_median(timed, "repo", "hours", bucket_width=1.0 / 60)
    return counts.join(medians, "repo", "left").select(
        "repo",
        "changes",
        "merged",
        "open",
        F.col("median").cast("double").alias("median_hours"),
        F.col("max_hours").cast("double"),
    )


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: change requests by state, files, lines added and removed, repositories."""
    per_change = (
        file_entries(read_table(spark, tables_dir, "change_files"))
        .groupBy("change_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("additions").alias("additions"),
            F.sum("deletions").alias("deletions"),
        )
    )
    changes = read_table(spark, tables_dir, "change_requests").select("change_id", "author", "state", "repo")
    joined = changes.join(per_change, "change_id", "left")
    zero = F.lit(0).cast("long")
    return joined.groupBy("author").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_if(F.col("state") == "closed").alias("closed"),
        F.count_if(F.col("state") == "open").alias("open"),
        F.coalesce(F.sum("files").cast("long"), zero).alias("files"),
        F.coalesce(F.sum("additions").cast("long"), zero).alias("additions"),
        F.coalesce(F.sum("deletions").cast("long"), zero).alias("deletions"),
        F.countDistinct("repo").alias("repos"),
    )


# DuckDB: +/- line counts of each distinct non-empty patch, split at line feeds.
PATCH_LINE_CHECK_SQL = r"""
WITH f AS (
  SELECT DISTINCT change_id, position, additions, deletions, patch FROM change_files
  WHERE patch IS NOT NULL AND length(patch) > 0
), c AS (
  SELECT change_id, position, additions, deletions,
    (SELECT count(*) FROM unnest(string_split(patch, chr(10))) t(l) WHERE l LIKE '+%') AS patch_added,
    (SELECT count(*) FROM unnest(string_split(patch, chr(10))) t(l) WHERE l LIKE '-%') AS patch_removed
  FROM f
)
SELECT change_id, position, additions, deletions, patch_added, patch_removed,
  patch_added = additions AND patch_removed = deletions AS consistent
FROM c
"""

# DuckDB: per (repo, filename) over distinct file rows joined to their change.
FILE_CHANGE_FREQUENCY_SQL = """
WITH f AS (SELECT DISTINCT change_id, position, filename, additions, deletions FROM change_files)
SELECT r.repo, f.filename, count(DISTINCT f.change_id) AS changes,
  count(DISTINCT CASE WHEN r.state = 'merged' THEN f.change_id END) AS merged_changes,
  sum(f.additions) AS additions, sum(f.deletions) AS deletions, max(r.created_at) AS last_changed
FROM f JOIN change_requests r USING (change_id)
GROUP BY r.repo, f.filename
"""

# DuckDB: merge counts and hours to merge per repository.
MERGE_TIME_BY_REPO_SQL = """
WITH t AS (
  SELECT repo, state,
    CASE WHEN state = 'merged' AND merged_at IS NOT NULL
      THEN (epoch_us(merged_at) - epoch_us(created_at)) / 3600000000.0 END AS hours
  FROM change_requests
)
SELECT repo, count(*) AS changes, count(*) FILTER (WHERE state = 'merged') AS merged,
  count(*) FILTER (WHERE state = 'open') AS open,
  median(hours) AS median_hours, max(hours) AS max_hours
FROM t GROUP BY repo
"""

# DuckDB: per author over change requests and their distinct file rows.
AUTHOR_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT change_id, position, additions, deletions FROM change_files),
pc AS (SELECT change_id, count(*) AS files, sum(additions) AS additions, sum(deletions) AS deletions
       FROM f GROUP BY change_id)
SELECT r.author, count(*) AS changes,
  count(*) FILTER (WHERE r.state = 'merged') AS merged,
  count(*) FILTER (WHERE r.state = 'closed') AS closed,
  count(*) FILTER (WHERE r.state = 'open') AS open,
  coalesce(sum(pc.files), 0) AS files, coalesce(sum(pc.additions), 0) AS additions,
  coalesce(sum(pc.deletions), 0) AS deletions, count(DISTINCT r.repo) AS repos
FROM change_requests r LEFT JOIN pc USING (change_id)
GROUP BY r.author
"""
