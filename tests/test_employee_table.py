"""The stored employee table and reviewer suggestions, on small made-up inputs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tidewater.plans.change_review import suggest_reviewers
from tidewater.plans.employee_table import load_export, stored_employees, update_employee_table

COLUMNS = "employee_id BIGINT, first_name STRING, last_name STRING, email STRING, department STRING, salary INT, hire_date STRING, source_file STRING"


def rows_of(spark, source, day, people):
    rows = [(i, name, "l", None, "d", pay, "2020-01-02", source) for i, name, pay in people]
    return spark.createDataFrame(rows, COLUMNS).withColumn("exported_at", F.lit(day).cast("timestamp"))


def test_loads_report_what_they_changed(spark, tmp_dir):
    first = rows_of(spark, "b.csv", "2025-01-01", [(1, "ann", 5), (2, "bob", None), (2, "bob", None)])
    second = rows_of(spark, "a.csv", "2025-02-01", [(2, "bob", 6), (3, "cid", 7)])
    third = rows_of(spark, "c.csv", "2025-03-01", [(1, "ann", 5)])
    first.union(second).union(third).write.parquet(f"{tmp_dir}/employee_rows.parquet")
    got = {tuple(r) for r in update_employee_table(spark, tmp_dir).collect()}
    assert got == {("b.csv", 2, 0, 0, 2), ("a.csv", 1, 1, 0, 3), ("c.csv", 0, 0, 1, 3)}
    table = f"{tmp_dir}/table"
    load_export(spark, first, table)
    assert tuple(load_export(spark, first, table)) == (0, 0, 2, 2)
    load_export(spark, second, table)
    assert {(r.employee_id, r.salary) for r in stored_employees(spark, table).collect()} == {(1, 5), (2, 6), (3, 7)}


def test_reviewers_are_the_most_active_in_the_folders(spark, tmp_dir):
    changes = [(1, "r", "ann", "merged"), (2, "r", "bob", "merged"), (3, "r", "bob", "open"), (4, "r", "cid", "open"),
               (5, "other", "dan", "merged"), (6, "r", "eve", "open"), (7, "r", "bob", "merged"), (8, "r", "abe", "merged")]
    files = [(1, "x/a"), (1, "x/b"), (1, "y/c"), (2, "x/a"), (2, "x/a"), (3, "x/z"), (3, "top"), (4, "x/1"), (4, "y/2"),
             (5, "x/a"), (6, "x/deep/a"), (7, "x/q"), (8, "y/r")]
    spark.createDataFrame(changes, "change_id BIGINT, repo STRING, author STRING, state STRING").write.parquet(f"{tmp_dir}/change_requests.parquet")
    spark.createDataFrame(files, "change_id BIGINT, filename STRING").write.parquet(f"{tmp_dir}/change_files.parquet")
    got = sorted(tuple(r) for r in suggest_reviewers(spark, tmp_dir).collect())
    assert got == [(3, 1, "ann", 1), (4, 1, "ann", 2), (4, 2, "bob", 2), (4, 3, "abe", 1)]


def test_reviewers_equal_a_count_over_all_authors(spark, tmp_dir):
    draw = random.Random(5)
    changes = [(i, draw.choice("rs"), f"a{int(draw.paretovariate(0.7)) % 40}", draw.choice(["merged", "merged", "open"])) for i in range(600)]
    folders = {i: set(draw.choices("abcdefgh", k=draw.randrange(1, 6))) for i, *_ in changes}
    spark.createDataFrame(changes, "change_id BIGINT, repo STRING, author STRING, state STRING").write.parquet(f"{tmp_dir}/change_requests.parquet")
    files = [(i, f"{f}/x") for i, own in folders.items() for f in own]
    spark.createDataFrame(files, "change_id BIGINT, filename STRING").write.parquet(f"{tmp_dir}/change_files.parquet")
    merged = Counter((repo, f, author) for i, repo, author, state in changes if state == "merged" for f in folders[i])
    want = []
    for i, repo, author, state in changes:
        if state == "open":
            scores = Counter()
            for (r, f, a), n in merged.items():
                if r == repo and f in folders[i] and a != author:
                    scores[a] += n
            best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]
            want += [(i, rank, a, n) for rank, (a, n) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in suggest_reviewers(spark, tmp_dir).collect()) == sorted(want)
