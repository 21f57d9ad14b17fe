"""The stored employee table: one HR export at a time is merged into it.

Each load writes the whole table as a new version beside the earlier ones, and
readers take the newest complete one. A load that fails changes nothing, and
earlier states stay readable until they are cleared away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.employees import COMPARED_FIELDS, EMPLOYEE_SCHEMA, employee_rows
from tidewater.sinks.guards import path_exists
from tidewater.workspace import fresh_dir


def _version(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/version={number}"


def newest_version(spark: SparkSession, table_dir: str) -> int:
    """Number of the newest complete version of the table; 0 if there is none."""
    number = 0
    while path_exists(spark, f"{_version(table_dir, number + 1)}/_SUCCESS"):
        number += 1
    return number


def stored_employees(spark: SparkSession, table_dir: str) -> DataFrame:
    """The employee table as of its last load; empty before the first."""
    number = newest_version(spark, table_dir)
    if number == 0:
        return spark.createDataFrame([], EMPLOYEE_SCHEMA)
    return spark.read.schema(EMPLOYEE_SCHEMA).parquet(_version(table_dir, number))


def load_export(spark: SparkSession, export: DataFrame, table_dir: str) -> Row:
    """Merge ``export`` (one row per employee, repeats allowed) into the table; nobody is deleted.

    Returns the number of employees ``inserted``, ``changed`` and ``unchanged`` by the load, and of all
    ``employees`` after it.
    """
    columns = [c.split()[0] for c in EMPLOYEE_SCHEMA.split(", ")]
    new = export.select(columns).dropDuplicates(["employee_id"]).withColumn("loaded", F.lit(True)).alias("new")
    old = stored_employees(spark, table_dir).withColumn("stored", F.lit(True)).alias("old")
    same = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in COMPARED_FIELDS))
    change = (
        F.when(F.col("loaded").isNull(), "kept").when(F.col("stored").isNull(), "inserted").when(same, "unchanged").otherwise("changed")
    )
    merged = new.join(old, F.col("new.employee_id").eqNullSafe(F.col("old.employee_id")), "full").select(
        *(F.when(F.col("loaded"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns),
        change.alias("change"),
    )
    path = _version(table_dir, newest_version(spark, table_dir) + 1)
    merged.write.mode("overwrite").parquet(path)
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "changed", "unchanged")]
    return spark.read.parquet(path).agg(*counts, F.count("*").alias("employees")).first()


def update_employee_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every export in turn, oldest first, into a new table, and report what each load changed."""
    rows = employee_rows(spark, tables_dir)
    exports = rows.groupBy("source_file").agg(F.max("exported_at").alias("at")).orderBy("at", "source_file").collect()
    table_dir = fresh_dir(spark, "employee-table")
    loads = [
        (e.source_file, *load_export(spark, rows.where(F.col("source_file").eqNullSafe(e.source_file)), table_dir))
        for e in exports
    ]
    return spark.createDataFrame(
        loads, "source_file STRING, inserted BIGINT, changed BIGINT, unchanged BIGINT, employees BIGINT"
    )
