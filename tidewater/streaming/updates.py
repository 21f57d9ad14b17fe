"""An update log: the sink of streaming aggregations in update mode.

Each micro-batch writes the groups whose aggregate changed into its own
``batch=<id>`` folder, replacing that folder, so a batch run again after a
failure writes the same rows once. The current table is the row of the
highest batch per key.

So that reading does not grow with the age of the stream, the log sums itself
up: once the batches since the last snapshot hold as many bytes as it does, the
current table is written as the next snapshot. Readers take the last complete
snapshot and the batches after it, at most about twice the current table, and
all snapshots together take no more room than twice the batches. Older batches
are never read again; they stay as history until somebody removes them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.guards import path_exists

BATCH_COLUMN = "batch"
#: A folder that readers of the log's folder pass over; each snapshot is named after the last batch in it.
SNAPSHOTS = "_snapshots"
#: The log looks every so many batches whether a snapshot is due.
SNAPSHOT_EVERY = 10


class UpdateLog:
    """``foreachBatch`` function writing each batch's updated rows under ``path``.

    Snapshots are written if the ``keys`` of the rows are given.
    """

    def __init__(self, path: str, keys: Sequence[str] = (), every: int = SNAPSHOT_EVERY) -> None:
        self.path, self.keys, self.every = path.rstrip("/"), tuple(keys), every

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        updated.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")
        if not self.keys:
            return
        snapshot, batches = _to_read(spark, self.path)
        if not batches or len(batches) % self.every:
            return
        logged = _size(spark, [f"{self.path}/{BATCH_COLUMN}={b}" for b in batches])
        if snapshot is None or logged >= _size(spark, [f"{self.path}/{SNAPSHOTS}/{snapshot}"]):
            current = latest_rows(spark, self.path, self.keys, updated.schema)
            current.write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOTS}/{batches[-1]}")


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _size(spark: SparkSession, folders: list[str]) -> int:
    """Bytes in all files of ``folders``."""
    return sum(files.getContentSummary(path).getLength() for path, files in (_hadoop_path(spark, f) for f in folders))


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers in the names of the folders of ``folder`` that fit the pattern ``name``, in order."""
    path, files = _hadoop_path(spark, folder)
    if not files.exists(path):
        return []
    found = (re.fullmatch(name, f.getPath().getName()) for f in files.listStatus(path))
    return sorted(int(m[1]) for m in found if m)


def _to_read(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """The last complete snapshot of the log, None if there is none, and the batches after it."""
    snapshots = reversed(_numbers(spark, f"{path}/{SNAPSHOTS}", r"(\d+)"))
    snapshot = next((s for s in snapshots if path_exists(spark, f"{path}/{SNAPSHOTS}/{s}/_SUCCESS")), None)
    batches = _numbers(spark, path, rf"{BATCH_COLUMN}=(\d+)")
    return snapshot, [b for b in batches if snapshot is None or b > snapshot]


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str | T.StructType) -> DataFrame:
    """The current value of every key of the update log at ``path``; no rows if nothing was logged.

    ``schema`` is that of the logged rows; keys may be null, a null key being one group. Old versions of a
    key are dropped map-side before the shuffle.
    """
    path = path.rstrip("/")
    rows = spark.createDataFrame([], schema)
    snapshot, batches = _to_read(spark, path)
    parts = [rows.withColumn(BATCH_COLUMN, F.lit(0).cast("long"))]
    if batches:
        logged = spark.read.schema(T.StructType([*rows.schema, T.StructField(BATCH_COLUMN, T.LongType())]))
        parts.append(logged.option("basePath", path).parquet(*(f"{path}/{BATCH_COLUMN}={b}" for b in batches)))
    if snapshot is not None:
        stored = spark.read.schema(rows.schema).parquet(f"{path}/{SNAPSHOTS}/{snapshot}")
        parts.append(stored.withColumn(BATCH_COLUMN, F.lit(snapshot).cast("long")))
    log = reduce(DataFrame.unionByName, parts[1:] or parts)
    values = [c for c in rows.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
