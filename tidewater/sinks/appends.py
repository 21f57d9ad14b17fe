"""Appending batches of messages to a topic archive, each batch exactly once.

Every batch has a folder of its own in the archive. Before it is written, a
commit log in the archive reserves its offsets, so a batch that failed half-way
gets the same ones when it is written again, and batches from different jobs
never share any. A batch whose folder is complete is left as it is.

The log is a folder of empty files, one per batch, whose names say everything:
the end of the batch's offsets, its number of messages, and its name. Its own
name starts with an underscore, so readers of the archive pass over it. One
writer at a time may append to an archive.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sinks.guards import path_exists
from tidewater.workspace import materialized

LOG_FOLDER = "_appends"
_ENTRY = re.compile(r"(\d{19})-(\d+)-(.+)")


def _log_entries(spark: SparkSession, archive_path: str) -> list[tuple[int, int, str]]:
    """End offset, number of messages and name of every batch in the archive's log."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive_path}/{LOG_FOLDER}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = (_ENTRY.fullmatch(f.getPath().getName()) for f in files.listStatus(folder))
    return [(int(m[1]), int(m[2]), m[3]) for m in found if m]


def _reserve(spark: SparkSession, archive_path: str, batch: str, count: int) -> int:
    """The first offset of ``batch``: the one in the log, or else the next one free, which is then logged."""
    entries = _log_entries(spark, archive_path)
    for end, logged, name in entries:
        if (logged, name) == (count, batch):
            return end - count
    if entries:
        first = max(end for end, _, _ in entries)
    else:
        first = _after_stored_offsets(spark, archive_path)
    entry = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive_path}/{LOG_FOLDER}/{first + count:019d}-{count}-{batch}")
    entry.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(entry, False).close()
    return first


def _after_stored_offsets(spark: SparkSession, archive_path: str) -> int:
    """One more than the highest offset of an archive that has no log yet, 0 if there is no archive."""
    if not path_exists(spark, archive_path):
        return 0
    stored = spark.read.schema("offset BIGINT").option("recursiveFileLookup", "true").parquet(archive_path)
    highest = stored.agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def _numbered(written: DataFrame, first: int) -> DataFrame:
    """``written``, read straight from Parquet files, with ``offset`` counting its rows from ``first`` without gaps.

    A row's place in its file and the sizes of the files before it give the number, so no message is shuffled.
    """
    rows = written.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    sizes = written.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", (F.coalesce(before, F.lit(0)) + first).alias("start"))
    return rows.join(F.broadcast(starts), "file").select("value", (F.col("start") + F.col("row")).alias("offset"))


def append_once(values: DataFrame, archive_path: str, topic: str, partitions: int, batch: str) -> bool:
    """Append one keyless message per row of ``values`` (column ``value``) to the archive, under the name ``batch``.

    Returns False, adding nothing, if the archive already holds a complete batch of that name. Messages are dealt
    over ``partitions`` in turn; no two of an archive share an offset.
    """
    spark, archive_path, batch = values.sparkSession, archive_path.rstrip("/"), quote(batch, safe="")
    target = f"{archive_path}/append={batch}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return False
    written = materialized(values.select(F.col("value").cast("binary").alias("value")), "messages")
    first = _reserve(spark, archive_path, batch, written.count())
    envelope = _numbered(written, first).select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.pmod("offset", F.lit(partitions)).cast("int").alias("partition"),
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("overwrite").parquet(target)
    return True
