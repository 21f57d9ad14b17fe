"""Erasing one person's records from an archive of broker records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.ingestion import archive_of
from tidewater.sources.topics import archive_reader
from tidewater.workspace import fresh_dir


def belongs_to(user_id: int) -> Column:
    """Whether a record names the user: as its key, or as a ``user_id`` anywhere in its payload.

    The payload is searched as written, byte by byte, so damaged and nested JSON and quoted ids count too.
    """
    named = rf"""("user_id"|'user_id')[ \t\n\r]*:[ \t\n\r]*["']?{user_id}(?![0-9])"""
    in_value = F.decode("value", "ISO-8859-1").rlike(named)  # one character per byte
    in_key = F.col("key") == F.lit(str(user_id)).cast("binary")
    return F.coalesce(in_key, F.lit(False)) | F.coalesce(in_value, F.lit(False))


def erase_user(spark: SparkSession, archive_path: str, user_id: int, cleaned_path: str) -> DataFrame:
    """Replace the stored copy at ``cleaned_path`` with the records of ``archive_path`` that are not the user's.

    All other records stay as they are, repeats and offsets included. The two paths must differ: a failed
    run then leaves the archive whole. Returns the cleaned copy.
    """
    if archive_path.rstrip("/") == cleaned_path.rstrip("/"):
        raise ValueError("the cleaned copy needs a path of its own")
    archive_reader(spark, archive_path).where(~belongs_to(user_id)).write.mode("overwrite").parquet(cleaned_path)
    return archive_reader(spark, cleaned_path)


def erase_user_from_archive(spark: SparkSession, tables_dir: str, user_id: int = 4242) -> DataFrame:
    """Erase a user from a copy of the message archive and return what is left."""
    return erase_user(spark, archive_of(tables_dir), user_id, fresh_dir(spark, "cleaned-archive"))
