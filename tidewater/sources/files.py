"""File sources: text lines, headed CSV and JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import strip_one_cr
from tidewater.sources.csv_records import csv_records

# CSV options that keep values exactly: no trimming of outer spaces, quotes
# doubled inside quoted fields, line breaks inside quotes, and a null spelt as
# U+FFFF, which Unicode bars from texts.
EXACT_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "\uffff",
}


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], with_path: bool = False
) -> DataFrame:
    """One row per line of the text files at ``paths``, blank lines kept: column ``value``.

    Lines end at a line feed only, and one carriage return before it is dropped,
    so CRLF and LF files read alike and a lone carriage return stays in the line.
    With ``with_path`` the file's path is added as ``file_path``.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths), lineSep="\n")
    cols = [strip_one_cr(df["value"]).alias("value")]
    if with_path:
        cols.append(df["_metadata.file_path"].alias("file_path"))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    exact: bool = False,
    **options: str,
) -> DataFrame:
    """Headed CSV. With no ``schema`` the types are inferred, which costs an extra pass.

    ``exact`` uses :data:`EXACT_CSV_OPTIONS`, matching :func:`tidewater.sinks.files.write_csv`. Spark reads
    such a file in one task. If any is larger than one task should read, and a ``schema`` is given, all are read
    in blocks instead (see :mod:`tidewater.sources.csv_records`), with equal rows; columns then go by position.
    """
    if exact and schema is not None and not options and _any_larger_than_a_task(spark, paths):
        fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        records = csv_records(spark, [paths] if isinstance(paths, str) else paths)
        # The parser of single records takes U+FFFF for their end, so nulls are spelt as U+FFFE, no character either.
        record = F.translate("record", EXACT_CSV_OPTIONS["nullValue"], "\ufffe")
        options = EXACT_CSV_OPTIONS | {"nullValue": "\ufffe"}
        return records.select(F.from_csv(record, fields.toDDL(), options).alias("r")).select("r.*")
    reader = spark.read.option("header", "true")
    if exact:
        reader = reader.options(**EXACT_CSV_OPTIONS)
    reader = reader.options(**options)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def _any_larger_than_a_task(spark: SparkSession, paths: str | Sequence[str]) -> bool:
    """Whether a file at ``paths`` has more bytes than Spark gives to one task where it can split files."""
    limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return not files.where(F.col("length") > limit).select("path").isEmpty()


def read_json(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """JSON Lines files read with a declared schema (no inference pass)."""
    return spark.read.schema(schema).options(**options).json(path)


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Path and options that let a file stream source watch ``path``.

    A stream source watches a folder. A single file is watched through a glob
    that matches only that file, with its folder as the base path.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent = str(jpath.getParent().toString())
        name = str(jpath.getName())
        return f"{parent}/{name[:-1]}[{name[-1]}]", {"basePath": parent}
    return path, {}
