"""Checks that keep batch and streaming writers from silently losing rows."""

from __future__ import annotations

from pyspark.sql import SparkSession

STREAM_SINK_LOG = "_spark_metadata"


class OutputConflictError(RuntimeError):
    """The output folder is in a state this write would corrupt."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_stream_output(spark: SparkSession, output_dir: str) -> bool:
    """True when ``output_dir`` holds a streaming file sink's commit log."""
    return path_exists(spark, f"{output_dir.rstrip('/')}/{STREAM_SINK_LOG}")


def refuse_batch_over_stream(spark: SparkSession, output_dir: str, force: bool = False) -> None:
    """A batch overwrite would delete a stream's sink log and checkpoint; refuse unless forced."""
    if not force and is_stream_output(spark, output_dir):
        raise OutputConflictError(
            f"{output_dir} is the output of a streaming query; pass force=True to overwrite it"
        )


def refuse_new_checkpoint_over_sink(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> None:
    """A fresh checkpoint over an existing sink log makes the sink skip the new batches; refuse it."""
    if is_stream_output(spark, output_dir) and not path_exists(spark, f"{checkpoint_dir.rstrip('/')}/offsets"):
        raise OutputConflictError(
            f"{output_dir} already holds a streaming sink log but {checkpoint_dir} has no progress; "
            "reuse the original checkpoint or write to a new folder"
        )
