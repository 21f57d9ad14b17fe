"""Exact deduplication with keyed streaming state.

Arriving documents are reduced to a digest of their text, their id and the
place of their content. A streaming aggregation keeps one row of state per
digest, on disk (RocksDB) and without expiry: the identifier that stays, where
its content lies, and how many equal texts have come. Later arrivals update it,
also after a restart from the checkpoint. Wherever a digest was hit more than
once, the full texts are compared, so a digest shared by different texts never
merges them.

Everything is done with DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.llm.row_ids import with_row_ids
from tidewater.operators.slots import roughly_in, without
from tidewater.sources.tables import read_table
from tidewater.streaming.control import run, with_trigger
from tidewater.streaming.updates import UpdateLog, latest_rows
from tidewater.workspace import fresh_dir, materialized

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes, in lowercase hexadecimal."""
    return F.sha2(text, 256)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries started inside keep their state in RocksDB, and close it after each batch.

    Closing frees the executors' local copies; the checkpoint holds the state. The session's own settings
    come back after.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_digest_index(arrivals: DataFrame, log_path: str, checkpoint: str, until_idle: bool = True) -> StreamingQuery:
    """Keep the index of digests up to date from the stream ``arrivals`` (digest, doc_id, place).

    The largest doc_id of a digest stays, and of rows with equal ids the one at the last place. Each
    micro-batch logs the rows of the index that it changed under ``log_path``.
    """
    index = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size")
    )
    with _state_on_disk(arrivals.sparkSession):
        writer = index.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        return with_trigger(writer.foreachBatch(UpdateLog(log_path)), until_idle=until_idle).start()


def mark_exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical; null counts as empty. Of equal texts the row with the largest
    ``doc_id`` stays, a null id being the smallest; of repeated rows one stays. Other columns are left out.
    If different texts are found under one digest, the whole texts take the place of the digests.
    """
    return _marked_places(docs, F.monotonically_increasing_id(), digest).drop("place")


def _marked_places(docs: DataFrame, place: Column, digest: Callable[[Column], Column]) -> DataFrame:
    """The marks of all rows, with ``place``, which numbers the rows of ``docs``."""
    arrivals, groups = _index(docs, place, digest)
    if _digests_clash(docs, groups, digest):
        arrivals, groups = _index(docs, place, lambda text: text)
        arrivals, groups = (rows.withColumnRenamed("digest", "whole") for rows in (arrivals, groups))
        return _marked(arrivals, groups, "whole").withColumn("digest", digest(F.col("whole"))).drop("whole")
    return _marked(arrivals, groups, "digest")


def _marked(arrivals: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    return arrivals.join(groups, key).select(
        key,
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keeper.place")).alias("kept"),
        "place",
    )


def _text_with_digest(docs: DataFrame, digest: Callable[[Column], Column], *more: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", digest(text).alias("digest"), text.alias("text"), *more)


def _index(docs: DataFrame, place: Column, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The arrivals (digest, doc_id, place) of ``docs``, and the index that the stream of them has built."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "arrivals")
    rows = _text_with_digest(docs, digest, place.alias("place")).select("digest", "doc_id", "place")
    rows.write.parquet(path)
    arrivals = spark.read.schema(rows.schema).parquet(path)
    schema = f"digest STRING, keeper STRUCT<doc_id: {rows.schema['doc_id'].dataType.simpleString()}, place: BIGINT>, group_size BIGINT"
    if arrivals.isEmpty():
        return arrivals, spark.createDataFrame([], schema)
    log = fresh_dir(spark, "digests")
    run(start_digest_index(spark.readStream.schema(rows.schema).parquet(path), log, fresh_dir(spark, "digest-state")))
    return arrivals, materialized(latest_rows(spark, log, ["digest"], schema), "digest-groups")


def _digests_clash(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> bool:
    """Whether different texts have come under one digest: each repeated text is compared with the kept one.

    Texts seen once need no comparison and are left out before the shuffle.
    """
    repeated = groups.where("group_size > 1")
    texts = roughly_in(_text_with_digest(docs, digest), repeated, "digest")
    keeper = repeated.select("digest", F.col("keeper.doc_id").alias("keep_id"))
    same = (F.col("t.digest") == F.col("k.digest")) & F.col("t.doc_id").eqNullSafe(F.col("k.keep_id"))
    kept = texts.alias("t").join(keeper.alias("k"), same).select("t.digest", F.col("t.text").alias("kept_text"))
    kept = kept.dropDuplicates(["digest"])  # repeated rows share the kept id
    return not texts.join(kept, "digest").where("text <> kept_text").isEmpty()


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of the same text stays, how many share it, and its digest."""
    marked = mark_exact_duplicates(read_table(spark, tables_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each distinct text, the one marked as kept, with the columns as they were.

    Rows are told apart by a number of their own, so ids may be repeated, shared by texts, or null.
    """
    rows = with_row_ids(docs)
    marked = _marked_places(rows.select("doc.doc_id", "doc.text", "row"), F.col("row"), sha256)
    dropped = materialized(marked.where("NOT kept").select(F.col("place").alias("row")), "dropped")
    return without(rows, dropped, "row").select("doc.*")
