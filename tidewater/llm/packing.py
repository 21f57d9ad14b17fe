"""Pack documents into training sequences of fixed length, wasting as little room as possible.

Documents are placed longest first, each into the fullest sequence that still
has room for it. A sequence takes at most one document of each source and one of
each group of duplicates: it carries both as bitmaps, and a sequence that
conflicts is passed over for the next fullest one, until a compatible sequence
is found or a new one is opened.

Documents longer than a sequence are cut into full sequences and a remainder;
nothing is dropped. The work is dealt by hash into groups of a few thousand
pieces, which are packed apart, so no task ever holds more than one group. The
largest source is spread over all of them, and so are rows that repeat.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.row_ids import with_row_ids
from tidewater.sources.tables import read_table
from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

CAPACITY = 8192
GROUP_PIECES = 4096


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each piece, given in order of placement; null sources and clusters never conflict.

    Of the compatible bins with enough room the one with the least room is taken, and of equals the oldest.
    """
    bit_of_source = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    often = [c for c, n in Counter(clusters).items() if n > 1 and c is not None]
    bit_of_cluster = {c: 1 << i for i, c in enumerate(often)}
    room: list[tuple[int, int]] = []  # open bins by room left
    in_bin: list[tuple[int, int]] = []  # bitmaps of sources and clusters
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        s, c = bit_of_source.get(source, 0), bit_of_cluster.get(cluster, 0)
        at = bisect_left(room, (size, -1))
        while at < len(room) and (in_bin[room[at][1]][0] & s or in_bin[room[at][1]][1] & c):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(in_bin)
            in_bin.append((0, 0))
        in_bin[number] = (in_bin[number][0] | s, in_bin[number][1] | c)
        if left > size:
            insort(room, (left - size, number))
        placed.append(number)
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign each of ``docs`` (doc_id, length, source, cluster) to sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` of the piece in its
    document, ``sequence`` (number of the training sequence) and ``offset`` in it. A null length counts as 0;
    an empty document is one piece of length 0. Repeated rows are placed like any other documents. Other
    columns are left out.
    """
    length = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))

    def last(n):
        return F.greatest(F.floor((F.col(n) - 1) / capacity), F.lit(0))

    rows = with_row_ids(docs.select("doc_id", "source", "cluster", length.alias("_n"))).select("row", "doc.*")
    pieces = rows.select("row", "doc_id", "source", "cluster", "_n", F.explode(F.sequence(F.lit(0), last("_n").cast("int"))).alias("piece")).select(
        "row",
        "doc_id",
        "source",
        "cluster",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.least(F.lit(capacity), F.col("_n") - F.col("piece").cast("long") * capacity).cast("long").alias("length"),
    )
    n = rows.agg(F.sum(last("_n") + 1)).first()[0] or 0
    groups = max(1, -(-n // group_pieces))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    out = T.StructType(
        [
            docs.select("doc_id").schema[0],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("sequence", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        source, cluster = (rows[c].astype(object).where(rows[c].notna(), None).tolist() for c in ("source", "cluster"))
        rows["sequence"] = best_fit(rows["length"].tolist(), source, cluster, capacity)
        rows["offset"] = rows.groupby("sequence")["length"].cumsum() - rows["length"]
        rows["sequence"] += int(key[0]) << 32
        return rows[["doc_id", "piece", "start", "length", "sequence", "offset"]]

    return grouped.groupBy("group").applyInPandas(place, out)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack ``docs`` into sequences of 8192 characters, keeping copies and documents of one source apart."""
    text = F.coalesce("text", F.lit(""))
    return pack(docs.select("doc_id", F.length(text).alias("length"), "source", F.xxhash64(text).alias("cluster")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus into training sequences."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"), tables_dir)
