"""Pack the items of each group, in position order, into one size-limited text.

Each item becomes a block: a header naming it, then its body, a note that the
body is missing, or a note that it is too long. Items are taken in position
order; ignored items are skipped; once the kept blocks reach the budget, a
truncation marker ends the bundle and no further item is looked at.

Whether an item is kept depends on the total length of the blocks kept before
it, a running sum over the group. A plain window over the group would sort a
whole group in one task, and one group may hold a large share of all items.
The running sum is therefore computed in two levels: per (group, chunk of
positions) inside a window, and per group over one summary row per chunk.
Only the block lengths take part; they are derived from the body length, so
the bodies themselves cross the network once, joined to the kept positions,
and the bundle of a group holds at most the budget plus one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Texts of a bundle: the header around the item name, the notes replacing a
# missing or over-long body, and the marker that ends a truncated bundle.
HEADER_START = "=== File: "
HEADER_END = " ===\n"
NO_BODY_NOTE = "[File modified, but no patch details available]\n"
OVERSIZED_NOTE = "[File patch omitted: Exceeds single-file size limit]\n"
TRUNCATION_MARKER = "\n\n... [TRUNCATED: MAX CHARACTER LIMIT REACHED] ..."

# Default limits, in characters (code points): per item body, and per bundle.
ITEM_LIMIT = 30_000
BUDGET = 150_000

# Positions per first-level chunk of the running sum.
CHUNK_POSITIONS = 4096


def body_length(body: Column) -> Column:
    """Length of ``body`` in code points, 0 when null."""
    return F.coalesce(F.length(body), F.lit(0))


def block_length(name: Column, body_len: Column, item_limit: int = ITEM_LIMIT) -> Column:
    """Length of an item's block, from its name and the length of its body."""
    tail = (
        F.when(body_len == 0, F.lit(len(NO_BODY_NOTE)))
        .when(body_len > item_limit, F.lit(len(OVERSIZED_NOTE)))
        .otherwise(body_len + 1)
    )
    return F.lit(len(HEADER_START) + len(HEADER_END)) + F.length(name) + tail


def block_text(name: Column, body: Column, item_limit: int = ITEM_LIMIT) -> Column:
    """An item's block. Over-long bodies are replaced here, before any shuffle."""
    length = body_length(body)
    tail = (
        F.when(length == 0, F.lit(NO_BODY_NOTE))
        .when(length > item_limit, F.lit(OVERSIZED_NOTE))
        .otherwise(F.concat(body, F.lit("\n")))
    )
    return F.concat(F.lit(HEADER_START), name, F.lit(HEADER_END), tail)


def join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where a null key matches a null key.

    A null group is a group of its own, so its rows must meet again after
    being split apart. The null-safe equality still plans as a hash or
    sort-merge join on the keys.
    """
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = None
    for key in keys:
        part = F.col(f"_l.`{key}`").eqNullSafe(F.col(f"_r.`{key}`"))
        cond = part if cond is None else cond & part
    extra = [F.col(f"_r.`{c}`") for c in right.columns if c not in keys]
    return lhs.join(rhs, cond).select(*[F.col(f"_l.`{c}`") for c in left.columns], *extra)


def kept_positions(entries: DataFrame, group: str, position: str, budget: int = BUDGET) -> DataFrame:
    """Which items of each group make it into the bundle.

    ``entries`` holds ``group, position, length, ignored`` with one row per
    item, where ``length`` is the block length. Returns ``group, position,
    truncated`` for the kept items; ``truncated`` tells whether the bundle of
    the group ends with the marker.
    """
    chunk = F.floor(F.col(position) / F.lit(CHUNK_POSITIONS))
    counted = (
        entries.select(
            group,
            position,
            F.when(F.col("ignored"), F.lit(0)).otherwise(F.col("length")).cast("long").alias("_len"),
            F.col("ignored"),
        )
        .withColumn("_chunk", chunk)
        .repartition(group, "_chunk")
    )
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(position)
    counted = counted.withColumn(
        "_before_in_chunk",
        F.coalesce(F.sum("_len").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    chunks = counted.groupBy(group, "_chunk").agg(
        F.sum("_len").alias("_chunk_len"), F.max_by("_len", position).alias("_last_len")
    )
    by_chunk = Window.partitionBy(group).orderBy("_chunk")
    whole = Window.partitionBy(group)
    chunks = chunks.select(
        group,
        "_chunk",
        F.coalesce(F.sum("_chunk_len").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        (
            F.sum("_chunk_len").over(whole) - F.max_by("_last_len", "_chunk").over(whole) >= F.lit(budget)
        ).alias("truncated"),
    )
    placed = join_keys(counted, chunks, [group, "_chunk"])
    before = F.col("_offset") + F.col("_before_in_chunk")
    return placed.where(~F.col("ignored") & (before < F.lit(budget))).select(group, position, "truncated")


def assemble(kept: DataFrame, blocks: DataFrame, group: str, position: str) -> DataFrame:
    """``group, bundle, truncated`` from the kept positions and the item blocks.

    ``blocks`` holds ``group, position, block`` and may repeat an item whole;
    repeats collapse in the set of kept blocks. The marker of a truncated
    bundle is joined like one more block. Groups keeping nothing give no row.
    """
    joined = join_keys(blocks, kept, [group, position])
    packed = joined.groupBy(group).agg(
        F.array_sort(F.collect_set(F.struct(F.col(position).alias("p"), F.col("block").alias("b")))).alias("_items"),
        F.max("truncated").alias("truncated"),
    )
    text = F.array_join(F.transform(F.col("_items"), lambda it: it["b"]), "\n")
    return packed.select(
        group,
        F.when(F.col("truncated"), F.concat(text, F.lit("\n" + TRUNCATION_MARKER))).otherwise(text).alias("bundle"),
        F.col("truncated"),
    )


def pack_bundles(
    entries: DataFrame, blocks: DataFrame, group: str, position: str, budget: int = BUDGET
) -> DataFrame:
    """Bundle every group: ``group, bundle, truncated`` (see ``kept_positions`` and ``assemble``)."""
    return assemble(kept_positions(entries, group, position, budget), blocks, group, position)
