"""Keyed merges: keep, for every key, the row of the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(
    table: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into ``table``: per key, the row with the greatest ``order`` tuple wins.

    Applying versions one at a time as upserts in ``order`` gives the same table
    as this single merge, so all pending versions are merged in one aggregation,
    and merging the same version twice changes nothing. Keys missing from
    ``updates`` keep their row. The aggregation is ``max_by`` grouped by the key,
    which Spark combines map-side, so no key's versions are ever sorted.
    """
    rows = updates if table is None else table.unionByName(updates)
    cols = rows.columns
    payload = F.struct(*[F.col(c) for c in cols])
    ranking = F.struct(*[F.col(c) for c in order])
    merged = rows.groupBy(*keys).agg(F.max_by(payload, ranking).alias("_row"))
    return merged.select(*[F.col("_row")[c].alias(c) for c in cols])
