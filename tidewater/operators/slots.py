"""Tell rows that cannot match from those that may, with a broadcast of bounded size.

Keys are hashed into a fixed number of slots. Only rows whose slot is taken by
a listed key have to be shuffled to compare the keys themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The broadcast list of slots takes 8 MB at the most.
SLOTS = 1 << 20


def _slot(keys: tuple[str, ...]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def parted(rows: DataFrame, listed: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``keys`` are surely not in ``listed``, and those whose keys may be.

    Rows with a null key are on one side or the other, never on both.
    """
    slots = listed.select(_slot(keys).alias("slot")).distinct()
    same = _slot(keys) == slots["slot"]
    return rows.join(F.broadcast(slots), same, "left_anti"), rows.join(F.broadcast(slots), same, "left_semi")


def roughly_in(rows: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` may occur in ``listed``: all that do, and few others while ``listed`` is short.

    Use it ahead of an exact join, to keep wide rows out of the shuffle.
    """
    return parted(rows, listed, *keys)[1]


def without(rows: DataFrame, dropped: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` are not in ``dropped``; only rows that may be in it are shuffled to find out.

    Rows with a null key stay.
    """
    clear, rest = parted(rows, dropped, *keys)
    return clear.unionByName(rest.join(dropped.select(*keys), list(keys), "left_anti").select(*rows.columns))
