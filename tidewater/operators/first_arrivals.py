"""Let each record of a stream through once, remembering what was seen as ranges of offsets.

Offsets of a topic partition rise almost without gaps, so the offsets seen in
a block of them are one or a few ranges. The state is one small row per block,
and its size follows the number of gaps, not the number of records. Blocks
spread a busy partition over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.workspace import ship_with_udfs

ship_with_udfs(__name__)

#: A block has 2 to this power offsets.
BLOCK_BITS = 16


def is_seen(offsets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which ``offsets`` lie in one of ``ranges``, rows of first and last offset in ascending order."""
    if not len(ranges):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (at >= 0) & (offsets <= ranges[at, 1])


def with_offsets(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``ranges`` with more ``offsets``, none of them in a range yet; ranges that touch become one."""
    bounds = np.concatenate([ranges, np.stack([offsets, offsets], axis=1)])
    bounds = bounds[np.argsort(bounds[:, 0])]
    opens = np.flatnonzero(np.append(True, bounds[1:, 0] > bounds[:-1, 1] + 1))
    return np.stack([bounds[opens, 0], bounds[np.append(opens[1:] - 1, len(bounds) - 1), 1]], axis=1)


def first_arrivals(records: DataFrame) -> DataFrame:
    """The stream ``records`` (broker records with ``topic``, ``partition`` and ``offset``) without repeats.

    A record is told by topic, partition and offset. Of repeats, in one micro-batch or across any number of them,
    the one that comes first is passed on, also after a restart from the checkpoint.
    """
    # Times go through pandas as whole microseconds, which keeps their full range.
    sent = records.withColumn("timestamp", F.unix_micros("timestamp"))
    columns, schema = sent.columns, sent.schema

    def unseen(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
        for rows in batches:
            offsets = rows["offset"].to_numpy(np.int64)
            new = ~rows["offset"].duplicated().to_numpy() & ~is_seen(offsets, ranges)
            if new.any():
                ranges = with_offsets(ranges, offsets[new])
                yield rows.loc[new, columns]
        state.update((ranges.tobytes(),))

    blocks = sent.withColumn("block", F.shiftright("offset", BLOCK_BITS)).groupBy("topic", "partition", "block")
    kept = blocks.applyInPandasWithState(
        unseen, schema, "ranges BINARY", "append", GroupStateTimeout.NoTimeout
    )
    return kept.withColumn("timestamp", F.timestamp_micros("timestamp"))
