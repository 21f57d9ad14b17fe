"""Publishing records to a message topic: through the Kafka connector, or into an archive.

Messages are keyless; each row's ``value`` becomes one message. The Kafka
sink is at-least-once: ``save`` returns once every task has flushed its
producer, and a failed delivery fails the task. The archive sink appends
envelope rows (Parquet) to a folder that the archive source reads back, each
append exactly once: see :mod:`tidewater.sinks.appends`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidewater.sinks.appends import append_once


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: a broker topic, or an archive folder standing in for it."""

    topic: str
    bootstrap_servers: str | None = None
    archive_path: str | None = None
    partitions: int = 4


def write_topic(values: DataFrame, sink: TopicSink, batch: str | None = None) -> None:
    """Publish one keyless message per row of ``values`` (column ``value``, text or bytes).

    ``batch`` names the messages of this call. An archive takes a batch once: publishing it again, as after a lost
    confirmation, adds nothing. A broker may get it twice.
    """
    if sink.archive_path is not None:
        append_once(values, sink.archive_path, sink.topic, sink.partitions, batch or uuid.uuid4().hex)
        return
    if not sink.bootstrap_servers:
        raise ValueError("a topic sink needs bootstrap servers or an archive path")
    (
        values.select(values["value"].cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", sink.bootstrap_servers)
        .option("topic", sink.topic)
        .save()
    )
