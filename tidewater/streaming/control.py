"""Starting, running and stopping streaming queries.

A query either runs a micro-batch on a fixed interval until it is stopped, or
processes what is available now and stops by itself (backfills, tests, runs
from a scheduler). Both keep their progress in the checkpoint, so the two modes
can take turns on the same checkpoint.
"""

from __future__ import annotations

import signal
import threading
import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger_seconds: int = 10, until_idle: bool = False) -> DataStreamWriter:
    """``writer`` triggered every ``trigger_seconds``, or once over all available input when ``until_idle``."""
    if until_idle:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def run(query: StreamingQuery, timeout_seconds: float | None = None, poll_seconds: float = 1.0) -> StreamingQuery:
    """Wait for ``query`` to finish; on Ctrl-C (SIGINT) stop it cleanly.

    The interrupt only sets a flag, so it never lands inside a call to the
    JVM; the query is stopped between short waits, and files of an unfinished
    batch are never committed to the sink's log. A query that failed raises its
    error here. With ``timeout_seconds`` a query still running then is stopped.
    """
    interrupted = threading.Event()
    previous = None
    if threading.current_thread() is threading.main_thread():
        previous = signal.signal(signal.SIGINT, lambda *_: interrupted.set())
    try:
        started = time.monotonic()
        while not query.awaitTermination(poll_seconds):
            timed_out = timeout_seconds is not None and time.monotonic() - started >= timeout_seconds
            if interrupted.is_set() or timed_out:
                query.stop()
                break
    finally:
        if previous is not None:
            signal.signal(signal.SIGINT, previous)
    return query
