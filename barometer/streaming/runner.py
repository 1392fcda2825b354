"""Running a streaming query to the end of the input that is there now."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Start with ``availableNow``, wait for the end, and surface any failure."""
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
