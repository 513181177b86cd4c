"""Starting streaming queries with a checkpoint, and running them to the end of input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def checkpointed(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
                 available_now: bool = False, processing_time: str | None = None) -> DataStreamWriter:
    """Every query keeps its progress in its own checkpoint folder, so a restart
    resumes from the last committed micro-batch."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def finish(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, then surface any failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def require_stream(df: DataFrame) -> DataFrame:
    if not df.isStreaming:
        raise ValueError("expected a streaming DataFrame (spark.readStream...)")
    return df
