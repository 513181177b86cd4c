"""Raw change-record relays: queryable tables, Parquet archives, topic republishing,
and fan-out of one subscription to several of them.

Each output is its own streaming query with its own checkpoint, so each can
stop, restart and fall behind independently of the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import StructType

from clinlake.plans.topics import keys_and_values_as_text, values_as_text
from clinlake.streaming.runner import checkpointed, require_stream

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def archive_frame(records: DataFrame) -> DataFrame:
    """What the archive keeps of a record: its position, record time and value as text."""
    return records.select("topic", "partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("value"))


def start_queryable_table(records: DataFrame, name: str, path: str, checkpoint: str, text: bool = False,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep records (or their values as text) queryable by ``name`` with ``spark.sql`` while the
    stream runs.

    Records go to Parquet files through the file sink, whose commit log makes
    every query see whole micro-batches only; ``name`` is a view over the
    folder, re-listed by each query, so it grows as the stream runs.  Nothing
    is held in driver memory.  The call doesn't wait for records: until the
    first have been written, ``name`` is an empty table.
    """
    frame = values_as_text(require_stream(records)) if text else require_stream(records)
    writer = frame.writeStream.outputMode("append").format("parquet").option("path", path)
    listener = None
    if not register_file_view(frame.sparkSession, name, path, frame.schema):
        listener = _ViewOfFirstFiles(frame.sparkSession, name, path, frame.schema)
        frame.sparkSession.streams.addListener(listener)
    query = checkpointed(writer, checkpoint, None, available_now, processing_time).start()
    if listener:
        listener.query_id = str(query.id)
    return query


class _ViewOfFirstFiles(StreamingQueryListener):
    """Points a view at its folder as soon as a micro-batch has written files there, then leaves."""

    def __init__(self, spark: SparkSession, name: str, path: str, schema: StructType):
        self.spark, self.view, self.query_id, self.done = spark, (name, path, schema), None, False

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._look(last=False)

    def onQueryTerminated(self, event) -> None:
        self._look(last=str(event.id) == self.query_id)

    def _look(self, last: bool) -> None:
        if not self.done and (register_file_view(self.spark, *self.view) or last):
            self.done = True
            self.spark.streams.removeListener(self)


def register_file_view(spark: SparkSession, name: str, path: str, schema: StructType) -> bool:
    """A view over a file-sink folder that each query re-lists (it is SQL text, not a plan).

    Until the first micro-batch has committed files, the view is an empty
    table with the right columns; call again to pick up the folder.  Returns
    whether the folder has been picked up.
    """
    columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
    try:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}`")
        return True
    except AnalysisException:
        spark.createDataFrame([], schema).createOrReplaceTempView(name)
        return False


def start_console(frame: DataFrame, checkpoint: str | None = None, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    """Print every micro-batch of a stream, untruncated (for watching a live system)."""
    writer = require_stream(frame).writeStream.outputMode(output_mode).format("console").option(
        "truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_archive(records: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append records to Parquet files under ``path``, one folder per topic.

    The file sink's commit log and the checkpoint make each input record land
    exactly once across stops and restarts.
    """
    writer = (archive_frame(require_stream(records)).writeStream.outputMode("append")
              .format("parquet").option("path", path).partitionBy("topic"))
    return checkpointed(writer, checkpoint, name, available_now, processing_time).start()


def start_relay(records: DataFrame, servers: str, target_topic: str, checkpoint: str,
                available_now: bool = False, name: str | None = None, **kafka_options: str) -> StreamingQuery:
    """Republish every record's key and value, as text, to one Kafka topic (at least once)."""
    writer = (keys_and_values_as_text(require_stream(records)).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", target_topic))
    for key, value in kafka_options.items():
        writer = writer.option(key, value)
    return checkpointed(writer, checkpoint, name, available_now).start()


def start_text_relay_to_files(records: DataFrame, path: str, checkpoint: str,
                              available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """The relay's output (key and value as text) written to files instead of a topic."""
    writer = (keys_and_values_as_text(require_stream(records)).writeStream.outputMode("append")
              .format("parquet").option("path", path))
    return checkpointed(writer, checkpoint, name, available_now).start()


def start_fan_out(records: DataFrame, checkpoint_root: str, raw_table: str | None = None,
                  text_table: str | None = None, archive_path: str | None = None,
                  relay: dict | None = None, available_now: bool = False) -> dict[str, StreamingQuery]:
    """Feed one subscription into several independent outputs.

    The raw and text tables are queryable by name (their files live under
    ``checkpoint_root/tables``).  ``relay`` is ``{"servers": ..., "topic": ...}`` for a Kafka target or
    ``{"path": ...}`` for files.  Returns the started queries by output name.
    """
    root = checkpoint_root.rstrip("/")
    queries = {}
    if raw_table:
        queries["raw"] = start_queryable_table(records, raw_table, f"{root}/tables/raw", f"{root}/raw",
                                               available_now=available_now)
    if text_table:
        queries["text"] = start_queryable_table(records, text_table, f"{root}/tables/text", f"{root}/text",
                                                text=True, available_now=available_now)
    if archive_path:
        queries["archive"] = start_archive(records, archive_path, f"{root}/archive", available_now)
    if relay and "servers" in relay:
        queries["relay"] = start_relay(records, relay["servers"], relay["topic"], f"{root}/relay",
                                       available_now)
    elif relay:
        queries["relay"] = start_text_relay_to_files(records, relay["path"], f"{root}/relay", available_now)
    return queries
