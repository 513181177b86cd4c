"""Sources of change records: a live Kafka subscription or an archive of records.

Both yield Spark's Kafka record schema (key, value, topic, partition, offset,
timestamp, timestampType), so every job downstream accepts either.  A live
subscription needs the Kafka connector on the classpath; an archive is a
Parquet folder with the same columns, readable as a batch table or as a file
stream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.tables import TABLE_SCHEMAS

RECORD_SCHEMA = TABLE_SCHEMAS["change_records"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Start positions as Kafka's JSON offsets spell them.
EARLIEST, LATEST = "earliest", "latest"
_KAFKA_POSITION = {EARLIEST: -2, LATEST: -1}


def kafka_options(servers: str, topic: str | None = None, pattern: str | None = None,
                  starting: str | dict = EARLIEST, **extra: str) -> dict[str, str]:
    """Options of a Kafka subscription to one topic or to every topic matching ``pattern``.

    ``starting`` is ``earliest``, ``latest`` or ``{topic: {partition: offset
    | "earliest" | "latest"}}``.
    """
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic and pattern")
    options = {"kafka.bootstrap.servers": servers}
    options["subscribe" if topic else "subscribePattern"] = topic or pattern
    options["startingOffsets"] = starting_offsets_option(starting)
    options.update(extra)
    return options


def starting_offsets_option(starting: str | dict) -> str:
    if isinstance(starting, str):
        return starting
    return json.dumps({
        t: {str(p): _KAFKA_POSITION.get(pos, pos) for p, pos in parts.items()}
        for t, parts in starting.items()
    })


def read_kafka(spark: SparkSession, servers: str, topic: str | None = None, pattern: str | None = None,
               starting: str | dict = EARLIEST, streaming: bool = True, **extra: str) -> DataFrame:
    """Records from Kafka, as a stream (default) or a bounded batch read."""
    options = kafka_options(servers, topic, pattern, starting, **extra)
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load()


def read_archive(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Records archived as Parquet with the record schema, as a table or as a file stream.

    ``path`` is a folder; ``file_glob`` keeps only the files whose names match
    it (a file stream watches folders, not single files).
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def matches_pattern(pattern: str, col: str = "topic") -> Column:
    """Whole-name, case-sensitive regular-expression match, as Kafka pattern subscription does."""
    return F.col(col).rlike(f"^(?:{pattern})$")


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic (a no-op filter on a single-topic subscription)."""
    return records.where(F.col("topic") == topic)


def of_pattern(records: DataFrame, pattern: str) -> DataFrame:
    return records.where(matches_pattern(pattern))


def from_position(records: DataFrame, starting: str | dict = EARLIEST,
                  latest_offsets: DataFrame | None = None) -> DataFrame:
    """Records at or after each topic partition's start position.

    ``starting`` is ``earliest`` (everything), ``latest`` (nothing present
    now) or ``{topic: {partition: position}}`` where a position is an offset,
    ``earliest`` or ``latest``; partitions not named start at the earliest
    offset.  ``latest`` needs the end offsets present when the job starts,
    which ``latest_offsets`` (topic, partition, end_offset) gives for an
    archive; by default they are computed from ``records``.
    """
    if starting == EARLIEST:
        return records
    if latest_offsets is None:
        latest_offsets = records.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("end_offset"))
    if starting == LATEST:
        return records.join(latest_offsets, ["topic", "partition"]).where(
            F.col("offset") >= F.col("end_offset")).select(*records.columns)
    rows = [(t, int(p), pos if isinstance(pos, str) else None, None if isinstance(pos, str) else int(pos))
            for t, parts in starting.items() for p, pos in parts.items()]
    spark = records.sparkSession
    starts = spark.createDataFrame(rows, "topic string, partition int, position string, start_offset bigint")
    return (records.join(starts, ["topic", "partition"], "left")
            .join(latest_offsets, ["topic", "partition"], "left")
            .where(
                F.when(F.col("position") == LATEST, F.col("offset") >= F.col("end_offset"))
                .when(F.col("start_offset").isNotNull(), F.col("offset") >= F.col("start_offset"))
                .otherwise(F.lit(True)))
            .select(*records.columns))
