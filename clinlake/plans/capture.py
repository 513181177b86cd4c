"""Change-data jobs: decode, validate, replay, summarise and reduce change records.

They restate as Spark jobs what a capture connector, a topic browser and a
table-storage layer would otherwise provide: a generic decoded event table,
a quarantine for unreadable records, the latest state of every key (now or as
of a time), per-partition summaries, a schema-change log, and the diff of two
table snapshots as change events.

Scale notes: every reduction per key is an aggregation with map-side partial
results (``max`` over a struct ordered by offset), so a hot key costs no more
than a cold one; order-dependent work within a topic partition goes through
``operators.sequence``, which never sorts a whole partition in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from clinlake.functions.changes import (GENERIC_PAYLOAD, OPERATIONS, database_of, is_one_value, is_table_topic,
                                        key_payload, server_of, table_of, text)
from clinlake.operators.lookups import broadcast_if_small
from clinlake.operators.sequence import BLOCK_COLUMN, clustered_by_block, max_before, number_rows
from clinlake.session import shared_work_dir
from clinlake.sources.staging import staged
from clinlake.sources.tables import read_table
from clinlake.sources.topics import RECORD_COLUMNS

POSITION = ["topic", "partition", "offset"]

# Lateness allowance of the change streams, in milliseconds.
LATENESS_ALLOWANCE_MS = 10_000


def deduplicate_records(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """One record per (topic, partition, offset); copies of a position are identical.

    On a stream, copies are recognised while they arrive within ``delay`` of
    event time of each other, and state older than that is dropped.
    """
    if records.isStreaming:
        return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(POSITION)
    return records.dropDuplicates(POSITION)


def _parsed(records: DataFrame) -> DataFrame:
    """Records of table topics with the envelope parsed; images stay JSON text.

    The payload is inlined as a row of one column.  As a plain column it would
    be parsed anew for each of its fields in a filter, into which Spark copies
    the expressions that the filter refers to.
    """
    value = text("value")
    payload = F.get_json_object(value, "$.payload")
    checked = records.where(is_table_topic()).select(
        *records.columns,
        value.alias("_text"),
        F.col("value").isNull().alias("_tombstone"),
        (F.json_object_keys(value).isNotNull() & is_one_value(value) & F.is_valid_utf8(value)).alias("_is_object"),
        F.json_object_keys(payload).isNotNull().alias("_has_payload"),
        payload.alias("_payload_text"),
    )
    parsed = F.from_json("_payload_text", GENERIC_PAYLOAD).alias("_payload")
    return checked.select("*", F.inline(F.array(F.struct(parsed)))).drop("_payload_text")


def _reason() -> Column:
    op = F.col("_payload.op")
    return (F.when(F.col("_tombstone"), F.lit(None).cast("string"))
            .when(~F.col("_is_object"), F.lit("not_json"))
            .when(~F.col("_has_payload"), F.lit("bad_envelope"))
            .when(op.isNull() | ~op.isin(*OPERATIONS), F.lit("bad_envelope"))
            .when(op.isin("c", "u", "r") & F.col("_payload.after").isNull(), F.lit("bad_envelope"))
            .when((op == "d") & F.col("_payload.before").isNull(), F.lit("bad_envelope")))


def validated_records(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Table-topic records with their envelope and a quarantine reason (null when valid).

    Copies of a position are dropped unless ``deduplicate`` is false, which
    suits callers that reduce per key anyway: copies are identical, so they
    change no maximum, and skipping the de-duplication saves a shuffle of
    every record.
    """
    rows = deduplicate_records(records) if deduplicate else records
    return _parsed(rows).withColumn("_reason", _reason())


def quarantined_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, reason of records whose value is no readable change envelope."""
    return validated_records(records).where(F.col("_reason").isNotNull()).select(
        *POSITION, F.col("_reason").alias("reason"))


def decoded_events(records: DataFrame, validated: DataFrame | None = None,
                   deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The generic change-event table: one row per valid distinct table-topic record
    (per valid record, copies included, when ``deduplicate`` is false).  ``keep`` names
    further columns of ``records`` that the events keep."""
    validated = validated_records(records, deduplicate) if validated is None else validated
    return validated.where(F.col("_reason").isNull()).select(
        *POSITION,
        F.col("timestamp").alias("record_time"),
        database_of().alias("db"),
        table_of().alias("table_name"),
        F.col("_payload.op").alias("op"),
        F.col("_payload.before").alias("before_json"),
        F.col("_payload.after").alias("after_json"),
        F.col("_payload.ts_ms").alias("source_ts_ms"),
        key_payload("key").alias("key_json"),
        *keep,
    )


EVENT_COLUMNS = ["topic", "partition", "offset", "record_time", "db", "table_name", "op",
                 "before_json", "after_json", "source_ts_ms"]


def latest_changes(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """For each key the change with the highest offset: keys, offset, op, after_json, deleted.

    ``deleted`` is true for a delete or a tombstone.  ``max`` over a struct led
    by the offset is a partial aggregate, so each task reduces its keys before
    the shuffle and a hot key costs no more than a cold one.  Events without
    a key (null in any of ``keys``) name no row and are left out.
    """
    keys = keys or ["table_name", "key_json"]
    latest = events.dropna(subset=keys).groupBy(*keys).agg(F.max(F.struct("offset", "op", "after_json")).alias("_last"))
    return latest.select(
        *keys, F.col("_last.offset").alias("offset"), F.col("_last.op").alias("op"),
        F.col("_last.after_json").alias("after_json"),
        (F.col("_last.op").isNull() | (F.col("_last.op") == "d")).alias("deleted"))


def latest_images(events: DataFrame) -> DataFrame:
    """For each (table_name, key_json) the after image of the record with the highest
    offset; keys whose latest record is a delete or tombstone are absent."""
    return latest_changes(events).where(~F.col("deleted")).select(
        "table_name", "key_json", "after_json", "offset")


def utc_time(value: str | dt.datetime) -> dt.datetime:
    """A time given as ISO text or datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def state_as_of(events: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """``latest_images`` over the events recorded at or before ``as_of`` (UTC when naive)."""
    return latest_images(events.where(F.col("record_time") <= F.lit(utc_time(as_of))))


def topic_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct positions, tombstone positions, offset and time range.

    Two partial aggregations: per position first (folding copies), then per
    partition, so a hot partition is reduced on the map side.
    """
    positions = records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("value").isNull().cast("int")).alias("_tombstone"),
        F.min("timestamp").alias("_min_time"),
        F.max("timestamp").alias("_max_time"))
    return positions.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("_tombstone").cast("bigint").alias("tombstones"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_min_time").alias("min_time"),
        F.max("_max_time").alias("max_time"))


def schema_history(records: DataFrame, topic: str = "ehrsrv7", database_path: str = "databaseName",
                   ddl_path: str = "ddl") -> DataFrame:
    """Schema-change records as an ordered log per database: database, seq, offset, record_time, ddl."""
    value = text("value")
    changes = (records.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])
               .where(F.json_object_keys(value).isNotNull())
               .select(F.get_json_object(value, f"$.{database_path}").alias("database"),
                       F.get_json_object(value, f"$.{ddl_path}").alias("ddl"),
                       "offset", F.col("timestamp").alias("record_time")))
    return number_rows(changes, ["database"], "offset", "seq").select(
        "database", "seq", "offset", "record_time", "ddl")


def late_records(records: DataFrame, allowance_ms: int = LATENESS_ALLOWANCE_MS) -> DataFrame:
    """Records whose time is more than the allowance behind the latest time among
    lower offsets of their topic partition, with how late they are (ms)."""
    # One shuffle places each (topic partition, offset block) in one task; the
    # de-duplication and the scan below reuse that placement.
    clustered = clustered_by_block(records.select(*POSITION, "timestamp"), ["topic", "partition"], "offset")
    distinct = clustered.dropDuplicates([*POSITION, BLOCK_COLUMN]).withColumn("_ms", F.unix_millis("timestamp"))
    scanned = max_before(distinct, ["topic", "partition"], "offset", "_ms", "_prior_ms")
    lateness = F.col("_prior_ms") - F.col("_ms")
    return scanned.where(lateness > allowance_ms).select(
        *POSITION, "timestamp", lateness.alias("lateness_ms"))


def route_records(records: DataFrame, allowed_databases: list[str]) -> DataFrame:
    """Records of allow-listed databases with server, database and table split from the topic."""
    return records.where(is_table_topic() & database_of().isin(*allowed_databases)).select(
        "topic", "partition", "offset", server_of().alias("server"), database_of().alias("database"),
        table_of().alias("table_name"), text("value").alias("value"))


def write_routed(routed: DataFrame, path: str, mode: str = "append") -> None:
    """One folder per table: ``path/server=<server>/database=<db>/table_name=<table>/``."""
    routed.write.mode(mode).partitionBy("server", "database", "table_name").parquet(path)


ROUTED_COLUMNS = ["topic", "partition", "offset", "server", "database", "table_name", "value"]


def read_routed(spark: SparkSession, path: str, database: str | None = None,
                table: str | None = None) -> DataFrame:
    """Routed records, optionally of one database and table (only their folders are read)."""
    rows = spark.read.schema("topic string, partition int, offset bigint, value string, "
                             "server string, database string, table_name string").parquet(path)
    if database:
        rows = rows.where(F.col("database") == database)
    if table:
        rows = rows.where(F.col("table_name") == table)
    return rows.select(*ROUTED_COLUMNS)


def write_validated(records: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write decoded events (one folder per table) and quarantined records (with their raw value) apart.

    The validated records are materialised once in the work folder so both
    outputs come from the same single decoding pass.
    """
    validated = validated_records(records)
    spark = records.sparkSession
    staged = f"{shared_work_dir(spark)}/clinlake-jobs/staged-{uuid.uuid4().hex}"
    validated.select(*RECORD_COLUMNS, "_reason", "_payload").write.parquet(staged)
    staged_df = spark.read.parquet(staged)
    decoded_events(records, validated=staged_df).write.partitionBy("table_name").parquet(events_path)
    (staged_df.where(F.col("_reason").isNotNull())
     .select(*POSITION, F.col("_reason").alias("reason"), "timestamp", F.col("value").cast("string").alias("value"))
     .write.parquet(quarantine_path))


def _image_value(field) -> Column:
    """A snapshot column as it appears in a change image: times as epoch ms, dates as epoch days."""
    col = F.col(field.name)
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return F.unix_millis(col.cast("timestamp")).alias(field.name)
    if isinstance(field.dataType, DateType):
        return F.unix_date(col).alias(field.name)
    return col


def _image(schema: StructType, side: str) -> Column:
    """The whole row as JSON; null columns stay, so that a change to null is not lost."""
    return F.to_json(F.struct(*[_image_value(f).alias(f.name) for f in schema.fields]).alias(side),
                     {"ignoreNullFields": "false"})


def snapshot_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Change events turning snapshot ``old`` into ``new``: key_id, op, before_json, after_json.

    A full outer join on the key (one shuffle of each side); rows equal in
    every column, nulls equal to nulls, give nothing.
    """
    columns = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("_key"), _image(old.schema, "before").alias("before_json"),
                        *[F.col(c).alias(f"_old_{c}") for c in columns], F.lit(True).alias("_in_old"))
    after = new.select(F.col(key).alias("_key"), _image(new.schema, "after").alias("after_json"),
                       *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_in_new"))
    joined = before.join(after, "_key", "full_outer")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")) for c in columns], F.lit(True))
    op = (F.when(F.col("_in_old").isNull(), F.lit("c"))
          .when(F.col("_in_new").isNull(), F.lit("d"))
          .when(~same, F.lit("u")))
    return joined.select(F.col("_key").alias("key_id"), op.alias("op"), "before_json", "after_json").where(
        F.col("op").isNotNull()).select(
        "key_id", "op",
        F.when(F.col("op") == "c", F.lit(None)).otherwise(F.col("before_json")).alias("before_json"),
        F.when(F.col("op") == "d", F.lit(None)).otherwise(F.col("after_json")).alias("after_json"))


def differing_ranges(old: DataFrame, new: DataFrame, key: str, width: int) -> DataFrame:
    """Numbers of the key ranges (``width`` whole numbers each) in which the snapshots differ.

    Each snapshot is reduced to a row count and two sums of row hashes per
    range, on the map side first, so whole tables are compared without moving
    their rows.
    """
    columns = [c for c in new.columns if c != key]

    def sums(frame: DataFrame) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), F.to_json(F.struct(key, *columns), {"ignoreNullFields": "false"})) for seed in (1, 2)]
        return frame.groupBy(F.floor(F.col(key) / width).alias("range")).agg(F.struct(
            F.count("*"), *[F.sum(h.cast("decimal(38,0)")) for h in hashes]).alias("sums"))

    before, after = sums(old).withColumnRenamed("sums", "before"), sums(new).withColumnRenamed("sums", "after")
    return before.join(after, "range", "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))).select("range")


def snapshot_changes_by_range(old: DataFrame, new: DataFrame, key: str, width: int = 1_000_000) -> DataFrame:
    """``snapshot_changes`` for huge tables that hardly changed: only key ranges that differ are joined.

    ``key`` is a whole number.  The ranges are found first; then each snapshot
    is cut to them where it is read.
    """
    ranges = broadcast_if_small(staged(differing_ranges(old, new, key, width), "differing-ranges"))

    def cut(frame: DataFrame) -> DataFrame:
        return frame.join(ranges, F.floor(F.col(key) / width) == ranges["range"], "left_semi")

    return snapshot_changes(cut(old), cut(new), key)


# Queries over an exported table folder -------------------------------------------------

def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_records")


def change_events_decoded_query(spark: SparkSession, root: str) -> DataFrame:
    return decoded_events(_records(spark, root)).select(*EVENT_COLUMNS)


def change_record_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    """Split the records into decoded events and quarantine folders; return the quarantine."""
    path = f"{shared_work_dir(spark)}/clinlake-jobs/validated-{uuid.uuid4().hex}"
    write_validated(_records(spark, root), f"{path}/events", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine").select(*POSITION, "reason")


def current_state_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_images(decoded_events(_records(spark, root), deduplicate=False))


def state_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return state_as_of(decoded_events(_records(spark, root), deduplicate=False), "2024-01-01 00:00:00")


def topic_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return topic_summary(_records(spark, root))


def schema_history_query(spark: SparkSession, root: str) -> DataFrame:
    return schema_history(_records(spark, root))


def deduplicate_records_query(spark: SparkSession, root: str) -> DataFrame:
    return deduplicate_records(_records(spark, root))


def late_change_records_query(spark: SparkSession, root: str) -> DataFrame:
    return late_records(_records(spark, root))


def route_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """Route the records into one folder per table under the work folder and read them back."""
    path = f"{shared_work_dir(spark)}/clinlake-jobs/routed-{uuid.uuid4().hex}"
    write_routed(route_records(_records(spark, root), ["clinicdb"]), path)
    return read_routed(spark, path)


# Reference SQL (DuckDB over tables registered under their names) -------------------------

DEDUPLICATE_RECORDS_SQL = 'SELECT DISTINCT ON (topic, partition, "offset") * FROM change_records'

TOPIC_SUMMARY_SQL = """
SELECT topic, partition, CAST(sum(n) AS BIGINT) AS rows, count(*) AS positions,
       CAST(sum(t) AS BIGINT) AS tombstones, min("offset") AS min_offset, max("offset") AS max_offset,
       min(mn) AS min_time, max(mx) AS max_time
FROM (SELECT topic, partition, "offset", count(*) AS n, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS t,
             min(timestamp) AS mn, max(timestamp) AS mx
      FROM change_records GROUP BY topic, partition, "offset") positions
GROUP BY topic, partition
"""

LATE_CHANGE_RECORDS_SQL = """
SELECT topic, partition, "offset", timestamp, prior - epoch_ms(timestamp) AS lateness_ms
FROM (SELECT *, max(epoch_ms(timestamp)) OVER (
                  PARTITION BY topic, partition ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM change_records) d) w
WHERE prior - epoch_ms(timestamp) > 10000
"""

SCHEMA_HISTORY_SQL = """
SELECT v->>'$.databaseName' AS database,
       row_number() OVER (PARTITION BY v->>'$.databaseName' ORDER BY "offset") AS seq,
       "offset", record_time, v->>'$.ddl' AS ddl
FROM (SELECT decode(value) AS v, "offset", timestamp AS record_time
      FROM (SELECT DISTINCT ON (partition, "offset") * FROM change_records WHERE topic = 'ehrsrv7') d
      WHERE value IS NOT NULL AND json_valid(decode(value))
        AND json_type(decode(value)) = 'OBJECT') parsed
"""

ROUTE_CHANGES_SQL = """
SELECT topic, partition, "offset", split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS database,
       split_part(topic, '.', 3) AS table_name, decode(value) AS value
FROM change_records
WHERE len(string_split(topic, '.')) = 3 AND split_part(topic, '.', 2) IN ('clinicdb')
"""

# Valid envelopes of distinct table-topic records, with their parsed payload.
_ENVELOPES_SQL = """
SELECT *, CASE WHEN value IS NULL THEN NULL
               WHEN NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT' THEN 'not_json'
               WHEN json_type(json_extract(decode(value), '$.payload')) IS DISTINCT FROM 'OBJECT'
                 THEN 'bad_envelope'
               WHEN coalesce(json_extract_string(decode(value), '$.payload.op'), '') NOT IN ('c', 'u', 'd', 'r')
                 THEN 'bad_envelope'
               WHEN json_extract_string(decode(value), '$.payload.op') IN ('c', 'u', 'r')
                    AND coalesce(json_type(json_extract(decode(value), '$.payload.after')), 'NULL') = 'NULL'
                 THEN 'bad_envelope'
               WHEN json_extract_string(decode(value), '$.payload.op') = 'd'
                    AND coalesce(json_type(json_extract(decode(value), '$.payload.before')), 'NULL') = 'NULL'
                 THEN 'bad_envelope'
          END AS reason
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_records
      WHERE len(string_split(topic, '.')) = 3) d
"""

CHANGE_RECORD_QUARANTINE_SQL = f"""
SELECT topic, partition, "offset", reason FROM ({_ENVELOPES_SQL}) e WHERE reason IS NOT NULL
"""

CHANGE_EVENTS_DECODED_SQL = f"""
SELECT topic, partition, "offset", timestamp AS record_time, split_part(topic, '.', 2) AS db,
       split_part(topic, '.', 3) AS table_name,
       json_extract_string(decode(value), '$.payload.op') AS op,
       CASE WHEN json_type(json_extract(decode(value), '$.payload.before')) = 'OBJECT'
            THEN CAST(json_extract(decode(value), '$.payload.before') AS VARCHAR) END AS before_json,
       CASE WHEN json_type(json_extract(decode(value), '$.payload.after')) = 'OBJECT'
            THEN CAST(json_extract(decode(value), '$.payload.after') AS VARCHAR) END AS after_json,
       TRY_CAST(json_extract(decode(value), '$.payload.ts_ms') AS BIGINT) AS source_ts_ms
FROM ({_ENVELOPES_SQL}) e WHERE reason IS NULL
"""


def latest_state_sql(as_of: str | None = None) -> str:
    time_filter = f"WHERE record_time <= TIMESTAMPTZ '{as_of}+00'" if as_of else ""
    return f"""
SELECT table_name, key_json, after_json, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, key_json ORDER BY "offset" DESC) AS rn
  FROM (SELECT d.*, CAST(json_extract(decode(c.key), '$.payload') AS VARCHAR) AS key_json
        FROM ({CHANGE_EVENTS_DECODED_SQL}) d
        JOIN (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_records) c
          USING (topic, partition, "offset")
        {time_filter}) events
  WHERE json_type(key_json) = 'OBJECT') ranked
WHERE rn = 1 AND op IS NOT NULL AND op <> 'd'
"""


CURRENT_STATE_SQL = latest_state_sql()
STATE_AS_OF_SQL = latest_state_sql("2024-01-01 00:00:00")
