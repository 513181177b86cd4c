"""Changes per table and hour as a stream that restates an hour when late records reach it.

A watermark would drop late records.  Here every record counts: late ones also
go to an output of their own, and an hour they fall into is written anew with
higher counts.  Spark's part is the micro-batches; the ledger keeps repeated
deliveries out, and each topic partition's latest time so far is carried from
batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinlake.operators.lookups import broadcast_if_small
from clinlake.operators.sequence import BLOCK_COLUMN, clustered_by_block, max_before
from clinlake.plans.capture import LATENESS_ALLOWANCE_MS, POSITION, decoded_events
from clinlake.sources import versioned
from clinlake.streaming.ledger import add_to_ledger, read_ledger, unseen_records
from clinlake.streaming.runner import checkpointed, require_stream

HOUR = ["db", "table_name", "window_start"]
COUNTS = ["inserts", "updates", "deletes", "late"]
ACTIVITY_SCHEMA = "db string, table_name string, window_start timestamp, inserts bigint, updates bigint, deletes bigint, late bigint"
LATE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, lateness_ms bigint"
TIMES_SCHEMA = "topic string, partition int, latest_ms bigint, batch bigint"


def with_lateness(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Add lateness_ms: how far a record's time lies behind the latest one before it in its topic partition.

    ``latest`` has each partition's latest_ms of earlier batches.  Null for the
    first record of a partition.
    """
    timed = max_before(records.withColumn("_ms", F.unix_millis("timestamp")), ["topic", "partition"], "offset", "_ms", "_prior")
    carried = broadcast_if_small(latest.select("topic", "partition", "latest_ms"))
    return timed.join(carried, ["topic", "partition"], "left").select(
        *[c for c in records.columns if c != BLOCK_COLUMN], (F.greatest("_prior", "latest_ms") - F.col("_ms")).alias("lateness_ms"))


def hourly_activity(records: DataFrame) -> DataFrame:
    """Inserts, updates, deletes and late ones among them, per database, table and UTC hour of distinct ``records``."""
    events = decoded_events(records, deduplicate=False, keep=("lateness_ms",)).where(F.col("op").isNotNull())
    # A record without a partition or an offset has no place in which it could be late.
    late = (F.col("lateness_ms") > LATENESS_ALLOWANCE_MS) & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("record_time") / 3600) * 3600)
    return events.groupBy("db", "table_name", hour.alias("window_start")).agg(
        F.count(F.when(F.col("op").isin("c", "r"), 1)).alias("inserts"), F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"), F.count(F.when(late, 1)).alias("late"))


def _stored(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    stored = versioned.read_newest(spark, path, keys, "batch")
    return spark.createDataFrame([], schema) if stored is None else stored


def count_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add one micro-batch to the tables under ``path``; steps that an interrupted run has done are left.

    The ledger comes last, so the records are still new to it when a batch is replayed.
    """
    spark, keys = batch.sparkSession, ["topic", "partition"]
    batch = batch.persist()
    times = _stored(spark, f"{path}/times", keys, TIMES_SCHEMA)
    if times.where(F.col("batch") >= batch_id).isEmpty():
        clustered = clustered_by_block(batch, keys, "offset")  # as both steps below need it, so records move once
        new = with_lateness(unseen_records(clustered, read_ledger(spark, f"{path}/ledger")), times).persist()
        late = new.where(F.col("lateness_ms") > LATENESS_ALLOWANCE_MS)
        versioned.commit_once(late.select(*POSITION, "timestamp", "lateness_ms"), f"{path}/late", batch_id)

        hours = _stored(spark, f"{path}/hours", HOUR, f"{ACTIVITY_SCHEMA}, batch bigint")
        if hours.where(F.col("batch") >= batch_id).isEmpty():
            before = hours.select(*HOUR, *[F.col(c).alias(f"_{c}") for c in COUNTS])
            restated = hourly_activity(new).join(before, HOUR, "left").select(
                *HOUR, *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in COUNTS])
            versioned.add_rows(restated.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{path}/hours", HOUR, "batch")

        latest = new.groupBy(*keys).agg(F.max(F.unix_millis("timestamp")).alias("latest_ms")).unionByName(
            times.select(*keys, "latest_ms")).groupBy(*keys).agg(F.max("latest_ms").alias("latest_ms"))
        versioned.add_rows(latest.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{path}/times", keys, "batch")
        new.unpersist()
    add_to_ledger(batch, batch_id, f"{path}/ledger")
    batch.unpersist()


def start_hourly_activity(records: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Keep counts per table and hour, and the late records, under ``path``.

    A topic partition's records must come in the order of their offsets, as
    topics deliver them; repeats may come at any time.
    """
    writer = require_stream(records).writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, path))
    return checkpointed(writer, checkpoint, name, available_now, processing_time).start()


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The counts as last stated."""
    return _stored(spark, f"{path}/hours", HOUR, f"{ACTIVITY_SCHEMA}, batch bigint").drop("batch")


def read_late_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that came more than the allowance behind their partition, with how late they were."""
    return versioned.read_batches(spark, f"{path}/late", LATE_SCHEMA)
