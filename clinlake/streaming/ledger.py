"""A ledger of the change records a streaming job has taken in, so that no replay counts twice.

The ledger holds runs of offsets, not single records: a row per topic partition
and block of offsets, with the block's unbroken runs and how many rows came
for each.  It stays small however long a job runs, and tells a repeated record
however late it comes.  Each micro-batch reads and writes only the blocks it
touches.

A micro-batch can be replayed after a stop.  What a job writes is therefore
kept by batch and done once: ``archive_batch`` first commits the new records,
then the ledger, and skips whatever an interrupted run has committed already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinlake.operators.sequence import BLOCK_COLUMN, with_block
from clinlake.plans.capture import POSITION
from clinlake.sources import versioned
from clinlake.sources.topics import RECORD_SCHEMA
from clinlake.streaming.runner import checkpointed, require_stream

BLOCK = ["topic", "partition", BLOCK_COLUMN]
LEDGER_SCHEMA = (f"topic string, partition int, {BLOCK_COLUMN} bigint, "
                 "runs array<struct<first_offset: bigint, last_offset: bigint, rows: bigint>>, batch bigint")


def batch_runs(records: DataFrame) -> DataFrame:
    """Unbroken runs of offsets within blocks: topic, partition, block, first_offset, last_offset, rows."""
    positions = with_block(records.groupBy(*POSITION).agg(F.count("*").alias("rows")), "offset")
    nth = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("offset"))
    return positions.withColumn("_run", F.col("offset") - nth).groupBy(*BLOCK, "_run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("rows").alias("rows")).drop("_run")


def merged_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``runs`` with those of equal ``keys`` joined where they overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("first_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first_offset") > reached + 1).cast("int"), F.lit(1))
    return runs.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order.rowsBetween(
        Window.unboundedPreceding, 0))).groupBy(*keys, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("rows").alias("rows")).drop("_run")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's current rows; none before the first batch."""
    stored = versioned.read_newest(spark, path, BLOCK, "batch")
    return spark.createDataFrame([], LEDGER_SCHEMA) if stored is None else stored


def _runs_of(ledger: DataFrame) -> DataFrame:
    return ledger.select(*BLOCK, F.inline("runs"))


def unseen_records(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """One record per position that the ledger doesn't hold."""
    rows = with_block(records, "offset").dropDuplicates([*BLOCK, "offset"]).join(ledger.select(*BLOCK, "runs"), BLOCK, "left")
    held = F.exists("runs", lambda run: F.col("offset").between(run["first_offset"], run["last_offset"]))
    return rows.where(~F.coalesce(held, F.lit(False))).select(*records.columns)


def add_to_ledger(records: DataFrame, batch_id: int, path: str) -> None:
    """Enter a batch's records, unless an interrupted run of the same batch has done so."""
    ledger = read_ledger(records.sparkSession, path)
    if not ledger.where(F.col("batch") >= batch_id).isEmpty():
        return
    new = batch_runs(records)
    touched = ledger.join(new.select(*BLOCK).distinct(), BLOCK, "left_semi")
    blocks = merged_runs(_runs_of(touched).unionByName(new), BLOCK).groupBy(*BLOCK).agg(
        F.sort_array(F.collect_list(F.struct("first_offset", "last_offset", "rows"))).alias("runs"))
    versioned.add_rows(blocks.withColumn("batch", F.lit(batch_id).cast("bigint")), path, BLOCK, "batch")


def ledger_runs(ledger: DataFrame) -> DataFrame:
    """topic, partition, first_offset, last_offset, repeats: each unbroken run of offsets that have come, so that
    a lost record shows as a gap; ``repeats`` counts rows beyond one per offset."""
    runs = merged_runs(_runs_of(ledger).drop(BLOCK_COLUMN), ["topic", "partition"])
    return runs.select("topic", "partition", "first_offset", "last_offset",
                       (F.col("rows") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("repeats"))


# Archive of whole records ------------------------------------------------------------------

def archive_batch(batch: DataFrame, batch_id: int, archive_path: str, ledger_path: str) -> None:
    """Write the records of a batch that are new, then enter the whole batch in the ledger."""
    batch = batch.persist()
    versioned.commit_once(unseen_records(batch, read_ledger(batch.sparkSession, ledger_path)), archive_path, batch_id)
    add_to_ledger(batch, batch_id, ledger_path)
    batch.unpersist()


def start_replay_proof_archive(records: DataFrame, archive_path: str, ledger_path: str, checkpoint: str,
                               available_now: bool = False, processing_time: str | None = None,
                               name: str | None = None) -> StreamingQuery:
    """Archive each (topic, partition, offset) of ``records`` once, however late a replay repeats it."""
    writer = require_stream(records).writeStream.foreachBatch(
        lambda batch, batch_id: archive_batch(batch, batch_id, archive_path, ledger_path))
    return checkpointed(writer, checkpoint, name, available_now, processing_time).start()


def read_archived_records(spark: SparkSession, archive_path: str) -> DataFrame:
    return versioned.read_batches(spark, archive_path, RECORD_SCHEMA)
