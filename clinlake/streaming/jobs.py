"""Streaming jobs run to the end of an archived record log.

Each function replays the ``change_records`` archive in an exported folder
through the real streaming job (file source, checkpoint, sink) with an
``availableNow`` trigger, then reads back what the job wrote.  Output and
checkpoint folders are made fresh under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import mirrors
from clinlake.plans import registrations as reg
from clinlake.plans.change_documents import STATE_SCHEMA, documents_for
from clinlake.plans.topics import CLINICAL_TOPICS, keys_and_values_as_text, topic_records_raw, values_as_text
from clinlake.session import shared_work_dir
from clinlake.sources import versioned
from clinlake.sources.tables import RECORD_LOGS, Tables, table_path
from clinlake.sources.topics import read_archive
from clinlake.streaming import activity, ledger
from clinlake.streaming import mirror as mirror_stream
from clinlake.streaming import registrations as reg_stream
from clinlake.streaming import relay
from clinlake.streaming.documents import start_document_refresh
from clinlake.streaming.runner import checkpointed, finish

CHANGE_LOG = ("change_records",)


def job_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_work_dir(spark)}/clinlake-jobs/{job}-{uuid.uuid4().hex}"


def archived_stream(spark: SparkSession, root: str, logs: Iterable[str] = CHANGE_LOG) -> DataFrame:
    """The records of the named logs, each a Parquet file or a folder of them.

    The path is a pattern even for one log, as a file stream takes no path of a single file.
    """
    return read_archive(spark, table_path(root, f"{{{','.join(logs)}}}"), streaming=True)


def appended(spark: SparkSession, job: str, stream: DataFrame) -> DataFrame:
    """Run ``stream`` to the end of its input in append mode and return the rows it wrote."""
    work = job_folder(spark, job)
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", f"{work}/table")
    finish(checkpointed(writer, f"{work}/checkpoint", available_now=True).start())
    return spark.read.schema(stream.schema).parquet(f"{work}/table")


def patient_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the patient topic as a typed row with its record time."""
    return appended(spark, "patient-changes", reg.patient_changes(archived_stream(spark, root)))


def person_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the person topic as a typed row with its record time."""
    return appended(spark, "person-changes", reg.person_changes(archived_stream(spark, root)))


def registration_stream(spark: SparkSession, root: str) -> DataFrame:
    """Person changes with the patient changes of the same id in the ten minutes before."""
    return appended(spark, "registrations", reg_stream.registration_pairs(archived_stream(spark, root), deduplicate=False))


def hourly_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of these pairs per hour and creating user, written once the hour is closed."""
    return appended(spark, "hourly-statistics",
                    reg_stream.hourly_registrations(archived_stream(spark, root), deduplicate=False))


def hourly_registration_ages_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same by the person's age; distinct patients are estimated, as a stream can't count them exactly."""
    pairs = reg_stream.registration_pairs(archived_stream(spark, root), deduplicate=False)
    return appended(spark, "hourly-ages", reg.hourly_ages(pairs, exact=False))


def hourly_registrations_restartable(spark: SparkSession, root: str) -> DataFrame:
    work = job_folder(spark, "hourly-registrations")
    records = archived_stream(spark, root)
    finish(reg_stream.start_hourly_registrations(records, f"{work}/table", f"{work}/checkpoint", available_now=True))
    return spark.read.schema(reg_stream.hourly_registrations(records).schema).parquet(f"{work}/table")


def topic_archive(spark: SparkSession, root: str, pattern: str = CLINICAL_TOPICS) -> DataFrame:
    work = job_folder(spark, "topic-archive")
    records = topic_records_raw(archived_stream(spark, root), pattern)
    finish(relay.start_archive(records, f"{work}/archive", f"{work}/checkpoint", available_now=True))
    return spark.read.schema(relay.archive_frame(records).schema).parquet(f"{work}/archive").select(*relay.ARCHIVE_COLUMNS)


def topic_relay(spark: SparkSession, root: str, pattern: str = CLINICAL_TOPICS) -> DataFrame:
    """The relay's output rows, written to files (a topic target needs a Kafka cluster)."""
    work = job_folder(spark, "topic-relay")
    records = topic_records_raw(archived_stream(spark, root), pattern)
    finish(relay.start_text_relay_to_files(records, f"{work}/relay", f"{work}/checkpoint", available_now=True))
    return spark.read.schema(keys_and_values_as_text(records).schema).parquet(f"{work}/relay")


def fan_out(spark: SparkSession, root: str, pattern: str = CLINICAL_TOPICS) -> DataFrame:
    """Run one subscription into raw and text tables, an archive and a relay; rows per output."""
    work = job_folder(spark, "fan-out")
    tag = uuid.uuid4().hex[:8]
    raw, text = f"fan_out_raw_{tag}", f"fan_out_text_{tag}"
    records = topic_records_raw(archived_stream(spark, root), pattern)
    queries = relay.start_fan_out(records, f"{work}/checkpoint", raw_table=raw, text_table=text,
                                  archive_path=f"{work}/archive", relay={"path": f"{work}/relay"},
                                  available_now=True)
    for query in queries.values():
        finish(query)
    relay.register_file_view(spark, raw, f"{work}/checkpoint/tables/raw", records.schema)
    relay.register_file_view(spark, text, f"{work}/checkpoint/tables/text", values_as_text(records).schema)
    outputs = [
        ("raw", spark.table(raw)),
        ("text", spark.table(text)),
        ("archive", spark.read.schema(relay.archive_frame(records).schema).parquet(f"{work}/archive")),
        ("relay", spark.read.schema(keys_and_values_as_text(records).schema).parquet(f"{work}/relay")),
    ]
    summary = None
    for name, frame in outputs:
        row = frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def _mirror(spark: SparkSession, root: str, spec: mirrors.MirrorSpec) -> DataFrame:
    work = job_folder(spark, f"{spec.table}-mirror")
    finish(mirror_stream.start_mirror(archived_stream(spark, root), spec, f"{work}/table",
                                      f"{work}/checkpoint", available_now=True))
    return mirrors.read_mirror(spark, f"{work}/table", spec)


def patient_mirror_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _mirror(spark, root, mirrors.PATIENT_MIRROR)


def person_mirror_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _mirror(spark, root, mirrors.PERSON_MIRROR)


def topic_records_queryable(spark: SparkSession, root: str, pattern: str = CLINICAL_TOPICS) -> DataFrame:
    """Subscribe to the matching topics from the earliest record into a table queryable by name."""
    work = job_folder(spark, "topic-records")
    name = f"topic_records_{uuid.uuid4().hex[:8]}"
    records = topic_records_raw(archived_stream(spark, root), pattern)
    finish(relay.start_queryable_table(records, name, f"{work}/table", f"{work}/checkpoint",
                                       available_now=True))
    relay.register_file_view(spark, name, f"{work}/table", records.schema)
    return spark.table(name)


def encounter_document_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep a document table current from the change topics; return it after the last batch."""
    work = job_folder(spark, "document-refresh")
    tables = Tables(spark, root)
    finish(start_document_refresh(archived_stream(spark, root, RECORD_LOGS), tables, f"{work}/state",
                                  f"{work}/documents", f"{work}/checkpoint", available_now=True))
    documents = versioned.read_current(spark, f"{work}/documents", "encounter_id")
    if documents is None:  # no change so far
        return documents_for(tables, spark.createDataFrame([], STATE_SCHEMA), None)
    return documents


def replay_proof_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every record of both logs once; return the runs of offsets that the archive holds."""
    work = job_folder(spark, "replay-proof-archive")
    finish(ledger.start_replay_proof_archive(archived_stream(spark, root, RECORD_LOGS), f"{work}/archive",
                                             f"{work}/ledger", f"{work}/checkpoint", available_now=True))
    return ledger.ledger_runs(ledger.read_ledger(spark, f"{work}/ledger"))


def hourly_change_activity(spark: SparkSession, root: str) -> DataFrame:
    """Changes per table and hour of both logs, late records included, as last stated by the stream."""
    work = job_folder(spark, "hourly-activity")
    finish(activity.start_hourly_activity(archived_stream(spark, root, RECORD_LOGS), f"{work}/activity",
                                          f"{work}/checkpoint", available_now=True))
    return activity.read_activity(spark, f"{work}/activity")
