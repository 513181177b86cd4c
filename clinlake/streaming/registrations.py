"""Registration statistics as continuously running, restartable streaming jobs.

``start_hourly_registrations`` is the production form: it drops repeated
deliveries before anything else, decodes both change topics, interval-joins
them with watermark-bounded state, aggregates closed hourly windows, and
appends each closed window exactly once to a Parquet table.  The Parquet sink
commits a micro-batch's files atomically through its own log, and the
checkpoint records which input offsets each committed batch covered, so a
stop and restart at any point neither loses nor repeats a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinlake.plans import registrations as reg
from clinlake.plans.capture import POSITION
from clinlake.streaming.runner import checkpointed, require_stream


def deduplicated_records(records: DataFrame, delay: str = reg.WATERMARK_DELAY) -> DataFrame:
    """Records watermarked on their record time, repeated deliveries dropped.

    The watermark set here carries through the decoded time columns.  Give it
    one topic at a time: a shared one would follow the topic that runs ahead
    and drop all that the other still has to deliver.
    """
    return require_stream(records).withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(POSITION)


def registration_pairs(records: DataFrame, lower: str = reg.LOWER_BOUND,
                       upper: str = reg.UPPER_BOUND, deduplicate: bool = True) -> DataFrame:
    """Streaming registration pairs (person columns, then patient columns)."""
    if deduplicate:
        persons, patients = (
            changes(deduplicated_records(records.where(F.col("topic") == topic)), delay=None)
            for changes, topic in ((reg.person_changes, reg.PERSON_TOPIC), (reg.patient_changes, reg.PATIENT_TOPIC)))
    else:
        persons = reg.person_changes(records)
        patients = reg.patient_changes(records)
    return reg.match_registrations(persons, patients, lower, upper)


def hourly_registrations(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Closed hourly windows of registration statistics per creator."""
    return reg.hourly_stats(registration_pairs(records, deduplicate=deduplicate))


def start_hourly_registrations(records: DataFrame, table_path: str, checkpoint: str,
                               available_now: bool = False, processing_time: str | None = None,
                               name: str | None = None) -> StreamingQuery:
    """Append every closed (hour, creator) group once to the Parquet table at ``table_path``."""
    stats = hourly_registrations(records)
    writer = stats.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return checkpointed(writer, checkpoint, name, available_now, processing_time).start()
