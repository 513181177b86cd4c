"""Typed mirrors of captured tables, kept current from their change records.

A mirror row holds the latest image of a key.  It also remembers the offset
of the change it came from and whether that change deleted the key, so merging
the same or an older change again (a replay, a repeated delivery) never moves
a row backwards or brings a deleted key back: every merge is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.changes import epoch_days_to_date, epoch_millis_to_time, flag
from clinlake.plans.capture import CURRENT_STATE_SQL, decoded_events, latest_changes
from clinlake.sources import versioned
from clinlake.sources.topics import RECORD_SCHEMA

OFFSET, DELETED = "_offset", "_deleted"


@dataclass(frozen=True)
class MirrorSpec:
    """How one captured table's images become typed mirror rows."""

    table: str
    key: str
    image_ddl: str
    columns: tuple[tuple[str, object], ...]

    def typed(self, image: str) -> list[Column]:
        return [conv(F.col(f"{image}.{name}")).alias(name) for name, conv in self.columns]

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]


def _same(col: Column) -> Column:
    return col


PATIENT_MIRROR = MirrorSpec(
    table="patient", key="patient_id",
    image_ddl="patient_id bigint, date_created bigint, allergy_status string, creator bigint, voided int",
    columns=(("patient_id", _same), ("date_created", epoch_millis_to_time), ("allergy_status", _same),
             ("creator", _same), ("voided", flag)),
)

PERSON_MIRROR = MirrorSpec(
    table="person", key="person_id",
    image_ddl="person_id bigint, gender string, birthdate bigint, dead int",
    columns=(("person_id", _same), ("gender", _same), ("birthdate", epoch_days_to_date), ("dead", flag)),
)


def mirror_changes(events: DataFrame, spec: MirrorSpec) -> DataFrame:
    """The latest change per key of one table as mirror rows (typed columns, offset, deleted)."""
    rows = events.where(F.col("table_name") == spec.table).withColumn(
        spec.key, F.get_json_object("key_json", f"$.{spec.key}").try_cast("bigint"))
    latest = latest_changes(rows, [spec.key])
    image = F.from_json("after_json", spec.image_ddl).alias("_image")
    return latest.select(spec.key, "offset", "deleted", image).select(
        *[F.col(spec.key) if name == spec.key else c
          for name, c in zip(spec.column_names, spec.typed("_image"))],
        F.col("offset").alias(OFFSET), F.col("deleted").alias(DELETED))


def live_rows(mirror: DataFrame, spec: MirrorSpec) -> DataFrame:
    """The mirror as users see it: live keys, typed columns only."""
    return mirror.where(~F.col(DELETED)).select(*spec.column_names)


def upsert_batch(batch: DataFrame, table_path: str, spec: MirrorSpec, compact_after: int = 50) -> None:
    """Add one batch of change records to the mirror table at ``table_path``.

    Only the latest change of each key in the batch is written, and nothing
    stored is read.  Rows carry the offset of their change, so neither a
    replayed batch nor one that comes late does harm.  After ``compact_after``
    batches the newest row of each key is written as a new version.
    """
    changes = mirror_changes(decoded_events(batch, deduplicate=False), spec)
    versioned.add_rows(changes, table_path, [spec.key], OFFSET, compact_after)


def read_mirror(spark: SparkSession, table_path: str, spec: MirrorSpec) -> DataFrame:
    """The live rows of a mirror; none before its first change."""
    stored = versioned.read_newest(spark, table_path, [spec.key], OFFSET)
    if stored is None:
        return mirror_from_records(spark.createDataFrame([], RECORD_SCHEMA), spec)
    return live_rows(stored, spec)


def mirror_from_records(records: DataFrame, spec: MirrorSpec) -> DataFrame:
    """The mirror a full replay of ``records`` produces, computed in one batch."""
    return live_rows(mirror_changes(decoded_events(records, deduplicate=False), spec), spec)


# Reference SQL (DuckDB over tables registered under their names) -------------------------

def _mirror_sql(table: str, key: str, columns: str) -> str:
    return f"""
SELECT CAST(json_extract(key_json, '$.{key}') AS BIGINT) AS {key}, {columns}
FROM ({CURRENT_STATE_SQL}) state WHERE table_name = '{table}'
"""


PATIENT_MIRROR_SQL = _mirror_sql("patient", "patient_id", """
       epoch_ms(TRY_CAST(after_json->>'$.date_created' AS BIGINT)) AS date_created,
       after_json->>'$.allergy_status' AS allergy_status,
       TRY_CAST(after_json->>'$.creator' AS BIGINT) AS creator,
       CASE TRY_CAST(after_json->>'$.voided' AS BIGINT) WHEN 1 THEN true WHEN 0 THEN false END AS voided""")

PERSON_MIRROR_SQL = _mirror_sql("person", "person_id", """
       after_json->>'$.gender' AS gender,
       CAST(DATE '1970-01-01' + TRY_CAST(after_json->>'$.birthdate' AS INTEGER) AS DATE) AS birthdate,
       CASE TRY_CAST(after_json->>'$.dead' AS BIGINT) WHEN 1 THEN true WHEN 0 THEN false END AS dead""")
