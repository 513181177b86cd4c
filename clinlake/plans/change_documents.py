"""Encounter documents refreshed from change records instead of full re-reads.

Six captured tables go into a document.  They are brought up to date by
overlaying the latest change of every row on the last full export: a deleted
row disappears, a changed row takes the fields its change image carries and
keeps the others, a new row is added.  Only the encounters a change can affect
are rebuilt -- with staff links and orders that move, both the encounter they
leave and the one they enter -- so a refresh shuffles work in proportion to
the change volume, not to the table sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.images import image_fields, typed_field
from clinlake.operators.lookups import broadcast_if_small, fits_broadcast
from clinlake.plans.capture import decoded_events
from clinlake.plans.captured_tables import (all_change_records, encounter_links, encounter_refresh_list, row_changes,
                                            rows_with_keys)
from clinlake.plans.documents import encounter_documents, upsert_documents
from clinlake.sources import versioned
from clinlake.sources.staging import staged
from clinlake.sources.tables import TABLE_KEYS, Tables

# Captured tables that documents are built from, and those whose rows hang on an encounter and can move to another.
CHILD_TABLES = ("encounter_provider", "clinical_orders")
DOCUMENT_TABLES = ("encounter", "patient", "person", "visit", *CHILD_TABLES)

# Latest change of every captured row, kept between runs of the continuous refresh.
STATE_SCHEMA = "table_name string, key bigint, offset bigint, deleted boolean, after_json string"


def change_state(events: DataFrame) -> DataFrame:
    """The latest change of every row of the tables that documents are built from."""
    return row_changes(events, DOCUMENT_TABLES)


def _of_table(state: DataFrame, name: str) -> DataFrame:
    return state.where(F.col("table_name") == name)


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The exported table ``base`` with its latest ``changes`` overlaid (full outer join on its first column)."""
    key = base.columns[0]
    logged = changes.select(F.col("key").alias("_key"), F.col("deleted").alias("_deleted"),
                            image_fields("after_json").alias("_fields"))
    columns = [F.coalesce(key, "_key").alias(key)]
    for field in base.schema.fields[1:]:
        carried = F.map_contains_key("_fields", F.lit(field.name))
        columns.append(F.when(carried, typed_field(F.col("_fields"), field)).otherwise(F.col(field.name)).alias(field.name))
    return base.join(logged, base[key] == logged["_key"], "full_outer").where(
        ~F.coalesce("_deleted", F.lit(False))).select(*columns)


def _with_keys(t: Tables, state: DataFrame, name: str, keys: DataFrame) -> DataFrame:
    """One captured table cut to ``keys`` (a one-column frame of its key) and overlaid with ``state``."""
    changes = _of_table(state, name).join(keys.toDF("key"), "key", "left_semi")
    return apply_changes(getattr(t, name).join(keys, TABLE_KEYS[name], "left_semi"), changes)


def _children(t: Tables, state: DataFrame, name: str, encounter_ids: DataFrame) -> DataFrame:
    """Rows of a child table that belong to ``encounter_ids`` once ``state`` is overlaid.

    One scan finds the exported rows of these encounters and those that a
    change may bring to them.
    """
    key, changes = TABLE_KEYS[name], _of_table(state, name)
    changed = broadcast_if_small(changes.select(F.col("key").alias(key), F.lit(True).alias("_changed")))
    table = getattr(t, name)
    rows = (table.join(encounter_ids.withColumn("_own", F.lit(True)), "encounter_id", "left")
            .join(changed, key, "left").where("_own or _changed").select(*table.columns))
    return apply_changes(rows, changes).join(encounter_ids, "encounter_id", "left_semi").select(*table.columns)


def documents_for(t: Tables, state: DataFrame, encounter_ids: DataFrame | None, build_date=None) -> DataFrame:
    """Documents built from the export overlaid with ``state``, for ``encounter_ids`` (all when None).

    For a set of encounters every input is first cut to what those encounters
    reference, with the id sets broadcast after a size check.  The encounters
    are staged, as their patients and visits are looked up by them too.
    """
    if encounter_ids is None:
        current = {name: apply_changes(getattr(t, name), _of_table(state, name)) for name in DOCUMENT_TABLES}
        return encounter_documents(t.with_overrides(**current), build_date=build_date)
    ids = encounter_ids.select("encounter_id").distinct()
    # An encounter has one patient and one visit, so the patient and visit id
    # sets are no larger than the encounter id set: one size check covers all.
    hint = F.broadcast if fits_broadcast(ids) else (lambda frame: frame)
    ids = hint(ids)
    encounters = staged(_with_keys(t, state, "encounter", ids), "refreshed-encounters")
    patients = hint(encounters.select("patient_id").distinct())
    visits = hint(encounters.select("visit_id").distinct())
    return encounter_documents(t.with_overrides(
        encounter=encounters,
        patient=_with_keys(t, state, "patient", patients),
        person=_with_keys(t, state, "person", patients.withColumnRenamed("patient_id", "person_id")),
        visit=_with_keys(t, state, "visit", visits),
        **{name: _children(t, state, name, ids) for name in CHILD_TABLES}), build_date=build_date)


def affected_encounters(t: Tables, events: DataFrame, changes: DataFrame, state: DataFrame) -> DataFrame:
    """encounter_id of every encounter whose document ``events`` may alter; ``changes`` is their ``change_state``.

    These are the encounters that the events' images concern, and those that
    the keys of changed rows lead to in the export or in ``state``: a row may be
    known to be gone only from a tombstone, which has no image, and an earlier
    change may have linked an encounter to another patient or visit.
    """
    concerned = [encounter_refresh_list(events, t.encounter).select("encounter_id"),
                 _of_table(changes, "encounter").select(F.col("key").alias("encounter_id"))]
    for name in CHILD_TABLES:
        exported = getattr(t, name).select(TABLE_KEYS[name], "encounter_id")
        concerned.append(rows_with_keys(exported, TABLE_KEYS[name], _of_table(changes, name).select("key")).select("encounter_id"))
    fields = image_fields("after_json")
    relinked = _of_table(state, "encounter").where(~F.col("deleted")).select(
        F.col("key").alias("encounter_id"), *[fields[c].try_cast("bigint").alias(c) for c in ("visit_id", "patient_id")])
    links = t.encounter.select(*relinked.columns).unionByName(relinked)
    changed = changes.where(F.col("table_name").isin("visit", "patient", "person")).select(
        F.when(F.col("table_name") == "visit", "visit_id").otherwise("patient_id").alias("link"), F.col("key").alias("id"))
    concerned.append(encounter_links(links).join(broadcast_if_small(changed.distinct()), ["link", "id"], "left_semi").select(
        "encounter_id"))
    return reduce(DataFrame.unionByName, concerned).dropna().distinct()


def refresh_documents(t: Tables, records: DataFrame, documents_path: str) -> DataFrame:
    """Bring the stored documents at ``documents_path``, built from the export, up to date from ``records``.

    Only documents that the changes alter are written, in one atomic commit;
    the others keep their build_date.  Returns the current documents.
    """
    events = staged(decoded_events(records, deduplicate=False), "document-events")
    state = staged(change_state(events), "document-changes", "table_name")
    affected = staged(affected_encounters(t, events, state, state), "affected-encounters")
    return upsert_documents(documents_for(t, state, affected), documents_path, affected)


def refresh_batch(t: Tables, batch: DataFrame, state_path: str, documents_path: str) -> None:
    """Apply one batch of change records: add it to the change state, rebuild the documents of
    the affected encounters, and commit those that changed (state first, so a replay rebuilds
    the same).  The first batch builds every document."""
    events = decoded_events(batch, deduplicate=False).persist()
    changes = change_state(events).persist()
    if not changes.isEmpty():
        keys = ["table_name", "key"]
        versioned.add_rows(changes, state_path, keys, "offset")
        state = versioned.read_newest(t.spark, state_path, keys, "offset")
        if versioned.latest_version(t.spark, documents_path) is None:
            upsert_documents(documents_for(t, state, None), documents_path)
        else:
            affected = affected_encounters(t, events, changes, state).persist()
            upsert_documents(documents_for(t, state, affected), documents_path, affected)
            affected.unpersist()
    changes.unpersist()
    events.unpersist()


def refreshed_documents(t: Tables, records: DataFrame, build_date=None) -> DataFrame:
    """Documents of the encounters the change records can affect, built from the overlaid tables."""
    events = staged(decoded_events(records, deduplicate=False), "document-events")
    state = staged(change_state(events), "document-changes", "table_name")
    return documents_for(t, state, staged(affected_encounters(t, events, state, state), "affected-encounters"), build_date)


def encounter_documents_from_changes_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refreshed_documents(t, all_change_records(t))
