"""Encounter documents: one nested, JSON-bearing record per clinical encounter.

Plan shape (per document build):

1. The encounter facts are inner-joined (or left-joined, when every encounter
   must be kept) to their dictionary lookups -- form, location, encounter type
   (size-checked broadcast joins) -- and to visit details and patient
   identities (sort-merge joins on visit_id and patient_id).
2. Providers and active orders are each reduced, separately, to one sorted
   JSON array per encounter_id.  They never meet each other, so the
   providers x orders fan-out of a join-then-group plan is never formed.
3. Both arrays are left-joined on encounter_id; the aggregated sides are
   already hash-partitioned by that key, so only the context side moves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import orderer_label, provider_label, to_json_utc, visit_label
from clinlake.operators.lookups import left_lookup
from clinlake.operators.nesting import attach_arrays, nest_json_array
from clinlake.plans import dimensions as dim
from clinlake.session import shared_work_dir
from clinlake.sources import versioned
from clinlake.sources.tables import Tables

DOCUMENT_COLUMNS = [
    "encounter_id", "person_id", "type", "location_id", "person_uuid", "couch_id", "uuid",
    "encounterdatetime", "encountertype", "form", "location", "encounterproviders", "visit",
    "orders", "build_date",
]

# Type tag carried by every encounter document.
DOCUMENT_TYPE = "encounter"


def provider_element() -> Column:
    """Array element for one staffing row."""
    return F.when(F.col("encounter_provider_uuid").isNotNull(), F.struct(
        F.col("encounter_provider_uuid").alias("uuid"),
        F.col("provider_name").alias("display"),
        F.struct(
            F.col("provider_uuid").alias("uuid"),
            provider_label("provider_identifier", "provider_name").alias("display"),
        ).alias("provider"),
    ))


def order_element() -> Column:
    """Array element for one order-details row."""
    return F.when(F.col("order_uuid").isNotNull(), F.struct(
        F.col("order_uuid").alias("uuid"),
        F.col("order_number").alias("orderNumber"),
        F.struct(F.col("concept_uuid").alias("uuid"), F.col("concept_name").alias("display")).alias("concept"),
        F.struct(
            F.col("provider_uuid").alias("uuid"),
            orderer_label("provider_identifier", "provider_name").alias("display"),
        ).alias("orderer"),
        F.col("order_action").alias("action"),
        F.col("date_activated").alias("dateActivated"),
        F.col("date_created").alias("dateCreated"),
        F.col("urgency").alias("urgency"),
        F.col("order_type_name").alias("type"),
    ))


def _named(name: str, uuid: str) -> Column:
    """``{name, uuid}``, or null (left out of the JSON) when both are missing."""
    return F.when(F.col(name).isNotNull() | F.col(uuid).isNotNull(),
                  F.struct(F.col(name).alias("name"), F.col(uuid).alias("uuid")))


def visit_json() -> Column:
    return to_json_utc(F.struct(
        F.col("visit_uuid").alias("uuid"),
        F.col("date_started").alias("dateStarted"),
        F.col("date_stopped").alias("dateStopped"),
        _named("visit_type_name", "visit_type_uuid").alias("visitType"),
        _named("visit_location_name", "visit_location_uuid").alias("location"),
        visit_label("visit_type_name", "visit_location_name", "date_started").alias("display"),
    ))


def _marked(frame: DataFrame, marker: str) -> DataFrame:
    return frame.withColumn(marker, F.lit(True))


def encounter_context(encounter: DataFrame, metadata_entry: DataFrame, visits: DataFrame,
                      patients: DataFrame, keep_all: bool = False) -> DataFrame:
    """Encounters with their lookups; one row per encounter.

    With ``keep_all`` every encounter stays and the ``_has_*`` markers tell
    which piece of context was found; otherwise encounters missing any piece
    are dropped.  The lookups are unique on their keys, so no row multiplies.
    """
    how = "left" if keep_all else "inner"
    visits = visits.withColumnRenamed("location_uuid", "visit_location_uuid").withColumnRenamed(
        "location_name", "visit_location_name")
    types = dim.encounter_type_lookup(metadata_entry)
    rows = (
        encounter.select("encounter_id", "uuid", "patient_id", "encounter_type", "form_id",
                         "location_id", "visit_id", "encounter_datetime")
        .join(_marked(dim.form_lookup(metadata_entry), "_has_form"), "form_id", how)
        .join(_marked(dim.location_lookup(metadata_entry), "_has_location"), "location_id", how)
        .join(_marked(types, "_has_encounter_type"),
              F.col("encounter_type") == types["encounter_type_id"], how)
    )
    visits = _marked(visits, "_has_visit")
    if keep_all:  # many encounters have no visit
        rows = left_lookup(rows, "visit_id", visits.withColumnRenamed("visit_id", "_visit_id"), "_visit_id")
    else:
        rows = rows.join(visits, "visit_id")
    return rows.join(_marked(patients, "_has_patient"), "patient_id", how)


def assemble_documents(context: DataFrame, staffing: DataFrame, orders: DataFrame,
                       build_date: Column | None = None) -> DataFrame:
    """Nest providers and orders under the encounter context and project the document."""
    providers = nest_json_array(staffing, "encounter_id", provider_element(), "encounterproviders")
    order_arrays = nest_json_array(orders, "encounter_id", order_element(), "orders")
    stamp = build_date if build_date is not None else F.current_timestamp()
    return attach_arrays(context, "encounter_id", providers, order_arrays).select(
        "encounter_id",
        F.col("patient_id").alias("person_id"),
        F.lit(DOCUMENT_TYPE).alias("type"),
        "location_id",
        "person_uuid",
        F.col("encounter_id").cast("string").alias("couch_id"),
        "uuid",
        F.col("encounter_datetime").alias("encounterdatetime"),
        F.struct(F.col("encounter_type_name").alias("display"),
                 F.col("encounter_type_uuid").alias("uuid")).alias("encountertype"),
        F.struct(F.col("form_name").alias("name"), F.col("form_uuid").alias("uuid")).alias("form"),
        F.struct(F.col("location_name").alias("display"),
                 F.col("location_uuid").alias("uuid")).alias("location"),
        "encounterproviders",
        visit_json().alias("visit"),
        "orders",
        stamp.cast("timestamp").alias("build_date"),
    )


def _parts(t: Tables):
    directory = dim.staff_directory(t.provider, t.person_name)
    visits = dim.visit_details(t.visit, t.metadata_entry)
    patients = dim.patient_identities(t.person, t.patient)
    staffing = dim.encounter_staffing(t.encounter_provider, directory)
    orders = dim.order_details(t.clinical_orders, t.metadata_entry, t.concept_name, directory)
    return visits, patients, staffing, orders


def encounter_documents(t: Tables, keep_all: bool = False, build_date: Column | None = None) -> DataFrame:
    visits, patients, staffing, orders = _parts(t)
    context = encounter_context(t.encounter, t.metadata_entry, visits, patients, keep_all)
    return assemble_documents(context, staffing, orders, build_date)


def encounter_wide(t: Tables) -> DataFrame:
    """The joined row set before nesting: context x staffing rows x order rows per encounter.

    This is the plan that grouping-after-joining would use; it is kept for
    auditing and as a second route to the documents.  Column names are unique.
    """
    visits, patients, staffing, orders = _parts(t)
    context = encounter_context(t.encounter, t.metadata_entry, visits, patients)
    staff = staffing.select(
        "encounter_id", "encounter_provider_uuid",
        *[F.col(c).alias(f"staff_{c}") for c in staffing.columns
          if c not in ("encounter_id", "encounter_provider_uuid")])
    order_rows = orders.select(
        "encounter_id", *[F.col(c).alias(f"order_{c}") if not c.startswith("order_") else F.col(c)
                          for c in orders.columns if c not in ("encounter_id",)])
    return (context.drop(*[c for c in context.columns if c.startswith("_has_")])
            .join(staff, "encounter_id", "left").join(order_rows, "encounter_id", "left"))


def documents_from_wide(wide: DataFrame, build_date: Column | None = None) -> DataFrame:
    """Group the wide join back to documents (the join-then-group route)."""
    staffing = wide.select(
        "encounter_id", "encounter_provider_uuid",
        F.col("staff_provider_name").alias("provider_name"),
        F.col("staff_provider_uuid").alias("provider_uuid"),
        F.col("staff_provider_identifier").alias("provider_identifier"))
    orders = wide.select(
        "encounter_id", "order_uuid", "order_number", "order_action",
        F.col("order_date_activated").alias("date_activated"),
        F.col("order_date_created").alias("date_created"),
        F.col("order_urgency").alias("urgency"),
        "order_type_name",
        F.col("order_concept_uuid").alias("concept_uuid"),
        F.col("order_concept_name").alias("concept_name"),
        F.col("order_provider_uuid").alias("provider_uuid"),
        F.col("order_provider_identifier").alias("provider_identifier"),
        F.col("order_provider_name").alias("provider_name"))
    context_cols = [c for c in wide.columns if not (c.startswith("staff_") or c.startswith("order_")
                                                    or c == "encounter_provider_uuid")]
    context = wide.select(*context_cols).dropDuplicates(["encounter_id"])
    return assemble_documents(context, staffing, orders, build_date)


REASONS_ENCOUNTER = [("_has_form", "form"), ("_has_location", "location"),
                     ("_has_encounter_type", "encounter_type"), ("_has_visit", "visit"),
                     ("_has_patient", "patient")]


def dropped_encounters(t: Tables) -> DataFrame:
    """Encounters that get no document, with the first missing piece of context."""
    visits = dim.visit_details(t.visit, t.metadata_entry).select("visit_id")
    patients = dim.patient_identities(t.person, t.patient).select("patient_id")
    context = encounter_context(t.encounter, t.metadata_entry, visits, patients, keep_all=True)
    reason = F.lit(None).cast("string")
    for marker, label in reversed(REASONS_ENCOUNTER):
        reason = F.when(F.col(marker).isNull(), F.lit(label)).otherwise(reason)
    return context.select("encounter_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def documented_encounter_ids(t: Tables) -> DataFrame:
    visits = dim.visit_details(t.visit, t.metadata_entry).select("visit_id")
    patients = dim.patient_identities(t.person, t.patient).select("patient_id")
    return (t.encounter.select("encounter_id", "form_id", "location_id", "encounter_type", "visit_id", "patient_id")
            .join(dim.form_lookup(t.metadata_entry).select("form_id"), "form_id", "left_semi")
            .join(dim.location_lookup(t.metadata_entry).select("location_id"), "location_id", "left_semi")
            .join(dim.encounter_type_lookup(t.metadata_entry).select(
                F.col("encounter_type_id").alias("encounter_type")), "encounter_type", "left_semi")
            .join(visits, "visit_id", "left_semi")
            .join(patients, "patient_id", "left_semi")
            .select("encounter_id"))


def dropped_orders(t: Tables) -> DataFrame:
    """Orders that contribute to no document, with the first failing check."""
    order_types = dim.order_type_lookup(t.metadata_entry).select(
        "order_type_id", F.lit(True).alias("_has_type"))
    named = dim.concept_dictionary(t.metadata_entry, t.concept_name).select("concept_id").distinct().withColumn(
        "_has_concept", F.lit(True))
    providers = t.provider.select(F.col("provider_id").alias("orderer"), F.lit(True).alias("_has_orderer"))
    documented = documented_encounter_ids(t).withColumn("_has_document", F.lit(True))
    checked = (t.clinical_orders.select("order_id", "voided", "order_type_id", "concept_id", "orderer", "encounter_id")
               .join(order_types, "order_type_id", "left")
               .join(named, "concept_id", "left")
               .join(providers, "orderer", "left")
               .join(documented, "encounter_id", "left"))
    reason = (F.when(F.coalesce(F.col("voided"), F.lit(True)), "voided")
              .when(F.col("_has_type").isNull(), "order_type")
              .when(F.col("_has_concept").isNull(), "concept")
              .when(F.col("_has_orderer").isNull(), "orderer")
              .when(F.col("_has_document").isNull(), "encounter"))
    return checked.select("order_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def content_digest() -> Column:
    """SHA-256 of all that a document says; its key and build_date are left out."""
    long = ("encounterproviders", "visit", "orders")  # hashed as they are, which is cheaper than writing them as JSON
    content = [F.sha2(c, 256).alias(c) if c in long else F.col(c)
               for c in DOCUMENT_COLUMNS if c not in ("encounter_id", "encounterdatetime", "build_date")]
    time = F.unix_micros("encounterdatetime").alias("encounterdatetime")  # JSON would cut it to milliseconds
    return F.unhex(F.sha2(F.to_json(F.struct(time, *content), {"ignoreNullFields": "false"}), 256))


def document_digests(documents: DataFrame) -> DataFrame:
    """encounter_id and digest: what a merge must know of stored documents, without moving their texts."""
    return documents.select("encounter_id", content_digest().alias("digest"))


def changed_documents(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """What turns the stored documents, given as ``document_digests``, into the fresh ones: new and
    altered documents, and stored ones that were not rebuilt, marked as deleted.  The build_date
    alone is no alteration."""
    old = stored.select(F.col("encounter_id").alias("_stored_id"), "digest")
    gone = F.col("encounter_id").isNull()
    return fresh.join(old, fresh["encounter_id"] == old["_stored_id"], "full").where(
        gone | F.col("_stored_id").isNull() | (content_digest() != F.col("digest"))).select(
        F.coalesce("encounter_id", "_stored_id").alias("encounter_id"),
        *[c for c in DOCUMENT_COLUMNS if c != "encounter_id"], gone.alias(versioned.DELETED))


def upsert_documents(fresh: DataFrame, table_path: str, rebuilt: DataFrame | None = None,
                     compact_after: int = 50) -> DataFrame:
    """Bring the versioned document table at ``table_path`` up to a fresh build.

    ``rebuilt`` holds the encounter_id of all encounters that the build looked
    at; stored documents of others stay (None: it looked at all).  Only
    documents that changed are written, in one atomic commit; the others keep
    their build_date.  After ``compact_after`` such commits the whole table is
    written as a new version.  Returns the current table.
    """
    spark, keys = fresh.sparkSession, ["encounter_id"]
    few = None if rebuilt is None else [r.encounter_id for r in rebuilt.select(*keys).limit(versioned.FEW_KEYS + 1).collect()]
    is_few = few is not None and len(few) <= versioned.FEW_KEYS
    stored = versioned.read_current(spark, table_path, "encounter_id", few if is_few else None)
    if stored is None:
        versioned.commit(fresh.select(*DOCUMENT_COLUMNS), table_path, keys)
    else:
        stored = document_digests(stored)
        if rebuilt is not None and not is_few:
            stored = stored.join(rebuilt, "encounter_id", "left_semi")
        if versioned.commit_changes(changed_documents(fresh, stored), table_path, keys) >= compact_after:
            versioned.commit(versioned.read_current(spark, table_path, "encounter_id"), table_path, keys)
    return versioned.read_current(spark, table_path, "encounter_id")


# Queries over an exported table folder -------------------------------------------------

def build_document_table(t: Tables, path: str, keep_all: bool = False) -> DataFrame:
    """Build the documents once (one build_date for the run), write them as a new version of
    the table at ``path`` and return the written table."""
    spark = t.spark
    version = versioned.commit(encounter_documents(t, keep_all=keep_all), path, ["encounter_id"])
    return spark.read.parquet(versioned.version_path(path, version))


def encounter_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Build the document table into a fresh folder under the shared work folder."""
    path = f"{shared_work_dir(spark)}/clinlake-jobs/documents-{uuid.uuid4().hex}"
    return build_document_table(Tables(spark, root), path)


def encounter_documents_all_encounters_query(spark: SparkSession, root: str) -> DataFrame:
    return encounter_documents(Tables(spark, root), keep_all=True)


def encounter_wide_query(spark: SparkSession, root: str) -> DataFrame:
    return encounter_wide(Tables(spark, root))


def dropped_encounters_query(spark: SparkSession, root: str) -> DataFrame:
    return dropped_encounters(Tables(spark, root))


def dropped_orders_query(spark: SparkSession, root: str) -> DataFrame:
    return dropped_orders(Tables(spark, root))
