"""Lookup and context datasets that encounter documents are assembled from.

Each builder takes DataFrames and returns a DataFrame, so it runs unchanged on
any source; the ``*_query`` wrappers read an exported table folder.

Join strategy: the dictionary tables (``metadata_entry``, ``concept_name``,
``provider``) stay the same size as the facts grow.  A plain dictionary scan
is broadcast by Spark's size-checked automatic broadcast
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution); a lookup derived by a join (concept names, provider names) is
broadcast only after ``broadcast_if_small`` has counted its rows.  Joins
between growing tables are left to sort-merge with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import full_name
from clinlake.operators.lookups import broadcast_if_small
from clinlake.sources.tables import Tables

# Kinds of entries held in the metadata_entry dictionary table.
LOCATION, FORM, ENCOUNTER_TYPE, VISIT_TYPE, ORDER_TYPE, CONCEPT = (
    "location", "form", "encounter_type", "visit_type", "order_type", "concept")


def entries_of_kind(metadata_entry: DataFrame, kind: str) -> DataFrame:
    """Dictionary entries of one kind; retired entries included."""
    return metadata_entry.where(F.col("kind") == kind)


def _lookup(metadata_entry: DataFrame, kind: str, prefix: str, order: list[str]) -> DataFrame:
    cols = {
        "id": F.col("entry_id").alias(f"{prefix}_id"),
        "uuid": F.col("uuid").alias(f"{prefix}_uuid"),
        "name": F.col("name").alias(f"{prefix}_name"),
    }
    return entries_of_kind(metadata_entry, kind).select(*[cols[c] for c in order])


def encounter_type_lookup(metadata_entry: DataFrame) -> DataFrame:
    """encounter_type_uuid, encounter_type_name, encounter_type_id."""
    return _lookup(metadata_entry, ENCOUNTER_TYPE, "encounter_type", ["uuid", "name", "id"])


def form_lookup(metadata_entry: DataFrame) -> DataFrame:
    """form_id, form_uuid, form_name."""
    return _lookup(metadata_entry, FORM, "form", ["id", "uuid", "name"])


def location_lookup(metadata_entry: DataFrame) -> DataFrame:
    """location_uuid, location_name, location_id; used for visits and encounters alike."""
    return _lookup(metadata_entry, LOCATION, "location", ["uuid", "name", "id"])


def visit_type_lookup(metadata_entry: DataFrame) -> DataFrame:
    return _lookup(metadata_entry, VISIT_TYPE, "visit_type", ["uuid", "name", "id"])


def order_type_lookup(metadata_entry: DataFrame) -> DataFrame:
    return _lookup(metadata_entry, ORDER_TYPE, "order_type", ["id", "name"])


def provider_directory(provider: DataFrame, person_name: DataFrame) -> DataFrame:
    """One row per provider and name row; a provider without names gets provider_name ''.

    ``person_name`` grows with the population while ``provider`` does not, so
    the names are first cut down to staff persons with a semi-join against the
    provider ids (a broadcast hash semi-join), and only that small remainder is
    joined back.
    """
    providers = provider.select(
        "person_id",
        F.col("uuid").alias("provider_uuid"),
        F.col("identifier").alias("provider_identifier"),
        "provider_id",
    )
    staff_names = person_name.select("person_id", "given_name", "middle_name", "family_name").join(
        providers.select("person_id"), "person_id", "left_semi")
    return providers.join(staff_names, "person_id", "left").select(
        "person_id", "provider_uuid", "provider_identifier", "provider_id",
        full_name("given_name", "middle_name", "family_name").alias("provider_name"),
    )


def staff_directory(provider: DataFrame, person_name: DataFrame) -> DataFrame:
    """``provider_directory`` prepared as a join lookup: broadcast once its size is checked."""
    return broadcast_if_small(provider_directory(provider, person_name))


def encounter_staffing(encounter_provider: DataFrame, directory: DataFrame) -> DataFrame:
    """Encounter-provider links with the provider's identity; links to unknown providers drop.

    ``directory`` is a ``provider_directory``; pass ``staff_directory`` to have
    it broadcast after a size check.
    """
    links = encounter_provider.select(
        F.col("uuid").alias("encounter_provider_uuid"), "encounter_id", "provider_id")
    return links.join(directory, "provider_id").select(
        "encounter_provider_uuid", "encounter_id", "provider_id", "person_id", "provider_uuid",
        "provider_identifier", "provider_name")


def visit_details(visit: DataFrame, metadata_entry: DataFrame) -> DataFrame:
    """Visits whose type and location exist, with their names and uuids."""
    visits = visit.select(
        "visit_id", F.col("uuid").alias("visit_uuid"), "date_started", "date_stopped",
        "visit_type_id", "location_id")
    return (
        visits.join(visit_type_lookup(metadata_entry), "visit_type_id")
        .join(location_lookup(metadata_entry), "location_id")
        .select("visit_id", "visit_uuid", "date_started", "date_stopped", "visit_type_uuid",
                "visit_type_name", "location_uuid", "location_name")
    )


def patient_identities(person: DataFrame, patient: DataFrame) -> DataFrame:
    """Persons who are patients: person_uuid, patient_id."""
    return person.select(F.col("uuid").alias("person_uuid"), F.col("person_id").alias("patient_id")).join(
        patient.select("patient_id"), "patient_id", "left_semi").select("person_uuid", "patient_id")


def encounter_facts(encounter: DataFrame) -> DataFrame:
    """Every encounter row and column, unfiltered."""
    return encounter


def preferred_names(concept_name: DataFrame) -> DataFrame:
    """Preferred names in any locale, voided names included."""
    return concept_name.where(F.col("locale_preferred")).select(
        "concept_id", F.col("name").alias("concept_name"))


def concept_dictionary(metadata_entry: DataFrame, concept_name: DataFrame) -> DataFrame:
    """concept_id, concept_uuid, concept_name: one row per concept and preferred name."""
    concepts = entries_of_kind(metadata_entry, CONCEPT).select(
        F.col("entry_id").alias("concept_id"), F.col("uuid").alias("concept_uuid"))
    return concepts.join(preferred_names(concept_name), "concept_id").select(
        "concept_id", "concept_uuid", "concept_name")


def active_orders(clinical_orders: DataFrame) -> DataFrame:
    """Orders whose voided flag is exactly false (a null flag drops the order)."""
    return clinical_orders.where(F.col("voided") == F.lit(False))


def order_details(clinical_orders: DataFrame, metadata_entry: DataFrame, concept_name: DataFrame,
                  directory: DataFrame) -> DataFrame:
    """Active orders with type name, preferred concept name and orderer identity.

    One row per order x preferred concept name x orderer name row.
    """
    orders = active_orders(clinical_orders).select(
        F.col("uuid").alias("order_uuid"), "encounter_id", "concept_id", "orderer", "order_action",
        "date_activated", "date_created", "urgency", "order_type_id", "order_number")
    concepts = broadcast_if_small(concept_dictionary(metadata_entry, concept_name))
    return (
        orders.join(order_type_lookup(metadata_entry), "order_type_id")
        .join(concepts, "concept_id")
        .join(directory, F.col("orderer") == directory["provider_id"])
        .select("order_uuid", "encounter_id", "orderer", "order_action", "date_activated",
                "date_created", "urgency", "order_number", "order_type_name", "concept_uuid",
                "concept_name", "provider_id", "provider_uuid", "provider_identifier",
                "provider_name", "person_id")
    )


# Queries over an exported table folder -------------------------------------------------

def provider_directory_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return provider_directory(t.provider, t.person_name)


def encounter_staffing_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encounter_staffing(t.encounter_provider, staff_directory(t.provider, t.person_name))


def encounter_type_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return encounter_type_lookup(Tables(spark, root).metadata_entry)


def form_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return form_lookup(Tables(spark, root).metadata_entry)


def location_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return location_lookup(Tables(spark, root).metadata_entry)


def visit_details_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visit_details(t.visit, t.metadata_entry)


def patient_identities_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_identities(t.person, t.patient)


def encounter_facts_query(spark: SparkSession, root: str) -> DataFrame:
    return encounter_facts(Tables(spark, root).encounter)


def concept_dictionary_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return concept_dictionary(t.metadata_entry, t.concept_name)


def order_details_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_details(t.clinical_orders, t.metadata_entry, t.concept_name,
                         staff_directory(t.provider, t.person_name))


# Reference SQL (DuckDB or Spark SQL over tables registered under their names) ------------

PROVIDER_DIRECTORY_SQL = """
SELECT p.person_id, p.uuid AS provider_uuid, p.identifier AS provider_identifier, p.provider_id,
       concat_ws(' ', n.given_name, n.middle_name, n.family_name) AS provider_name
FROM provider p LEFT JOIN person_name n ON n.person_id = p.person_id
"""

ENCOUNTER_STAFFING_SQL = f"""
SELECT l.uuid AS encounter_provider_uuid, l.encounter_id, l.provider_id, d.person_id, d.provider_uuid,
       d.provider_identifier, d.provider_name
FROM encounter_provider l JOIN ({PROVIDER_DIRECTORY_SQL}) d ON d.provider_id = l.provider_id
"""

ENCOUNTER_TYPE_LOOKUP_SQL = """
SELECT uuid AS encounter_type_uuid, name AS encounter_type_name, entry_id AS encounter_type_id
FROM metadata_entry WHERE kind = 'encounter_type'
"""

FORM_LOOKUP_SQL = """
SELECT entry_id AS form_id, uuid AS form_uuid, name AS form_name FROM metadata_entry WHERE kind = 'form'
"""

LOCATION_LOOKUP_SQL = """
SELECT uuid AS location_uuid, name AS location_name, entry_id AS location_id
FROM metadata_entry WHERE kind = 'location'
"""

VISIT_DETAILS_SQL = """
SELECT v.visit_id, v.uuid AS visit_uuid, v.date_started, v.date_stopped, t.uuid AS visit_type_uuid,
       t.name AS visit_type_name, l.uuid AS location_uuid, l.name AS location_name
FROM visit v
JOIN metadata_entry t ON t.entry_id = v.visit_type_id AND t.kind = 'visit_type'
JOIN metadata_entry l ON l.entry_id = v.location_id AND l.kind = 'location'
"""

PATIENT_IDENTITIES_SQL = """
SELECT p.uuid AS person_uuid, p.person_id AS patient_id
FROM person p WHERE p.person_id IN (SELECT patient_id FROM patient)
"""

ENCOUNTER_FACTS_SQL = "SELECT * FROM encounter"

CONCEPT_DICTIONARY_SQL = """
SELECT m.entry_id AS concept_id, m.uuid AS concept_uuid, n.name AS concept_name
FROM metadata_entry m JOIN concept_name n ON n.concept_id = m.entry_id AND n.locale_preferred
WHERE m.kind = 'concept'
"""

ORDER_DETAILS_SQL = f"""
SELECT o.uuid AS order_uuid, o.encounter_id, o.orderer, o.order_action, o.date_activated, o.date_created,
       o.urgency, o.order_number, t.name AS order_type_name, c.concept_uuid, c.concept_name,
       d.provider_id, d.provider_uuid, d.provider_identifier, d.provider_name, d.person_id
FROM clinical_orders o
JOIN metadata_entry t ON t.entry_id = o.order_type_id AND t.kind = 'order_type'
JOIN ({CONCEPT_DICTIONARY_SQL}) c ON c.concept_id = o.concept_id
JOIN ({PROVIDER_DIRECTORY_SQL}) d ON d.provider_id = o.orderer
WHERE o.voided = false
"""
