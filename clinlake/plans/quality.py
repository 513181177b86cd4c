"""Data-quality reports over the clinical tables.

They make the silent losses of the document build visible: ids that point
nowhere, links entered twice, and concepts whose preferred names are missing
or repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans.dimensions import entries_of_kind, preferred_names
from clinlake.sources.tables import TABLE_KEYS, Tables

# Every foreign reference between the clinical tables: (table, column, target
# table, target kind for dictionary entries or None).  The target column is
# the target table's key.
REFERENCES = [
    ("patient", "patient_id", "person", None),
    ("person_name", "person_id", "person", None),
    ("provider", "person_id", "person", None),
    ("obs", "person_id", "person", None),
    ("visit", "patient_id", "patient", None),
    ("encounter", "patient_id", "patient", None),
    ("encounter", "visit_id", "visit", None),
    ("encounter_provider", "encounter_id", "encounter", None),
    ("clinical_orders", "encounter_id", "encounter", None),
    ("obs", "encounter_id", "encounter", None),
    ("encounter_provider", "provider_id", "provider", None),
    ("clinical_orders", "orderer", "provider", None),
    ("obs", "obs_group_id", "obs", None),
    ("encounter", "form_id", "metadata_entry", "form"),
    ("encounter", "location_id", "metadata_entry", "location"),
    ("encounter", "encounter_type", "metadata_entry", "encounter_type"),
    ("visit", "location_id", "metadata_entry", "location"),
    ("visit", "visit_type_id", "metadata_entry", "visit_type"),
    ("obs", "location_id", "metadata_entry", "location"),
    ("clinical_orders", "order_type_id", "metadata_entry", "order_type"),
    ("clinical_orders", "concept_id", "metadata_entry", "concept"),
    ("obs", "concept_id", "metadata_entry", "concept"),
    ("concept_name", "concept_id", "metadata_entry", "concept"),
]


def dangling_references(t: Tables, references=REFERENCES) -> DataFrame:
    """(ref, row_id, missing_id) for every non-null reference that matches no target row.

    Each reference is one anti-join: a broadcast hash anti-join against the
    dictionary tables, a sort-merge anti-join between growing tables.  Null
    references are filtered out before the shuffle.
    """
    parts = []
    for table, column, target, kind in references:
        source = getattr(t, table)
        targets = getattr(t, target)
        if kind is not None:
            targets = entries_of_kind(targets, kind)
        target_ids = targets.select(F.col(TABLE_KEYS[target]).alias("missing_id"))
        parts.append(
            source.where(F.col(column).isNotNull())
            .select(F.lit(f"{table}.{column}").alias("ref"), F.col(TABLE_KEYS[table]).alias("row_id"),
                    F.col(column).alias("missing_id"))
            .join(target_ids, "missing_id", "left_anti")
            .select("ref", "row_id", "missing_id"))
    return reduce(DataFrame.unionByName, parts)


def repeated_staffing_links(encounter_provider: DataFrame) -> DataFrame:
    """(encounter_id, provider_id) pairs linked by more than one row, with the links' uuids."""
    return (encounter_provider.groupBy("encounter_id", "provider_id")
            .agg(F.count(F.lit(1)).alias("link_count"), F.sort_array(F.collect_list("uuid")).alias("link_uuids"))
            .where(F.col("link_count") > 1))


def concept_name_conflicts(metadata_entry: DataFrame, concept_name: DataFrame) -> DataFrame:
    """Concepts whose number of preferred names (any locale, voided included) is not one."""
    counts = preferred_names(concept_name).groupBy("concept_id").agg(F.count(F.lit(1)).alias("preferred_count"))
    concepts = entries_of_kind(metadata_entry, "concept").select(F.col("entry_id").alias("concept_id"))
    return (concepts.join(counts, "concept_id", "left")
            .select("concept_id", F.coalesce("preferred_count", F.lit(0)).cast("bigint").alias("preferred_count"))
            .where(F.col("preferred_count") != 1))


REPEATED_STAFFING_LINKS_SQL = """
SELECT encounter_id, provider_id, count(*) AS link_count, list(uuid ORDER BY uuid) AS link_uuids
FROM encounter_provider GROUP BY encounter_id, provider_id HAVING count(*) > 1
"""

CONCEPT_NAME_CONFLICTS_SQL = """
SELECT m.entry_id AS concept_id, count(n.concept_id) AS preferred_count
FROM metadata_entry m LEFT JOIN concept_name n ON n.concept_id = m.entry_id AND n.locale_preferred
WHERE m.kind = 'concept'
GROUP BY m.entry_id HAVING count(n.concept_id) <> 1
"""


def dangling_references_sql(references=REFERENCES) -> str:
    parts = []
    for table, column, target, kind in references:
        key, target_key = TABLE_KEYS[table], TABLE_KEYS[target]
        kind_clause = f" AND x.kind = '{kind}'" if kind else ""
        parts.append(
            f"SELECT '{table}.{column}' AS ref, s.{key} AS row_id, s.{column} AS missing_id FROM {table} s "
            f"WHERE s.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} x "
            f"WHERE x.{target_key} = s.{column}{kind_clause})")
    return "\nUNION ALL\n".join(parts)


DANGLING_REFERENCES_SQL = dangling_references_sql()


# Queries over an exported table folder -------------------------------------------------

def dangling_references_query(spark: SparkSession, root: str) -> DataFrame:
    return dangling_references(Tables(spark, root))


def repeated_staffing_links_query(spark: SparkSession, root: str) -> DataFrame:
    return repeated_staffing_links(Tables(spark, root).encounter_provider)


def concept_name_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return concept_name_conflicts(t.metadata_entry, t.concept_name)
