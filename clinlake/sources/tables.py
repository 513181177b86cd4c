"""Declared schemas of the clinical source tables and the change-record log.

Tables are read with these schemas instead of inferring them, so a column that
changes type upstream fails loudly and the scan only decodes what a job uses
(Spark prunes columns and pushes filters into the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "metadata_entry": (
        "entry_id bigint, kind string, uuid string, name string, description string, "
        "retired boolean, date_created timestamp"
    ),
    "concept_name": (
        "concept_name_id bigint, concept_id bigint, name string, locale string, "
        "locale_preferred boolean, concept_name_type string, voided boolean"
    ),
    "provider": "provider_id bigint, uuid string, identifier string, person_id bigint, retired boolean",
    "person": (
        "person_id bigint, uuid string, gender string, birthdate date, birthdate_estimated boolean, "
        "dead boolean, death_date timestamp, voided boolean, date_created timestamp"
    ),
    "person_name": (
        "person_name_id bigint, person_id bigint, preferred boolean, given_name string, "
        "middle_name string, family_name string, voided boolean"
    ),
    "patient": "patient_id bigint, date_created timestamp, allergy_status string, creator bigint, voided boolean",
    "visit": (
        "visit_id bigint, uuid string, patient_id bigint, visit_type_id bigint, location_id bigint, "
        "date_started timestamp, date_stopped timestamp, voided boolean"
    ),
    "encounter": (
        "encounter_id bigint, uuid string, patient_id bigint, encounter_type bigint, form_id bigint, "
        "location_id bigint, visit_id bigint, encounter_datetime timestamp, date_created timestamp, "
        "creator bigint, voided boolean"
    ),
    "encounter_provider": (
        "encounter_provider_id bigint, uuid string, encounter_id bigint, provider_id bigint, "
        "encounter_role_id bigint, voided boolean"
    ),
    "clinical_orders": (
        "order_id bigint, uuid string, order_number string, encounter_id bigint, patient_id bigint, "
        "concept_id bigint, orderer bigint, order_type_id bigint, order_action string, urgency string, "
        "date_activated timestamp, date_created timestamp, voided boolean"
    ),
    "obs": (
        "obs_id bigint, uuid string, person_id bigint, encounter_id bigint, concept_id bigint, "
        "obs_group_id bigint, location_id bigint, obs_datetime timestamp, date_created timestamp, "
        "value_coded bigint, value_drug bigint, value_datetime timestamp, value_numeric double, "
        "value_modifier string, value_text string, voided boolean"
    ),
    # Spark's Kafka source schema; an archive of topic records has the same shape.
    "change_records": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    ),
}
# A second log of the same form holds the changes of visits, staff links and orders.
RECORD_LOGS = ("change_records", "care_change_records")
TABLE_SCHEMAS["care_change_records"] = TABLE_SCHEMAS["change_records"]

# The tables that a full copy of the clinical database consists of.
CLINICAL_TABLES = [
    "person", "patient", "person_name", "provider", "visit", "encounter", "encounter_provider",
    "clinical_orders", "obs", "concept_name", "metadata_entry",
]

# Key column of each clinical table (its first column).
TABLE_KEYS = {name: TABLE_SCHEMAS[name].split(" ", 1)[0] for name in CLINICAL_TABLES}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of an exported database folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).encounter``.

    ``overrides`` replaces some tables by other DataFrames of the same shape,
    for example tables brought up to date from change records.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("spark", "root", "overrides") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name)

    def with_overrides(self, **frames: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, {**self.overrides, **frames})
