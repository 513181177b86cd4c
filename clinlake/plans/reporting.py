"""Flat reporting views of orders and observations, and their coverage reports.

Observations are the largest table.  Each view moves the observation rows
through as few shuffles as it can: encounter and visit context is joined
first (those tables are far smaller), then attached to the observations in one
join on encounter_id; demographics and the group parent follow.  Rows whose
join key is null skip the shuffle of the join they cannot match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import number_text, utc_plain_text
from clinlake.operators.lookups import left_lookup, with_parent_concept
from clinlake.sources.tables import Tables

DEMOGRAPHICS = ["gender", "birthdate", "dead", "death_date", "uuid"]

OBS_VALUE_COLUMNS = ["obs_datetime", "obs_group_id", "value_coded", "value_drug", "value_datetime",
                     "value_numeric", "value_modifier", "value_text", "date_created", "voided"]

LINKED_COLUMNS = (["obs_id", "concept_id", "parent_concept_id", "encounter_id"] + OBS_VALUE_COLUMNS
                  + ["patient_id", "encounter_type", "location_id", "visit_id", "encounter_datetime"]
                  + DEMOGRAPHICS + ["visit_type_id"])
STANDALONE_COLUMNS = [c for c in LINKED_COLUMNS if c != "encounter_id"]

# Sentinels that stand in for encounter context on standalone observations.
STANDALONE_ENCOUNTER_TYPE = 999
STANDALONE_VISIT_ID = 0
STANDALONE_VISIT_TYPE_ID = 999


def observation_columns(obs: DataFrame) -> DataFrame:
    """The observation columns the flat views carry (the observation's own uuid is not one)."""
    return obs.select("obs_id", "concept_id", "encounter_id", "person_id", "location_id",
                      *OBS_VALUE_COLUMNS)


def person_demographics(person: DataFrame) -> DataFrame:
    return person.select(F.col("person_id").alias("_person_id"), *DEMOGRAPHICS)


def encounter_visit_context(encounter: DataFrame, visit: DataFrame) -> DataFrame:
    """encounter_id with type, visit, time and the visit's type (null when the visit is unknown)."""
    enc = encounter.select("encounter_id", "patient_id", "encounter_type", "location_id", "visit_id",
                           "encounter_datetime")
    visits = visit.select(F.col("visit_id").alias("_visit_id"), "visit_type_id")
    return left_lookup(enc, "visit_id", visits, "_visit_id")


def orders_flat(clinical_orders: DataFrame, encounter: DataFrame, person: DataFrame,
                visit: DataFrame) -> DataFrame:
    """Every order of a known encounter with encounter, demographics and visit type, by encounter_id."""
    context = encounter_visit_context(encounter, visit)
    context = left_lookup(context, "patient_id", person_demographics(person), "_person_id", spread_nulls=False)
    orders = clinical_orders.select("order_id", "concept_id", "date_activated", "voided", "encounter_id")
    return orders.join(context, "encounter_id").select(
        "order_id", "concept_id", "date_activated", "voided", "encounter_id", "patient_id",
        "encounter_type", "location_id", "visit_id", "encounter_datetime", *DEMOGRAPHICS,
        "visit_type_id").orderBy("encounter_id", "order_id")


def observations_linked(obs: DataFrame, encounter: DataFrame, person: DataFrame, visit: DataFrame) -> DataFrame:
    """Observations recorded in a known encounter, with context, demographics and parent concept."""
    context = encounter_visit_context(encounter, visit).select(
        F.col("encounter_id").alias("_encounter_id"), "encounter_type", "visit_id",
        "encounter_datetime", "visit_type_id")
    rows = (observation_columns(obs).where(F.col("encounter_id").isNotNull())
            .join(context, F.col("encounter_id") == context["_encounter_id"]).drop("_encounter_id"))
    rows = left_lookup(rows, "person_id", person_demographics(person), "_person_id", spread_nulls=False)
    rows = with_parent_concept(rows, obs)
    return rows.select(*[F.col("person_id").alias("patient_id") if c == "patient_id" else F.col(c)
                         for c in LINKED_COLUMNS])


def observations_standalone(obs: DataFrame, person: DataFrame) -> DataFrame:
    """Observations outside any encounter, of known persons, with sentinel encounter fields."""
    rows = observation_columns(obs).where(F.col("encounter_id").isNull()).join(
        person_demographics(person), F.col("person_id") == F.col("_person_id"))
    rows = with_parent_concept(rows, obs)
    sentinel = {
        "patient_id": F.col("person_id"),
        "encounter_type": F.lit(STANDALONE_ENCOUNTER_TYPE).cast("bigint"),
        "visit_id": F.lit(STANDALONE_VISIT_ID).cast("bigint"),
        "encounter_datetime": F.col("obs_datetime"),
        "visit_type_id": F.lit(STANDALONE_VISIT_TYPE_ID).cast("bigint"),
    }
    return rows.select(*[sentinel.get(c, F.col(c)).alias(c) for c in STANDALONE_COLUMNS])


def all_observations(obs: DataFrame, encounter: DataFrame, person: DataFrame, visit: DataFrame) -> DataFrame:
    """Linked rows followed by standalone rows, with the linked view's 25 columns."""
    return observations_linked(obs, encounter, person, visit).unionByName(
        observations_standalone(obs, person), allowMissingColumns=True).select(*LINKED_COLUMNS)


def observations_uncovered(obs: DataFrame, encounter: DataFrame, person: DataFrame) -> DataFrame:
    """Observations neither flat view shows: unknown encounter, or no encounter and unknown person."""
    unknown_encounter = obs.where(F.col("encounter_id").isNotNull()).join(
        encounter.select("encounter_id"), "encounter_id", "left_anti").select(
        "obs_id", F.lit("unknown_encounter").alias("reason"))
    unknown_person = obs.where(F.col("encounter_id").isNull()).join(
        person.select("person_id"), "person_id", "left_anti").select(
        "obs_id", F.lit("unknown_person").alias("reason"))
    return unknown_encounter.unionByName(unknown_person)


# Value columns in tagging order, with their tag.
VALUE_TAGS = [("value_coded", "coded"), ("value_drug", "drug"), ("value_numeric", "numeric"),
              ("value_datetime", "datetime"), ("value_text", "text")]


def value_as_text(column: str, dtype: str):
    if dtype == "double":
        return number_text(column)
    if dtype == "timestamp":
        return utc_plain_text(column)
    return F.col(column).cast("string")


def tag_value(frame: DataFrame, tags=VALUE_TAGS):
    """(value, value_type): the first non-null value column as text, and its tag."""
    types = dict(frame.dtypes)
    value = F.coalesce(*[value_as_text(c, types[c]) for c, _ in tags])
    value_type = F.lit(None).cast("string")
    for column, tag in reversed(tags):
        value_type = F.when(F.col(column).isNotNull(), F.lit(tag)).otherwise(value_type)
    return value, value_type


def typed_observations(obs: DataFrame) -> DataFrame:
    """Observations with one text value, its type tag and the group parent's concept."""
    value, value_type = tag_value(obs)
    rows = obs.select("obs_id", "voided", "concept_id", "obs_datetime", value.alias("value"),
                      value_type.alias("value_type"), "obs_group_id")
    return with_parent_concept(rows, obs)


def observation_group_members(obs: DataFrame) -> DataFrame:
    """Each group parent with its members' obs_ids, ascending, and their count."""
    members = obs.where(F.col("obs_group_id").isNotNull()).groupBy("obs_group_id").agg(
        F.count(F.lit(1)).alias("member_count"), F.sort_array(F.collect_list("obs_id")).alias("members"))
    parents = obs.select("obs_id", "concept_id", "encounter_id")
    return parents.join(members, parents["obs_id"] == members["obs_group_id"]).select(
        "obs_id", "concept_id", "encounter_id", "member_count", "members")


# Reference SQL (DuckDB or Spark SQL over tables registered under their names) ------------

OBSERVATIONS_UNCOVERED_SQL = """
SELECT o.obs_id, 'unknown_encounter' AS reason FROM obs o
WHERE o.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounter e WHERE e.encounter_id = o.encounter_id)
UNION ALL
SELECT o.obs_id, 'unknown_person' AS reason FROM obs o
WHERE o.encounter_id IS NULL AND NOT EXISTS (SELECT 1 FROM person p WHERE p.person_id = o.person_id)
"""

OBSERVATION_GROUP_MEMBERS_SQL = """
SELECT p.obs_id, p.concept_id, p.encounter_id, count(*) AS member_count,
       list(m.obs_id ORDER BY m.obs_id) AS members
FROM obs p JOIN obs m ON m.obs_group_id = p.obs_id
GROUP BY p.obs_id, p.concept_id, p.encounter_id
"""


# Queries over an exported table folder -------------------------------------------------

def orders_flat_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_flat(t.clinical_orders, t.encounter, t.person, t.visit)


def observations_linked_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return observations_linked(t.obs, t.encounter, t.person, t.visit)


def observations_standalone_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return observations_standalone(t.obs, t.person)


def all_observations_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return all_observations(t.obs, t.encounter, t.person, t.visit)


def observations_uncovered_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return observations_uncovered(t.obs, t.encounter, t.person)


def typed_observations_query(spark: SparkSession, root: str) -> DataFrame:
    return typed_observations(Tables(spark, root).obs)


def observation_group_members_query(spark: SparkSession, root: str) -> DataFrame:
    return observation_group_members(Tables(spark, root).obs)
