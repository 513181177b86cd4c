"""Observations of an encounter as a JSON list, for attaching to encounter documents.

Element: ``{uuid, obsDatetime, concept{uuid, name{display}}, value{type,
value}, groupMembers}``.  The value's type is the first filled value column
(coded, drug, numeric, datetime, text); a coded value is the JSON text of the
answer concept ``{uuid, display}``, any other value its text.  Every
observation is listed once, under its own encounter: nested under its group
parent if that is a top-level observation of the same encounter, else at the
top level itself.

Concept names come from the (fixed-size) concept dictionary, joined by a
size-checked broadcast; a concept's display name is its alphabetically first
preferred name, so each observation appears exactly once.  Members are reduced
per parent and the list per encounter, two hash aggregations on the way to
one row per encounter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import to_json_utc
from clinlake.operators.lookups import broadcast_if_small, left_lookup
from clinlake.operators.nesting import attach_arrays, nest_json_array
from clinlake.plans.documents import DOCUMENT_COLUMNS, encounter_documents
from clinlake.plans.dimensions import entries_of_kind, preferred_names
from clinlake.plans.reporting import tag_value
from clinlake.sources.tables import Tables


def concept_labels(metadata_entry: DataFrame, concept_name: DataFrame) -> DataFrame:
    """concept_id, concept_uuid, concept_display (first preferred name, null when none)."""
    names = preferred_names(concept_name).groupBy("concept_id").agg(F.min("concept_name").alias("concept_display"))
    concepts = entries_of_kind(metadata_entry, "concept").select(
        F.col("entry_id").alias("concept_id"), F.col("uuid").alias("concept_uuid"))
    return concepts.join(names, "concept_id", "left")


def _labelled(obs: DataFrame, labels: DataFrame) -> DataFrame:
    question = labels.select(F.col("concept_id").alias("_q_id"), F.col("concept_uuid").alias("q_uuid"),
                             F.col("concept_display").alias("q_display"))
    answer = labels.select(F.col("concept_id").alias("_a_id"), F.col("concept_uuid").alias("a_uuid"),
                           F.col("concept_display").alias("a_display"))
    value, value_type = tag_value(obs)
    rows = obs.select("obs_id", "uuid", "encounter_id", "obs_group_id", "obs_datetime", "concept_id",
                      "value_coded", value.alias("_value"), value_type.alias("_value_type"))
    rows = left_lookup(rows, "concept_id", question, "_q_id", spread_nulls=False)
    return left_lookup(rows, "value_coded", answer, "_a_id", spread_nulls=False)


def _value() -> Column:
    coded = to_json_utc(F.struct(F.col("a_uuid").alias("uuid"), F.col("a_display").alias("display")))
    return F.when(F.col("_value_type").isNull(), F.lit(None)).otherwise(F.struct(
        F.col("_value_type").alias("type"),
        F.when(F.col("_value_type") == "coded", coded).otherwise(F.col("_value")).alias("value")))


def _element(members: Column | None = None) -> Column:
    fields = [
        F.coalesce(F.col("uuid"), F.col("obs_id").cast("string")).alias("uuid"),
        F.col("obs_datetime").alias("obsDatetime"),
        F.struct(F.col("q_uuid").alias("uuid"),
                 F.struct(F.col("q_display").alias("display")).alias("name")).alias("concept"),
        _value().alias("value"),
    ]
    if members is not None:
        fields.append(members.alias("groupMembers"))
    return F.struct(*fields)


def _top_level(obs: DataFrame) -> DataFrame:
    """_top_id, _top_encounter of the observations without a group parent in their encounter."""
    parents = obs.select(F.col("obs_id").alias("_pid"), F.col("encounter_id").alias("_parent_encounter"))
    linked = left_lookup(obs.select("obs_id", "encounter_id", "obs_group_id"), "obs_group_id", parents, "_pid")
    return linked.where(~F.col("_parent_encounter").eqNullSafe(F.col("encounter_id"))).select(
        F.col("obs_id").alias("_top_id"), F.col("encounter_id").alias("_top_encounter"))


def encounter_observations(obs: DataFrame, encounter: DataFrame, metadata_entry: DataFrame,
                           concept_name: DataFrame) -> DataFrame:
    """encounter_id, obs: the JSON list of the encounter's observations (sorted by element text)."""
    in_encounters = obs.where(F.col("encounter_id").isNotNull()).join(
        encounter.select("encounter_id"), "encounter_id", "left_semi")
    labels = broadcast_if_small(concept_labels(metadata_entry, concept_name))
    rows = _labelled(in_encounters, labels)
    rows = left_lookup(rows, "obs_group_id", _top_level(in_encounters), "_top_id")
    nested = F.coalesce(F.col("_top_encounter") == F.col("encounter_id"), F.lit(False))
    members = (rows.where(nested)
               .groupBy(F.col("obs_group_id").alias("_parent_id"))
               .agg(F.sort_array(F.collect_list(_element())).alias("_members")))
    top = left_lookup(rows.where(~nested), "obs_id", members, "_parent_id", spread_nulls=False)
    return nest_json_array(top, "encounter_id", _element(F.col("_members")), "obs")


def encounter_observations_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return encounter_observations(t.obs, t.encounter, t.metadata_entry, t.concept_name)


def documents_with_observations(t: Tables) -> DataFrame:
    """Encounter documents with a sixteenth column, ``obs``: the encounter's observation list
    (``[]`` when it has none).  Both sides are keyed and partitioned by encounter_id."""
    observations = encounter_observations(t.obs, t.encounter, t.metadata_entry, t.concept_name)
    return attach_arrays(encounter_documents(t), "encounter_id", observations).select(
        *DOCUMENT_COLUMNS[:-1], "obs", "build_date")


def encounter_documents_with_observations_query(spark: SparkSession, root: str) -> DataFrame:
    return documents_with_observations(Tables(spark, root))
