"""One chart per patient: demographics and everything that happened to them, in time order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.lookups import broadcast_if_small, left_lookup
from clinlake.plans.dimensions import active_orders, concept_dictionary, encounter_type_lookup, patient_identities
from clinlake.sources.tables import Tables

VALUES = {"value_drug": "bigint", "value_datetime": "timestamp", "value_numeric": "double",
          "value_modifier": "string", "value_text": "string"}


def _events(rows: DataFrame, patient: str, kind: str, row_id: str, time: str, name: str, **values: str | Column) -> DataFrame:
    """One event per row; ``values`` names the columns of the fields that only observations have."""
    fields = {"answer": "string", **VALUES}
    return rows.select(F.col(patient).alias("patient_id"), F.struct(
        F.col(time).alias("time"), F.lit(kind).alias("kind"), F.col(row_id).alias("id"), F.col(name).alias("name"),
        *[(F.col(values[f]) if f in values else F.lit(None)).cast(kind_of).alias(f) for f, kind_of in fields.items()]
    ).alias("event"))


def patient_charts(t: Tables) -> DataFrame:
    """patient_id, person_uuid, gender, birthdate and events: encounters, active orders and observations.

    The three kinds of events are stacked and brought to their patient in one
    shuffle; names come from small dictionaries.  Each chart is a single row, so
    a patient's events must fit in a task; those of different patients are
    spread.
    """
    names = broadcast_if_small(concept_dictionary(t.metadata_entry, t.concept_name).groupBy(
        F.col("concept_id").alias("_concept")).agg(F.min("concept_name").alias("_name")))
    answers = names.toDF("_answer_concept", "_answer")
    types = encounter_type_lookup(t.metadata_entry).groupBy(F.col("encounter_type_id").alias("_type")).agg(
        F.min("encounter_type_name").alias("_name"))

    encounters = left_lookup(t.encounter.select("encounter_id", "patient_id", "encounter_type", "encounter_datetime"),
                             "encounter_type", types, "_type", spread_nulls=False)
    orders = left_lookup(active_orders(t.clinical_orders).select("order_id", "patient_id", "concept_id", "date_activated"),
                         "concept_id", names, "_concept", spread_nulls=False)
    observed = t.obs.select("obs_id", "person_id", "concept_id", "obs_datetime", "value_coded", *VALUES)
    observed = left_lookup(left_lookup(observed, "concept_id", names, "_concept", spread_nulls=False),
                           "value_coded", answers, "_answer_concept")
    events = reduce(DataFrame.unionByName, [
        _events(encounters, "patient_id", "encounter", "encounter_id", "encounter_datetime", "_name"),
        _events(orders, "patient_id", "order", "order_id", "date_activated", "_name"),
        _events(observed, "person_id", "observation", "obs_id", "obs_datetime", "_name", answer="_answer",
                **{name: name for name in VALUES})])
    charts = events.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.sort_array(F.collect_list("event")).alias("events"))  # by time, kind and id, the first fields
    people = patient_identities(t.person, t.patient).join(
        t.person.select(F.col("person_id").alias("patient_id"), "gender", "birthdate"), "patient_id")
    return people.join(charts, "patient_id", "left").select(
        "patient_id", "person_uuid", "gender", "birthdate",
        F.coalesce("events", F.array().cast(charts.schema["events"].dataType)).alias("events"))


def patient_charts_query(spark: SparkSession, root: str) -> DataFrame:
    return patient_charts(Tables(spark, root))
