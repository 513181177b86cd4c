"""Jobs that protect the people behind the records: data requests and releases without identities."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.changes import database_of, key_payload, table_of
from clinlake.functions.text import utc_wall_time
from clinlake.operators.lookups import broadcast_if_small
from clinlake.plans.capture import POSITION, validated_records
from clinlake.plans.captured_tables import DATABASE, all_change_records, rows_with_keys
from clinlake.plans.dimensions import patient_identities
from clinlake.plans.reporting import tag_value
from clinlake.sources.staging import staged
from clinlake.sources.tables import TABLE_KEYS, Tables

# Tables with rows about patients, and the columns that tell whom a row is about.
PERSONAL_TABLES = {
    "patient": ["patient_id"], "person": ["person_id"], "person_name": ["person_id"], "visit": ["patient_id"],
    "encounter": ["patient_id"], "encounter_provider": ["encounter_id"], "clinical_orders": ["patient_id", "encounter_id"],
    "obs": ["person_id", "encounter_id"],
}


def personal_rows(t: Tables, patient_ids: DataFrame) -> DataFrame:
    """table_name, row_id of every row about ``patient_ids`` (one column) or one of their encounters."""
    encounters = rows_with_keys(t.encounter, "patient_id", patient_ids).select("encounter_id")
    found = []
    for name, columns in PERSONAL_TABLES.items():
        key = TABLE_KEYS[name]
        table = getattr(t, name).select(*dict.fromkeys([key, *columns]))
        for column in columns:
            ids = encounters if column == "encounter_id" else patient_ids
            found.append(rows_with_keys(table, column, ids).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id")))
    return reduce(DataFrame.unionByName, found).distinct()


def personal_records(t: Tables, patient_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """topic, partition, offset of every change record about ``patient_ids`` or about ``rows``, their personal rows.

    A record counts if its key or an image names a requested patient or one of
    their encounters, if its key is that of a personal row, or if another record
    with its topic and key counts: tombstones and unreadable values have nothing
    but their key.
    """
    validated = validated_records(all_change_records(t)).where(database_of() == DATABASE)
    records = staged(validated.select(*POSITION, table_of().alias("table_name"), key_payload("key").alias("key_json"),
                                      "_payload.before", "_payload.after"), "personal-records")
    fields = "patient_id bigint, person_id bigint, encounter_id bigint"
    named = records.select(*POSITION, "key_json", F.explode(F.array("key_json", "before", "after")).alias("image")).select(
        *POSITION, "key_json", F.from_json("image", fields).alias("ids")).select(*POSITION, "key_json", F.explode(F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(f"ids.{column}").alias("id"))
          for column, kind in (("patient_id", "patient"), ("person_id", "patient"), ("encounter_id", "encounter"))])).alias("ref"))
    wanted = patient_ids.toDF("id").select(F.lit("patient").alias("kind"), "id").unionByName(
        rows.where(F.col("table_name") == "encounter").select(F.lit("encounter").alias("kind"), F.col("row_id").alias("id")))
    wanted = broadcast_if_small(wanted.select(F.struct("kind", "id").alias("ref")))
    by_content = named.where(F.col("ref.id").isNotNull()).join(wanted, "ref", "left_semi").select(*POSITION, "key_json")

    own_key = F.coalesce(*[F.when(F.col("table_name") == name, F.get_json_object("key_json", f"$.{TABLE_KEYS[name]}"))
                           for name in PERSONAL_TABLES]).try_cast("bigint")
    by_key = records.withColumn("row_id", own_key).join(
        broadcast_if_small(rows), ["table_name", "row_id"], "left_semi").select(*POSITION, "key_json")
    counted = staged(by_content.unionByName(by_key).distinct(), "counted-records")
    same_key = records.join(broadcast_if_small(counted.select("topic", "key_json").dropna().distinct()),
                            ["topic", "key_json"], "left_semi")
    return counted.select(*POSITION).unionByName(same_key.select(*POSITION)).distinct()


def patient_data_request(t: Tables, patient_ids: DataFrame) -> DataFrame:
    """source, partition, row_id: every stored row (partition -1) and change record about the requested patients."""
    patient_ids = staged(patient_ids.dropna().distinct(), "requested-patients")
    rows = staged(personal_rows(t, patient_ids), "personal-rows")
    records = personal_records(t, patient_ids, rows)
    return rows.select(F.col("table_name").alias("source"), F.lit(-1).alias("partition"), "row_id").unionByName(
        records.select(F.col("topic").alias("source"), "partition", F.col("offset").alias("row_id")))


# Release without identities ------------------------------------------------------------------

WHITE_SPACE = r"(?U)^\s+|\s+$"


def deidentified_observations(t: Tables, least_alike: int = 5, secret: str | None = None) -> DataFrame:
    """Observations with coded patients, days since their first observation, and no free text.

    Patients whose gender and birth decade fewer than ``least_alike`` patients
    share are left out.  A patient's code is a hash with ``secret``: whoever has
    it can name the patients, so by default a new one is drawn and forgotten.
    """
    secret = secret or secrets.token_hex(32)
    born = (F.floor(F.year("birthdate") / 10) * 10).cast("int")
    people = t.person.select(F.col("person_id").alias("patient_id"), F.upper(F.regexp_replace("gender", WHITE_SPACE, "")).alias("gender"),
                             born.alias("birth_decade")).join(patient_identities(t.person, t.patient).select("patient_id"), "patient_id", "left_semi")
    traits = F.struct("gender", "birth_decade")
    common = broadcast_if_small(people.groupBy(traits.alias("traits")).count().where(F.col("count") >= least_alike).select("traits"))
    kept = people.join(common, traits == common["traits"], "left_semi")  # equal structs may hold nulls

    first = t.obs.groupBy(F.col("person_id").alias("patient_id")).agg(F.min("obs_datetime").alias("first"))
    value, value_type = tag_value(t.obs)
    rows = t.obs.select(F.col("person_id").alias("patient_id"), "concept_id", "obs_datetime", "value_datetime",
                        value.alias("value"), value_type.alias("value_type"))

    def days(time: str):
        return F.date_diff(F.to_date(utc_wall_time(F.col(time))), F.to_date(utc_wall_time(F.col("first"))))

    return rows.join(kept.join(first, "patient_id"), "patient_id").select(
        F.sha2(F.concat(F.lit(f"{secret}:"), F.col("patient_id").cast("string")), 256).alias("patient_code"),
        "gender", "birth_decade", days("obs_datetime").alias("day"), "concept_id", "value_type",
        F.when(F.col("value_type") == "datetime", days("value_datetime").cast("string"))
        .when(F.col("value_type") != "text", F.col("value")).alias("value"))


# Queries over an exported table folder -------------------------------------------------

def patient_data_request_query(spark: SparkSession, root: str) -> DataFrame:
    """A request of the ten patients with the smallest ids."""
    t = Tables(spark, root)
    return patient_data_request(t, t.patient.select("patient_id").orderBy("patient_id").limit(10))


def deidentified_observations_query(spark: SparkSession, root: str) -> DataFrame:
    return deidentified_observations(Tables(spark, root))
