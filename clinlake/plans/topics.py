"""Raw topic records: pattern selection, text views, start positions and decoded observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.changes import OBS_IMAGE, decode_after, epoch_millis_to_time, flag
from clinlake.operators.lookups import with_parent_concept
from clinlake.plans.reporting import tag_value
from clinlake.sources.tables import read_table
from clinlake.sources.topics import EARLIEST, from_position, of_pattern, of_topic

# Topics of the clinical database on the capture server.
CLINICAL_TOPICS = r"ehrsrv7\.clinicdb\..*"
OBS_TOPIC = "ehrsrv7.clinicdb.obs"

# Value columns of an observation change image in tagging order, with their tag.
OBS_IMAGE_TAGS = [("value_coded", "coded"), ("value_numeric", "numeric"), ("value_text", "text")]


def topic_records_raw(records: DataFrame, pattern: str = CLINICAL_TOPICS) -> DataFrame:
    """Every record of a topic whose whole name matches ``pattern``, unchanged."""
    return of_pattern(records, pattern)


def values_as_text(records: DataFrame) -> DataFrame:
    """The record value decoded as UTF-8 text; not validated, null stays null."""
    return records.select(F.col("value").cast("string").alias("value"))


def keys_and_values_as_text(records: DataFrame) -> DataFrame:
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def typed_observation_changes(records: DataFrame, obs: DataFrame, topic: str = OBS_TOPIC) -> DataFrame:
    """Observation change images with one text value, its tag and the parent's concept.

    The parent concept comes from the observation table (a stream-static join
    when ``records`` is a stream).
    """
    images = (of_topic(records, topic).select(decode_after(OBS_IMAGE).alias("_a"))
              .where(F.col("_a").isNotNull()).select("_a.*"))
    value, value_type = tag_value(images, OBS_IMAGE_TAGS)
    rows = images.select("obs_id", flag("voided").alias("voided"), "concept_id",
                         epoch_millis_to_time("obs_datetime").alias("obs_datetime"),
                         value.alias("value"), value_type.alias("value_type"), "obs_group_id")
    return with_parent_concept(rows, obs)


# Queries over an exported table folder -------------------------------------------------

def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_records")


def topic_records_raw_query(spark: SparkSession, root: str) -> DataFrame:
    return topic_records_raw(_records(spark, root))


def topic_values_as_text_query(spark: SparkSession, root: str) -> DataFrame:
    return values_as_text(topic_records_raw(_records(spark, root)))


def records_from_position_query(spark: SparkSession, root: str, starting: str | dict = EARLIEST) -> DataFrame:
    return from_position(topic_records_raw(_records(spark, root)), starting)


def typed_observation_stream_query(spark: SparkSession, root: str) -> DataFrame:
    return typed_observation_changes(_records(spark, root), read_table(spark, root, "obs"))


# Reference SQL (DuckDB over tables registered under their names) -------------------------

TOPIC_RECORDS_RAW_SQL = r"SELECT * FROM change_records WHERE regexp_full_match(topic, 'ehrsrv7\.clinicdb\..*')"

TOPIC_VALUES_AS_TEXT_SQL = (r"SELECT decode(value) AS value FROM change_records "
                            r"WHERE regexp_full_match(topic, 'ehrsrv7\.clinicdb\..*')")

TOPIC_ARCHIVE_SQL = (r'SELECT topic, partition, "offset", timestamp, decode(value) AS value FROM change_records '
                     r"WHERE regexp_full_match(topic, 'ehrsrv7\.clinicdb\..*')")

TOPIC_RELAY_SQL = (r"SELECT decode(key) AS key, decode(value) AS value FROM change_records "
                   r"WHERE regexp_full_match(topic, 'ehrsrv7\.clinicdb\..*')")
