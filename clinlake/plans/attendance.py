"""Who attended when: distinct patients per location over any period, and how long patients stay in care."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.plans.capture import utc_time
from clinlake.session import shared_work_dir
from clinlake.sources.tables import Tables

# Hours and days are counted from 1970 in UTC, so they don't depend on the session's time zone.


def _epoch_hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _date_of_hour(hour: str) -> Column:
    return F.date_from_unix_date(F.floor(F.col(hour) / 24).cast("int"))


# Distinct patients over any period -----------------------------------------------------------
#
# A sketch estimates how many distinct patients it has seen, and sketches can be
# united.  One is stored per location and hour; any period of full hours is then
# answered from them, and the encounters are never read again.

SKETCH_SIZE = 12  # logarithm of a sketch's registers; the estimate is off by about 1.6%
SUMMARY_SCHEMA = "hour bigint, location_id bigint, encounters bigint, patients binary"


def hourly_summaries(encounter: DataFrame) -> DataFrame:
    """hour (since 1970, UTC), location_id, encounters, patients (a sketch)."""
    return encounter.groupBy(_epoch_hour("encounter_datetime").alias("hour"), "location_id").agg(
        F.count("*").alias("encounters"), F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))


def store_summaries(encounter: DataFrame, path: str) -> None:
    """Add the summaries of ``encounter``, which must be new rows, to those at ``path``."""
    hourly_summaries(encounter).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def _united(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys, "location_id").agg(
        F.sum("encounters").alias("encounters"), F.hll_union_agg("patients").alias("patients"))


def patients_seen(summaries: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """location_id, encounters, patients (estimated) from ``start`` until before ``end``, both full hours (UTC)."""
    first, last = (utc_time(t).timestamp() / 3600 for t in (start, end))
    if not (first.is_integer() and last.is_integer()):
        raise ValueError("periods begin and end on full hours")
    return _united(summaries.where(F.col("hour").between(int(first), int(last) - 1))).withColumn(
        "patients", F.hll_sketch_estimate("patients"))


def patients_seen_by_period(summaries: DataFrame) -> DataFrame:
    """The same for every day, month and year: period, period_start, location_id, encounters, patients.

    Hours are united to days, days to months and months to years, so each step reads less.
    """
    days = _united(summaries, _date_of_hour("hour").alias("period_start"))
    months = _united(days, F.trunc("period_start", "month").alias("period_start"))
    years = _united(months, F.trunc("period_start", "year").alias("period_start"))
    periods = [frame.select(F.lit(name).alias("period"), "*") for name, frame in (("day", days), ("month", months), ("year", years))]
    return periods[0].unionByName(periods[1]).unionByName(periods[2]).withColumn("patients", F.hll_sketch_estimate("patients"))


# Retention -----------------------------------------------------------------------------------

def patient_retention(encounter: DataFrame) -> DataFrame:
    """cohort_month, month, cohort_size, seen, in_care: how each month's new patients fare in later months.

    A patient belongs to the month of the first encounter.  ``seen`` counts
    those with an encounter in ``month``, ``in_care`` those with one then or later.

    The encounters are shuffled once, as distinct patients and months; what
    follows has at most a row per pair of months.
    """
    month = F.trunc(_date_of_hour("hour"), "month")
    attended = encounter.select("patient_id", _epoch_hour("encounter_datetime").alias("hour")).groupBy("patient_id").agg(
        F.sort_array(F.collect_set(month)).alias("months"))
    counted = attended.select(
        F.col("months")[0].alias("cohort_month"), F.element_at("months", -1).alias("last"), F.explode("months").alias("month")
    ).groupBy("cohort_month", "month").agg(
        F.count("*").alias("seen"), F.count(F.when(F.col("month") == F.col("last"), 1)).alias("left"))
    latest = counted.agg(F.max("month").alias("latest"))
    grid = counted.select("cohort_month").distinct().join(F.broadcast(latest)).select(  # one row on the right
        "cohort_month", F.explode(F.sequence("cohort_month", "latest", F.expr("interval 1 month"))).alias("month"))
    onwards = Window.partitionBy("cohort_month").orderBy(F.desc("month"))
    whole = Window.partitionBy("cohort_month")
    return grid.join(counted, ["cohort_month", "month"], "left").fillna(0, ["seen", "left"]).select(
        "cohort_month", "month", F.sum("left").over(whole).alias("cohort_size"), "seen", F.sum("left").over(onwards).alias("in_care"))


# Queries over an exported table folder -------------------------------------------------

def patients_seen_by_period_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly summaries in a fresh folder and answer all periods from them."""
    path = f"{shared_work_dir(spark)}/clinlake-jobs/attendance-{uuid.uuid4().hex}"
    store_summaries(Tables(spark, root).encounter, path)
    return patients_seen_by_period(read_summaries(spark, path))


def patient_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return patient_retention(Tables(spark, root).encounter)


# Reference SQL (DuckDB over tables registered under their names) -------------------------

PATIENT_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT patient_id, CAST(date_trunc('month', encounter_datetime) AS DATE) AS month FROM encounter),
     spans AS (SELECT patient_id, min(month) AS cohort_month, max(month) AS last FROM seen GROUP BY patient_id),
     grid AS (SELECT c.cohort_month, CAST(m AS DATE) AS month
              FROM (SELECT DISTINCT cohort_month FROM spans) c,
                   generate_series(c.cohort_month::TIMESTAMP, (SELECT max(month) FROM seen)::TIMESTAMP, INTERVAL 1 MONTH) AS s(m))
SELECT g.cohort_month, g.month, count(*) AS cohort_size,
       count(*) FILTER (EXISTS (SELECT 1 FROM seen WHERE seen.patient_id = p.patient_id AND seen.month = g.month)) AS seen,
       count(*) FILTER (p.last >= g.month) AS in_care
FROM grid g JOIN spans p USING (cohort_month) GROUP BY g.cohort_month, g.month
"""

# Exact counterpart of the estimated counts.
PATIENTS_SEEN_BY_PERIOD_EXACT_SQL = """
SELECT period, CAST(date_trunc(period, encounter_datetime) AS DATE) AS period_start, location_id,
       count(*) AS encounters, count(DISTINCT patient_id) AS patients
FROM encounter, (VALUES ('day'), ('month'), ('year')) AS periods(period) GROUP BY ALL
"""
