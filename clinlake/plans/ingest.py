"""Copying the clinical database into columnar storage.

Each table is read in parallel key ranges (``sources.jdbc`` for a live
database; any DataFrame source works) and written as Parquet, one file per
range, so later key lookups and range scans skip files.  The copy report is computed from the written files, so it shows what actually landed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.session import shared_work_dir
from clinlake.sources import jdbc
from clinlake.sources.tables import CLINICAL_TABLES, TABLE_KEYS, read_table


def copy_table(frame: DataFrame, path: str) -> None:
    """Write each partition of ``frame`` as it comes, so a live source is read once and nothing is shuffled."""
    frame.write.mode("errorifexists").parquet(path)


def copy_report(spark: SparkSession, dest: str, tables: list[str]) -> DataFrame:
    """Per copied table: rows, distinct keys, null keys and key range, read from the copy."""
    report = None
    for name in tables:
        key = TABLE_KEYS[name]
        row = spark.read.parquet(f"{dest}/{name}").agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"))
        report = row if report is None else report.unionByName(row)
    return report


def ingest(spark: SparkSession, read: Callable[[str], DataFrame], dest: str,
           tables: list[str] = CLINICAL_TABLES) -> DataFrame:
    """Copy every table that ``read(name)`` yields to ``dest/<name>`` and report the copy."""
    for name in tables:
        copy_table(read(name), f"{dest}/{name}")
    return copy_report(spark, dest, tables)


def ingest_from_database(spark: SparkSession, url: str, dest: str, properties: dict[str, str],
                         partitions: dict[str, int] | None = None,
                         tables: list[str] = CLINICAL_TABLES) -> DataFrame:
    """Copy the clinical tables of a live database, each read in parallel key ranges.

    ``partitions`` sets the number of ranges by table; by default it follows the span of the keys.
    """
    partitions = partitions or {}

    def read(name: str) -> DataFrame:
        return jdbc.read_partitioned(spark, url, name, TABLE_KEYS[name], partitions.get(name),
                                     properties)

    return ingest(spark, read, dest, tables)


def ingest_from_export(spark: SparkSession, root: str, dest: str,
                       tables: list[str] = CLINICAL_TABLES) -> DataFrame:
    """Copy the clinical tables of an exported Parquet folder."""
    return ingest(spark, lambda name: read_table(spark, root, name), dest, tables)


def source_table_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Copy an exported folder's clinical tables into a fresh folder under the shared work folder."""
    dest = f"{shared_work_dir(spark)}/clinlake-jobs/ingest-{uuid.uuid4().hex}"
    return ingest_from_export(spark, root, dest)
