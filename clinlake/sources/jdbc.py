"""Partitioned reads of clinical tables from a relational database over JDBC.

Spark splits a JDBC scan into ``num_partitions`` key ranges between a lower
and an upper bound; the bounds only set the stride (rows outside them go to
the first or last range, null keys to the first), so every row is read
exactly once whatever the bounds.  Wrong bounds cause skew, not loss, which is
why they are taken from the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per round trip: enough to hide the network's delay, a few MB of wide rows.
DEFAULT_FETCH_SIZE = 10_000
KEYS_PER_RANGE = 1_000_000  # one task's share: some hundred MB of wide rows at most


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """(min, max) of the key column, read with one aggregate query; None for an empty table."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def ranges_for(bounds: tuple[int, int]) -> int:
    """The number of key ranges to read a table in, which grows with the span of its keys."""
    return (bounds[1] - bounds[0]) // KEYS_PER_RANGE + 1


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, num_partitions: int | None = None,
                     properties: dict[str, str] | None = None, fetch_size: int = DEFAULT_FETCH_SIZE,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """The whole table, read in parallel key ranges."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = bounds or key_bounds(spark, url, table, key, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    num_partitions = num_partitions or ranges_for(bounds)
    if num_partitions == 1 or bounds[0] == bounds[1]:
        return spark.read.jdbc(url, table, properties=props)
    lower, upper = bounds
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper + 1,
                           numPartitions=num_partitions, properties=props)


def mysql_url(host: str, database: str) -> str:
    """Connection URL for a MySQL server; zero dates read as null."""
    return f"jdbc:mysql://{host}/{database}?zeroDateTimeBehavior=convertToNull&useUnicode=true"
