"""Tables replaced atomically by writing whole new versions.

A table is a folder of version folders ``v=<number>``.  A version is written
with Spark's Parquet writer; its ``_SUCCESS`` marker appears only when the
write job has committed, so a reader that takes the highest committed version
sees either the old table or the new one, never a mix.  A write that dies
midway leaves an uncommitted folder that readers ignore; the next write takes
a fresh number, so nothing is ever overwritten or deleted.

This gives merge jobs an all-or-nothing commit on any Hadoop-compatible file
system without a transactional table format.  Merges commit just the changed
rows in the same way (below).  Older versions are kept for audit and time
travel; removing them is left to the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.lookups import broadcast_if_small

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table_path: str, committed_only: bool) -> list[int]:
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if not committed_only or fs.exists(marker):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the committed versions of a table, ascending; [] when there is none."""
    return _versions(spark, table_path, committed_only=True)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def latest_version(spark: SparkSession, table_path: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, table_path) if below is None or v < below]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame | None:
    """The current version of a table, or None when nothing has been committed."""
    version = latest_version(spark, table_path)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(table_path, version))


# Keys that a reader looks up one by one; more are better joined.
FEW_KEYS = 100


def key_filters(*keys: str) -> dict[str, str]:
    """Writer options for a Bloom filter per row group on each key, so that readers of a few keys skip most groups."""
    return {"parquet.bloom.filter.adaptive.enabled": "true"} | {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys}


def is_one_of(key: str, values: Iterable) -> Column:
    """Whether ``key`` is one of ``values``, written so that each is looked up in the Bloom filters."""
    return reduce(lambda a, b: a | b, [F.col(key) == value for value in values], F.lit(False))


def commit(df: DataFrame, table_path: str, keys: Iterable[str] = ()) -> int:
    """Write ``df`` as the next version and return its number; ``keys`` get Bloom filters.

    The number is one past every version folder present, committed or not, so
    a folder left by an interrupted write is never reused.
    """
    existing = _versions(df.sparkSession, table_path, committed_only=False)
    version = existing[-1] + 1 if existing else 0
    df.write.options(**key_filters(*keys)).mode("errorifexists").parquet(version_path(table_path, version))
    return version


# Changes -----------------------------------------------------------------------------------
#
# A run that alters a few rows of a large table commits just those, beside the
# version they alter.  Readers take the newest row of each key.  A new whole
# version starts without changes, so committing the current rows as one
# compacts the table.

DELETED = "deleted"


def changes_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/changes-{version:012d}"


def commit_changes(changes: DataFrame, table_path: str, keys: Iterable[str] = ()) -> int:
    """Add changed rows to the newest version; returns how many commits of changes it has now.
    For ``read_current`` the boolean column DELETED marks rows that are gone."""
    version = latest_version(changes.sparkSession, table_path)
    if version is None:
        raise ValueError(f"no version of {table_path} to change")
    return commit(changes, changes_path(table_path, version), keys) + 1


def add_rows(rows: DataFrame, table_path: str, keys: list[str], order: str, compact_after: int = 50) -> None:
    """Add rows to a table that keeps, of equal ``keys``, the one with the highest ``order``.

    Adding the same or older rows again thus changes nothing.  After
    ``compact_after`` commits the kept rows are written as a new version.
    """
    spark = rows.sparkSession
    if latest_version(spark, table_path) is None:
        commit(rows, table_path, keys)
    elif commit_changes(rows, table_path, keys) >= compact_after:
        commit(read_newest(spark, table_path, keys, order), table_path, keys)


def read_newest(spark: SparkSession, table_path: str, keys: list[str], order: str) -> DataFrame | None:
    """The kept rows of a table written by ``add_rows``; None before any commit."""
    version = latest_version(spark, table_path)
    if version is None:
        return None
    folder = changes_path(table_path, version)
    rows = spark.read.parquet(version_path(table_path, version),
                              *[version_path(folder, number) for number in committed_versions(spark, folder)])
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), order).alias("row")).select("row.*")


def read_current(spark: SparkSession, table_path: str, key: str, only: Iterable | None = None) -> DataFrame | None:
    """The newest version with its changes applied, one row per ``key``; None before any commit.

    With ``only``, a few values of ``key``, the others are skipped where the files are read.
    """
    whole = read_latest(spark, table_path)
    if whole is None:
        return None
    if only is not None:
        whole = whole.where(is_one_of(key, only))
    folder = changes_path(table_path, latest_version(spark, table_path))
    paths = [version_path(folder, number) for number in committed_versions(spark, folder)]
    if not paths:
        return whole
    changes = spark.read.option("basePath", folder).parquet(*paths)  # adds the commit's number as column v
    if only is not None:
        changes = changes.where(is_one_of(key, only))
    changed = broadcast_if_small(changes.select(key))  # so that the whole version isn't shuffled for a few changes
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*whole.columns, DELETED), "v").alias("row")).select("row.*")
    return whole.join(changed, key, "left_anti").select(*whole.columns).unionByName(
        newest.where(~F.col(DELETED)).drop(DELETED))


# Batches -----------------------------------------------------------------------------------
#
# A streaming job that appends to a table writes a folder of its own for each
# micro-batch.  A replayed batch finds what it has committed and leaves it.

BATCH_PREFIX = "batch-"


def _batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def commit_once(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append ``df`` as batch ``batch_id``, unless that batch has been committed."""
    path = _batch_path(table_path, batch_id)
    if latest_version(df.sparkSession, path) is None:
        commit(df, path)


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All rows appended by ``commit_once``; none before the first batch."""
    fs, root, _ = _fs(spark, table_path)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    folders = [f"{table_path.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(BATCH_PREFIX)]
    paths = [version_path(folder, version) for folder in folders
             if (version := latest_version(spark, folder)) is not None]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
