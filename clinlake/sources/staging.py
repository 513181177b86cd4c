"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clinlake.session import shared_work_dir


def staged(frame: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to the shared work folder and return it reread.

    For results that several parts of a plan read: each then reads these files
    instead of computing ``frame`` again, also after an executor is lost.  With
    ``partition_by``, a filter on that column reads only the folders it needs.
    The folder is deleted when the session's JVM ends.
    """
    spark = frame.sparkSession
    path = f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.partitionBy(*([partition_by] if partition_by else [])).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)
