"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime broadcast conversion,
# partition coalescing, skew-join splitting) and UTC as the session zone, so
# rendered times and hour windows are the same on every machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (join buffers, windows, de-duplication keys) lives in
    # RocksDB on local disk rather than the JVM heap, with incremental
    # changelog checkpoints, so large state neither exhausts executor memory
    # nor re-uploads whole snapshots every micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "clinlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with RECOMMENDED_CONF plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder that checkpoints and job-owned tables live under.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session names none (a laptop or a test) is a fresh local
    folder made and registered, so later calls in the session agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinlake-work-"))
    return sc.getCheckpointDir().rstrip("/")
