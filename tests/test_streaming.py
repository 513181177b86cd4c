"""Streaming jobs replayed from files: stop/restart, exactly-once outputs, stream equals batch."""

import datetime as dt
import json
import os
import time
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from clinlake.plans import capture, mirrors
from clinlake.sources.topics import read_archive
from clinlake.streaming import jobs
from clinlake.streaming import mirror as mirror_stream
from clinlake.streaming import registrations as reg_stream
from clinlake.streaming import relay
from clinlake.streaming.runner import finish
from tests.compare import spark_rows


def split_records(src: str, dest: Path, parts: int, first: int = 0, last: int | None = None) -> None:
    """Write the change records, in arrival order, as ``parts`` files; only files first..last."""
    table = pq.read_table(f"{src}/change_records.parquet")
    size = -(-table.num_rows // parts)
    dest.mkdir(parents=True, exist_ok=True)
    last = parts if last is None else last
    for i in range(first, last):
        path = dest / f"part-{i:05d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def run_hourly(spark, source: Path, out: Path, ckpt: Path):
    records = read_archive(spark, str(source), streaming=True, max_files_per_trigger=1)
    finish(reg_stream.start_hourly_registrations(records, str(out), str(ckpt), available_now=True), 300)


def test_restart_neither_loses_nor_repeats_windows(spark, sf001, tmp_path):
    split_records(sf001, tmp_path / "all", parts=5)
    run_hourly(spark, tmp_path / "all", tmp_path / "out_all", tmp_path / "ckpt_all")

    split_records(sf001, tmp_path / "in", parts=5, last=2)
    run_hourly(spark, tmp_path / "in", tmp_path / "out", tmp_path / "ckpt")
    split_records(sf001, tmp_path / "in", parts=5, first=2)
    run_hourly(spark, tmp_path / "in", tmp_path / "out", tmp_path / "ckpt")

    uninterrupted = Counter(spark_rows(spark.read.parquet(str(tmp_path / "out_all"))))
    restarted = Counter(spark_rows(spark.read.parquet(str(tmp_path / "out"))))
    assert restarted == uninterrupted
    keys = Counter((r[0], r[1]) for r in restarted.elements())
    assert max(keys.values()) == 1


def test_mirror_after_restarts_equals_full_replay(spark, sf001, tmp_path):
    table = str(tmp_path / "mirror")
    for first, last in [(0, 2), (2, 3), (3, 6)]:
        split_records(sf001, tmp_path / "in", parts=6, first=first, last=last)
        records = read_archive(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
        finish(mirror_stream.start_mirror(records, mirrors.PATIENT_MIRROR, table, str(tmp_path / "ckpt"),
                                          available_now=True), 300)
    got = Counter(spark_rows(mirrors.read_mirror(spark, table, mirrors.PATIENT_MIRROR)))
    want = Counter(spark_rows(mirrors.mirror_from_records(
        spark.read.parquet(f"{sf001}/change_records.parquet"), mirrors.PATIENT_MIRROR)))
    assert got == want


def test_archive_keeps_every_record_once_across_restarts(spark, sf001, tmp_path):
    for first, last in [(0, 2), (2, 4)]:
        split_records(sf001, tmp_path / "in", parts=4, first=first, last=last)
        records = read_archive(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
        finish(relay.start_archive(records, str(tmp_path / "archive"), str(tmp_path / "ckpt"),
                                   available_now=True), 300)
    archived = spark.read.parquet(str(tmp_path / "archive")).select(*relay.ARCHIVE_COLUMNS)
    source = relay.archive_frame(spark.read.parquet(f"{sf001}/change_records.parquet"))
    assert Counter(spark_rows(archived)) == Counter(spark_rows(source))
    topics = {p.name for p in (tmp_path / "archive").iterdir() if p.name.startswith("topic=")}
    assert len(topics) == source.select("topic").distinct().count()


def rows_by_name(spark, name: str, least: int) -> int:
    """Rows of a named table, once it has ``least`` or half a minute has passed."""
    end = time.time() + 30
    while (rows := spark.sql(f"SELECT count(*) FROM {name}").first()[0]) < least and time.time() < end:
        time.sleep(0.2)
    return rows


def test_fan_out_feeds_independent_outputs(spark, sf001, tmp_path):
    split_records(sf001, tmp_path / "in", parts=2)
    records = read_archive(spark, str(tmp_path / "in"), streaming=True)
    queries = relay.start_fan_out(records, str(tmp_path / "ckpt"), raw_table="fan_raw",
                                  text_table="fan_text", archive_path=str(tmp_path / "archive"),
                                  relay={"path": str(tmp_path / "relay")}, available_now=True)
    for q in queries.values():
        q.processAllAvailable()
    total = spark.read.parquet(f"{sf001}/change_records.parquet").count()
    assert rows_by_name(spark, "fan_raw", total) == rows_by_name(spark, "fan_text", total) == total
    for q in queries.values():
        q.stop()
    assert spark.read.parquet(str(tmp_path / "archive")).count() == total
    assert spark.read.parquet(str(tmp_path / "relay")).count() == total


def test_stream_deduplication_matches_batch(spark, sf001, tmp_path):
    split_records(sf001, tmp_path / "in", parts=1)
    records = read_archive(spark, str(tmp_path / "in"), streaming=True)
    q = (capture.deduplicate_records(records).writeStream.format("memory").queryName("dedup_out")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    finish(q, 300)
    got = spark.sql("SELECT topic, partition, offset FROM dedup_out")
    assert got.count() == got.distinct().count()
    want = capture.deduplicate_records(spark.read.parquet(f"{sf001}/change_records.parquet"))
    assert got.count() == want.count()


def test_queryable_table_grows_while_the_stream_runs(spark, sf001, tmp_path):
    (tmp_path / "in").mkdir()
    records = read_archive(spark, str(tmp_path / "in"), streaming=True)
    query = relay.start_queryable_table(records, "live_records", str(tmp_path / "table"), str(tmp_path / "ckpt"))
    try:
        assert spark.sql("SELECT count(*) FROM live_records").first()[0] == 0
        total = spark.read.parquet(f"{sf001}/change_records.parquet").count()
        split_records(sf001, tmp_path / "in", parts=2, last=1)
        first = rows_by_name(spark, "live_records", 1)
        split_records(sf001, tmp_path / "in", parts=2, first=1)
        second = rows_by_name(spark, "live_records", total)
    finally:
        query.stop()
    assert 0 < first < second == total


def test_document_refresh_stream_equals_full_overlay(spark, sf001, tmp_path):
    from clinlake.plans.change_documents import change_state, documents_for
    from clinlake.plans.documents import DOCUMENT_COLUMNS
    from clinlake.sources import versioned
    from clinlake.sources.tables import Tables
    from clinlake.streaming.documents import start_document_refresh

    tables = Tables(spark, sf001)
    for first, last in [(0, 1), (1, 3)]:
        split_records(sf001, tmp_path / "in", parts=3, first=first, last=last)
        records = read_archive(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
        finish(start_document_refresh(records, tables, str(tmp_path / "state"), str(tmp_path / "docs"),
                                      str(tmp_path / "ckpt"), available_now=True), 600)
    content = [c for c in DOCUMENT_COLUMNS if c != "build_date"]
    got = Counter(spark_rows(versioned.read_current(spark, str(tmp_path / "docs"), "encounter_id").select(*content)))
    all_records = spark.read.parquet(f"{sf001}/change_records.parquet")
    want = Counter(spark_rows(documents_for(tables, change_state(capture.decoded_events(all_records)),
                                            None).select(*content)))
    assert got == want


def test_typed_observation_changes_as_a_stream(spark, sf001, tmp_path):
    from clinlake.plans.topics import typed_observation_changes

    split_records(sf001, tmp_path / "in", parts=3)
    records = read_archive(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
    obs = spark.read.parquet(f"{sf001}/obs.parquet")
    q = (typed_observation_changes(records, obs).writeStream.format("memory").queryName("typed_obs_out")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    finish(q, 300)
    got = Counter(spark_rows(spark.sql("SELECT * FROM typed_obs_out")))
    want = Counter(spark_rows(typed_observation_changes(spark.read.parquet(f"{sf001}/change_records.parquet"), obs)))
    assert got == want


def test_console_sink_prints_batches(spark, sf001, tmp_path):
    split_records(sf001, tmp_path / "in", parts=1)
    records = read_archive(spark, str(tmp_path / "in"), streaming=True)
    q = relay.start_console(records.select("topic", "offset"), str(tmp_path / "ckpt"))
    q.processAllAvailable()
    assert q.lastProgress["numInputRows"] > 0
    q.stop()


def _records_file(path: Path, rows, stamp_offset: int) -> None:
    """Write hand-made records (made up for the test) as one Parquet file of the record schema."""
    import pyarrow as pa

    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = time.time() - 1000 + stamp_offset
    os.utime(path, (stamp, stamp))


def test_replaying_a_mirror_batch_changes_nothing(spark, sf001, tmp_path):
    from clinlake.plans import mirrors as plan_mirrors

    records = spark.read.parquet(f"{sf001}/change_records.parquet")
    table = str(tmp_path / "mirror")
    plan_mirrors.upsert_batch(records, table, plan_mirrors.PATIENT_MIRROR)
    once = Counter(spark_rows(plan_mirrors.read_mirror(spark, table, plan_mirrors.PATIENT_MIRROR)))
    plan_mirrors.upsert_batch(records, table, plan_mirrors.PATIENT_MIRROR)
    twice = Counter(spark_rows(plan_mirrors.read_mirror(spark, table, plan_mirrors.PATIENT_MIRROR)))
    assert once == twice and sum(once.values()) > 0


def test_a_mirror_batch_writes_only_its_keys_in_any_order(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from clinlake.plans import mirrors as plan_mirrors
    from clinlake.sources import versioned

    spec, table = plan_mirrors.PATIENT_MIRROR, str(tmp_path / "mirror")
    records = spark.read.parquet(f"{sf001}/change_records.parquet").where(F.col("topic").endswith(".patient"))
    want = Counter(spark_rows(plan_mirrors.mirror_from_records(records, spec)))
    few = records.orderBy(F.desc("offset"), "partition").limit(10)
    for batch in (records.where("offset % 3 = 2"), few, records.where("offset % 3 = 1")):
        plan_mirrors.upsert_batch(batch, table, spec)
    folder = versioned.changes_path(table, 0)
    assert spark.read.parquet(versioned.version_path(folder, 0)).count() <= 10
    plan_mirrors.upsert_batch(records.where("offset % 3 = 0"), table, spec, compact_after=3)
    assert versioned.committed_versions(spark, table) == [0, 1]
    assert Counter(spark_rows(plan_mirrors.read_mirror(spark, table, spec))) == want
    plan_mirrors.upsert_batch(few, table, spec)
    assert Counter(spark_rows(plan_mirrors.read_mirror(spark, table, spec))) == want
