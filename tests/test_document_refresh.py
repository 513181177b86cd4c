"""Documents refreshed from the change logs against a full build over tables that plain Python has brought up to date."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clinlake.plans.change_documents import DOCUMENT_TABLES, refreshed_documents
from clinlake.plans.documents import DOCUMENT_COLUMNS, encounter_documents
from clinlake.sources import versioned
from clinlake.sources.tables import RECORD_LOGS, TABLE_KEYS, Tables, table_schema
from clinlake.streaming.documents import start_document_refresh
from clinlake.streaming.runner import finish
from clinlake.sources.topics import read_archive
from tests.test_captured_tables import EPOCH, load, logged_events

EARLIER = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CONTENT = [c for c in DOCUMENT_COLUMNS if c != "build_date"]


def from_image(value, kind):
    if value is None:
        return None
    if kind == "timestamp":
        return EPOCH + dt.timedelta(milliseconds=value)
    if kind == "date":
        return EPOCH.date() + dt.timedelta(days=value)
    return bool(value) if kind == "boolean" else value


def updated_tables(root):
    """The tables after all logged changes, as rows by key."""
    tables = {name: {r[TABLE_KEYS[name]]: r for r in load(root, name)} for name in DOCUMENT_TABLES}
    before = {name: dict(rows) for name, rows in tables.items()}
    for (topic, _, _), (key, body, _) in logged_events(root).items():
        name = topic.split(".")[2]
        if name not in tables or not key or key.get(TABLE_KEYS[name]) is None:
            continue
        own = key[TABLE_KEYS[name]]
        if body is None or body["op"] == "d":
            tables[name].pop(own, None)
            continue
        kinds = {f.name: f.dataType.typeName() for f in table_schema(name).fields}
        # The export's own row counts for what an image lacks, also if an earlier change deleted it.
        row = dict(before[name].get(own) or dict.fromkeys(kinds))
        tables[name][own] = row | {f: from_image(v, kinds[f]) for f, v in body["after"].items() if f in kinds} | {TABLE_KEYS[name]: own}
    return tables


def with_updates(spark, root, folder):
    tables = updated_tables(root)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{root}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(list(rows.values()), schema), f"{folder}/{name}.parquet")
    t = Tables(spark, root)
    return t.with_overrides(**{name: getattr(Tables(spark, str(folder)), name) for name in tables})


def contents(frame):
    return {r.encounter_id: r for r in frame.select(*CONTENT).collect()}


def test_streamed_refresh_of_all_tables(spark, odd, tmp_path):
    """Both logs in several batches, so that rows move in one batch and their visits close in another."""
    updated = with_updates(spark, odd, tmp_path)
    records = [r for log in RECORD_LOGS for r in load(odd, log)]
    records.sort(key=lambda r: r["offset"])
    (tmp_path / "in").mkdir()
    schema = pq.read_schema(f"{odd}/change_records.parquet")
    third = len(records) // 3 + 1
    for k in range(3):
        pq.write_table(pa.Table.from_pylist(records[k * third:(k + 1) * third], schema), tmp_path / f"in/{k}.parquet")
    stream = read_archive(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
    path = str(tmp_path / "documents")
    finish(start_document_refresh(stream, Tables(spark, odd), str(tmp_path / "state"), path, str(tmp_path / "checkpoint"),
                                  available_now=True), 600)
    assert contents(versioned.read_current(spark, path, "encounter_id")) == contents(encounter_documents(updated))


def test_a_moved_order_and_a_closed_visit(spark, odd):
    """One order goes to another encounter and one visit is closed, in records made up for this test."""
    t = Tables(spark, odd)
    documents = contents(encounter_documents(t))
    one, other = sorted(k for k, d in documents.items() if d.orders != "[]")[0], sorted(
        k for k, d in documents.items() if d.orders == "[]" and '"dateStopped"' not in d.visit)[0]
    uuids = [o["uuid"] for o in json.loads(documents[one].orders)]
    order = t.clinical_orders.where(F.col("uuid") == uuids[0]).first()
    visit = t.encounter.where(f"encounter_id = {other}").first().visit_id

    def record(table, key, offset, before, after):
        value = {"payload": {"before": before, "after": after, "op": "u", "ts_ms": 1}}
        return (json.dumps({"payload": key}).encode(), json.dumps(value).encode(), f"ehrsrv7.clinicdb.{table}", 0, offset, EARLIER, 0)

    records = spark.createDataFrame([
        record("clinical_orders", {"order_id": order.order_id}, 1, {"encounter_id": one}, {"encounter_id": other}),
        record("visit", {"visit_id": visit}, 1, {"visit_id": visit}, {"visit_id": visit, "date_stopped": 1704067200000})],
        t.change_records.schema)
    got = contents(refreshed_documents(t, records))
    assert {one, other} <= got.keys()
    assert [o["uuid"] for o in json.loads(got[one].orders)] == [u for u in uuids if u != order.uuid]
    assert [o["uuid"] for o in json.loads(got[other].orders)][:1] == [order.uuid]
    assert json.loads(got[other].visit)["dateStopped"] == "2024-01-01T00:00:00.000Z"
