"""Change decoding, registration matching and the block-wise helpers on hand-made records.

Records, keys and values below are made up for the test.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from clinlake.plans import capture, mirrors
from clinlake.sources.topics import RECORD_SCHEMA, from_position

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, 9, 0, 0, tzinfo=UTC)
PATIENT = "ehrsrv7.clinicdb.patient"
PERSON = "ehrsrv7.clinicdb.person"


def envelope(after=None, before=None, op="c", ts_ms=1):
    return json.dumps({"schema": {"type": "struct"},
                       "payload": {"before": before, "after": after, "op": op, "ts_ms": ts_ms}}).encode()


def key(**fields):
    return json.dumps({"schema": {}, "payload": fields}).encode()


def record(topic, offset, value, at, k=b"{}", partition=0):
    return (k, value, topic, partition, offset, at, 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_records_without_a_key_name_no_row(spark):
    table = "ehrsrv7.clinicdb.person"
    rows = [record(table, k, envelope({"person_id": k, "gender": "F"}), BASE, own)
            for k, own in enumerate([None, b'{"payload": null}', b'{"payload": 3}', b"junk", key(person_id=4), key(person_id=5)])]
    rows.append(record(table, 9, None, BASE, key(person_id=5)))  # a tombstone of a real key still deletes
    events = capture.decoded_events(records_df(spark, rows)).persist()
    assert [json.loads(r.key_json) for r in capture.latest_images(events).collect()] == [{"person_id": 4}]
    assert [json.loads(r.key_json) for r in capture.state_as_of(events, BASE).collect()] == [{"person_id": 4}]
    mirror = mirrors.mirror_from_records(records_df(spark, rows), mirrors.PERSON_MIRROR).collect()
    assert [r.person_id for r in mirror] == [4]


def test_quarantine_reasons_and_decoded_events(spark):
    table = "ehrsrv7.clinicdb.person"
    rows = [
        record(table, 0, envelope({"person_id": 1}), BASE, key(person_id=1)),
        record(table, 0, envelope({"person_id": 1}), BASE, key(person_id=1)),
        record(table, 1, b"not json at all", BASE, key(person_id=2)),
        record(table, 2, b"[1, 2]", BASE, key(person_id=2)),
        record(table, 3, b'{"schema": {}}', BASE, key(person_id=2)),
        record(table, 4, envelope({"person_id": 2}, op="x"), BASE, key(person_id=2)),
        record(table, 5, envelope(None, op="u"), BASE, key(person_id=2)),
        record(table, 6, envelope(None, None, op="d"), BASE, key(person_id=2)),
        record(table, 7, envelope(None, {"person_id": 1}, op="d"), BASE, key(person_id=1)),
        record(table, 8, None, BASE, key(person_id=1)),
        record(table, 9, envelope({"person_id": 3, "gender": "M"}, op="r"), BASE, key(person_id=3)),
        record("ehrsrv7", 0, b"not json", BASE),
    ]
    records = records_df(spark, rows)
    reasons = {r.offset: r.reason for r in capture.quarantined_records(records).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "bad_envelope", 4: "bad_envelope",
                       5: "bad_envelope", 6: "bad_envelope"}
    events = {r.offset: r for r in capture.decoded_events(records).collect()}
    assert sorted(events) == [0, 7, 8, 9]
    assert events[8].op is None and events[8].after_json is None
    assert json.loads(events[7].before_json) == {"person_id": 1}
    state = {json.loads(r.key_json)["person_id"]: json.loads(r.after_json)
             for r in capture.latest_images(capture.decoded_events(records)).collect()}
    assert state == {3: {"person_id": 3, "gender": "M"}}
    mirror = [tuple(r) for r in mirrors.mirror_from_records(records, mirrors.PERSON_MIRROR).collect()]
    assert mirror == [(3, "M", None, None)]


def test_snapshot_changes_against_brute_force(spark):
    schema = "id bigint, name string, born date, seen timestamp, score double"
    t = dt.datetime(2024, 1, 1, 12, 0, 0, 500000, tzinfo=UTC)
    old = [(1, "a", dt.date(2000, 1, 2), t, 1.5), (2, None, None, None, None), (3, "c", None, t, 2.0),
           (4, "d", dt.date(1969, 12, 31), None, 0.0)]
    new = [(1, "a", dt.date(2000, 1, 2), t, 1.5), (2, None, None, None, None), (3, "C", None, t, 2.0),
           (5, "e", None, None, None)]
    got = {r.key_id: r for r in capture.snapshot_changes(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id").collect()}
    assert {k: r.op for k, r in got.items()} == {3: "u", 4: "d", 5: "c"}
    assert json.loads(got[4].before_json) == {"id": 4, "name": "d", "born": -1, "seen": None, "score": 0.0}
    assert got[4].after_json is None and got[5].before_json is None
    assert json.loads(got[3].after_json) == {"id": 3, "name": "C", "born": None, "seen": 1704110400500, "score": 2.0}
    empty = spark.createDataFrame([], schema)
    assert {r.op for r in capture.snapshot_changes(empty, spark.createDataFrame(new, schema), "id").collect()} == {"c"}


def test_start_positions(spark):
    rows = [record("t", o, b"v", BASE, partition=p) for p in (0, 1) for o in range(5)]
    records = records_df(spark, rows)
    assert from_position(records, "earliest").count() == 10
    assert from_position(records, "latest").count() == 0
    picked = from_position(records, {"t": {0: 3, 1: "latest"}}).collect()
    assert sorted((r.partition, r.offset) for r in picked) == [(0, 3), (0, 4)]


def test_a_payload_is_parsed_once(spark):
    events = capture.decoded_events(records_df(spark, [record("ehrsrv7.clinicdb.person", 0, envelope({"person_id": 1}), BASE)]))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(before") == 1
