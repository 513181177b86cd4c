"""Encounter documents on small hand-made tables that cover the tricky cases.

All names, identifiers and uuids below are made up for the test.
"""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinlake.plans import documents as docs
from clinlake.sources import versioned
from clinlake.sources.tables import TABLE_SCHEMAS, Tables

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
T1 = dt.datetime(2024, 1, 3, 8, 0, 0, 250000, tzinfo=UTC)
BUILD = dt.datetime(2024, 6, 1, tzinfo=UTC)

ROWS = {
    "metadata_entry": [
        (1001, "location", "loc-1", "Clinic A", None, False, T0),
        (1002, "location", "loc-2", "clinic a ", None, True, T0),
        (2001, "form", "frm-1", "Vitals", None, False, T0),
        (3001, "encounter_type", "ety-1", "Consultation", None, False, T0),
        (4001, "visit_type", "vty-1", "Outpatient", None, False, T0),
        (5001, "order_type", "oty-1", "Drug Order", None, False, T0),
        (100001, "concept", "con-1", None, None, False, T0),
        (100002, "concept", "con-2", None, None, False, T0),
        (100003, "concept", "con-3", None, None, False, T0),
    ],
    "concept_name": [
        (1, 100001, "Aspirin", "en", True, None, False),
        (2, 100001, "aspirine", "fr", False, None, False),
        (3, 100002, "Alpha", "en", True, None, False),
        (4, 100002, "alpha", "es", True, None, True),
        (5, 100003, "Gamma", "en", False, None, False),
    ],
    "provider": [
        (1, "pro-1", "P1", 500, False),
        (2, "pro-2", None, 501, False),
        (3, "pro-3", "P3", None, False),
        (4, "pro-4", "P4", 999, True),
    ],
    "person": [
        (1, "per-1", "F", dt.date(1990, 5, 1), False, False, None, False, T0),
        (2, "per-2", "M", None, False, True, None, True, T0),
        (500, "per-500", "F", None, False, False, None, False, T0),
        (501, "per-501", "M", None, False, False, None, False, T0),
    ],
    "person_name": [
        (1, 500, True, "Ann", None, "Lee", False),
        (2, 501, True, "Bo", None, "Kim", False),
        (3, 501, False, "Bo", None, None, True),
    ],
    "patient": [(1, T0, "Unknown", 7, False), (2, T0, None, 7, False), (3, T0, None, 8, False)],
    "visit": [
        (10, "vis-10", 1, 4001, 1001, T0, None, False),
        (11, "vis-11", 1, 4001, None, T0, T1, False),
        (12, "vis-12", 2, 4999, 1001, T0, T1, False),
        (13, "vis-13", 2, 4001, 1002, T0, T1, True),
    ],
    "encounter": [
        (100, "enc-100", 1, 3001, 2001, 1001, 10, T1, T0, 7, False),
        (101, "enc-101", 2, 3001, 2001, 1001, 13, T1, T0, 7, True),
        (102, "enc-102", 1, 3001, None, 1001, 10, T1, T0, 7, False),
        (103, "enc-103", 1, 3001, 2001, 1001, 11, T1, T0, 7, False),
        (104, "enc-104", 3, 3001, 2001, 1001, 10, T1, T0, 7, False),
        (105, "enc-105", 2, 3001, 2001, 1002, 13, T1, T0, 7, False),
        (106, "enc-106", 1, 3999, 2001, 1001, 10, T1, T0, 7, False),
        (107, "enc-107", 1, 3001, 2001, None, 10, T1, T0, 7, False),
        (108, "enc-108", 1, 3001, 2001, 1001, None, T1, T0, 7, False),
    ],
    "encounter_provider": [
        (1, "epr-1", 100, 1, 1, False),
        (2, "epr-2", 100, 2, 1, False),
        (3, "epr-3", 100, 1, 1, True),
        (4, "epr-4", 100, 77, 1, False),
        (5, "epr-5", 105, 3, 1, False),
        (6, "epr-6", 105, 4, 1, False),
    ],
    "clinical_orders": [
        (1, "ord-1", "N1", 100, 1, 100001, 1, 5001, "NEW", "ROUTINE", T1, T0, False),
        (2, "ord-2", "N2", 100, 1, 100002, 1, 5001, "NEW", "STAT", T1, T0, False),
        (3, "ord-3", "N3", 100, 1, 100003, 1, 5001, "NEW", "ROUTINE", T1, T0, False),
        (4, "ord-4", "N4", 100, 1, 100001, 1, 5001, "NEW", "ROUTINE", T1, T0, None),
        (5, "ord-5", "N5", 100, 1, 100001, None, 5001, "NEW", "ROUTINE", T1, T0, False),
        (6, "ord-6", "N6", 999, 1, 100001, 1, 5001, "NEW", "ROUTINE", T1, T0, False),
        (7, "ord-7", "N7", 100, 1, 100001, 1, 5999, "NEW", "ROUTINE", T1, T0, False),
        (8, "ord-8", "N8", 101, 2, 100001, 1, 5001, "RENEW", "ROUTINE", T1, T0, True),
        (9, "ord-9", "N9", 102, 1, 100001, 1, 5001, "NEW", "ROUTINE", T1, T0, False),
    ],
    "obs": [],
}


@pytest.fixture(scope="module")
def tables(spark):
    frames = {name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in ROWS.items()}
    return Tables(spark, "/nonexistent", overrides=frames)


@pytest.fixture(scope="module")
def documents(tables):
    rows = docs.encounter_documents(tables, build_date=F.lit(BUILD)).collect()
    return {r.encounter_id: r for r in rows}


def test_only_encounters_with_complete_context_get_documents(documents):
    assert set(documents) == {100, 101, 105}


def test_document_scalars_and_structs(documents):
    d = documents[100]
    assert (d.person_id, d.type, d.location_id, d.person_uuid, d.couch_id, d.uuid) == (
        1, "encounter", 1001, "per-1", "100", "enc-100")
    assert d.encountertype.asDict() == {"display": "Consultation", "uuid": "ety-1"}
    assert d.form.asDict() == {"name": "Vitals", "uuid": "frm-1"}
    assert d.location.asDict() == {"display": "Clinic A", "uuid": "loc-1"}
    assert documents[105].location.asDict() == {"display": "clinic a ", "uuid": "loc-2"}


def test_providers_array(documents):
    text = documents[100].encounterproviders
    elements = json.loads(text)
    assert [json.dumps(e, separators=(",", ":"), ensure_ascii=False) for e in elements] == sorted(
        json.dumps(e, separators=(",", ":"), ensure_ascii=False) for e in elements)
    assert Counter((e["uuid"], e["display"], e["provider"]["display"]) for e in elements) == Counter([
        ("epr-1", "Ann Lee", "P1 - Ann Lee"),
        ("epr-2", "Bo Kim", "- Bo Kim"),
        ("epr-2", "Bo", "- Bo"),
        ("epr-3", "Ann Lee", "P1 - Ann Lee"),
    ])
    # A provider without a person gets an empty name; one whose person has no names too.
    staff = {e["uuid"]: e for e in json.loads(documents[105].encounterproviders)}
    assert staff["epr-5"]["display"] == "" and staff["epr-5"]["provider"]["display"] == "P3 - "
    assert staff["epr-6"]["display"] == ""


def test_orders_array_keeps_only_active_complete_orders(documents):
    elements = json.loads(documents[100].orders)
    assert Counter((e["uuid"], e["concept"]["display"]) for e in elements) == Counter([
        ("ord-1", "Aspirin"), ("ord-2", "Alpha"), ("ord-2", "alpha")])
    first = next(e for e in elements if e["uuid"] == "ord-1")
    assert first == {
        "uuid": "ord-1", "orderNumber": "N1",
        "concept": {"uuid": "con-1", "display": "Aspirin"},
        "orderer": {"uuid": "pro-1", "display": "P1 Ann Lee"},
        "action": "NEW", "dateActivated": "2024-01-03T08:00:00.250Z",
        "dateCreated": "2024-01-02T03:04:05.000Z", "urgency": "ROUTINE", "type": "Drug Order"}


def test_empty_arrays_are_brackets(documents):
    assert documents[101].encounterproviders == "[]"
    assert documents[101].orders == "[]"


def test_open_visit_has_no_stop_key(documents):
    visit = json.loads(documents[100].visit)
    assert visit == {
        "uuid": "vis-10", "dateStarted": "2024-01-02T03:04:05.000Z",
        "visitType": {"name": "Outpatient", "uuid": "vty-1"},
        "location": {"name": "Clinic A", "uuid": "loc-1"},
        "display": "Outpatient @ Clinic A - 2024-01-02 03:04:05"}
    assert documents[100].visit.startswith('{"uuid":"vis-10","dateStarted"')


def test_dropped_encounters_name_first_missing_piece(tables):
    got = {r.encounter_id: r.reason for r in docs.dropped_encounters(tables).collect()}
    assert got == {102: "form", 103: "visit", 104: "patient", 106: "encounter_type", 107: "location",
                   108: "visit"}


def test_dropped_orders_name_first_failing_check(tables):
    got = {r.order_id: r.reason for r in docs.dropped_orders(tables).collect()}
    assert got == {3: "concept", 4: "voided", 5: "orderer", 6: "encounter", 7: "order_type", 8: "voided",
                   9: "encounter"}


def test_all_encounters_keeps_every_row(tables):
    rows = {r.encounter_id: r for r in docs.encounter_documents(tables, keep_all=True).collect()}
    assert set(rows) == {r[0] for r in ROWS["encounter"]}
    assert json.loads(rows[103].visit) == {"display": "@ -"}
    assert json.loads(rows[108].visit) == {"display": "@ -"}
    assert rows[104].person_uuid is None and rows[104].person_id == 3
    assert rows[102].form.asDict() == {"name": None, "uuid": None}
    assert rows[100].orders == docs.encounter_documents(tables).where("encounter_id = 100").first().orders


def test_join_then_group_route_gives_the_same_documents(tables):
    stamp = F.lit(BUILD)
    direct = Counter(map(tuple, docs.encounter_documents(tables, build_date=stamp).collect()))
    wide = Counter(map(tuple, docs.documents_from_wide(docs.encounter_wide(tables), build_date=stamp).collect()))
    assert direct == wide


def test_merge_keeps_build_date_of_unchanged_documents(spark, tables, tmp_path):
    earlier = dt.datetime(2024, 1, 1, tzinfo=UTC)
    stored = docs.encounter_documents(tables, build_date=F.lit(earlier))
    stored = stored.withColumn("orders", F.when(F.col("encounter_id") == 105, F.lit("[stale]"))
                               .otherwise(F.col("orders")))
    stored = stored.unionByName(stored.where("encounter_id = 101").withColumn("encounter_id", F.lit(999).cast("bigint")))
    path = str(tmp_path / "documents")
    versioned.commit(stored, path)
    merged = {r.encounter_id: r for r in docs.upsert_documents(
        docs.encounter_documents(tables, build_date=F.lit(BUILD)), path).collect()}
    assert set(merged) == {100, 101, 105}
    assert merged[100].build_date.replace(tzinfo=UTC) == earlier
    assert merged[105].build_date.replace(tzinfo=UTC) == BUILD
    assert merged[105].orders == "[]"


def test_upsert_writes_only_changed_documents(spark, tables, tmp_path):
    path = str(tmp_path / "documents")

    def build(day):
        return docs.encounter_documents(tables, build_date=F.lit(dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)))

    def written():
        folder = versioned.changes_path(path, 0)
        return [spark.read.parquet(versioned.version_path(folder, v)).count()
                for v in versioned.committed_versions(spark, folder)]

    first = docs.upsert_documents(build(1), path).collect()
    assert docs.upsert_documents(build(2), path).exceptAll(spark.createDataFrame(first, build(1).schema)).isEmpty()
    assert written() == [0]

    one = first[0].encounter_id
    altered = build(3).withColumn("orders", F.when(F.col("encounter_id") == one, "[1]").otherwise(F.col("orders")))
    rows = {r.encounter_id: r for r in docs.upsert_documents(altered, path).collect()}
    assert len(rows) == len(first) and rows[one].orders == "[1]" and written() == [0, 1]

    left = {r.encounter_id for r in docs.upsert_documents(altered.where(F.col("encounter_id") != one), path).collect()}
    assert left == set(rows) - {one} and written() == [0, 1, 1]

    back = {r.encounter_id: r for r in docs.upsert_documents(build(4), path, compact_after=4).collect()}
    assert set(back) == set(rows) and back[one].orders == first[0].orders
    assert versioned.committed_versions(spark, path) == [0, 1]


def test_digests_tell_documents_apart(spark, tables):
    """A microsecond, a null for a text and a null for an empty text are changes; another build_date is none."""
    stored = docs.encounter_documents(tables, build_date=F.lit(BUILD))
    digests = docs.document_digests(stored)
    assert digests.columns == ["encounter_id", "digest"]
    assert docs.changed_documents(stored.withColumn("build_date", F.lit(T1)), digests).isEmpty()
    later = F.timestamp_micros(F.unix_micros("encounterdatetime") + 1)
    nameless = F.struct(F.lit(None).cast("string").alias("display"), F.col("location.uuid").alias("uuid"))
    for column, value in (("encounterdatetime", later), ("location", nameless), ("visit", F.lit(None).cast("string"))):
        altered = stored.withColumn(column, value)
        assert docs.changed_documents(altered, digests).count() == stored.count()
    empty, none = (stored.withColumn("person_uuid", F.lit(v).cast("string")) for v in ("", None))
    assert docs.changed_documents(empty, docs.document_digests(none)).count() == stored.count()
