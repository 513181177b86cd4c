"""Data requests and releases without identities against plain-Python builds of the same rules."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from clinlake.plans import privacy
from clinlake.sources.tables import RECORD_LOGS, TABLE_KEYS, Tables
from tests.compare import norm, spark_rows
from tests.test_captured_tables import load, parsed


def expected_request(root, ids):
    tables = {name: load(root, name) for name in privacy.PERSONAL_TABLES}
    encounters = {e["encounter_id"] for e in tables["encounter"] if e["patient_id"] in ids}

    def personal(row):
        return any(row.get(c) in ids for c in ("patient_id", "person_id")) or row.get("encounter_id") in encounters

    rows = {(name, r[TABLE_KEYS[name]]) for name, own in tables.items() for r in own if personal(r)}
    records, keys = {}, set()
    for r in [r for log in RECORD_LOGS for r in load(root, log)]:
        if not r["topic"].startswith("ehrsrv7.clinicdb."):
            continue
        key, body = ((parsed(r[c]) or {}).get("payload") for c in ("key", "value"))
        key, body = (x if isinstance(x, dict) else None for x in (key, body))
        table, text = r["topic"].split(".")[2], json.dumps(key, sort_keys=True) if key else None
        counts = any(personal(i) for i in (key, (body or {}).get("before"), (body or {}).get("after")) if i)
        counts |= bool(key) and (table, key.get(TABLE_KEYS[table])) in rows
        records[r["topic"], r["partition"], r["offset"]] = (counts, r["topic"], text)
        if counts and text:
            keys.add((r["topic"], text))
    return {(name, -1, row) for name, row in rows} | {
        position for position, (counts, topic, text) in records.items() if counts or (topic, text) in keys}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_a_request_finds_every_row_and_record(spark, request, folder):
    root = request.getfixturevalue(folder)
    ids = sorted(p["patient_id"] for p in load(root, "patient"))[:10]
    got = spark_rows(privacy.patient_data_request_query(spark, root))
    assert len(got) == len(set(got)) and set(got) == expected_request(root, set(ids))
    many = Tables(spark, root).patient.select("patient_id").where("patient_id % 3 = 0")
    assert set(spark_rows(privacy.patient_data_request(Tables(spark, root), many))) == expected_request(
        root, {r.patient_id for r in many.collect()})


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_a_release_names_nobody(spark, request, folder):
    root = request.getfixturevalue(folder)
    patients = {p["patient_id"] for p in load(root, "patient")}
    traits = {p["person_id"]: (p["gender"].strip().upper() if p["gender"] is not None else None,
                               p["birthdate"].year // 10 * 10 if p["birthdate"] else None)
              for p in load(root, "person") if p["person_id"] in patients}
    alike, rows = Counter(traits.values()), defaultdict(list)
    for o in load(root, "obs"):
        if alike[traits.get(o["person_id"])] >= 5:
            rows[o["person_id"]].append(o)
    want = Counter()
    for person, own in rows.items():
        first = min(norm(o["obs_datetime"]) for o in own).date()
        found = []
        for o in own:
            kind = next((k for k in ("coded", "drug", "numeric", "datetime", "text") if o[f"value_{k}"] is not None), None)
            value = None if kind in (None, "text", "numeric") else o[f"value_{kind}"]
            value = (norm(value).date() - first).days if isinstance(value, dt.datetime) else value
            found.append(((norm(o["obs_datetime"]).date() - first).days, o["concept_id"], kind, None if value is None else str(value)))
        want[(traits[person], tuple(sorted(found, key=repr)))] += 1
    got, codes = defaultdict(list), {}
    for code, gender, decade, day, concept, kind, value in spark_rows(privacy.deidentified_observations_query(spark, root)):
        assert codes.setdefault(code, (gender, decade)) == (gender, decade)
        assert (kind == "numeric") <= (value is not None)
        got[code].append((day, concept, kind, None if kind == "numeric" else value))
    assert Counter((codes[code], tuple(sorted(own, key=repr))) for code, own in got.items()) == want


def test_codes_depend_on_the_secret(spark, odd):
    def codes(secret):
        return {r[0] for r in privacy.deidentified_observations(Tables(spark, odd), secret=secret).select("patient_code").distinct().collect()}
    assert codes("a") == codes("a") and not codes("a") & codes("b") and not codes(None) & codes(None)
