"""Audit, refresh list, row history and patient charts against plain-Python builds of the same rules."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clinlake.plans.charts import patient_charts_query
from clinlake.plans.capture import decoded_events
from tests.compare import norm, spark_rows

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parsed(data):
    try:
        value = json.loads(data.decode()) if data is not None else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def logged_events(root):
    """Valid events of both logs, by topic, partition and offset: (key object, payload or None for a tombstone, time)."""
    events = {}
    for r in load(root, "change_records") + load(root, "care_change_records"):
        if r["topic"].count(".") != 2:
            continue
        value = parsed(r["value"])
        body = value.get("payload") if value else None
        if r["value"] is not None and not (
                isinstance(body, dict) and body.get("op") in ("c", "u", "r", "d")
                and body.get("before" if body["op"] == "d" else "after") is not None):
            continue
        key = parsed(r["key"])
        key = key.get("payload") if key else None
        events[r["topic"], r["partition"], r["offset"]] = (key if isinstance(key, dict) else None, body, r["timestamp"])
    return dict(sorted(events.items()))


def millis(time):
    return (time.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(milliseconds=1)


def as_image(value):
    if isinstance(value, dt.datetime):
        return millis(value)
    if isinstance(value, dt.date):
        return (value - EPOCH.date()).days
    return int(value) if isinstance(value, bool) else value


@pytest.fixture(params=["odd", "sf0001"])
def root(request):
    return request.getfixturevalue(request.param)


def expected_history(root):
    entities = defaultdict(list)
    for (topic, partition, offset), (key, body, time) in logged_events(root).items():
        if key is not None:
            entities[topic, partition, json.dumps(key, sort_keys=True)].append(
                (offset, body, EPOCH + dt.timedelta(milliseconds=body["ts_ms"]) if body else time))
    for (topic, partition, key), records in entities.items():
        version = 0
        for this, later in zip(records, [*records[1:], None]):
            if this[1] and this[1]["op"] != "d":
                version += 1
                yield (topic, partition, this[0], key, version, this[1]["op"], json.dumps(this[1]["after"], sort_keys=True),
                       norm(this[2]), norm(later[2]) if later else None, later is None)


def test_charts_hold_all_events_in_order(spark, root):
    names, concepts, types = defaultdict(list), set(), {}
    for e in load(root, "metadata_entry"):
        if e["kind"] == "concept":
            concepts.add(e["entry_id"])
        elif e["kind"] == "encounter_type":
            types[e["entry_id"]] = e["name"]
    for n in load(root, "concept_name"):
        if n["locale_preferred"] and n["concept_id"] in concepts:
            names[n["concept_id"]].append(n["name"])
    name = {concept: min(own) for concept, own in names.items()}
    events, none = defaultdict(list), (None,) * 6
    for e in load(root, "encounter"):
        events[e["patient_id"]].append((norm(e["encounter_datetime"]), "encounter", e["encounter_id"], types.get(e["encounter_type"]), *none))
    for o in load(root, "clinical_orders"):
        if o["voided"] is False:
            events[o["patient_id"]].append((norm(o["date_activated"]), "order", o["order_id"], name.get(o["concept_id"]), *none))
    for o in load(root, "obs"):
        events[o["person_id"]].append((
            norm(o["obs_datetime"]), "observation", o["obs_id"], name.get(o["concept_id"]), name.get(o["value_coded"]), o["value_drug"],
            norm(o["value_datetime"]), norm(o["value_numeric"]), o["value_modifier"], o["value_text"]))
    patients = {p["patient_id"] for p in load(root, "patient")}
    want = {p["person_id"]: (p["uuid"], p["gender"], p["birthdate"], tuple(sorted(events[p["person_id"]], key=lambda e: e[:3])))
            for p in load(root, "person") if p["person_id"] in patients}
    got = {r[0]: r[1:] for r in spark_rows(patient_charts_query(spark, root))}
    assert got == want and any(not chart[3] for chart in want.values())
