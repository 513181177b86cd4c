"""Observation jobs against brute-force Python versions, and checks on the physical plans."""

import contextlib
import datetime as dt
import io
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clinlake.plans import documents, observation_documents, reporting, topics
from clinlake.sources.tables import Tables


def obs_rows(root):
    return pq.read_table(f"{root}/obs.parquet").to_pylist()


def time_text(value: dt.datetime) -> str:
    value = value.astimezone(dt.timezone.utc)
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    if value.microsecond:
        text += ("." + f"{value.microsecond:06d}").rstrip("0")
    return text


def expected_value(row):
    for column, tag in reporting.VALUE_TAGS:
        v = row[column]
        if v is not None:
            if isinstance(v, dt.datetime):
                return time_text(v), tag
            return v, tag
    return None, None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_typed_observations_against_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = obs_rows(root)
    concept_of = {r["obs_id"]: r["concept_id"] for r in rows}
    got = {r.obs_id: r for r in reporting.typed_observations_query(spark, root).collect()}
    assert len(got) == len(rows)
    for row in rows:
        out = got[row["obs_id"]]
        value, tag = expected_value(row)
        assert out.value_type == tag
        if tag == "numeric":
            assert float(out.value) == value
        elif tag in ("coded", "drug"):
            assert out.value == str(value)
        else:
            assert out.value == value
        assert out.parent_concept_id == concept_of.get(row["obs_group_id"])


def test_group_members_against_brute_force(spark, odd):
    rows = obs_rows(odd)
    by_id = {r["obs_id"]: r for r in rows}
    members = defaultdict(list)
    for r in rows:
        if r["obs_group_id"] in by_id:
            members[r["obs_group_id"]].append(r["obs_id"])
    want = {p: sorted(m) for p, m in members.items()}
    got = {r.obs_id: list(r.members) for r in reporting.observation_group_members_query(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_encounter_observation_lists_hold_every_observation_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    encounters = {r["encounter_id"] for r in pq.read_table(f"{root}/encounter.parquet").to_pylist()}
    want = defaultdict(list)
    for r in obs_rows(root):
        if r["encounter_id"] is not None and r["encounter_id"] in encounters:
            want[r["encounter_id"]].append(r["uuid"] or str(r["obs_id"]))
    got = {}
    for r in observation_documents.encounter_observations_query(spark, root).collect():
        elements = json.loads(r.obs)
        got[r.encounter_id] = sorted(e["uuid"] for top in elements for e in (top, *top.get("groupMembers", [])))
    assert got == {encounter: sorted(uuids) for encounter, uuids in want.items()}


def test_members_nest_under_a_top_level_parent_of_their_encounter_only(spark):
    obs = spark.createDataFrame(
        [(1, 7, None), (2, 7, 1), (3, 7, 2), (4, 8, 1), (5, 8, 99)], "obs_id long, encounter_id long, obs_group_id long")
    top = {r["_top_id"]: r["_top_encounter"] for r in observation_documents._top_level(obs).collect()}
    assert top == {1: 7, 4: 8, 5: 8}


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def encounter_documents_plan(spark, root):
    return documents.encounter_documents(Tables(spark, root))


def test_filters_and_projections_reach_the_scan(spark, sf001):
    plan = plan_text(encounter_documents_plan(spark, sf001))
    orders_scan = next(block for block in plan.split("\n\n") if "clinical_orders.parquet" in block)
    assert "EqualTo(voided," in orders_scan.split("PushedFilters:")[1].split("\n")[0]
    assert "order_id" not in orders_scan.split("ReadSchema:")[1]
    meta_scans = [block for block in plan.split("\n\n") if "metadata_entry.parquet" in block]
    assert meta_scans and all("EqualTo(kind," in b and "description" not in b for b in meta_scans)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_typed_observation_stream_against_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    concept_of = {r["obs_id"]: r["concept_id"] for r in obs_rows(root)}
    want = Counter()
    for rec in pq.read_table(f"{root}/change_records.parquet").to_pylist():
        if rec["topic"] != "ehrsrv7.clinicdb.obs" or rec["value"] is None:
            continue
        try:
            after = json.loads(rec["value"].decode("utf-8"))["payload"]["after"]
        except (ValueError, KeyError, TypeError):
            continue
        if not after:
            continue
        value, tag = None, None
        for column, name in (("value_coded", "coded"), ("value_numeric", "numeric"), ("value_text", "text")):
            if after.get(column) is not None:
                value, tag = after[column], name
                break
        stamp = after.get("obs_datetime")
        when = None if stamp is None else dt.datetime.fromtimestamp(stamp / 1000, dt.timezone.utc).replace(tzinfo=None)
        voided = {1: True, 0: False}.get(after.get("voided"))
        want[(after.get("obs_id"), voided, after.get("concept_id"), when, tag,
              float(value) if tag == "numeric" else (None if value is None else str(value)),
              after.get("obs_group_id"), concept_of.get(after.get("obs_group_id")))] += 1
    got = Counter()
    for r in topics.typed_observation_stream_query(spark, root).collect():
        value = float(r.value) if r.value_type == "numeric" else r.value
        got[(r.obs_id, r.voided, r.concept_id, r.obs_datetime, r.value_type, value, r.obs_group_id,
             r.parent_concept_id)] += 1
    assert got == want


def test_documents_with_observations_add_the_list(spark, sf001):
    tables = Tables(spark, sf001)
    with_obs = {r.encounter_id: r for r in observation_documents.documents_with_observations(tables).collect()}
    lists = {r.encounter_id: r.obs for r in observation_documents.encounter_observations_query(spark, sf001).collect()}
    plain = {r.encounter_id: r for r in documents.encounter_documents(tables).collect()}
    assert set(with_obs) == set(plain)
    assert with_obs[next(iter(with_obs))].__fields__[-2:] == ["obs", "build_date"]
    for eid, row in with_obs.items():
        assert row.obs == lists.get(eid, "[]")
        assert row.orders == plain[eid].orders and row.visit == plain[eid].visit
