"""Encounter documents and their drop reports against a plain-Python build of the same rules."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clinlake.plans import documents as docs
from clinlake.sources.tables import Tables

UTC = dt.timezone.utc


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def iso(value):
    if value is None:
        return None
    value = value.astimezone(UTC)
    return value.strftime("%Y-%m-%dT%H:%M:%S.") + f"{value.microsecond // 1000:03d}Z"


def joined(*parts):
    return " ".join(p for p in parts if p is not None)


def drop_nulls(value):
    if isinstance(value, dict):
        return {k: drop_nulls(v) for k, v in value.items() if v is not None}
    return value


def canonical(value):
    return json.dumps(drop_nulls(value), sort_keys=True, ensure_ascii=False)


class Model:
    """The document rules, row by row."""

    def __init__(self, root):
        meta = load(root, "metadata_entry")
        self.kind = defaultdict(dict)
        for e in meta:
            self.kind[e["kind"]][e["entry_id"]] = e
        self.persons = {p["person_id"]: p for p in load(root, "person")}
        patients = {p["patient_id"] for p in load(root, "patient")}
        self.identities = {pid: p["uuid"] for pid, p in self.persons.items() if pid in patients}
        names = defaultdict(list)
        for n in load(root, "person_name"):
            names[n["person_id"]].append(joined(n["given_name"], n["middle_name"], n["family_name"]))
        self.providers = {p["provider_id"]: p for p in load(root, "provider")}
        self.provider_names = {
            pid: (names.get(p["person_id"]) if p["person_id"] is not None else None) or [""]
            for pid, p in self.providers.items()}
        self.visits = {}
        for v in load(root, "visit"):
            vt = self.kind["visit_type"].get(v["visit_type_id"])
            loc = self.kind["location"].get(v["location_id"])
            if vt and loc:
                self.visits[v["visit_id"]] = (v, vt, loc)
        self.preferred = defaultdict(list)
        for n in load(root, "concept_name"):
            if n["locale_preferred"]:
                self.preferred[n["concept_id"]].append(n["name"])
        self.encounters = load(root, "encounter")
        self.links = load(root, "encounter_provider")
        self.orders = load(root, "clinical_orders")

    def reason(self, e):
        if e["form_id"] not in self.kind["form"]:
            return "form"
        if e["location_id"] not in self.kind["location"]:
            return "location"
        if e["encounter_type"] not in self.kind["encounter_type"]:
            return "encounter_type"
        if e["visit_id"] not in self.visits:
            return "visit"
        if e["patient_id"] not in self.identities:
            return "patient"
        return None

    def staff_elements(self):
        out = defaultdict(set)
        for link in self.links:
            provider = self.providers.get(link["provider_id"])
            if provider is None:
                continue
            for name in self.provider_names[link["provider_id"]]:
                out[link["encounter_id"]].add(canonical({
                    "uuid": link["uuid"], "display": name,
                    "provider": {"uuid": provider["uuid"], "display": joined(provider["identifier"], "-", name)}}))
        return out

    def order_reason(self, o, documented):
        if o["voided"] is not False:
            return "voided"
        if o["order_type_id"] not in self.kind["order_type"]:
            return "order_type"
        if o["concept_id"] not in self.kind["concept"] or not self.preferred.get(o["concept_id"]):
            return "concept"
        if o["orderer"] not in self.providers:
            return "orderer"
        if o["encounter_id"] not in documented:
            return "encounter"
        return None

    def order_elements(self):
        out = defaultdict(set)
        for o in self.orders:
            if self.order_reason(o, documented={o["encounter_id"]}) is not None:
                continue
            concept = self.kind["concept"][o["concept_id"]]
            provider = self.providers[o["orderer"]]
            for concept_name in self.preferred[o["concept_id"]]:
                for name in self.provider_names[o["orderer"]]:
                    out[o["encounter_id"]].add(canonical({
                        "uuid": o["uuid"], "orderNumber": o["order_number"],
                        "concept": {"uuid": concept["uuid"], "display": concept_name},
                        "orderer": {"uuid": provider["uuid"], "display": joined(provider["identifier"], name)},
                        "action": o["order_action"], "dateActivated": iso(o["date_activated"]),
                        "dateCreated": iso(o["date_created"]), "urgency": o["urgency"],
                        "type": self.kind["order_type"][o["order_type_id"]]["name"]}))
        return out

    def visit(self, visit_id):
        v, vt, loc = self.visits[visit_id]
        start = v["date_started"].astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")
        return drop_nulls({
            "uuid": v["uuid"], "dateStarted": iso(v["date_started"]), "dateStopped": iso(v["date_stopped"]),
            "visitType": {"name": vt["name"], "uuid": vt["uuid"]},
            "location": {"name": loc["name"], "uuid": loc["uuid"]},
            "display": joined(vt["name"], "@", loc["name"], "-", start)})


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    return root, Model(root), Tables(spark, root)


def test_documents_follow_the_rules(case):
    root, model, tables = case
    got = {r.encounter_id: r for r in docs.encounter_documents(tables).collect()}
    want_ids = {e["encounter_id"] for e in model.encounters if model.reason(e) is None}
    assert set(got) == want_ids
    staff, orders = model.staff_elements(), model.order_elements()
    for e in model.encounters:
        if e["encounter_id"] not in want_ids:
            continue
        d = got[e["encounter_id"]]
        assert (d.person_id, d.location_id, d.person_uuid, d.couch_id, d.uuid) == (
            e["patient_id"], e["location_id"], model.identities[e["patient_id"]], str(e["encounter_id"]), e["uuid"])
        etype = model.kind["encounter_type"][e["encounter_type"]]
        assert d.encountertype.asDict() == {"display": etype["name"], "uuid": etype["uuid"]}
        providers = json.loads(d.encounterproviders)
        assert {canonical(p) for p in providers} == staff.get(e["encounter_id"], set())
        assert len(providers) == len(staff.get(e["encounter_id"], set()))
        order_list = json.loads(d.orders)
        assert {canonical(o) for o in order_list} == orders.get(e["encounter_id"], set())
        assert len(order_list) == len(orders.get(e["encounter_id"], set()))
        assert json.loads(d.visit) == model.visit(e["visit_id"])
        for text in (d.encounterproviders, d.orders):
            elements = [json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in json.loads(text)]
            assert elements == sorted(elements, key=lambda s: s.encode("utf-8"))


def test_drop_reports_follow_the_rules(case):
    root, model, tables = case
    got = {r.encounter_id: r.reason for r in docs.dropped_encounters(tables).collect()}
    want = {e["encounter_id"]: model.reason(e) for e in model.encounters if model.reason(e) is not None}
    assert got == want
    documented = {e["encounter_id"] for e in model.encounters if model.reason(e) is None}
    got_orders = {r.order_id: r.reason for r in docs.dropped_orders(tables).collect()}
    want_orders = {o["order_id"]: model.order_reason(o, documented) for o in model.orders
                   if model.order_reason(o, documented) is not None}
    assert got_orders == want_orders


def test_every_encounter_variant_has_one_row_each(case):
    root, model, tables = case
    rows = docs.encounter_documents(tables, keep_all=True).select("encounter_id").collect()
    assert Counter(r.encounter_id for r in rows) == Counter(e["encounter_id"] for e in model.encounters)
