"""Flat datasets compared with reference SQL run by DuckDB over the same files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from clinlake.plans import dimensions as dim
from clinlake.plans import quality, reporting
from tests.compare import assert_same_rows, norm, spark_rows

CASES = [
    (dim.provider_directory_query, dim.PROVIDER_DIRECTORY_SQL),
    (dim.encounter_staffing_query, dim.ENCOUNTER_STAFFING_SQL),
    (dim.encounter_type_lookup_query, dim.ENCOUNTER_TYPE_LOOKUP_SQL),
    (dim.form_lookup_query, dim.FORM_LOOKUP_SQL),
    (dim.location_lookup_query, dim.LOCATION_LOOKUP_SQL),
    (dim.visit_details_query, dim.VISIT_DETAILS_SQL),
    (dim.patient_identities_query, dim.PATIENT_IDENTITIES_SQL),
    (dim.encounter_facts_query, dim.ENCOUNTER_FACTS_SQL),
    (dim.concept_dictionary_query, dim.CONCEPT_DICTIONARY_SQL),
    (dim.order_details_query, dim.ORDER_DETAILS_SQL),
    (reporting.observations_uncovered_query, reporting.OBSERVATIONS_UNCOVERED_SQL),
    (reporting.observation_group_members_query, reporting.OBSERVATION_GROUP_MEMBERS_SQL),
    (quality.dangling_references_query, quality.DANGLING_REFERENCES_SQL),
    (quality.repeated_staffing_links_query, quality.REPEATED_STAFFING_LINKS_SQL),
    (quality.concept_name_conflicts_query, quality.CONCEPT_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), root, sql)


def by_id(root, table, key):
    return {r[key]: r for r in pq.read_table(f"{root}/{table}.parquet").to_pylist()}


def expected_views(root):
    """Orders, and observations of both kinds, put together row by row."""
    persons, visits, encounters = (by_id(root, f"{t}", f"{t}_id") for t in ("person", "visit", "encounter"))
    observations = by_id(root, "obs", "obs_id")

    def person_part(person_id):
        return {c: persons.get(person_id, {}).get(c) for c in reporting.DEMOGRAPHICS}

    def encounter_part(encounter):
        own = {c: encounter[c] for c in ("encounter_type", "visit_id", "encounter_datetime")}
        return own | {"visit_type_id": visits.get(encounter["visit_id"], {}).get("visit_type_id")}

    orders, seen = [], []
    for r in pq.read_table(f"{root}/clinical_orders.parquet").to_pylist():
        if encounter := encounters.get(r["encounter_id"]):
            orders.append(r | encounter_part(encounter) | person_part(encounter["patient_id"])
                          | {"patient_id": encounter["patient_id"], "location_id": encounter["location_id"]})
    for r in observations.values():
        parent = observations.get(r["obs_group_id"], {}).get("concept_id")
        common = r | person_part(r["person_id"]) | {"patient_id": r["person_id"], "parent_concept_id": parent}
        if encounter := encounters.get(r["encounter_id"]):
            seen.append(common | encounter_part(encounter))
        elif r["encounter_id"] is None and r["person_id"] in persons:
            seen.append(common | {"encounter_type": 999, "visit_id": 0, "visit_type_id": 999,
                                  "encounter_datetime": r["obs_datetime"]})
    return orders, seen


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flat_views_against_rows_put_together_one_by_one(spark, request, folder):
    root = request.getfixturevalue(folder)
    orders, seen = expected_views(root)
    linked = [r for r in seen if r["encounter_id"] is not None]
    alone = [r for r in seen if r["encounter_id"] is None]
    for query, want in ((reporting.orders_flat_query, orders), (reporting.observations_linked_query, linked),
                        (reporting.observations_standalone_query, alone), (reporting.all_observations_query, seen)):
        frame = query(spark, root)
        assert Counter(spark_rows(frame)) == Counter(tuple(norm(r[c]) for c in frame.columns) for r in want)


def test_orders_flat_is_sorted_by_encounter(spark, sf001):
    ids = [r.encounter_id for r in reporting.orders_flat_query(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_standalone_and_linked_are_disjoint_and_cover_all_but_uncovered(spark, odd):
    all_obs = reporting.all_observations_query(spark, odd)
    uncovered = reporting.observations_uncovered_query(spark, odd)
    total = spark.read.parquet(f"{odd}/obs.parquet").count()
    assert all_obs.select("obs_id").distinct().count() == all_obs.count()
    assert all_obs.count() + uncovered.count() == total
