"""Find persons who were registered more than once under misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.components import connected_components
from clinlake.sources.staging import staged

WHITE_SPACE = r"(?U)^\s+|\s+$"


def full_names(person: DataFrame, person_name: DataFrame) -> DataFrame:
    """birthdate, name, person_id: each person's names as compared, in lower case; persons without a birthdate have none."""
    given, family = (F.lower(F.regexp_replace(c, WHITE_SPACE, "")) for c in ("given_name", "family_name"))
    return person.where(F.col("birthdate").isNotNull()).select("person_id", "birthdate").join(
        person_name.select("person_id", F.concat(given, F.lit(" "), family).alias("name")).dropna(), "person_id").select(
        "birthdate", "name", "person_id")


def _segments(length: Column, count: int) -> Column:
    """Cut a text of ``length`` into ``count`` even runs: array of (number, start from 1, length)."""
    def bound(k: Column) -> Column:
        return F.floor(length * k / count).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.struct(
        k.alias("number"), (bound(k) + 1).alias("start"), (bound(k + 1) - bound(k)).alias("length")))


def similar_names(names: DataFrame, most_edits: int = 2) -> DataFrame:
    """Pairs (a, b) of ``names`` (id, birthdate, name; no name twice at a birthdate) that ``most_edits`` edits turn into each other.

    A name cut into one run more than there are edits keeps one of the runs
    whole, moved by no more places than there are edits.  So each name is
    stored under its runs and looked up under all texts that may be such a run
    of a name that is as long or longer; only names that meet are compared.
    """
    size = F.length("name")
    runs = names.select("id", "birthdate", "name", size.alias("size"), F.inline(_segments(size, most_edits + 1))).select(
        F.col("id").alias("a"), F.col("name").alias("name_a"), "birthdate", "size", "number",
        F.expr("substring(name, start, length)").alias("run"))
    looked_up = names.select("id", "birthdate", "name", F.explode(F.sequence(size, size + most_edits)).alias("size")).select(
        "*", F.inline(_segments(F.col("size"), most_edits + 1))).select(
        "*", F.explode(F.sequence(F.greatest(F.lit(1), F.col("start") - most_edits), F.col("start") + most_edits)).alias("at")).where(
        F.col("at") + F.col("length") - 1 <= F.length("name")).select(
        F.col("id").alias("b"), F.col("name").alias("name_b"), "birthdate", "size", "number",
        F.expr("substring(name, at, length)").alias("run")).distinct()
    met = runs.join(looked_up, ["birthdate", "size", "number", "run"]).where(F.col("a") != F.col("b"))
    return met.where(F.levenshtein("name_a", "name_b", most_edits) >= 0).select("a", "b").distinct()


def duplicate_person_groups(person: DataFrame, person_name: DataFrame, most_edits: int = 2) -> DataFrame:
    """person_id, group_id, group_size of persons who are probably the same as another.

    Persons with one birthdate are linked if some of their names are at most
    ``most_edits`` edits apart, and a group holds all that links connect.
    Persons with exactly equal names are linked to the first of them, so that
    only distinct names are compared.
    """
    named = staged(full_names(person, person_name), "person-names")
    distinct = staged(named.groupBy("birthdate", "name").agg(F.min("person_id").alias("id")), "distinct-names")
    equal = named.join(distinct, ["birthdate", "name"]).select(F.col("person_id").alias("a"), F.col("id").alias("b"))
    # A person may have several names, so a name is known by its birthdate and text, not by its first person.
    keyed = distinct.select(F.struct("id", "name").alias("id"), "birthdate", "name")
    near = similar_names(keyed, most_edits).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    groups = staged(connected_components(equal.unionByName(near)), "person-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("group_id"), "group_size")
