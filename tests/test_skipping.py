"""Work that is skipped: row groups without the keys asked for, and key ranges in which two snapshots are equal."""

import pytest
from pyspark.sql import functions as F

from clinlake.plans.capture import differing_ranges, snapshot_changes, snapshot_changes_by_range
from clinlake.sources import versioned
from clinlake.sources.tables import Tables
from tests.compare import spark_rows


def rows_scanned(frame):
    """Rows that the file scans of a query gave out when it ran."""
    frame.collect()
    total, todo = 0, [frame._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name.startswith("Scan"):
            total += node.metrics().apply("numOutputRows").value()
        todo += [node.executedPlan()] if name.startswith("Adaptive") else [node.plan()] if "QueryStage" in name else []
        todo += [node.children().apply(k) for k in range(node.children().size())]
    return total


def test_a_few_keys_are_read_without_the_rest(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(100_000).select((F.xxhash64("id") % 10 ** 12).alias("key"), F.col("id").alias("value"))
    versioned.commit(rows.repartition(40), path, ["key"])
    asked = {r.key: r.value for r in rows.where("value % 50000 = 7").collect()}
    changed, gone = sorted(asked)
    versioned.commit_changes(spark.createDataFrame([(changed, -1, False), (gone, None, True), (5, 5, False)],
                                                   "key long, value long, deleted boolean"), path, ["key"])
    few = versioned.read_current(spark, path, "key", only=list(asked))
    assert spark_rows(few) == [(changed, -1)]
    assert rows_scanned(few) < 20_000
    assert versioned.read_current(spark, path, "key", only=[]).count() == 0
    assert versioned.read_current(spark, path, "key").count() == 100_000


@pytest.mark.parametrize("width", [1, 50, 10 ** 9])
def test_only_ranges_that_differ_are_joined(spark, odd, width):
    person = Tables(spark, odd).person
    old = person.where("person_id <> 310").withColumn("gender", F.when(F.col("person_id") == 77, "X").otherwise(F.col("gender")))
    new = person.where("person_id <> 402")
    assert {r.range for r in differing_ranges(old, new, "person_id", width).collect()} == {k // width for k in (77, 310, 402)}
    got = snapshot_changes_by_range(old, new, "person_id", width)
    assert set(spark_rows(got)) == set(spark_rows(snapshot_changes(old, new, "person_id"))) and got.count() == 3
    assert snapshot_changes_by_range(new, new, "person_id", width).count() == 0
    assert snapshot_changes_by_range(new.limit(0), new, "person_id", width).count() == new.count()


def test_a_table_with_few_changes_is_read_without_a_shuffle_of_all(spark, tmp_path):
    path = str(tmp_path / "table")
    versioned.commit(spark.range(1000).select(F.col("id").alias("key"), F.lit("a").alias("value")), path)
    versioned.commit(spark.createDataFrame([(None, "none"), (7, "b"), (7, "b")], "key long, value string").unionByName(
        spark.read.parquet(versioned.version_path(path, 0))), path)  # a null key and repeated keys
    versioned.commit_changes(spark.createDataFrame([(7, "c", False), (8, None, True), (None, "new", False)],
                                                   "key long, value string, deleted boolean"), path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        current = versioned.read_current(spark, path, "key")
        plan = current._jdf.queryExecution().executedPlan().toString()
        got = spark_rows(current.where("value <> 'a'"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(got, key=str) == [(7, "c"), (None, "new"), (None, "none")] and current.count() == 1001
