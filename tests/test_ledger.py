"""Replay-proof archive and hourly activity against plain-Python counts, in several batches and with replays."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clinlake.sources.tables import RECORD_LOGS
from clinlake.sources.topics import read_archive
from clinlake.streaming import activity, jobs, ledger
from clinlake.streaming.runner import finish
from tests.compare import norm, spark_rows
from tests.test_captured_tables import load, logged_events


def all_records(root):
    return [r for log in RECORD_LOGS for r in load(root, log)]


def expected_runs(records):
    rows = Counter((r["topic"], r["partition"], r["offset"]) for r in records)
    runs = {}
    for topic, partition, offset in sorted(rows):
        repeats = rows[topic, partition, offset] - 1
        last = runs.get((topic, partition, offset - 1))
        if last:
            del runs[topic, partition, offset - 1]
            runs[topic, partition, offset] = (last[0], last[1] + repeats)
        else:
            runs[topic, partition, offset] = (offset, repeats)
    return {(t, p, first, last, repeats) for (t, p, last), (first, repeats) in runs.items()}


def expected_activity(root, records):
    latest, late = {}, set()
    for r in sorted({(r["topic"], r["partition"], r["offset"], r["timestamp"]) for r in records}):
        prior = latest.get(r[:2], r[3])
        if prior - r[3] > dt.timedelta(seconds=10):
            late.add(r[:3])
        latest[r[:2]] = max(prior, r[3])
    hours = defaultdict(lambda: [0, 0, 0, 0])
    for position, (_, body, time) in logged_events(root).items():
        if body:
            _, db, table = position[0].split(".")
            own = hours[db, table, norm(time).replace(minute=0, second=0, microsecond=0)]
            own["cud".index(body["op"].replace("r", "c"))] += 1
            own[3] += position in late
    return {(*key, *counts) for key, counts in hours.items()}, late


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_both_jobs_over_whole_logs(spark, request, folder):
    root = request.getfixturevalue(folder)
    records = all_records(root)
    got = spark_rows(jobs.replay_proof_archive(spark, root))
    assert len(got) == len(set(got)) and set(got) == expected_runs(records)
    assert Counter(spark_rows(jobs.hourly_change_activity(spark, root))) == Counter(expected_activity(root, records)[0])


def write_parts(root, folder, records, parts, name):
    folder.mkdir(exist_ok=True)
    schema = pq.read_schema(f"{root}/change_records.parquet")
    size = len(records) // parts + 1
    for k in range(parts):
        pq.write_table(pa.Table.from_pylist(records[k * size:(k + 1) * size], schema), folder / f"{name}-{k}.parquet")


def test_batches_restarts_and_late_replays(spark, odd, tmp_path):
    records = sorted(all_records(odd), key=lambda r: r["offset"])
    archive, own = str(tmp_path / "archive"), str(tmp_path / "activity")

    def run():
        stream = read_archive(spark, str(tmp_path / "in"), streaming=True, max_files_per_trigger=1)
        finish(ledger.start_replay_proof_archive(stream, archive, f"{archive}-ledger", f"{archive}-checkpoint", available_now=True))
        finish(activity.start_hourly_activity(stream, own, f"{own}-checkpoint", available_now=True))

    def check(times):
        held = spark_rows(ledger.read_archived_records(spark, archive).select("topic", "partition", "offset", "value"))
        assert Counter(held) == Counter({(r["topic"], r["partition"], r["offset"], r["value"]) for r in records})
        assert set(spark_rows(ledger.ledger_runs(ledger.read_ledger(spark, f"{archive}-ledger")))) == expected_runs(records * times)
        hours, late = expected_activity(odd, records)
        assert Counter(spark_rows(activity.read_activity(spark, own))) == Counter(hours)
        assert Counter(r[:3] for r in spark_rows(activity.read_late_records(spark, own))) == Counter(late)

    write_parts(odd, tmp_path / "in", records, 2, "first")
    run()
    check(1)
    write_parts(odd, tmp_path / "in", records, 1, "replay")  # everything once more, after a restart
    run()
    check(2)


def test_a_batch_cut_short_is_done_once(spark, odd, tmp_path, monkeypatch):
    """The job stops after the archive or the counts are written and before the ledger is; then the batch runs again."""
    batch = spark.read.parquet(f"{odd}/change_records.parquet")
    archive, own = str(tmp_path / "archive"), str(tmp_path / "activity")
    jobs_of_batch = [(ledger, lambda: ledger.archive_batch(batch, 0, archive, f"{archive}-ledger")),
                     (activity, lambda: activity.count_batch(batch, 0, own))]
    results = []
    for module, job in jobs_of_batch:
        with monkeypatch.context() as patched:
            patched.setattr(module, "add_to_ledger", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                job()
        for _ in range(2):
            job()
            results.append((ledger.read_archived_records(spark, archive).count(),
                            sum(r.inserts + r.updates + r.deletes for r in activity.read_activity(spark, own).collect())))
    positions = batch.select("topic", "partition", "offset").distinct().count()
    logged = sum(body is not None for (topic, *_), (_, body, _) in logged_events(odd).items()
                 if topic.split(".")[2] not in ("visit", "encounter_provider", "clinical_orders"))
    assert results == [(positions, 0)] * 2 + [(positions, logged)] * 2


def test_changes_of_an_hour_are_counted_in_one_pass(spark):
    """Records made up for this test; one without a partition and one without an offset have no place to be late in."""
    value = b'{"payload": {"before": null, "after": {"person_id": 1}, "op": "c", "ts_ms": 1}}'
    time = dt.datetime(2024, 1, 1, 5, 30, tzinfo=dt.timezone.utc)
    rows = [(None, value, "a.b.person", partition, offset, time, 0, lateness)
            for partition, offset, lateness in ((0, 1, None), (0, 2, 10_000), (0, 3, 10_001), (None, 4, 20_000), (0, None, 20_000))]
    records = spark.createDataFrame(rows, f"{ledger.RECORD_SCHEMA}, lateness_ms bigint")
    counted = activity.hourly_activity(records)
    assert spark_rows(counted) == [("b", "person", norm(time.replace(minute=0)), 5, 0, 0, 1)]
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
