"""Golden retention cases, and purge jobs against brute-force simulations."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from chainward.operators.retention import Purge, PurgeCall, effective_cutoff, nth_smallest, retention_cutoff
from chainward.plans.purge import RestartablePurge, RollupHistory, daily_rollup, purge_until_done, replay_schedule, run_purge

AS_OF = dt.datetime(2024, 1, 31, 12)


@pytest.mark.parametrize(
    "requested, effective, clamped",
    [
        (None, dt.datetime(2024, 1, 15, 12), True),
        (dt.datetime(2024, 2, 5), dt.datetime(2024, 1, 15, 12), True),
        (dt.datetime(2024, 1, 25), dt.datetime(2024, 1, 15, 12), True),
        (dt.datetime(2024, 1, 15, 1), dt.datetime(2024, 1, 15, 12), True),
        (dt.datetime(2024, 1, 14, 23), dt.datetime(2024, 1, 14, 23), False),
    ],
)
def test_cutoff_guard(spark, requested, effective, clamped):
    assert effective_cutoff(requested, AS_OF) == (effective, clamped)
    calls = spark.createDataFrame([(1, AS_OF, requested, 1, 1000)], "call_id int, as_of timestamp_ntz, end_date_time timestamp_ntz, max_iterations int, batch_size int")
    row = retention_cutoff(calls).first()
    assert (row["effective_cutoff"], row["clamped"]) == (effective, clamped)


def counters(spark, ids=range(1, 11), times=None):
    times = times or {}
    rows = [(i, times.get(i, n), 1, 1, None, 1.0) for n, i in enumerate(ids, start=1)]
    return spark.createDataFrame(rows, "id bigint, timestamp int, device_id int, counter_id int, instance_name string, value double")


def purge_of(table, cutoff, batch_size, iterations, strict=False):
    return Purge(table, PurgeCall(None, AS_OF, iterations, batch_size), encode=lambda _: cutoff, strict=strict)


@pytest.mark.parametrize(
    "cutoff, batch_size, iterations, batches",
    [
        (7, 1000, 1, [[1, 2, 3, 4, 5, 6, 7]]),
        (7, 3, 2, [[1, 2, 3], [4, 5, 6]]),
        (7, 3, 5, [[1, 2, 3], [4, 5, 6], [7]]),
        (7, 3, 0, []),
        (0, 1000, 1, []),
        (1, 1000, 1, []),
    ],
)
def test_purge_batches(spark, cutoff, batch_size, iterations, batches):
    p = purge_of(counters(spark), cutoff, batch_size, iterations)
    got = {}
    for r in p.batches().collect():
        got.setdefault(r["batch_no"], []).append(r["id"])
    assert [sorted(got[k]) for k in sorted(got)] == batches
    assert p.records_deleted() == sum(len(b) for b in batches)
    survivors = sorted(r["id"] for r in p.survivors().collect())
    assert survivors == sorted(set(range(1, 11)) - {i for b in batches for i in b})


def test_recent_row_with_low_id_goes_unless_strict(spark):
    table = counters(spark, times={3: 30})
    assert purge_of(table, 7, 1000, 1).records_deleted() == 7
    strict = purge_of(table, 7, 1000, 1, strict=True)
    assert strict.records_deleted() == 6
    assert 3 in [r["id"] for r in strict.survivors().collect()]


def test_sparse_ids(spark):
    p = purge_of(counters(spark, ids=range(10, 101, 10)), 7, 3, 1)
    assert sorted(r["id"] for r in p.batches().collect()) == [10, 20, 30]


def simulate(rows, calls):
    """Apply purge calls one by one to a list of (id, time) rows, literally."""
    left = sorted(rows)
    out = []
    for cutoff, budget in calls:
        expired = [i for i, t in left if t is not None and t <= cutoff]
        removed = 0
        if expired:
            begin, end = left[0][0], max(expired)
            if begin < end:
                cands = [r for r in left if begin <= r[0] <= end]
                gone = {r[0] for r in cands[:budget]}
                removed = len(gone)
                left = [r for r in left if r[0] not in gone]
        out.append((removed, len(left)))
    return out, left


def test_schedule_replay_matches_simulation(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None] + list(range(0, 60)))) for i in rng.sample(range(1, 5000), 400)]
    table = spark.createDataFrame([(i, t, 1, 1, None, 0.0) for i, t in rows], "id bigint, timestamp int, device_id int, counter_id int, instance_name string, value double")
    plan = [(rng.randint(0, 60), rng.choice([0, 1, 2, 5, 40, 1000])) for _ in range(12)]
    calls = [(k, PurgeCall(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=c), dt.datetime(2030, 1, 1), 1, b)) for k, (c, b) in enumerate(plan)]

    def encode(t):
        return int((t - dt.datetime(2024, 1, 1)).total_seconds())

    got, survivors = replay_schedule(table, calls, encode=encode)
    want, left = simulate(rows, plan)
    assert [(d, n) for _, d, n in got] == want
    assert sorted(r["id"] for r in survivors.collect()) == sorted(i for i, _ in left)


def test_schedule_of_ten_thousand_calls(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 20_000)) for i in rng.sample(range(1, 10**12), 2000)]
    table = spark.createDataFrame(rows, "id bigint, timestamp int")
    start = dt.datetime(2024, 1, 1)
    plan = [(2 * k, rng.choice([0, 1, 2])) for k in range(10_000)]
    calls = [(k, PurgeCall(start + dt.timedelta(seconds=c), dt.datetime(2030, 1, 1), 1, b)) for k, (c, b) in enumerate(plan)]
    got, survivors = replay_schedule(table, calls, encode=lambda t: int((t - start).total_seconds()))
    want, left = simulate(rows, plan)
    assert [(d, n) for _, d, n in got] == want
    assert sorted(r["id"] for r in survivors.collect()) == sorted(i for i, _ in left)


def test_nth_smallest_matches_a_sort(spark):
    rng = random.Random(11)
    ids = sorted(rng.sample(range(-(10**14), 10**14), 300) + list(range(50)))
    table = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for n in (1, 2, 170, len(ids)):
        assert nth_smallest(table, "id", n, ids[0], ids[-1]) == ids[n - 1]


@pytest.mark.parametrize("budget", [1, 2, 3, 7, 1000])
def test_purge_to_completion_matches_simulation(spark, budget):
    rng = random.Random(budget)
    rows = [(i, rng.choice([None] + list(range(0, 30)))) for i in range(1, 120)]
    table = spark.createDataFrame([(i, t, 1, 1, None, 0.0) for i, t in rows], "id bigint, timestamp int, device_id int, counter_id int, instance_name string, value double")
    left = rows
    while True:
        out, left = simulate(left, [(15, budget)])
        if out[0][0] == 0:
            break
    got = purge_until_done(purge_of(table, 15, budget, 1))
    assert sorted(r["id"] for r in got.collect()) == sorted(i for i, _ in left)


def test_restart_ends_as_if_never_stopped(spark, tmp_path):
    table = counters(spark, ids=range(1, 101))
    p = purge_of(table, 60, 7, 20)
    out = str(tmp_path / "restart")
    assert RestartablePurge(p, out).run(stop_after=2) is None
    assert RestartablePurge(purge_of(table, 60, 7, 20), out).run(stop_after=3) is None
    job = RestartablePurge(purge_of(table, 60, 7, 20), out)
    assert job.run() == p.records_deleted() == 60
    removed = job.removed().collect()
    assert sorted((r["id"], r["batch_no"]) for r in removed) == sorted((r["id"], r["batch_no"]) for r in p.batches().collect())
    survivors = spark.read.parquet(f"{out}/survivors")
    assert sorted(r["id"] for r in survivors.collect()) == list(range(61, 101))


def test_many_batches_need_few_jobs_and_survive_any_stop(spark, tmp_path, monkeypatch):
    table = counters(spark, ids=[7 * i + i % 5 for i in range(1, 1201)])
    call = (8000, 1, 1000)
    p = purge_of(table, *call)
    want = sorted((r["id"], r["batch_no"]) for r in p.batches().collect())
    out = str(tmp_path / "restart")
    moved, move = [], RestartablePurge._move

    def failing(self, written, place):
        if len(moved) == 300:
            moved.append(place)
            raise OSError("made-up failure between two commits")
        moved.append(place)
        move(self, written, place)

    monkeypatch.setattr(RestartablePurge, "_move", failing)
    written = []
    commit = RestartablePurge._commit
    monkeypatch.setattr(RestartablePurge, "_commit", lambda self, batches: (written.append(len(batches)), commit(self, batches)))
    with pytest.raises(OSError, match="made-up"):
        RestartablePurge(p, out).run()
    job = RestartablePurge(purge_of(table, *call), out)
    assert job.removed().count() == 300
    assert job.run() == len(want) == 1000
    assert sorted((r["id"], r["batch_no"]) for r in job.removed().collect()) == want
    assert len(written) <= 6
    assert spark.read.parquet(f"{out}/survivors").count() == 200


def test_summaries_of_successive_purges_count_each_sample_once(spark, tmp_path):
    # Rows 2 and 9 are one sample sent again, as are 3 and 4; each call removes four rows.
    times = {9: 2, 4: 3}
    table = counters(spark, ids=range(1, 13), times=times)
    history = RollupHistory(spark, str(tmp_path / "history"))
    removed = []
    for call in ("first", "second", "third"):
        p = purge_of(table, 12, 4, 1)
        assert history.add(p, call)
        assert not history.add(p, call)
        removed += [r["id"] for r in p.batches().collect()]
        want = daily_rollup(counters(spark, ids=range(1, 13), times=times).filter(F.col("id").isin(removed)))
        assert sorted(history.summary().collect()) == sorted(want.collect())
        table = p.survivors()
    assert sorted(removed) == list(range(1, 13)) and history.summary().first()["samples"] == 10


def test_run_purge_writes_both_sides(spark, tmp_path):
    table = counters(spark, ids=range(1, 51))
    out = str(tmp_path / "purge")
    assert run_purge(purge_of(table, 20, 5, 2), out).first()["records_deleted"] == 10
    removed = spark.read.parquet(f"{out}/removed")
    survivors = spark.read.parquet(f"{out}/survivors")
    assert removed.count() + survivors.count() == 50
    assert removed.join(survivors, "id").count() == 0
    with pytest.raises(FileExistsError):
        run_purge(purge_of(table, 20, 5, 2), out)
    assert os.path.isdir(out)


def test_cutoff_column_agrees_with_python_on_random_calls(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from chainward.operators.retention import seconds_since_2000

    stamps = st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2060, 1, 1))
    collected = []

    @settings(max_examples=300, deadline=None)
    @given(as_of=stamps, end=st.one_of(st.none(), stamps))
    def gather(as_of, end):
        collected.append((as_of, end))

    gather()
    rows = [(k, a, e, 1, 1000) for k, (a, e) in enumerate(collected)]
    calls = spark.createDataFrame(rows, "call_id int, as_of timestamp_ntz, end_date_time timestamp_ntz, max_iterations int, batch_size int")
    got = {r["call_id"]: (r["effective_cutoff"], r["clamped"], r["encoded_cutoff"]) for r in retention_cutoff(calls).collect()}
    for k, (a, e) in enumerate(collected):
        cutoff, clamped = effective_cutoff(e, a)
        assert got[k] == (cutoff, clamped, seconds_since_2000(cutoff)), (a, e)
