"""The log-chain walk against a brute-force breadth-first search on random histories."""

from __future__ import annotations

import random
from collections import deque
from decimal import Decimal

import pytest

from chainward.operators import logruns, ordered
from chainward.operators.loggraph import LogGraph
from chainward.operators.logruns import LogRuns


def brute_levels(logs, seed):
    """Lowest level of every set reachable from ``seed`` (plain BFS over sets)."""
    usable = [r for r in logs if r[1] is not None and r[2] is not None and r[1] < r[2]]
    level = {}
    frontier = deque()
    for sid, first, last, epoch in usable:
        if first == seed:
            level[sid] = 1
            frontier.append(sid)
    by_id = {r[0]: r for r in usable}
    while frontier:
        sid = frontier.popleft()
        _, _, last, epoch = by_id[sid]
        for nid, first, _, nepoch in usable:
            if first == last and epoch is not None and nepoch == epoch and nid not in level:
                level[nid] = level[sid] + 1
                frontier.append(nid)
    return level


def random_history(rng: random.Random, base_id: int):
    logs = []
    lsn = 0
    epoch = rng.choice([10, 20])
    for k in range(rng.randint(1, 40)):
        step = rng.choice([1, 1, 1, 2, 3])
        shape = rng.random()
        if shape < 0.1:
            first, last = lsn, lsn  # empty
        elif shape < 0.15:
            first, last = lsn + step, lsn  # inverted
        elif shape < 0.3:
            first, last = max(0, lsn - rng.randint(1, 3)), lsn + step  # overlaps earlier logs
        elif shape < 0.4:
            first, last = lsn + 1, lsn + 1 + step  # gap
        else:
            first, last = lsn, lsn + step
        if rng.random() < 0.1:
            epoch = rng.choice([10, 20, None])
        logs.append((base_id + k, first, last, epoch))
        if rng.random() < 0.15:  # fork: same interval again
            logs.append((base_id + 500 + k, first, last, epoch))
        lsn = max(lsn, last)
    return logs


@pytest.mark.parametrize("search", [LogRuns, LogGraph])
@pytest.mark.parametrize("slices", [1, 8, 300])
def test_levels_match_breadth_first_search(spark, slices, search, monkeypatch):
    monkeypatch.setattr(ordered, "slice_count", lambda _: slices)
    monkeypatch.setattr(logruns, "slice_count", lambda _: slices)
    rng = random.Random(7)
    rows, seeds, expected = [], [], {}
    for db in range(150):
        logs = random_history(rng, (db + 1) * 1000)
        seed = rng.choice([r[1] for r in logs])
        name = f"db{db}"
        seeds.append((0, "srv", name, Decimal(seed)))
        for sid, first, last, epoch in logs:
            rows.append(("srv", name, sid, Decimal(first), Decimal(last), None if epoch is None else Decimal(epoch)))
        for sid, lvl in brute_levels(logs, seed).items():
            expected[(name, sid)] = lvl
    schema = "server_name string, database_name string, backup_set_id bigint, first_lsn decimal(25,0), last_lsn decimal(25,0), database_backup_lsn decimal(25,0)"
    log_sets = spark.createDataFrame(rows, schema).filter("first_lsn < last_lsn")
    seed_df = spark.createDataFrame(seeds, "chain bigint, server_name string, database_name string, seed_lsn decimal(25,0)")
    got = {(r["database_name"], r["backup_set_id"]): r["log_level"] for r in search(log_sets).levels(seed_df).collect()}
    assert got == expected


def test_first_log_as_of_scan_matches_range_join(spark):
    from chainward.operators.chain import choose_first_logs

    rng = random.Random(11)
    logs, points = [], []
    sid = 0
    for db in range(40):
        name = f"db{db}"
        for _ in range(rng.randint(0, 30)):
            sid += 1
            first = rng.randint(0, 60)
            last = first + rng.choice([0, 1, 2, 5, 20, -1])
            finish = rng.choice([None, 1, 2, 3, 4])
            logs.append((sid, "srv", name, "L", Decimal(first), Decimal(last), finish))
        for chain in range(rng.randint(1, 12)):
            points.append((db * 100 + chain, "srv", name, Decimal(rng.randint(0, 70))))
    esets = spark.createDataFrame(logs, "backup_set_id bigint, server_name string, database_name string, type string, first_lsn decimal(25,0), last_lsn decimal(25,0), f int")
    esets = esets.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(f) as backup_finish_date").drop("f")
    base = spark.createDataFrame(points, "chain bigint, server_name string, database_name string, base_lsn decimal(25,0)")
    by_range = sorted(choose_first_logs(esets, base, many_per_database=False).collect())
    by_scan = sorted(choose_first_logs(esets, base, many_per_database=True).collect())
    assert by_range == by_scan
    assert len(by_range) > 50
