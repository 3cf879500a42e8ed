"""Restore windows and the loss of storage hosts.  The histories are made up for the tests."""

from __future__ import annotations

import random

from chainward.plans.windows import backup_host_loss, restore_windows
from tests.builders import backup_set, files_for, frames


def windows(spark, sets: list[dict], files: list[dict] | None = None) -> list[tuple[int, int]]:
    rows = restore_windows(*frames(spark, sets, [f for s in sets for f in files_for(s)] if files is None else files)).collect()
    return sorted((int(r["from_lsn"]), int(r["to_lsn"])) for r in rows)


def test_logs_carry_on_across_fulls_and_stop_at_holes(spark):
    sets = [
        backup_set(1, "D", 100, 110, None),
        backup_set(2, "L", 90, 200, 100),
        backup_set(3, "D", 210, 220, None),
        backup_set(4, "L", 200, 300, 100),
        backup_set(5, "L", 301, 400, 210),  # one LSN is missing before it, and no backup lies in it
        backup_set(6, "I", 500, 510, 210),
        backup_set(7, "I", 600, 610, 999),  # its full is unknown
        backup_set(8, "L", 510, 510, 210),  # empty
    ]
    assert windows(spark, sets) == [(110, 300), (510, 510)]


def test_sets_without_all_stripes_do_not_count(spark):
    sets = [backup_set(1, "D", 100, 110, None, stripes=2), backup_set(2, "D", 150, 160, None), backup_set(3, "L", 90, 200, 100)]
    files = [f for s in sets for f in files_for(s) if f["physical_device_name"] != "/b/1_2.bak"]
    assert windows(spark, sets, files) == [(160, 200)]


def test_no_backups(spark):
    assert windows(spark, []) == []
    assert backup_host_loss(*frames(spark, [], [])).collect() == []


def test_random_histories_equal_a_plain_search(spark):
    rng = random.Random(5)
    sets, want = [], []
    for n in range(60):
        own = []
        for _ in range(rng.randrange(1, 14)):
            first = rng.randrange(40)
            own.append(backup_set(len(sets) + len(own) + 1, rng.choice("DLLLL"), first, first + rng.randrange(6), None, database=f"db{n}", day=1))
        sets += own
        spans = [(int(s["first_lsn"]), int(s["last_lsn"])) for s in own if s["type"] == "L"]
        todo, seen, pieces = {int(s["last_lsn"]) for s in own if s["type"] == "D"}, set(), set()
        while todo:
            x = todo.pop()
            seen.add(x)
            pieces.add((x, x))
            for a, b in spans:
                if a <= x <= b and a < b:
                    pieces.add((x, b))
                    todo |= {b} - seen
        ranges: list[list[int]] = []
        for a, b in sorted(pieces):
            if ranges and a <= ranges[-1][1]:
                ranges[-1][1] = max(b, ranges[-1][1])
            else:
                ranges.append([a, b])
        want += [(a, b) for a, b in ranges]
    assert windows(spark, sets) == sorted(want)


def test_host_loss(spark):
    sets = [
        backup_set(1, "D", 100, 110, None),
        backup_set(2, "L", 90, 200, 100),
        backup_set(3, "L", 200, 300, 100),
        backup_set(4, "L", 300, 400, 100),
        backup_set(5, "D", 1, 2, None, server="Alone\\X", database="other"),
        backup_set(6, "I", 150, 160, 100),
    ]
    paths = [r"\\NAS1\b\1.bak", r"\\nas2\b\2.trn", "https://Blob.example/b/3.trn", r"\\nas1\b\4.trn", r"D:\b\5.bak", r"\\nas3\b\6.dif"]
    files = [f for s, p in zip(sets, paths, strict=True) for f in files_for(s, path=p)]
    files += [{**files_for(sets[3], path=r"\\nas2\copy\4.trn")[0], "mirror": 1}]
    got = {tuple(r) for r in backup_host_loss(*frames(spark, sets, files)).select("host", "database_name", "end_lsn", "left_lsn").collect()}
    # Without nas1, the differential has no full; nas2 holds the first log; the last log has a copy.
    # Without nas2, the differential is all that is left beyond the full.
    assert {(h, d, int(e), None if x is None else int(x)) for h, d, e, x in got} == {
        ("nas1", "shop", 400, None),
        ("nas2", "shop", 400, 160),
        ("blob.example", "shop", 400, 200),
        ("alone", "other", 2, None),
    }
