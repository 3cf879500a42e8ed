"""Which backup files can go.  The histories are made up for the tests."""

from __future__ import annotations

import datetime as dt

from chainward.plans.storage import deletable_backup_files
from tests.builders import backup_set, files_for, frames

AS_OF = dt.datetime(2024, 2, 1)


def deletable(spark, sets: list[dict], files: list[dict]) -> set[str]:
    rows = deletable_backup_files(*frames(spark, sets, files), AS_OF).collect()
    return {r["physical_device_name"] for r in rows}


def history() -> list[dict]:
    """Weekly fulls with a log before each; the full of day 15 is the anchor on 2024-02-01."""
    return [
        backup_set(1, "D", 100, 110, None, day=1),
        backup_set(2, "L", 90, 200, 100, day=7),
        backup_set(3, "D", 210, 220, None, day=8),
        backup_set(4, "L", 200, 305, 210, day=14),
        backup_set(5, "D", 300, 310, None, day=15),
        backup_set(6, "L", 305, 400, 300, day=21),
        backup_set(7, "D", 410, 420, None, day=22),
    ]


def test_files_before_the_anchor_can_go(spark):
    sets = history()
    assert deletable(spark, sets, [f for s in sets for f in files_for(s)]) == {"/b/1.bak", "/b/2.trn", "/b/3.bak", "/b/4.trn"}


def test_missing_stripe_moves_the_anchor_back(spark):
    sets = history()
    sets[4] = backup_set(5, "D", 300, 310, None, day=15, stripes=2)
    files = [f for s in sets for f in files_for(s) if f["physical_device_name"] != "/b/5_2.bak"]
    assert deletable(spark, sets, files) == {"/b/1.bak", "/b/2.trn"}


def test_shared_media_and_paths_keep_files_alive(spark):
    sets = history()
    sets[1]["media_set_id"] = sets[5]["media_set_id"]  # an old log on the media of a needed one
    other = backup_set(9, "D", 1, 2, None, server="other", day=1)
    orphan = {**files_for(other)[0], "media_set_id": 99}
    files = [f for s in sets if s["backup_set_id"] != 2 for f in files_for(s)]
    files += files_for(other, path="/B/3.BAK")  # the only full of another server has the path of an old file
    files.append({**orphan, "physical_device_name": "/b/4.TRN"})  # and so does a file without a backup
    assert deletable(spark, [*sets, other], files) == {"/b/1.bak"}


def test_null_devices_unnamed_databases_and_unknown_ends_stay(spark):
    sets = [*history(), backup_set(10, "L", 1, None, None, day=2), backup_set(11, "L", 1, 2, None, database=None, day=2), backup_set(12, "D", 1, 2, None, day=2, copy_only=True)]
    files = [f for s in sets if s["backup_set_id"] != 1 for f in files_for(s)] + files_for(sets[0], path="nul ")
    assert deletable(spark, sets, files) == {"/b/2.trn", "/b/3.bak", "/b/4.trn", "/b/12.bak"}
