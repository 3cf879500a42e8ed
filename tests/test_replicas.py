"""Groups of replicas and their plans.  The histories are made up for the tests."""

from __future__ import annotations

from chainward.plans.replicas import replica_group_restore, replica_groups
from tests.builders import backup_set, files_for, frames


def test_a_long_line_of_replicas_is_one_group(spark):
    # Each server takes a full, and a log that depends on the full of the server before it.
    sets = []
    for n in range(12):
        server = f"s{(n * 7) % 12:02}"
        sets.append(backup_set(2 * n + 1, "D", 1000 * n, 1000 * n + 1, None, server=server, day=1))
        sets.append(backup_set(2 * n + 2, "L", 1, 2, 1000 * (n - 1) if n else None, server=server, day=1))
    sets.append(backup_set(90, "L", 1, 2, 0, server="a", database="Shop", day=1))  # another database
    sets.append(backup_set(91, "L", 1, 2, 77, server="b", day=1))  # these two share an LSN without a full
    sets.append(backup_set(92, "L", 1, 2, 77, server="c", day=1))
    groups = replica_groups(frames(spark, sets, [])[0]).collect()
    assert {(r["server_name"], r["group_server"]) for r in groups} == {(f"s{n:02}", "s00") for n in range(12)}


def test_a_plan_takes_backups_of_all_replicas(spark):
    sets = [
        backup_set(1, "D", 100, 110, None, server="two"),
        backup_set(2, "L", 90, 200, 100, server="one"),
        backup_set(3, "L", 200, 300, 100, server="two"),
        backup_set(4, "L", 300, 400, 100, server="one"),
        backup_set(5, "D", 7, 8, None, server="three"),
        backup_set(6, "L", 1, 2, None, server="four", database=None),
    ]
    files = [f for s in sets for f in files_for(s)]
    plan = replica_group_restore(*frames(spark, [*sets, sets[1]], files)).orderBy("group_server", "file_no").collect()
    assert [(r["group_server"], r["file_no"], r["backup_set_id"], r["server_name"]) for r in plan] == [
        ("one", 1, 1, "two"),
        ("one", 2, 2, "one"),
        ("one", 3, 3, "two"),
        ("one", 4, 4, "one"),
        ("three", 1, 5, "three"),
    ]


def test_no_backups(spark):
    assert replica_group_restore(*frames(spark, [], [])).collect() == []
