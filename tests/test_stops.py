"""Restores that end at a stop: chosen databases, bounds, refusals and statements.  The histories are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chainward.plans.stops import restore_to_stops
from tests.builders import backup_set, files_for, frames

NOON = dt.datetime(2024, 1, 1, 12)
REQUESTS = "request_id long, server_name string, database_name string, max_full_date date"
STOPS = "request_id long, stop_lsn decimal(25,0), stop_time timestamp_ntz"


def history(database: str = "shop", base: int = 0) -> list[dict]:
    """A full, a differential, a later full and logs end to end, one a day."""
    rows = [("D", 100, 110, None), ("L", 90, 150, 100), ("I", 160, 170, 100), ("L", 150, 200, 100), ("L", 200, 250, 100), ("D", 260, 270, None), ("L", 250, 300, 260), ("L", 300, 350, 260)]
    return [backup_set(base + i, kind, first, last, epoch, database=database, day=i) for i, (kind, first, last, epoch) in enumerate(rows, 1)]


def served(spark, sets: list[dict], asked: list[tuple], stops: list[tuple]) -> dict[str, list]:
    tables = frames(spark, sets, [f for s in sets for f in files_for(s)])
    lsn = [(r, None if at is None else Decimal(at), time) for r, at, time in stops]
    report = restore_to_stops(*tables, spark.createDataFrame(asked, REQUESTS), spark.createDataFrame(lsn, STOPS))
    return {name: table.collect() for name, table in report.items()}


def test_stops_choose_full_differential_and_last_log(spark):
    day = dt.timedelta(days=1)
    cases = {
        1: ((120, None), [1, 2]),  # before the differential
        2: ((180, None), [1, 3, 4]),
        3: ((250, None), [1, 3, 4, 5]),  # ends at the first log that holds the stop
        4: ((None, NOON + 3.5 * day), [1, 3, 4, 5]),  # the first log started after the moment
        5: ((320, None), [6, 7, 8]),
        6: ((None, NOON + 5.5 * day), [6, 7]),
    }
    asked = [(r, "srv", "shop", None) for r in cases]
    got = served(spark, history(), asked, [(r, *stop) for r, (stop, _) in cases.items()])
    for request, (_, want) in cases.items():
        plan = sorted((r for r in got["plan"] if r["request_id"] == request), key=lambda r: r["file_no"])
        assert [r["backup_set_id"] for r in plan] == want, request
        assert [r["covers_stop"] for r in plan] == [False] * (len(want) - 1) + [True]
        assert [r["file_no"] for r in plan] == list(range(1, len(want) + 1))
    assert not got["refused"]


def test_refusals_have_a_reason(spark):
    asked = [(1, "srv", "shop", None), (2, "srv", "none", None), (3, "srv", "shop", None), (4, "srv", "shop", None), (5, "srv", "shop", dt.date(2023, 1, 1))]
    stops = [(1, None, None), (2, 120, None), (3, 50, None), (4, 999, None), (5, 120, None), (9, 120, None)]
    got = served(spark, history(), asked, stops)
    want = {1: "no_stop", 2: "unknown_database", 3: "no_full", 4: "not_covered", 5: "no_full", 9: "unknown_request"}
    assert {r["request_id"]: r["reason"] for r in got["refused"]} == want
    assert not got["plan"] and not got["script"]


def test_database_is_chosen_before_its_full(spark):
    """A name that matches exactly wins, also where only another spelling has a full."""
    sets = [*history("shop ", 100), *history("shop  ", 200), backup_set(300, "L", 1, 2, None, database="bar"), *history("bar ", 400)]
    got = served(spark, sets, [(1, "srv", "shop", None), (2, "srv", "bar", None)], [(1, 120, None), (2, 120, None)])
    assert {r["database_name"] for r in got["plan"]} == {"shop "}
    assert [(r["request_id"], r["reason"]) for r in got["refused"]] == [(2, "no_full")]


def test_script_names_the_stop(spark):
    moment = NOON + dt.timedelta(days=3, milliseconds=255)
    got = served(spark, history(), [(1, "srv", "shop", None), (2, "srv", "shop", None)], [(1, 180, None), (2, None, moment)])
    lines = {(r["request_id"], r["line_no"]): r["statement"] for r in got["script"]}
    assert lines[1, 3] == "restore log shop from DISK = '/b/4.trn' with NORECOVERY, STOPATMARK = 'lsn:180'"
    assert lines[2, 3].endswith("'/b/4.trn' with NORECOVERY")
    assert lines[2, 4] == "restore log shop from DISK = '/b/5.trn' with NORECOVERY, STOPAT = '2024-01-04T12:00:00.255'"
    assert lines[1, 4] == lines[2, 5] == "RESTORE DATABASE shop WITH RECOVERY"


def test_one_database_by_arguments(spark, tmp_path):
    from chainward import jobs

    sets = history()
    for name, table in zip(("backup_sets", "media_families"), frames(spark, sets, [f for s in sets for f in files_for(s)]), strict=True):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = jobs.restore_to(spark, str(tmp_path), server="srv", database="shop", stop_lsn=180)
    assert [r["backup_set_id"] for r in plan.orderBy("file_no").collect()] == [1, 3, 4]
    script = jobs.restore_to(spark, str(tmp_path), server="srv", database="shop", mode=2, stop_lsn=180)
    assert script.count() == 4
    with pytest.raises(LookupError, match="not_covered"):
        jobs.restore_to(spark, str(tmp_path), server="srv", database="shop", stop_lsn=999)
    with pytest.raises(ValueError, match="mode"):
        jobs.restore_to(spark, str(tmp_path), server="srv", database="shop", mode=4, stop_lsn=180)
