"""Golden restore-chain cases, each resolved as its own database in one fleet-wide run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainward.plans import reports as R_reports
from chainward.plans import restore as R
from chainward.plans import scripts as S
from tests.builders import BASE_HISTORY, backup_set, files_for, frames

NOON_JAN1 = dt.datetime(2024, 1, 1, 12)


def base(**changes):
    """The base history as {label: kwargs}; ``changes`` edits fields of labelled sets."""
    sets = {n: dict(kind=k, first=f, last=l, epoch=e) for n, k, f, l, e in BASE_HISTORY}
    for n, edit in changes.items():
        sets[int(n[1:])].update(edit)
    return sets


# name -> (sets by label, expected labels in file order or None for no plan, extra file kwargs by label)
CASES = {
    "base": (base(), [1, 3, 4, 5, 6, 7]),
    "no_differential": ({k: v for k, v in base().items() if k != 3}, [1, 2, 4, 5, 6, 7]),
    "full_only": ({1: base()[1]}, [1]),
    "no_full": ({k: v for k, v in base().items() if k != 1}, None),
    "unrelated_differential": (base(s3={"epoch": 99}), [1, 2, 4, 5, 6, 7]),
    "newer_full": ({**base(), 8: dict(kind="D", first=360, last=370, epoch=None)}, [8]),
    "copy_only": ({**base(), 8: dict(kind="D", first=360, last=370, epoch=None, copy_only=True)}, [1, 3, 4, 5, 6, 7]),
    "tie": ({**base(), 8: dict(kind="D", first=360, last=370, epoch=None, finish=NOON_JAN1)}, [1, 3, 4, 5, 6, 7]),
    "base_on_boundary": (base(s3={"first": 140, "last": 150}), [1, 3, 2, 4, 5, 6, 7]),
    "no_first_log": ({k: v for k, v in base().items() if k != 4}, [1, 3]),
    "gap": ({k: v for k, v in base().items() if k != 6}, [1, 3, 4, 5]),
    "empty_log": ({**base(), 8: dict(kind="L", first=250, last=250, epoch=100)}, [1, 3, 4, 5, 6, 7]),
    "empty_first_log": (
        {**base(), 8: dict(kind="L", first=170, last=170, epoch=100, finish=dt.datetime(2024, 1, 3, 12))},
        [1, 3, 8],
    ),
    "inverted_log": ({**base(), 8: dict(kind="L", first=300, last=250, epoch=100)}, [1, 3, 4, 5, 6, 7]),
    "epoch_changes_late": (base(s7={"epoch": 280}), [1, 3, 4, 5, 6]),
    "epoch_differs_on_first_log": (base(s4={"epoch": 50}), [1, 3, 4, 5, 6, 7]),
    "null_epoch": (base(s5={"epoch": None}), [1, 3, 4, 5]),
    "fork": ({**base(), 8: dict(kind="L", first=250, last=300, epoch=100)}, [1, 3, 4, 5, 6, 8, 7]),
    "unrelated_overlap": ({**base(), 8: dict(kind="L", first=220, last=260, epoch=100)}, [1, 3, 4, 5, 6, 7]),
    "wide_lsns": (
        {n: {**v, "first": v["first"] + 10**24, "last": v["last"] + 10**24, "epoch": None if v["epoch"] is None else v["epoch"] + 10**24} for n, v in base().items()},
        [1, 3, 4, 5, 6, 7],
    ),
}
NULL_DEVICE_CASE = "null_device"


def build(spark, cases, extra_files=None):
    """All cases as databases of one catalog; set ids are offset per case."""
    sets, files, labels = [], [], {}
    for i, (name, (history, _)) in enumerate(sorted(cases.items())):
        for label, spec in history.items():
            set_id = (i + 1) * 1000 + label
            spec = dict(spec)
            kind, first, last, epoch = spec.pop("kind"), spec.pop("first"), spec.pop("last"), spec.pop("epoch")
            day = spec.pop("day", label)
            s = backup_set(set_id, kind, first, last, epoch, database=name, day=day, **spec)
            if kind == "D":
                s["checkpoint_lsn"] = s["first_lsn"]
            sets.append(s)
            path = (extra_files or {}).get((name, label))
            files += files_for(s, path=path, label=label)
            labels[set_id] = label
    return frames(spark, sets, files), labels


def plan_labels(plan, labels):
    out = {}
    for r in plan.orderBy("database_name", "file_no").collect():
        out.setdefault(r["database_name"], []).append(labels[r["backup_set_id"]])
    return out


def test_golden_chains(spark):
    cases = dict(CASES)
    cases[NULL_DEVICE_CASE] = (base(), [1, 3, 4, 5])
    (sets, media), labels = build(spark, cases, {(NULL_DEVICE_CASE, 6): "NUL"})
    got = plan_labels(R.restore_chain(sets, media), labels)
    for name, (_, expected) in cases.items():
        assert got.get(name) == expected, name


def test_date_bound_limits_only_the_full(spark):
    cases = {"date_bound": ({**base(), 8: dict(kind="D", first=360, last=370, epoch=None)}, None)}
    (sets, media), labels = build(spark, cases)
    got = plan_labels(R.restore_chain(sets, media, max_full_date=dt.date(2024, 1, 1)), labels)
    assert got["date_bound"] == [1, 3, 4, 5, 6, 7]


def test_null_start_full(spark):
    cases = {"null_start": (base(s1={"start": None}), None)}
    (sets, media), labels = build(spark, cases)
    assert R.restore_chain(sets, media).count() == 0
    assert [labels[r["backup_set_id"]] for r in R.latest_full(sets, media).collect()] == [1]


def test_striped_logs_give_one_row_per_file(spark):
    cases = {"striped": (base(s5={"stripes": 2}, s6={"stripes": 2}, s7={"stripes": 2}), None)}
    (sets, media), _ = build(spark, cases)
    assert R.restore_chain(sets, media).count() == 9


def test_uneven_stripes_restore_order(spark):
    cases = {"uneven": (base(s3={"stripes": 2}), None)}
    (sets, media), labels = build(spark, cases)
    rows = R.restore_chain(sets, media).filter(F.col("backup_set_id") == 1003).collect()
    order = {r["physical_file_name"]: r["restore_order"] for r in rows}
    assert order == {"/b/3_1.dif": 2, "/b/3_2.dif": 1}


def test_deep_chain(spark):
    history = base()
    for k in range(5000):
        history[8 + k] = dict(kind="L", first=350 + 10 * k, last=360 + 10 * k, epoch=100, day=8)
    (sets, media), _ = build(spark, {"deep": (history, None)})
    plan = R.restore_chain(sets, media)
    assert plan.count() == 5006
    last = plan.orderBy(F.col("file_no").desc()).first()
    assert last["file_no"] == 5006 and last["backup_set_id"] == 1000 + 8 + 4999


def test_devices_are_classified(spark):
    history = {1: base()[1]}
    (sets, media), _ = build(spark, {"devices": (history, None)})
    rows = []
    for code in (2, 102, 5, 105, 7, None):
        rows.append((code,))
    df = spark.createDataFrame(rows, "device_type smallint")
    from chainward.functions import device_label

    got = [r[0] for r in df.select(device_label("device_type")).collect()]
    assert got == ["Disk", "Disk", "Tape", "Tape", None, None]


def test_base_script_text(spark):
    (sets, media), _ = build(spark, {"shop": (base(), None)})
    script = [r["statement"] for r in S.restore_script(sets, media).orderBy("line_no").collect()]
    assert script == [
        "restore database shop from DISK = '/b/1.bak' with NORECOVERY , REPLACE",
        "restore database shop from DISK = '/b/3.dif' with NORECOVERY",
        "restore log shop from DISK = '/b/4.trn' with NORECOVERY",
        "restore log shop from DISK = '/b/5.trn' with NORECOVERY",
        "restore log shop from DISK = '/b/6.trn' with NORECOVERY",
        "restore log shop from DISK = '/b/7.trn' with NORECOVERY",
        "RESTORE DATABASE shop WITH RECOVERY",
    ]


def test_quoting_of_names_and_paths(spark):
    (sets, media), _ = build(spark, {"Shop's ]db": (base(), None)}, {("Shop's ]db", 4): "/b/o'neil.TRN"})
    script = [r["statement"] for r in S.restore_script(sets, media).orderBy("line_no").collect()]
    assert script[0] == "restore database [Shop's ]]db] from DISK = '/b/1.bak' with NORECOVERY , REPLACE"
    assert script[2] == "restore log [Shop's ]]db] from DISK = '/b/o''neil.TRN' with NORECOVERY"
    assert script[-1] == "RESTORE DATABASE [Shop's ]]db] WITH RECOVERY"


def test_path_rewrite_reaches_plan_and_script(spark):
    (sets, media), _ = build(spark, {"shop": (base(), None)})
    rules = spark.createDataFrame(
        [(1, 10, None, "/B/", "/dr/", True), (2, 20, "other", "/dr/", "/x/", True), (3, 30, None, ".", "$", False)],
        "rule_id int, seq int, server_name string, find_text string, replace_text string, enabled boolean",
    )
    plan = S.restore_chain_rewritten(sets, media, rules)
    assert sorted(r["physical_file_name"] for r in plan.collect())[0] == "/dr/1.bak"
    script = [r["statement"] for r in S.restore_script_rewritten(sets, media, rules).orderBy("line_no").collect()]
    assert script[0] == "restore database shop from DISK = '/dr/1.bak' with NORECOVERY , REPLACE"


def test_wide_lsns_keep_every_digit(spark):
    (sets, media), _ = build(spark, {"wide": (CASES["wide_lsns"][0], None)})
    got = R.base_lsn(sets, media).first()["base_lsn"]
    assert got == Decimal(10**24 + 170)


def test_repeated_rows_count_once(spark):
    (sets, media), labels = build(spark, {"shop": (base(), None)})
    plan = R.restore_chain(sets.unionByName(sets), media.unionByName(media))
    assert [labels[r["backup_set_id"]] for r in plan.orderBy("file_no").collect()] == [1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("bad", ["rename", "retype"])
def test_rejects_other_schemas(spark, bad, tmp_path):
    from chainward.sources import SchemaMismatch, read_table

    (sets, _), _ = build(spark, {"shop": (base(), None)})
    if bad == "rename":
        sets = sets.withColumnRenamed("type", "kind")
    else:
        sets = sets.withColumn("first_lsn", F.col("first_lsn").cast("double"))
    sets.write.parquet(str(tmp_path / "backup_sets.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "backup_sets")


def test_plain_names_are_exactly_identifiers(spark):
    from chainward.functions import quote_name

    names = ["shop", "_x1", "Shop2", "a b", "9lives", "abc\n", "naïve", "o'brien"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(quote_name("n")).collect()]
    assert got == ["shop", "_x1", "Shop2", "[a b]", "[9lives]", "[abc\n]", "[naïve]", "[o'brien]"]


def test_legacy_plan_lists_an_empty_first_log_once(spark):
    history = {
        1: dict(kind="D", first=100, last=110, epoch=None, day=1),
        2: dict(kind="L", first=110, last=110, epoch=100, day=2),
        3: dict(kind="L", first=110, last=120, epoch=100, day=3),
    }
    (sets, media), _ = build(spark, {"legacy": (history, None)})
    plan = R.restore_chain_legacy(sets, media).orderBy("file_no").collect()
    assert [r["backup_set_id"] for r in plan] == [1001, 1002, 1003]


def test_readiness_names_the_first_incomplete_set(spark):
    cases = {"whole": (base(), None), "torn": (base(s5={"stripes": 2}), None), "none": ({2: base()[2]}, None), "gap": ({k: v for k, v in base().items() if k != 6}, None)}
    (sets, media), _ = build(spark, cases)
    torn = sets.filter("last_family_number = 2").first()
    media = media.filter(~((F.col("media_set_id") == torn["media_set_id"]) & (F.col("family_sequence_number") == 2)))
    found = {r["database_name"]: r for r in R_reports.restore_readiness(sets, media).collect()}
    assert {n: r["status"] for n, r in found.items()} == {"whole": "ready", "torn": "incomplete_log", "none": "no_plan", "gap": "stranded_logs"}
    assert found["torn"]["bad_set_id"] == torn["backup_set_id"] == found["torn"]["sure_set_id"] + 1
