"""Path rewrites against a plain Python application of the same rules."""

from __future__ import annotations

import re

import pytest

from chainward import jobs
from chainward.plans import restore_sql
from chainward.sources import read_table
from tests.conftest import data_dir, duck, normal


def python_rewrite(path, server, rules):
    for rule_server, find, replacement in rules:
        if rule_server is None or rule_server == server:
            path = re.sub(re.escape(find), lambda _m: replacement, path, flags=re.IGNORECASE)
    return path


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rewrite_paths_match_python(spark, scale):
    folder = data_dir(scale)
    rules = read_table(spark, folder, "path_rewrites").filter("enabled").orderBy("seq", "rule_id").collect()
    compiled = [(r["server_name"], r["find_text"], r["replace_text"]) for r in rules]
    plan = duck(folder).execute(restore_sql.RESTORE_CHAIN).fetchall()
    want = [r[:6] + (python_rewrite(r[6], r[0], compiled),) + r[7:] for r in plan]
    got = jobs.rewrite_paths(spark, folder).collect()
    assert normal(got) == normal(want)


def test_rewrite_is_literal_and_ignores_case(spark):
    from chainward.operators.script import rewritten_path
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("s1", r"X:\SQLBackup\a.TRN"), ("s2", r"x:\sqlbackup\b.trn"), ("s1", "a.b$c")], "server_name string, p string")
    rules = [(None, r"x:\SQLBACKUP", r"\\dr\$share"), ("s1", ".TRN", ".log"), (None, ".", "_")]
    got = [r[0] for r in df.select(rewritten_path(F.col("p"), F.col("server_name"), rules)).collect()]
    assert got == [r"\\dr\$share\a_log", r"\\dr\$share\b_trn", "a_b$c"]
