"""Physical plans: no Cartesian products or nested-loop joins, filters reach the scan."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from chainward import jobs
from chainward.operators.retention import Purge, PurgeCall
from chainward.plans import purge as P
from chainward.plans import scripts as S
from chainward.sources import read_table
from tests.conftest import data_dir

PAIRWISE = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df) -> int:
    """Rows that the scan of an executed, not adaptive plan returned."""
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "name",
    [
        "restore_chain_requested",
        "restore_points_per_full",
        "chain_break_report",
        "missing_stripes",
        "ineligible_backups",
        "log_sequence_breaks",
        "purge_batches",
        "backup_duration_anomalies",
    ],
)
def test_no_pairwise_joins(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert not PAIRWISE.search(executed(df))


def test_purge_filters_reach_the_scan(spark):
    table = read_table(spark, data_dir("sf0.01"), "perf_counter_samples")
    survivors = P.counter_purge(table).survivors()
    plan = survivors._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(LessThan(id," in plan


def test_purge_bounds_read_only_what_expired(spark, tmp_path):
    """On a table whose ids rise with time, row groups after the last expired row are skipped."""
    rows = spark.range(200_000).selectExpr("id + 5 AS id", "CAST(id AS INT) AS timestamp")
    rows.coalesce(1).write.option("parquet.block.size", 65536).option("parquet.page.size", 16384).parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    purge = Purge(table, PurgeCall(dt.datetime(2000, 1, 1, 0, 30), dt.datetime(2025, 1, 1)))
    assert purge.bounds() == (5, 1805)
    expired = purge.expired_rows()
    assert "LessThanOrEqual(timestamp,1800)" in executed(expired)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        read = expired.agg({"id": "max"})
        read._jdf.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows_scanned(read) < 100_000


def test_purge_bounds_where_ids_do_not_rise_with_time(spark):
    rows = [(9, 100), (3, 999_999_999), (7, 50), (12, None), (8, 999_999_999)]
    table = spark.createDataFrame(rows, "id long, timestamp int")
    call = PurgeCall(dt.datetime(2001, 1, 1), dt.datetime(2025, 1, 1))
    assert Purge(table, call).bounds() == (3, 9)
    assert Purge(table.filter("id IN (3, 12)"), call).bounds() == (None, None)


def test_report_modes(spark):
    folder = data_dir("sf0.001")
    sets, media = read_table(spark, folder, "backup_sets"), read_table(spark, folder, "media_families")
    with pytest.raises(ValueError):
        S.restore_report_for(sets, media, output=4)
    both = S.restore_report_for(sets, media, output=3, rewrites=[("/", "|")])
    assert set(both) == {"plan", "script"}
    assert both["script"].count() > both["plan"].count() > 0


def test_purge_table_defaults(spark):
    table = read_table(spark, data_dir("sf0.001"), "perf_counter_samples")
    out = P.purge_table(table, dt.datetime(2025, 11, 15), dt.datetime(2025, 12, 20))
    n = out["records_deleted"].first()[0]
    assert n == out["removed"].count() <= 1000
    assert out["survivors"].count() + n == table.count()
