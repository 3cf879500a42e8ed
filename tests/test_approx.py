"""Approximate reports against exact values computed by DuckDB."""

from __future__ import annotations

import bisect

import pytest

from chainward import jobs
from tests.conftest import data_dir, duck

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_databases_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = dict(
        duck(folder)
        .execute("SELECT server_name, count(DISTINCT database_name) FROM backup_sets GROUP BY server_name")
        .fetchall()
    )
    got = {r["server_name"]: r["databases"] for r in jobs.approx_distinct_databases(spark, folder).collect()}
    assert set(got) == set(exact)
    for server, n in exact.items():
        if n < 100:
            assert got[server] == n
        else:
            assert abs(got[server] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantiles_within_one_percent_of_rank(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute(
        """SELECT type, epoch_us(backup_finish_date) - epoch_us(backup_start_date)
           FROM (SELECT DISTINCT * FROM backup_sets)
           WHERE type IN ('D', 'I', 'L') AND backup_start_date IS NOT NULL AND backup_finish_date IS NOT NULL"""
    ).fetchall()
    by_type: dict[str, list[float]] = {}
    for t, us in rows:
        by_type.setdefault(t, []).append(us / 1_000_000.0)
    got = {r["type"]: r for r in jobs.approx_backup_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            lo = bisect.bisect_left(values, v - 1e-9)
            hi = bisect.bisect_right(values, v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (t, col)


@pytest.mark.parametrize("scale", SCALES)
def test_trend_reports_cover_history(spark, scale):
    folder = data_dir(scale)
    forecast = jobs.backup_size_forecast(spark, folder).collect()
    dbs_with_full = duck(folder).execute(
        "SELECT count(DISTINCT (server_name, database_name)) FROM backup_sets WHERE type = 'D' AND database_name IS NOT NULL AND backup_finish_date IS NOT NULL AND backup_size IS NOT NULL"
    ).fetchall()[0][0]
    assert len(forecast) == dbs_with_full
    assert all(r["forecast_size"] is None or r["forecast_size"] >= 0 for r in forecast)
    anomalies = jobs.backup_duration_anomalies(spark, folder).collect()
    assert all(abs(r["robust_z"]) > 3.5 for r in anomalies)
