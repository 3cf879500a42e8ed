"""The command-line entry lists every job and runs one."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainward import __main__ as cli
from chainward import jobs
from tests.conftest import data_dir, normal


def test_job_names_cover_the_jobs():
    names = cli.job_names()
    assert {"restore_chain", "purge", "catalog_stream_ingest", "backup_size_forecast"} <= set(names)
    assert "output_folder" not in names and "stream_source" not in names


def test_script_of_one_database(spark, tmp_path):
    out = str(tmp_path / "script")
    folder = data_dir("sf0.001")
    plan = jobs.restore_script(spark, folder)
    server, database = plan.select("server_name", "database_name").orderBy("server_name", "database_name").first()
    cli.main(["restore_script_of", folder, "--server", server, "--database", database, "--output", out])
    expected = plan.filter((F.col("server_name") == server) & (F.col("database_name") == database))
    got = spark.read.parquet(out)
    assert normal(got.collect()) == normal(expected.select(got.columns).collect()) != []


def test_purge_with_arguments(spark, tmp_path):
    into, folder = str(tmp_path / "purged"), data_dir("sf0.001")
    cli.main(["purge_call", folder, "--into", into, "--end", "2025-11-15", "--as-of", "2025-12-20T12:00:00", "--iterations", "2", "--batch-size", "50"])
    removed = spark.read.parquet(f"{into}/removed")
    assert sorted(r["count"] for r in removed.groupBy("batch_no").count().collect()) == [50, 50]
    before = spark.read.parquet(f"{folder}/perf_counter_samples.parquet").count()
    assert spark.read.parquet(f"{into}/survivors").count() == before - 100


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "freshness")
    cli.main(["backup_freshness", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
