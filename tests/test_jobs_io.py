"""Jobs that write: script files, catalog loads and the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainward import jobs
from chainward.plans import ingest, reports, restore, scripts
from chainward.sources import read_table
from chainward.streaming import fleet
from tests.builders import BASE_HISTORY, backup_set, files_for, frames
from tests.conftest import data_dir, normal


def test_script_files_one_per_database(spark, tmp_path):
    sets, files = [], []
    for offset, name in ((0, "Shop"), (100, "shop"), (200, "a/b c")):
        for n, kind, first, last, epoch in BASE_HISTORY:
            s = backup_set(offset + n, kind, first, last, epoch, database=name, day=n)
            sets.append(s)
            files += files_for(s, label=offset + n)
    s, m = frames(spark, sets, files)
    out = str(tmp_path / "scripts")
    summary = scripts.write_script_files(scripts.restore_script(s, m), out).collect()
    assert len({r["file_name"] for r in summary}) == 3
    expected = scripts.restore_script(s, m)
    for r in summary:
        with open(os.path.join(out, r["file_name"]), encoding="utf-8") as fh:
            text = fh.read()
        lines = [x["statement"] for x in expected.filter(F.col("database_name") == r["database_name"]).orderBy("line_no").collect()]
        assert text == "".join(line + "\n" for line in lines)
        assert r["lines"] == len(lines)
    assert sorted(os.listdir(out)) == sorted(r["file_name"] for r in summary)


def test_catalog_load_is_idempotent(spark, tmp_path):
    folder = data_dir("odd")
    sets = read_table(spark, folder, "backup_sets")
    root = str(tmp_path / "catalog")
    first = normal(ingest.load_backup_sets(sets, root).collect())
    version = ingest.catalog_table(spark, root).version()
    again = normal(ingest.load_backup_sets(sets.sample(0.5, seed=1), root).collect())
    assert first == again
    assert ingest.catalog_table(spark, root).version() == version
    valid = sets.filter(F.col("database_name").isNotNull() & F.col("type").isNotNull() & (F.col("first_family_number") <= F.col("last_family_number")))
    assert len(first) == valid.select("backup_set_id").distinct().count()
    media = read_table(spark, folder, "media_families")
    loaded = ingest.load_media_families(media, root)
    assert loaded.count() == media.select("media_set_id", "family_sequence_number", "mirror").distinct().count()


def _split(spark, folder, name, parts, tmp_path):
    """Write a table as several files so a stream sees several micro-batches."""
    df = read_table(spark, folder, name)
    target = str(tmp_path / f"{name}_in")
    df.repartition(parts).write.parquet(target)
    return target


def test_streams_end_equal_to_batch(spark, tmp_path):
    folder = data_dir("sf0.001")
    sets_src = _split(spark, folder, "backup_sets", 3, tmp_path)
    media_src = _split(spark, folder, "media_families", 2, tmp_path)
    sets = read_table(spark, folder, "backup_sets")
    media = read_table(spark, folder, "media_families")
    root = str(tmp_path / "fleet")
    job = fleet.FleetStream(
        spark,
        root,
        {"plans": fleet.plan_derivation, "freshness": fleet.freshness_derivation, "breaks": fleet.breaks_derivation},
    )
    job.run(sets_src, media_src, f"{root}/_progress")
    assert normal(job.derived_table("plans").current().collect()) == normal(restore.restore_chain(sets, media).collect())
    assert normal(job.derived_table("freshness").current().collect()) == normal(reports.backup_freshness(sets, media).collect())
    assert normal(job.derived_table("breaks").current().collect()) == normal(reports.log_sequence_breaks(sets, media).collect())
    # A rerun from the saved progress finds nothing new and changes nothing.
    before = job.derived_table("plans").version()
    job.run(sets_src, media_src, f"{root}/_progress")
    assert job.derived_table("plans").version() == before


def test_streams_of_empty_tables_have_columns_but_no_rows(spark, tmp_path):
    for name in ("backup_sets", "media_families"):
        read_table(spark, data_dir("odd"), name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    base = str(tmp_path)
    for streamed, batch in ((jobs.restore_chain_stream, jobs.restore_chain), (jobs.log_break_alerts_stream, jobs.log_sequence_breaks), (jobs.backup_freshness_stream, jobs.backup_freshness)):
        got = streamed(spark, base)
        assert got.columns == batch(spark, base).columns
        assert got.count() == 0


def test_catalog_stream_equals_batch_load(spark, tmp_path):
    folder = data_dir("odd")
    src = _split(spark, folder, "backup_sets", 4, tmp_path)
    root = str(tmp_path / "stream")
    streamed = fleet.catalog_stream_ingest(spark, src, root, f"{root}/_progress")
    batch = ingest.load_backup_sets(read_table(spark, folder, "backup_sets"), str(tmp_path / "batch"))
    assert normal(streamed.collect()) == normal(batch.collect())
