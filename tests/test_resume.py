"""Jobs that go on with what an earlier run left in their folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainward import jobs
from chainward.plans import purge as P
from chainward.sources import read_table
from chainward.streaming.fleet import breaks_derivation, streamed_derivation
from tests.conftest import data_dir, normal


def half(spark, name: str, part: int):
    return read_table(spark, data_dir("sf0.001"), name).filter(F.pmod(F.hash("media_set_id"), F.lit(2)) == part)


def test_second_load_and_second_stream_run_merge_what_is_new(spark, tmp_path):
    base, catalog, stream = str(tmp_path), str(tmp_path / "catalog"), str(tmp_path / "stream")
    counts = []
    for part in (0, 1):
        half(spark, "backup_sets", part).coalesce(1).write.mode("append").parquet(f"{base}/backup_sets.parquet")
        half(spark, "media_families", part).coalesce(1).write.mode("append").parquet(f"{base}/media_families.parquet")
        half(spark, "backup_sets", part).write.parquet(f"{base}/{part}/backup_sets.parquet")
        loaded = jobs.catalog_ingest(spark, f"{base}/{part}", into=catalog)
        plans = jobs.restore_chain_stream(spark, base, into=stream)
        counts.append(loaded.count())
    assert 0 < counts[0] < counts[1]
    assert normal(loaded.collect()) == normal(jobs.catalog_ingest(spark, data_dir("sf0.001")).collect())
    assert normal(plans.collect()) == normal(jobs.restore_chain(spark, data_dir("sf0.001")).collect())


def test_streams_take_all_files_at_once_and_go_on_with_late_ones(spark, tmp_path):
    base, catalog, stream = str(tmp_path), str(tmp_path / "catalog"), str(tmp_path / "stream")
    read_table(spark, data_dir("sf0.001"), "backup_sets").repartition(6).write.parquet(f"{base}/backup_sets.parquet")
    half(spark, "media_families", 0).repartition(5).write.parquet(f"{base}/media_families.parquet")
    jobs.catalog_stream_ingest(spark, base, into=catalog)
    early = jobs.restore_chain_stream(spark, base, into=stream).collect()
    written = [len(list((tmp_path / d).glob("v=*"))) for d in ("catalog/backup_sets", "stream/backup_sets", "stream/media_families", "stream/derived/plans")]
    assert written == [1, 1, 1, 1]
    alerts = jobs.log_break_alerts_stream(spark, base, into=str(tmp_path / "alerts")).collect()
    assert len(list((tmp_path / "alerts/derived/log_breaks").glob("v=*"))) == 1
    half(spark, "media_families", 0).write.parquet(f"{base}/half/media_families.parquet")
    read_table(spark, data_dir("sf0.001"), "backup_sets").write.parquet(f"{base}/half/backup_sets.parquet")
    assert normal(alerts) == normal(jobs.log_sequence_breaks(spark, f"{base}/half").collect())
    half(spark, "media_families", 1).repartition(5).write.mode("append").parquet(f"{base}/media_families.parquet")
    late = jobs.restore_chain_stream(spark, base, into=stream)
    assert len(early) < late.count()
    assert normal(late.collect()) == normal(jobs.restore_chain(spark, data_dir("sf0.001")).collect())


def test_first_rows_of_a_catalog_are_not_held_in_memory(spark, tmp_path):
    def held() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    before, during = held(), []

    def derive(sets, media, touched):
        during.append(len(held() - before))
        return breaks_derivation(sets, media, touched)

    base = str(tmp_path)
    for name in ("backup_sets", "media_families"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{base}/{name}.parquet")
    alerts = streamed_derivation(spark, "log_breaks", derive, f"{base}/backup_sets.parquet", f"{base}/media_families.parquet", f"{base}/fleet", f"{base}/progress")
    assert normal(alerts.collect()) == normal(jobs.log_sequence_breaks(spark, data_dir("sf0.001")).collect())
    # Only the names of the databases that rows arrived for.
    assert during == [1]


def test_stopped_purge_goes_on(spark, tmp_path):
    folder, into = data_dir("sf0.001"), str(tmp_path / "purge")
    purge = P.counter_purge(read_table(spark, folder, "perf_counter_samples"))
    P.RestartablePurge(purge, into).run(stop_after=1)
    deleted = jobs.purge_restart(spark, folder, into=into).first()[0]
    assert deleted == purge.records_deleted() == spark.read.parquet(f"{into}/removed").count()
