"""Properties: results ignore input order and partitioning; hot groups never collapse to one partition."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainward.plans import purge as P
from chainward.plans import restore as R
from chainward.sources import read_table
from tests.conftest import data_dir, normal


def test_plan_ignores_input_order_and_partitioning(spark):
    folder = data_dir("odd")
    sets, media = read_table(spark, folder, "backup_sets"), read_table(spark, folder, "media_families")
    base = normal(R.restore_chain(sets, media).collect())
    shuffled_sets = sets.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(6))
    shuffled_media = media.repartition(3, "physical_device_name").sortWithinPartitions(F.col("media_set_id").desc())
    assert normal(R.restore_chain(shuffled_sets, shuffled_media).collect()) == base


def test_ranking_never_uses_one_partition(spark):
    table = read_table(spark, data_dir("sf0.01"), "perf_counter_samples")
    batches = P.counter_purge(table).batches()
    lines = batches._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-slice summary (one row per slice) may be gathered into one partition.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_slice" in lines[i + 1]
    assert any("hashpartitioning(_slice" in line for line in lines)
    assert batches.count() == P.counter_purge(table).records_deleted()
