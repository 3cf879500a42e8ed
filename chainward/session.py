"""Session helpers: where to cut lineage, and how many slices to use."""

from __future__ import annotations

import contextlib
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs (pointer jumping, ordered scans) cut their lineage there so
    a lost executor costs one stage, not a replay from the source scan.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir on the session to a folder every executor can reach"
        )
    return found


_written = threading.local()


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on leaving, the intermediate tables this thread wrote inside the scope.

    Use it around a job whose final result is written to its own folder: the
    intermediates are then no longer read by anything.  Only folders created
    by :func:`materialize` within the scope are removed.
    """
    outer = getattr(_written, "paths", None)
    _written.paths = []
    try:
        yield
    finally:
        made, _written.paths = _written.paths, outer
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and continue from the written copy.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (an RDD checkpoint recomputes it to write), and the copy lives on the
    shared folder, so losing an executor never loses it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    scope = getattr(_written, "paths", None)
    if scope is not None:
        scope.append(path)
    # With its schema given, Spark needs no job to find it.
    return spark.read.schema(df.schema).parquet(path)


def slice_count(spark: SparkSession) -> int:
    """Number of range slices for ordered scans: the session's shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
