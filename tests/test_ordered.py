"""Ordered scans over groups that span many slices, against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from chainward.operators.ordered import number_rows, previous_row, running_max_before


def skewed(spark):
    # One hot group holds most rows, so it must span several slices.
    hot = spark.range(0, 5000).select(F.lit("hot").alias("g"), F.col("id").alias("k"), ((F.col("id") * 7919) % 1000).alias("v"))
    cold = spark.range(0, 300).select(F.concat(F.lit("c"), (F.col("id") % 30).cast("string")).alias("g"), F.col("id").alias("k"), (F.col("id") % 13).alias("v"))
    return hot.unionByName(cold)


def test_number_rows_matches_row_number(spark):
    df = skewed(spark).withColumn("f", F.col("k") % 3)
    got = number_rows(df, ["g"], [F.col("v").desc(), F.col("k").asc()], {"n": [], "nf": ["f"]})
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    wf = Window.partitionBy("g", "f").orderBy(F.col("v").desc(), F.col("k").asc())
    want = df.withColumn("n", F.row_number().over(w)).withColumn("nf", F.row_number().over(wf))
    assert sorted(got.select("g", "k", "n", "nf").collect()) == sorted(want.select("g", "k", "n", "nf").collect())


def test_global_numbering(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 37) % 3000).alias("k"))
    got = number_rows(df, [], [F.col("k").asc()], {"r": []})
    assert got.filter(F.col("r") != F.col("k") + 1).count() == 0


def test_previous_row_matches_lag(spark):
    df = skewed(spark)
    got = previous_row(df, ["g"], ["k"], ["k", "v"])
    w = Window.partitionBy("g").orderBy("k")
    want = df.withColumn("prev_k", F.lag("k").over(w)).withColumn("prev_v", F.lag("v").over(w))
    cols = ["g", "k", "prev_k", "prev_v"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_running_max_before(spark):
    df = skewed(spark)
    got = running_max_before(df, ["g"], ["k"], "v", "m")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.select("g", "k", "m").collect()) == sorted(want.select("g", "k", "m").collect())


def test_ranks_beyond_32_bits(spark):
    assert dict(number_rows(spark.range(3), [], [F.col("id").asc()], {"r": []}).dtypes)["r"] == "bigint"
