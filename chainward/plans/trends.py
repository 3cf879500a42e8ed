"""Storage and runtime trends from the backup history.

Both reports are regressions computed with SQL aggregates (``regr_slope``,
``regr_intercept``, ``percentile_approx``), so each database costs partial
aggregates per task rather than a group collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.functions import EPOCH_2000, local_time
from chainward.sources import distinct_copies

DB = ["server_name", "database_name"]
# Robust z-score above which a duration is called unusual.
ANOMALY_Z = 3.5
# Deviations of logarithms up to this are rounding.
TINY = 1e-9


def _days(ts: F.Column) -> F.Column:
    return F.timestamp_diff("SECOND", local_time(EPOCH_2000), ts).cast("double") / F.lit(86_400.0)


def backup_size_forecast(sets: DataFrame) -> DataFrame:
    """Per database: a linear trend of full-backup size over time, read at the next expected full.

    The next full is expected one average full interval after the last one.
    With a single full, the forecast is its size.
    """
    fulls = distinct_copies(sets, "backup_sets").filter(
        (F.col("type") == "D")
        & F.col("database_name").isNotNull()
        & F.col("backup_finish_date").isNotNull()
        & F.col("backup_size").isNotNull()
    )
    fulls = fulls.withColumn("t", _days(F.col("backup_finish_date"))).withColumn("size", F.col("backup_size").cast("double"))
    g = fulls.groupBy(*DB).agg(
        F.count(F.lit(1)).alias("fulls"),
        F.min("t").alias("t0"),
        F.max("t").alias("t1"),
        F.max("backup_finish_date").alias("last_full_finish"),
        F.max_by("backup_size", F.struct("backup_finish_date", "backup_set_id")).alias("last_full_size"),
        F.regr_slope("size", "t").alias("slope"),
        F.regr_intercept("size", "t").alias("intercept"),
    )
    gap_days = F.when(F.col("fulls") > 1, (F.col("t1") - F.col("t0")) / (F.col("fulls") - 1))
    g = g.withColumn("gap_days", gap_days)
    t_next = F.col("t1") + F.col("gap_days")
    trend = F.col("intercept") + F.col("slope") * t_next
    forecast = F.when(F.col("slope").isNull(), F.col("last_full_size").cast("double")).otherwise(F.greatest(trend, F.lit(0.0)))
    next_full = F.when(
        F.col("gap_days").isNotNull(),
        F.timestamp_add("SECOND", (F.col("gap_days") * 86_400).cast("long"), F.col("last_full_finish")),
    )
    return g.select(
        *DB,
        F.col("fulls").cast("long"),
        "last_full_finish",
        F.col("last_full_size").cast("long"),
        next_full.alias("next_full_expected"),
        F.round(forecast).cast("long").alias("forecast_size"),
    )


def backup_duration_anomalies(sets: DataFrame) -> DataFrame:
    """Backups whose duration is unusual for their database, type and size.

    Per (database, type) log-duration is regressed on log-size; a backup is
    flagged when its residual's robust z-score (median and MAD of residuals)
    exceeds 3.5.  Where at least half of the residuals are equal, the
    mean deviation takes the place of the MAD, so a single outlier among equal
    durations is found.
    """
    s = distinct_copies(sets, "backup_sets").filter(
        F.col("database_name").isNotNull()
        & F.col("type").isNotNull()
        & F.col("backup_start_date").isNotNull()
        & F.col("backup_finish_date").isNotNull()
        & (F.col("backup_size") > 0)
    )
    dur = F.timestamp_diff("MICROSECOND", F.col("backup_start_date"), F.col("backup_finish_date")) / F.lit(1_000_000.0)
    s = s.withColumn("duration_s", dur).filter(F.col("duration_s") > 0)
    s = s.withColumn("ld", F.log(F.col("duration_s"))).withColumn("ls", F.log(F.col("backup_size").cast("double")))
    keys = [*DB, "type"]
    fit = s.groupBy(*keys).agg(
        F.coalesce(F.regr_slope("ld", "ls"), F.lit(0.0)).alias("b"),
        F.coalesce(F.regr_intercept("ld", "ls"), F.avg("ld")).alias("a"),
    )
    r = s.join(fit, keys).withColumn("resid", F.col("ld") - (F.col("a") + F.col("b") * F.col("ls")))
    med = r.groupBy(*keys).agg(F.percentile_approx("resid", 0.5, 10_000).alias("med"))
    r = r.join(med, keys).withColumn("dev", F.abs(F.col("resid") - F.col("med")))
    mad = r.groupBy(*keys).agg(F.percentile_approx("dev", 0.5, 10_000).alias("mad"), F.avg("dev").alias("mean_dev"))
    # Both scales estimate one standard deviation of normal residuals; below TINY, residuals are rounding.
    scale = F.when(F.col("mad") > TINY, F.col("mad") / 0.6745).otherwise(F.col("mean_dev") * 1.2533)
    r = r.join(mad, keys).withColumn("scale", scale).filter(F.col("scale") > TINY)
    z = (F.col("resid") - F.col("med")) / F.col("scale")
    r = r.withColumn("robust_z", z).filter(F.abs(F.col("robust_z")) > ANOMALY_Z)
    expected = F.exp(F.col("a") + F.col("b") * F.col("ls") + F.col("med"))
    return r.select(
        *keys,
        "backup_set_id",
        "duration_s",
        "backup_size",
        expected.alias("expected_duration_s"),
        "robust_z",
    )
