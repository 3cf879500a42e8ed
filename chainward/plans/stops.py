"""Restore plans that end at a chosen point: an LSN, or a moment on the clock.

A plan may only use a full and a differential that were complete by the stop,
and it ends with the first log backup that covers the stop; the restore of that
log is told where to halt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainward.functions import device_label, restore_type
from chainward.operators import script as S
from chainward.operators.chain import (
    STAGE_FIRST_LOG,
    STAGE_LOG_CHAIN,
    Chains,
    choose_differentials,
    choose_latest_fulls,
    full_candidates,
    number_files,
)
from chainward.operators.loggraph import CHAIN_KEY, DB
from chainward.plans.requests import named_databases
from chainward.plans.restore import RestorePlanner
from chainward.session import materialize

STOP = ["stop_lsn", "stop_time"]
LOG_FACTS = ("first_lsn", "last_lsn", "backup_start_date")


def complete_by_stop() -> Column:
    """Whether a set was finished at the stop; an LSN counts before a time."""
    by_lsn = F.col("last_lsn") <= F.col("stop_lsn")
    return F.when(F.col("stop_lsn").isNotNull(), by_lsn).otherwise(F.col("backup_finish_date") <= F.col("stop_time"))


def covers_stop() -> Column:
    """Whether a log backup holds the stop."""
    by_lsn = F.col("stop_lsn").between(F.col("first_lsn"), F.col("last_lsn"))
    return F.when(F.col("stop_lsn").isNotNull(), by_lsn).otherwise(F.col("backup_start_date") >= F.col("stop_time"))


def stop_clause() -> Column:
    """The part of a restore-log statement that halts at the stop."""
    time = F.replace(F.substring(F.col("stop_time").cast("string"), 1, 23), F.lit(" "), F.lit("T"))
    by_lsn = F.concat(F.lit(", STOPATMARK = 'lsn:"), F.col("stop_lsn").cast("string"), F.lit("'"))
    return F.when(F.col("stop_lsn").isNotNull(), by_lsn).otherwise(F.concat(F.lit(", STOPAT = '"), time, F.lit("'")))


def restore_to_stops(sets: DataFrame, media: DataFrame, requests: DataFrame, stops: DataFrame) -> dict[str, DataFrame]:
    """Plans, scripts and refusals of requests with a stop.

    ``plan`` has one row per file, numbered within its request, with
    ``covers_stop`` true for the last log set; ``script`` its statements;
    ``refused`` the stops without a plan and the reason: unknown_request,
    no_stop, unknown_database, no_full (none complete by the stop) or
    not_covered (the chain of logs does not reach the stop).
    """
    asked = stops.join(requests.select("request_id", *DB, "max_full_date", F.lit(True).alias("_known")), "request_id", "left")
    found = materialize(named_databases(sets, asked).withColumnRenamed("request_id", "chain"))
    planner = RestorePlanner(sets, media, found.filter("database_name IS NOT NULL"))
    points = found.select("chain", *STOP)
    bound = F.col("max_full_date").isNull() | (F.to_date("backup_start_date") <= F.col("max_full_date"))
    fulls = choose_latest_fulls(full_candidates(planner.esets).join(found, DB).filter(bound & complete_by_stop()))
    diffs = choose_differentials(planner.esets, fulls.join(points, "chain"), complete_by_stop())
    chains = Chains(planner.esets, media, fulls, many_per_database=True, diffs=diffs, carry=LOG_FACTS)

    place = F.struct("stage", "log_level", "backup_set_id")
    first = chains.first_logs.withColumnRenamed("first_log_set_id", "backup_set_id").join(planner.esets.select("backup_set_id", *LOG_FACTS), "backup_set_id")
    logs = first.withColumns({"stage": F.lit(STAGE_FIRST_LOG), "log_level": F.lit(0)}).unionByName(
        chains.log_levels.withColumn("stage", F.lit(STAGE_LOG_CHAIN)), allowMissingColumns=True
    )
    last = materialize(logs.join(points, "chain").filter(covers_stop()).groupBy("chain").agg(F.min(place).alias("_last")))
    kept = chains.plan_sets().join(last, "chain").filter(place <= F.col("_last")).withColumn("covers_stop", place == F.col("_last")).drop("_last")
    numbered = number_files(chains.files_of(kept))
    plan = materialize(
        numbered.select(
            F.col("chain").alias("request_id"),
            *DB,
            "file_no",
            "restore_order",
            restore_type("type").alias("restore_type"),
            device_label("device_type").alias("device_type"),
            F.col("physical_device_name").alias("physical_file_name"),
            "backup_set_id",
            "covers_stop",
        )
    )
    clauses = points.select(F.col("chain").alias("request_id"), stop_clause().alias("_clause"))
    halted = plan.join(clauses, "request_id").withColumn("log_option", F.when(F.col("covers_stop"), F.col("_clause"))).drop("_clause")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_request")
        .when(F.col("stop_lsn").isNull() & F.col("stop_time").isNull(), "no_stop")
        .when(F.col("database_name").isNull(), "unknown_database")
        .when(F.col("full_set_id").isNull(), "no_full")
        .otherwise("not_covered")
    )
    without = found.join(last, "chain", "left_anti").join(chains.fulls.select("chain", "full_set_id"), "chain", "left")
    refused = without.select(F.col("chain").alias("request_id"), *STOP, reason.alias("reason"))
    return {"plan": plan, "script": S.restore_script(halted, ["request_id"]), "refused": refused}
