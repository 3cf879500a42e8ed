"""Serve restore requests: one plan per request, scripts for those that ask, rejections for bad modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainward.functions import trimmed_name
from chainward.operators.chain import choose_latest_fulls, full_candidates, plan_columns
from chainward.operators.loggraph import DB
from chainward.operators.script import restore_script
from chainward.plans.restore import RestorePlanner
from chainward.session import materialize
from chainward.sources import distinct_copies

VALID_MODES = (1, 2, 3)
PLAN_MODES = (1, 3)
SCRIPT_MODES = (2, 3)


def named_databases(sets: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (request_id, server_name, database_name, ...) with the catalog's spelling of the database, NULL if it has none.

    The database is the one named exactly as asked; failing that, the one with
    the shortest name that differs only in trailing blanks.
    """
    known = sets.select(*DB).filter("database_name IS NOT NULL").distinct().select(F.col("server_name").alias("_server"), F.col("database_name").alias("_name"))
    same = (F.col("server_name") == F.col("_server")) & (trimmed_name("database_name") == trimmed_name("_name"))
    rank = F.struct((F.col("database_name") != F.col("_name")).alias("differs"), F.length("_name").alias("length"), F.col("_name").alias("name"))
    best = asked.select("request_id", *DB).join(known, same).groupBy("request_id").agg(F.min(rank).alias("_best"))
    return asked.join(best, "request_id", "left").withColumn("database_name", F.col("_best.name")).drop("_best")


def _request_fulls(planner: RestorePlanner, asked: DataFrame) -> DataFrame:
    """Per request, the latest eligible full of its database under the request's own bound."""
    bound = F.col("max_full_date").isNull() | (F.to_date("backup_start_date") <= F.col("max_full_date"))
    r = asked.select(F.col("request_id").alias("chain"), *DB, "max_full_date")
    return choose_latest_fulls(full_candidates(planner.esets).join(r, DB).filter(bound))


def requested_plans(sets: DataFrame, media: DataFrame, requests: DataFrame) -> DataFrame:
    """One restore plan per request row, keyed by request_id; file_no counts within the request."""
    asked = materialize(named_databases(sets, requests).filter("database_name IS NOT NULL"))
    planner = RestorePlanner(sets, media, asked)
    assembled = planner.chains(_request_fulls(planner, asked), many_per_database=True).assembled()
    return plan_columns(assembled.withColumnRenamed("chain", "request_id"), ["request_id"])


def restore_chain_requested(sets: DataFrame, media: DataFrame, requests: DataFrame) -> DataFrame:
    """Restore plans for the databases named in restore requests, each with its own date bound."""
    return requested_plans(sets, media, requests)


def request_validation(sets: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of each request: invalid_mode, unknown_database, duplicate or ok (first that holds)."""
    known = (
        distinct_copies(sets, "backup_sets")
        .select(F.col("server_name").alias("k_server"), trimmed_name("database_name").alias("k_db"))
        .filter(F.col("k_db").isNotNull())
        .distinct()
    )
    r = requests.join(
        known,
        (requests["server_name"] == known["k_server"]) & (trimmed_name(requests["database_name"]) == known["k_db"]),
        "left",
    )
    r = r.withColumn("_known", F.col("k_server").isNotNull()).drop("k_server", "k_db").dropDuplicates(["request_id"])
    first = F.min("request_id").over(Window.partitionBy("server_name", "database_name", "max_full_date", "output_mode"))
    r = r.withColumn("_first", first)
    status = (
        F.when(F.col("output_mode").isNull() | ~F.col("output_mode").isin(*VALID_MODES), F.lit("invalid_mode"))
        .when(~F.col("_known"), F.lit("unknown_database"))
        .when(F.col("_first") < F.col("request_id"), F.lit("duplicate"))
        .otherwise(F.lit("ok"))
    )
    return r.select("request_id", status.alias("status"))


def restore_report(sets: DataFrame, media: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Plan rows (modes 1, 3), script lines (modes 2, 3) and rejected requests with a reason.

    The plans are written once, so a request asking for both reads them once.
    """
    valid = requests.filter(F.col("output_mode").isin(*VALID_MODES))
    rejected = requests.filter(F.col("output_mode").isNull() | ~F.col("output_mode").isin(*VALID_MODES)).select(
        "request_id", "server_name", "database_name", "output_mode", F.lit("invalid output_mode").alias("reason")
    )
    plans = materialize(requested_plans(sets, media, valid))
    modes = valid.select("request_id", "output_mode")
    plan_rows = plans.join(modes.filter(F.col("output_mode").isin(*PLAN_MODES)).select("request_id"), "request_id", "left_semi")
    scripted = plans.join(modes.filter(F.col("output_mode").isin(*SCRIPT_MODES)).select("request_id"), "request_id", "left_semi")
    script = restore_script(scripted, keys=["request_id"])
    return {"plan": plan_rows, "script": script, "rejected": rejected}


def write_restore_report(report: dict[str, DataFrame], out_dir: str) -> None:
    """Write the plan, script and rejected requests as parquet tables under ``out_dir``."""
    report["plan"].write.mode("errorifexists").parquet(f"{out_dir}/plan")
    report["script"].write.mode("errorifexists").parquet(f"{out_dir}/script")
    report["rejected"].write.mode("errorifexists").parquet(f"{out_dir}/rejected")
