"""Restore statements rendered as data, and path rewrites for disaster recovery.

Statements are text rows; nothing here runs them.  Paths are quoted as
string literals and database names as identifiers, so names with blanks,
quotes or brackets still produce one valid statement each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainward.functions import quote_name, quote_string, replace_ignore_case
from chainward.operators.ordered import number_rows

# Sections of a restore script, in order.
SECTION_DATABASE, SECTION_LOG, SECTION_RECOVERY = 1, 2, 3


def rewrite_rules(rules: DataFrame) -> list[tuple[str | None, str, str]]:
    """Enabled rules as (server_name, find_text, replace_text) in application order.

    The rule table is configuration, not data; its rules become one literal array.
    """
    enabled = rules.filter(F.col("enabled") == F.lit(True))
    ordered = enabled.select("seq", "rule_id", "server_name", "find_text", "replace_text").orderBy("seq", "rule_id")
    return [(r["server_name"], r["find_text"], r["replace_text"]) for r in ordered.collect()]


def rewritten_path(path: Column, server: Column, rules: list[tuple[str | None, str, str]]) -> Column:
    """Apply rules one after another; a rule with a server applies only to that server's rows.

    The rules are folded over as an array, so the expression has one size for
    any number of them.
    """
    used = [F.struct(F.lit(s).cast("string").alias("server"), F.lit(f).alias("find"), F.lit(r).alias("text")) for s, f, r in rules if f]
    if not used:
        return path

    def apply(text: Column, rule: Column) -> Column:
        holds = rule["server"].isNull() | (rule["server"] == server)
        return F.when(holds, replace_ignore_case(text, rule["find"], rule["text"])).otherwise(text)

    return F.aggregate(F.array(*used), path, apply)


def rewrite_paths(plan: DataFrame, rules) -> DataFrame:
    """The plan with ``physical_file_name`` moved by rewrite rules, applied in order.

    ``rules`` is a rules table (rule_id, seq, server_name, find_text,
    replace_text, enabled) or a list of ``(find, replace)`` or
    ``(server_name, find, replace)`` pairs.
    """
    if isinstance(rules, DataFrame):
        compiled = rewrite_rules(rules)
    else:
        compiled = [(None, *r) if len(r) == 2 else tuple(r) for r in rules]
    return plan.withColumn("physical_file_name", rewritten_path(F.col("physical_file_name"), F.col("server_name"), compiled))


def _bak_suffix(path: Column) -> Column:
    return F.when(F.lower(F.right(path, F.lit(3))) == "bak", F.lit(" , REPLACE")).otherwise(F.lit(""))


def database_statement(name: Column, path: Column) -> Column:
    return F.concat(
        F.lit("restore database "), quote_name(name), F.lit(" from DISK = '"), quote_string(path), F.lit("' with NORECOVERY"), _bak_suffix(path)
    )


def log_statement(name: Column, path: Column) -> Column:
    return F.concat(F.lit("restore log "), quote_name(name), F.lit(" from DISK = '"), quote_string(path), F.lit("' with NORECOVERY"))


def recovery_line(name: Column) -> Column:
    return F.concat(F.lit("RESTORE DATABASE "), quote_name(name), F.lit(" WITH RECOVERY"))


def database_statements(plan: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One restore-with-norecovery statement per full or differential file of the plan."""
    keys = keys or []
    rows = plan.filter(F.col("restore_type") == "Database")
    return rows.select(*keys, "server_name", "database_name", "file_no", database_statement(F.col("database_name"), F.col("physical_file_name")).alias("statement"))


def log_statements(plan: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One restore-log statement per log file of the plan (one per stripe)."""
    keys = keys or []
    rows = plan.filter(F.col("restore_type") == "Log")
    return rows.select(*keys, "server_name", "database_name", "file_no", log_statement(F.col("database_name"), F.col("physical_file_name")).alias("statement"))


def recovery_statement(plan: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The bring-online statement, once per database that has a plan."""
    keys = keys or []
    dbs = plan.select(*keys, "server_name", "database_name").distinct()
    return dbs.select(*keys, "server_name", "database_name", recovery_line(F.col("database_name")).alias("statement"))


def restore_script(plan: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ordered statements per plan: database restores, log restores, then recovery.

    Within a section lines follow restore_order, then file_no.  ``keys`` are
    extra columns identifying a plan (e.g. a request id) beyond the database.
    A column ``log_option``, if there is one, is appended to log restores.
    """
    keys = keys or []
    group = [*keys, "server_name", "database_name"]
    option = F.coalesce("log_option", F.lit("")) if "log_option" in plan.columns else F.lit("")
    typed = plan.select(*group, "file_no", "restore_order", "restore_type", "physical_file_name", option.alias("log_option"))
    body = typed.filter(F.col("restore_type").isin("Database", "Log")).select(
        *group,
        F.when(F.col("restore_type") == "Database", F.lit(SECTION_DATABASE)).otherwise(F.lit(SECTION_LOG)).alias("section"),
        "restore_order",
        "file_no",
        F.when(
            F.col("restore_type") == "Database", database_statement(F.col("database_name"), F.col("physical_file_name"))
        ).otherwise(F.concat(log_statement(F.col("database_name"), F.col("physical_file_name")), "log_option")).alias("statement"),
    )
    tail = typed.select(*group).distinct().select(
        *group, F.lit(SECTION_RECOVERY).alias("section"), F.lit(0).alias("restore_order"), F.lit(0).alias("file_no"), recovery_line(F.col("database_name")).alias("statement")
    )
    lines = body.unionByName(tail)
    order = [F.col(c).asc_nulls_first() for c in ("section", "restore_order", "file_no")]
    numbered = number_rows(lines, group, order, {"line_no": []})
    return numbered.select(*group, F.col("line_no").cast("int").alias("line_no"), "statement")
