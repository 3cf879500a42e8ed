"""Restore scripts for the whole fleet, optionally from disaster-recovery paths, and their export as files."""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainward.operators import script as S
from chainward.plans.restore import restore_chain
from chainward.session import checkpoint_dir, materialize

DB = ["server_name", "database_name"]


def restore_script(sets: DataFrame, media: DataFrame) -> DataFrame:
    """For every database with a plan: its restore statements, numbered by line_no."""
    return S.restore_script(restore_chain(sets, media))


def database_statements(sets: DataFrame, media: DataFrame) -> DataFrame:
    return S.database_statements(restore_chain(sets, media))


def log_statements(sets: DataFrame, media: DataFrame) -> DataFrame:
    return S.log_statements(restore_chain(sets, media))


def recovery_statement(sets: DataFrame, media: DataFrame) -> DataFrame:
    return S.recovery_statement(restore_chain(sets, media))


def restore_chain_rewritten(sets: DataFrame, media: DataFrame, rules: DataFrame) -> DataFrame:
    """Fleet restore plans with paths moved by the enabled rewrite rules."""
    return S.rewrite_paths(restore_chain(sets, media), rules)


def restore_script_rewritten(sets: DataFrame, media: DataFrame, rules: DataFrame) -> DataFrame:
    """Restore scripts that read every file from its rewritten location."""
    return S.restore_script(restore_chain_rewritten(sets, media, rules))


def script_file_name(server: F.Column, database: F.Column) -> F.Column:
    """A file name unique per (server, database), exact even for names differing only in case.

    A readable, file-system-safe prefix is followed by the SHA-256 of the
    exact names, so two databases never share a file.
    """
    readable = F.substring(F.regexp_replace(F.concat_ws("_", server, database), r"[^A-Za-z0-9_.-]", "_"), 1, 60)
    digest = F.sha2(F.concat(F.coalesce(server, F.lit("")), F.lit("\u0000"), F.coalesce(database, F.lit(""))), 256)
    return F.concat(readable, F.lit("-"), digest, F.lit(".sql"))


def _file_system(folder: str):
    """The file system and path of ``folder`` (a local path or a URI pyarrow can open)."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _file_writer(out_dir: str):
    def write(batches):
        fsys, root = _file_system(out_dir)
        done = []
        current = None
        stream = None
        tmp = None
        count = 0

        def finish():
            stream.close()
            fsys.move(tmp, f"{root}/{current[2]}")
            done.append((*current, count))

        try:
            for pdf in batches:
                for server, database, name, statement in zip(
                    pdf["server_name"].tolist(), pdf["database_name"].tolist(), pdf["file_name"].tolist(), pdf["statement"].tolist()
                ):
                    if current is None or name != current[2]:
                        if stream is not None:
                            finish()
                            stream = None
                        current = (server, database, name)
                        count = 0
                        tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
                        stream = fsys.open_output_stream(tmp)
                    stream.write((statement + "\n").encode("utf-8"))
                    count += 1
            if stream is not None:
                finish()
                stream = None
        finally:
            if stream is not None:
                stream.close()
                fsys.delete_file(tmp)
        yield pd.DataFrame(done, columns=["server_name", "database_name", "file_name", "lines"])

    return write


FILES_SCHEMA = T.StructType(
    [
        T.StructField("server_name", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("lines", T.IntegerType()),
    ]
)


def write_script_files(script: DataFrame, out_dir: str) -> DataFrame:
    """Write each database's script lines, in line_no order, to its own UTF-8 file in ``out_dir``.

    All lines of one file are routed to one task and streamed in order (never
    held in memory), so a retried task simply rewrites its files; each file
    appears by a rename once complete.  ``out_dir`` is a local path or any URI
    pyarrow's file systems open (HDFS, S3, ...); it must not exist yet, so
    nothing is overwritten.  Returns (server_name, database_name, lines, file_name).
    """
    fsys, root = _file_system(out_dir)
    if fsys.get_file_info(root).type.name != "NotFound":
        raise FileExistsError(out_dir)
    fsys.create_dir(root)
    named = script.withColumn("file_name", script_file_name(F.col("server_name"), F.col("database_name")))
    routed = named.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    written = routed.select(*DB, "file_name", "statement").mapInPandas(_file_writer(out_dir), FILES_SCHEMA)
    return materialize(written).select(*DB, "lines", "file_name")


def restore_script_files(sets: DataFrame, media: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Export every database's restore script as its own text file; returns one row per file."""
    spark = sets.sparkSession
    target = out_dir or os.path.join(checkpoint_dir(spark), f"restore-scripts-{uuid.uuid4().hex}")
    return write_script_files(restore_script(sets, media), target)


OUTPUT_PLAN, OUTPUT_SCRIPT, OUTPUT_BOTH = 1, 2, 3


def restore_report_for(
    sets: DataFrame,
    media: DataFrame,
    output: int = OUTPUT_PLAN,
    databases: DataFrame | None = None,
    max_full_date=None,
    rewrites=None,
) -> dict[str, DataFrame]:
    """Plan (1), script (2) or both (3) for the chosen databases, paths rewritten if asked.

    Any other output mode raises ``ValueError`` instead of returning nothing.
    """
    if output not in (OUTPUT_PLAN, OUTPUT_SCRIPT, OUTPUT_BOTH):
        raise ValueError(f"output must be 1 (plan), 2 (script) or 3 (both), not {output!r}")
    plan = restore_chain(sets, media, max_full_date, databases)
    if rewrites is not None:
        plan = S.rewrite_paths(plan, rewrites)
    if output == OUTPUT_BOTH:
        plan = materialize(plan)
    out = {}
    if output in (OUTPUT_PLAN, OUTPUT_BOTH):
        out["plan"] = plan
    if output in (OUTPUT_SCRIPT, OUTPUT_BOTH):
        out["script"] = S.restore_script(plan)
    return out
