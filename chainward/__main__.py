"""Run one job from the command line or spark-submit.

    spark-submit --py-files chainward.zip -m chainward restore_chain /data/catalog --output /data/plans/today

Without ``--output`` the first rows are printed.  Jobs that write (purges,
exports, loads, streams) also write into a new folder under the session's
``spark.checkpoint.dir``, or into the one they are given.  Arguments that a job
takes besides its folder are options: see ``python -m chainward JOB --help``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import typing

from pyspark.sql import SparkSession

from chainward import jobs

PARSERS = {str: str, int: int, dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}


def job_options() -> dict[str, list[inspect.Parameter]]:
    """Every job taking (spark, folder), with its further, keyword-only parameters."""
    out = {}
    for name, fn in sorted(vars(jobs).items()):
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        parameters = list(inspect.signature(fn, eval_str=True).parameters.values())
        if [p.name for p in parameters[:2]] == ["spark", "base"] and all(p.kind is p.KEYWORD_ONLY for p in parameters[2:]):
            out[name] = parameters[2:]
    return out


def job_names() -> list[str]:
    return list(job_options())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chainward", description="Run a restore-planning or retention job.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    options = job_options()
    for name, parameters in options.items():
        command = commands.add_parser(name, description=getattr(jobs, name).__doc__)
        command.add_argument("folder", help="folder holding <table>.parquet for each table the job reads")
        command.add_argument("--output", help="write the result here as Parquet (must not exist)")
        command.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
        for p in parameters:
            kind = next(iter(typing.get_args(p.annotation)), p.annotation)
            required = p.default is p.empty
            command.add_argument(f"--{p.name.replace('_', '-')}", type=PARSERS[kind], required=required, default=None if required else p.default)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"chainward {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder, **{p.name: getattr(args, p.name) for p in options[args.job]})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
