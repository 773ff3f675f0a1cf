"""Command-line interface for listing jobs and running them on a directory of input tables."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from gridtally import catalog
from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.session import build_session, scratch_space, build_local_settings
from gridtally.sources.outputs import Output, OutputFolder

EXIT_CHECKS_FAILED = 1


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, catalog.Job] | None = None
) -> int:
    """Run the CLI and return the exit code, which is 1 if failed checks block a job's output."""
    options = _build_parser(jobs or catalog.jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.command(options)


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in sorted(options.jobs.items()):
        print(f"{name:32}{catalog.get_job_description(job)}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = options.jobs[options.job]
    rules = (
        Rules.from_toml(options.rules.read_text(encoding="utf-8"))
        if options.rules
        else DEFAULT_RULES
    )
    spark = build_session(
        f"gridtally {options.job}",
        build_local_settings(options.cores) if options.cores else None,
    )
    folder = OutputFolder.of(spark, options.out, options.job)
    optional_args = {"out_dir": folder.location.path, "rules": rules}
    with scratch_space(spark):
        result = job(
            spark,
            options.data,
            **{
                name: optional_args[name]
                for name in optional_args.keys() & catalog.parameters(job)
            },
        )
        folder.write(Output("result", result, options.format)).show(
            options.show, truncate=60
        )
    return EXIT_CHECKS_FAILED if folder.failed_checks else 0


def _build_parser(jobs: Mapping[str, catalog.Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridtally", description="Run Spark jobs on a folder of tables."
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job and store its result")
    run_parser.add_argument(
        "job", choices=sorted(jobs), metavar="JOB", help="a name that 'list' shows"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--out",
        help="the output folder (default: a new one under spark.checkpoint.dir)",
    )
    run_parser.add_argument(
        "--rules", type=Path, help="a TOML file with business settings"
    )
    run_parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, rather than on a cluster",
    )
    run_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the format of the result",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    run_parser.set_defaults(command=_run_job)
    return parser
