"""Command-line interface for running jobs."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from lacuna.jobs import Job, discover_jobs
from lacuna.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List or describe jobs, or run one and show or save its result. ``jobs`` defaults to the graph jobs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = jobs or discover_jobs()
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(
            f"there is no job called {args.job}; the command 'list' shows all jobs"
        )
    job = jobs[args.job]
    defaults = inspect.getfullargspec(job).kwonlydefaults or {}
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *(f"{name}={json.dumps(value)}" for name, value in defaults.items()),
            sep="\n",
        )
        return

    options = dict(args.option)
    if unknown := sorted(options.keys() - defaults):
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it takes: {', '.join(defaults) or 'none'}"
        )

    result = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lacuna", description="Measure what a knowledge graph is missing."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "describe", help="explain a job and show its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="folder that holds the input tables")
    run_parser.add_argument(
        "-o",
        "--option",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="keyword argument of the job; write numbers, booleans and lists as JSON",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    run_parser.add_argument(
        "--rows", type=int, default=40, help="rows to show when the result is not saved"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
