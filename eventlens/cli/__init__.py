"""Command-line interface: ``eventlens run JOB ...`` and ``eventlens query NAME DATA_DIR``."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens.cli import inputs, options
from eventlens.folders import Folder, scratch_folder
from eventlens.functions.records import format_tuple
from eventlens.plans.index import JOBS, all_queries
from eventlens.session import get_session
from eventlens.sinks.console import print_lines
from eventlens.streaming.restarts import run_with_restarts
from eventlens.streaming.run import OUTPUT, Run


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    for option in ("resume", "follow", "show"):
        if getattr(args, option, None) and not args.output:
            parser.error(f"--{option} needs --output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventlens").setLevel(logging.INFO)
    args.command(get_session(), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "eventlens",
        description="Event analytics on Spark. @FILE stands for the arguments in that file.",
        fromfile_prefix_chars="@",
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a job on inputs and options of your choice"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = _add_command(job_subparsers, job)
        inputs.add_arguments(subparser, job)
        options.add_arguments(subparser, job)
        if inputs.is_streaming(job):
            _add_streaming_arguments(subparser)
        subparser.set_defaults(
            command=_run_stream if inputs.is_streaming(job) else _run_batch
        )

    query_parser = subparsers.add_parser(
        "query", help="run a job with its defaults over a data folder"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for function in all_queries().values():
        subparser = _add_command(query_subparsers, function)
        subparser.add_argument(
            "data_dir", help="folder with one NAME.parquet per table"
        )
        subparser.set_defaults(command=_run_query)
    return parser


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    doc = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        function.__name__, help=doc.splitlines()[0], description=doc
    )
    subparser.add_argument(
        "--output", metavar="ROOT", help="folder for results; default: print them"
    )
    subparser.set_defaults(function=function)
    return subparser


def _add_streaming_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "running", "By default the input is processed and ended."
    )
    group.add_argument(
        "--resume", action="store_true", help="continue the newest run under ROOT"
    )
    mode = group.add_mutually_exclusive_group()
    mode.add_argument(
        "--catch-up", action="store_true", help="stop, but expect more input later"
    )
    mode.add_argument(
        "--follow", action="store_true", help="keep running as input arrives"
    )
    mode.add_argument(
        "--show",
        nargs="?",
        const=OUTPUT,
        metavar="SIDE_OUTPUT",
        help="only print what the newest run has committed",
    )
    group.add_argument(
        "--every", metavar="DURATION", help="micro-batch interval with --follow"
    )
    group.add_argument(
        "--restarts", type=int, default=3, help="after a failure (default: 3)"
    )
    group.add_argument("--restart-delay", default="5 seconds", metavar="DURATION")
    group.add_argument(
        "--replay",
        type=int,
        metavar="BATCHES",
        help="deliver stored tables in arrival order",
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    expects_more_input = args.catch_up or args.follow
    if args.resume or args.show:
        run = Run.latest(spark, args.output)
    elif expects_more_input or args.replay:
        run = Run.fresh(spark, args.output)
    else:
        run = Run.one_pass(spark, args.output)
    job = args.function(
        **inputs.open_inputs(spark, args, run), run=run, **options.values(args)
    )
    if args.show:
        _print(job.result(args.show))
        return
    trigger_interval = (args.every or job.every) if args.follow else None
    run_with_restarts(job, args.restarts, args.restart_delay, trigger_interval)
    if not expects_more_input:
        job.finish()
    if not args.output:
        _print(job.result())


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = inputs.open_inputs(spark, args) | options.values(args)
    if "output" not in inspect.signature(args.function).parameters:
        _write_or_print(args.function(**job_kwargs), args.output)
    elif args.output:
        args.function(**job_kwargs, output=Folder(spark, args.output))
    else:
        _print(args.function(**job_kwargs, output=scratch_folder(spark)))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_print(args.function(spark, args.data_dir), args.output)


def _write_or_print(df: DataFrame, output_root: str | None) -> None:
    if output_root:
        df.write.parquet(Run.fresh(df.sparkSession, output_root).output().path)
    else:
        _print(df)


def _print(df: DataFrame) -> None:
    print_lines(df.select(format_tuple(*df.columns)))
