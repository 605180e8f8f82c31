"""Resolve command-line paths to job inputs based on the job's parameter names."""

import argparse
import inspect
from collections.abc import Callable
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import Folder
from eventlens.sources.generated import tick_stream
from eventlens.sources.replay import replay_aligned
from eventlens.sources.tables import SCHEMAS, stream_parquet
from eventlens.sources.text import read_lines, stream_lines
from eventlens.sources.topics import Broker, KafkaBroker, StoredBroker
from eventlens.streaming.run import Run

KAFKA = "kafka://"
GENERATED = "generate:"

# Inputs that are read as static tables even in streaming jobs, mapped to their schema names.
SIDE_TABLES = {"driver_directory": "driver_directory", "rule_table": "pattern_rules"}

BROKER_HELP = (
    f"{KAFKA}HOST:PORT[?OPTION=VALUE&...], or a Parquet file or folder of messages"
)
HELP = {
    "lines": "text file or folder",
    "model": "folder that the model was saved under",
    "source": BROKER_HELP,
    "destination": BROKER_HELP,
    "rate_events": f"Parquet file or folder, or {GENERATED}N for N new ticks per micro-batch",
}


def is_streaming(job: Callable) -> bool:
    return "run" in inspect.signature(job).parameters


def add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    group = parser.add_argument_group("inputs")
    for name in input_names(job):
        help_text = (
            HELP.get(name)
            or f"Parquet file or folder: {SCHEMAS[SIDE_TABLES.get(name, name)]}"
        )
        group.add_argument(
            f"--{name.replace('_', '-')}", required=True, metavar="PATH", help=help_text
        )


def open_inputs(
    spark: SparkSession, args: argparse.Namespace, run: Run | None = None
) -> dict:
    """Return the job's inputs by parameter name: streaming if ``run`` is given, otherwise batch."""
    paths = {name: getattr(args, name) for name in input_names(args.function)}
    inputs = {name: _open(spark, name, path, run) for name, path in paths.items()}
    if num_batches := getattr(args, "replay", None):
        replay_inputs = {
            name: _open(spark, name, path, None)
            for name, path in paths.items()
            if name in SCHEMAS
            and name not in SIDE_TABLES
            and not path.startswith(GENERATED)
        }
        dfs = list(replay_inputs.values())
        order_col = "seq" if all("seq" in df.columns for df in dfs) else "arrived_at"
        inputs.update(
            zip(
                replay_inputs,
                replay_aligned(dfs, order_col, run, num_batches) if dfs else (),
            )
        )
    return inputs


def input_names(job: Callable) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    positional = (p.name for p in parameters if p.kind is not p.KEYWORD_ONLY)
    return [name for name in positional if name not in ("run", "output")]


def _open(
    spark: SparkSession, name: str, path: str, run: Run | None
) -> DataFrame | Broker | Folder:
    if name in ("source", "destination"):
        if path.startswith(KAFKA):
            servers, _, options = path.removeprefix(KAFKA).partition("?")
            return KafkaBroker(spark, servers, dict(parse_qsl(options)))
        return StoredBroker(Folder(spark, path))
    if name == "model":
        return Folder(spark, path)
    if name == "lines":
        return stream_lines(spark, path) if run else read_lines(spark, path)
    if name == "rate_events" and path.startswith(GENERATED):
        return tick_stream(spark, int(path.removeprefix(GENERATED)))

    schema = SCHEMAS[SIDE_TABLES.get(name, name)]
    if run is None or name in SIDE_TABLES:
        return spark.read.schema(schema).parquet(path)
    return stream_parquet(spark, path, schema)
