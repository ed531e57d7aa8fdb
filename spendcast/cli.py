"""Command-line interface. Each job is a subcommand whose arguments come from its signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from spendcast.jobs import (
    dashboard,
    end_to_end,
    exploration,
    features,
    layers,
    message_log,
    open_formats,
    publishing,
    streams,
    training,
)
from spendcast.plans.catalogue import discover_queries, run_query
from spendcast.session import build_session
from spendcast.sources.topics import TOPIC_FORMATS, Topic
from spendcast.streaming.runner import StreamOptions
from spendcast.streaming.state import UNBOUNDED_LATENESS

JOBS = (
    end_to_end.run_everything,
    publishing.load_exports,
    publishing.publish_exports,
    publishing.republish_events,
    streams.stream_layers,
    streams.ingest_bronze,
    streams.clean_silver,
    streams.monitor_quality,
    streams.track_activity,
    streams.score_stream,
    layers.quarantine_messages,
    message_log.log_messages,
    layers.backfill_silver,
    layers.backfill_then_stream,
    open_formats.layers_in_format,
    layers.archive_loads,
    layers.merge_loads,
    layers.upsert_hourly_counts,
    layers.build_daily_revenue,
    layers.build_top_products,
    exploration.write_eda_report,
    exploration.summarize_active_users,
    features.build_feature_table,
    features.refresh_feature_table,
    features.features_from_topic,
    training.train_and_compare,
    training.score_customers,
    training.score_with_run,
    training.forecast,
    training.backtest,
    training.log_scored_runs,
    dashboard.export_comparison,
    dashboard.refresh_dashboard,
    run_query,
)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list-queries":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendcast").setLevel(logging.INFO)
    job_kwargs = {
        param.name: _get_argument_value(param, args)
        for param in _get_cli_parameters(args.job)
    }
    try:
        result = args.job(build_session(f"spendcast {args.command}"), **job_kwargs)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if isinstance(result, DataFrame):
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="spendcast", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            _add_argument(parameter, subparser)
    subparsers.add_parser("list-queries", help="List what run-query can run.")
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration like ``30s``, ``10m``, ``6h`` or ``7d``; ``any`` is unbounded lateness."""
    if text == "any":
        return UNBOUNDED_LATENESS
    if match := re.fullmatch(r"(\d+)([smhd])", text):
        return timedelta(**{_UNITS[match[2]]: int(match[1])})
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a duration like 30s, 10m, 6h, 7d or any"
    )


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    _session, *parameters = inspect.signature(job).parameters.values()
    return parameters


def _add_argument(
    parameter: inspect.Parameter, subparser: argparse.ArgumentParser
) -> None:
    if parameter.annotation is Topic:
        subparser.add_argument("topic", help="a folder, or the name of a Kafka topic")
        subparser.add_argument("--topic-format", choices=TOPIC_FORMATS, default="text")
        subparser.add_argument(
            "--topic-option",
            type=setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    elif parameter.annotation is StreamOptions:
        subparser.add_argument(
            "--every", type=duration, help="keep running, and poll this often"
        )
        subparser.add_argument("--state-partitions", type=int)
    elif parameter.annotation == open_formats.Options:
        option = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            option, type=setting, action="append", metavar="KEY=VALUE"
        )
    elif parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=parameter.annotation)
    else:
        converters = {
            timedelta: duration,
            int | None: int,
            datetime | None: datetime.fromisoformat,
        }
        converter = converters.get(parameter.annotation)
        default_label = (
            "any" if parameter.default == UNBOUNDED_LATENESS else parameter.default
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=converter or parameter.annotation,
            default=parameter.default,
            help=f"default: {default_label}",
        )


def _get_argument_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is Topic:
        return Topic(args.topic, args.topic_format, dict(args.topic_option))
    if parameter.annotation is StreamOptions:
        return StreamOptions(args.every, args.state_partitions)
    return getattr(args, parameter.name)
