"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import (
    adapt,
    backtest,
    evaluate,
    explore,
    ingest,
    linear,
    prepare,
    release,
    score,
    tables,
    train,
)
from fareloom.plans.catalog import run_query
from fareloom.session import create_session
from fareloom.streaming import errors, learning, registry, trips
from fareloom.streaming.ingest import ingest_arriving_files

COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "check-files": ingest.check_files,
    "merge": ingest.merge_files,
    "validate": ingest.validate_trips,
    "explore": explore.explore_files,
    "split": prepare.split_trips,
    "build-dictionaries": prepare.build_dictionaries,
    "build-features": prepare.build_features,
    "fit-line": linear.fit_line,
    "score-line": linear.score_points,
    "fit-baseline": linear.fit_baseline,
    "train": train.train_from_files,
    "train-in-sample": train.train_in_sample,
    "train-table": train.train_on_table,
    "train-minibatch": train.train_in_minibatches,
    "tune": train.tune_rate,
    "backtest": backtest.backtest,
    "fine-tune": adapt.fine_tune,
    "refresh-statistics": adapt.refresh_statistics,
    "score": score.score_trips,
    "score-alias": score.score_by_alias,
    "score-uri": score.score_by_uri,
    "score-packed": score.score_packed,
    "log-evaluations": evaluate.log_evaluations,
    "release": release.register_and_promote,
    "retrain": release.retrain_and_release,
    "register": release.register_versions,
    "promote": release.promote_challengers,
    "set-aliases": release.set_aliases,
    "move-alias": release.move_alias,
    "move-aliases": release.move_aliases,
    "describe-models": release.describe_models,
    "describe-versions": release.describe_versions,
    "stream-ingest": ingest_arriving_files,
    "stream-score": trips.score_arriving_trips,
    "stream-hourly-fares": trips.track_hourly_fares,
    "stream-fare-lines": trips.track_fare_lines,
    "stream-errors": errors.track_prediction_errors,
    "stream-metrics": registry.track_run_metrics,
    "stream-aliases": registry.track_aliases,
    "stream-learn": learning.update_champion,
    "query": run_query,
    "show": tables.show_table,
    "export": tables.export_table,
    "compact": tables.compact_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    run(
        create_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        ),
        args,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then show the first result rows or wait for the streaming query to terminate."""
    job, arg_values = COMMANDS[args.command], vars(args)
    job_kwargs = {}
    for name, param_type, _ in _get_job_parameters(job):
        if dataclasses.is_dataclass(param_type):
            job_kwargs[name] = param_type(
                **{f.name: arg_values[f.name] for f in dataclasses.fields(param_type)}
            )
        else:
            job_kwargs[name] = arg_values[name]
    result = job(spark, **job_kwargs)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=40)
    else:
        result.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareloom", description="Taxi-fare modelling on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not that of the Spark configuration"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            command,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, *parameter)
    return parser


def _get_job_parameters(job: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each job parameter after the Spark session."""
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        yield parameter.name, type_hints[parameter.name], parameter.default


def _add_options(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if dataclasses.is_dataclass(param_type):
        for field_name, field_type in get_type_hints(param_type).items():
            _add_options(parser, field_name, field_type, getattr(default, field_name))
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=_get_option_parser(param_type), required=True)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        default_text = (
            ",".join(map(str, default)) if isinstance(default, tuple) else default
        )
        parser.add_argument(
            flag,
            type=_get_option_parser(param_type),
            default=default,
            help=f"default: {default_text}",
        )


def _get_option_parser(param_type: type) -> Callable[[str], object]:
    """Return the parser for an option's value. ``T | None`` is parsed as ``T``, and tuples are comma-separated."""
    if get_origin(param_type) is UnionType:
        return _get_option_parser(get_args(param_type)[0])
    if get_origin(param_type) is tuple:
        return lambda text: tuple(map(get_args(param_type)[0], text.split(",")))
    return param_type
