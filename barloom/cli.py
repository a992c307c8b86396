"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import InputError
from barloom.plans import (
    backtests,
    exploration,
    ingest,
    nightly,
    panel,
    pooled,
    preprocess,
    publish,
    scoring,
    training,
)
from barloom.queries.catalog import QUERIES
from barloom.session import build_session
from barloom.sources.tables import write_table
from barloom.streaming.daily_bars import stream_daily_bars
from barloom.streaming.forecast_metrics import stream_forecast_metrics
from barloom.streaming.indicators import stream_indicators
from barloom.streaming.ingest import stream_ingest


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query on a data directory and write its result."""
    if name not in QUERIES:
        raise InputError(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return write_table(QUERIES[name](spark, data_dir), output)


JOBS = (
    ingest.ingest_daily_bars,
    ingest.backfill_bars,
    ingest.import_bars,
    ingest.merge_revised_bars,
    ingest.adjust_bar_history,
    ingest.load_bar_files,
    ingest.bars_from_trades,
    publish.filter_top_symbols,
    publish.export_by_symbol,
    publish.audit_coverage,
    publish.audit_store,
    publish.reconcile_tables,
    panel.build_panel,
    panel.refresh_panel,
    panel.trades_to_indicators,
    exploration.explore_panel,
    preprocess.preprocess_panel,
    preprocess.feature_table_forecast,
    training.train_symbol_models,
    training.validation_history,
    training.evaluate_symbol_models,
    training.forest_forecast,
    training.refresh_model_store,
    pooled.pooled_forest_forecast,
    pooled.pooled_linear_training,
    backtests.walk_forward_forecast,
    backtests.holdout_forecast,
    backtests.multi_day_forecast,
    backtests.walk_forward_attention,
    backtests.hyperparameter_sweep,
    scoring.score_saved_networks,
    scoring.forecast_next_close,
    scoring.publish_leaderboard,
    scoring.combine_feature_saliency,
    scoring.combine_time_saliency,
    scoring.compare_saliency,
    nightly.nightly_run,
    stream_ingest,
    stream_daily_bars,
    stream_indicators,
    stream_forecast_metrics,
    query,
)

_TYPE_CONVERTERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    annotation = parameter.annotation
    type_args = typing.get_args(parameter.annotation)
    if annotation is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is typing.Literal:
        return options | {"choices": type_args}
    for arg_type, converter in _TYPE_CONVERTERS.items():
        if arg_type in (annotation, *type_args):
            return options | {"type": converter}
    return options | {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"}


def _add_job_subcommand(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **_build_argument_options(parameter),
        )
    subparser.add_argument(
        "--show", type=int, metavar="N", help="print N rows of every result"
    )
    subparser.set_defaults(job=job)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, which defaults to the market time series jobs."""
    parser = argparse.ArgumentParser("barloom", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_job_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    """Run a job and return the exit code: 0 on success, 2 on invalid input."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        result = job(build_session(f"barloom {job.__name__}"), **options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    if rows_to_show:
        for name, df in (
            result if isinstance(result, dict) else {"result": result}
        ).items():
            print(name)
            df.show(rows_to_show)
    return 0
