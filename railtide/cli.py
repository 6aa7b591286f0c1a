"""Command-line interface for batch jobs, named queries and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from railtide.plans import (
    calendars,
    clusters,
    demand,
    evaluation,
    features,
    forecasts,
    loading,
    maintenance,
    reports,
    streams,
    training,
    trends,
)
from railtide.session import build_session
from railtide.sources.tables import write_table
from railtide.streaming.accuracy import AccuracyMonitor
from railtide.streaming.alerts import DemandAlerts
from railtide.streaming.closing import ClosedDays
from railtide.streaming.history import LiveFeatures, LiveScoring
from railtide.streaming.ingest import FileIngest, ReadingIngest
from railtide.streaming.outages import OutageTracker
from railtide.streaming.totals import DailyLineTotals, HourlyLineTotals

PLANS = (
    *(loading, reports, calendars, features, forecasts, trends, training),
    *(evaluation, clusters, demand, maintenance, streams),
)

LIVE_JOBS = {
    "readings": ReadingIngest,
    "files": FileIngest,
    "hourly-totals": HourlyLineTotals,
    "daily-totals": DailyLineTotals,
    "closed-days": ClosedDays,
    "alerts": DemandAlerts,
    "outages": OutageTracker,
    "features": LiveFeatures,
    "accuracy": AccuracyMonitor,
    "scoring": LiveScoring,
}


def named_queries() -> dict[str, Callable]:
    """Return the public functions in the plan modules whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in PLANS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_option(options: dict, name: str, option_type: str):
    if name not in options:
        raise ValueError(
            f"there is no {option_type} called {name!r}; choose from {', '.join(options)}"
        )
    return options[name]


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and write the result as Parquet, or show its first rows."""
    result_df = _get_option(named_queries(), name, "query")(spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show(truncate=False)


def run_live_job(
    spark: SparkSession,
    name: str,
    inbox: str,
    store: str,
    every: str | None = None,
    files_per_batch: int = 10_000,
    model: str | None = None,
) -> None:
    """Run a streaming job that updates the tables in a store from files arriving in <inbox>/<feed name>.

    With --every (a trigger interval such as "10 minutes") the job keeps running; otherwise it stops once all
    available files are processed.
    """
    job_cls = _get_option(LIVE_JOBS, name, "live job")
    if (job_cls is LiveScoring) != bool(model):
        raise ValueError("--model is needed for scoring, and only for that")
    job = job_cls(spark, store, model) if model else job_cls(spark, store)
    job.run(job.watch(inbox, maxFilesPerTrigger=files_per_batch), every)


COMMANDS = {
    "load-stations": loading.run_station_load,
    "load-files": loading.run_file_load,
    "load-undeclared": loading.run_undeclared_load,
    "store-series": loading.run_series_store,
    "load-new": maintenance.run_incremental_load,
    "merge-recounts": maintenance.run_recount_merge,
    "line-table": loading.run_line_rollup,
    "dashboard": reports.run_line_dashboard,
    "seasonal-dashboard": reports.run_seasonal_dashboard,
    "period-impact": calendars.run_period_impact,
    "holiday-calendar": calendars.run_calendar_export,
    "line-features": features.run_line_features,
    "station-features": features.run_station_features,
    "stored-features": features.run_stored_features,
    "training-sets": features.run_training_sets,
    "compare-models": forecasts.run_model_comparison,
    "evaluate-models": evaluation.run_model_evaluation,
    "holiday-outlook": forecasts.run_holiday_outlook,
    "trends": trends.run_trend_analysis,
    "trend-outlook": trends.run_trend_outlook,
    "train-sequence": training.run_sequence_training,
    "publish-model": training.run_model_publication,
    "score-raw": training.run_raw_scoring,
    "train-live-model": forecasts.run_live_model_training,
    "score": forecasts.run_scoring,
    "evaluate": evaluation.run_evaluation,
    "cluster": clusters.run_clustering,
    "demand": demand.run_demand_build,
    "query": run_query,
    "live": run_live_job,
}

_ARGUMENT_TYPES = {
    **dict.fromkeys(("int", "int | None"), {"type": int}),
    "float": {"type": float},
    "Sizes": {"type": int, "nargs": "*"},
}
_OPTION_NAMES = {"file_format": "--format"}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="railtide", description="Hourly rail demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            type_kwargs = _ARGUMENT_TYPES.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **type_kwargs)
            else:
                option = _OPTION_NAMES.get(
                    parameter.name, f"--{parameter.name.replace('_', '-')}"
                )
                option_kwargs = {
                    "dest": parameter.name,
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                subparser.add_argument(option, **option_kwargs, **type_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a stack trace."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "queries":
        for name, function in named_queries().items():
            print(f"{name}: {_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railtide").setLevel(logging.INFO)
    try:
        COMMANDS[command](build_session(), **arguments)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"railtide {command}: {exc}") from exc
