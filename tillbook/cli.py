"""Run the analytics jobs from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillbook import plans
from tillbook.plans.etl import feeds
from tillbook.plans.etl.load import run_load
from tillbook.session import build_session
from tillbook.sources.files import write_csv
from tillbook.streaming.alerts import SalesAlerts
from tillbook.streaming.customers import CustomerHistory
from tillbook.streaming.events import DailyCategoryMart, EventCuration
from tillbook.streaming.funnel import DailyFunnel

STREAMING_JOBS = {
    "events": EventCuration,
    "daily_category": DailyCategoryMart,
    "customers": CustomerHistory,
    "alerts": SalesAlerts,
    "funnel": DailyFunnel,
}


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


# Job parameters available as CLI options. Each job exposes only those in its signature.
OPTIONS = {
    "out_dir": {"help": "folder for the tables and reports that the job writes"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the date that recency and tenure are measured against",
    },
    "run_id": {"help": "names the load; give the same one to resume it"},
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the batch dates to process",
    },
    "months": {
        "type": _month,
        "nargs": "+",
        "help": "the months to refresh, like 2023-12",
    },
    "database": {"help": "a database of the catalog to publish the views in as well"},
    "model_dir": {"help": "the folder in which train_model saves its model"},
    "fiscal_start_month": {"type": int, "help": "the first month of the fiscal year"},
    "weights": {
        "type": json.loads,
        "help": "a JSON object of scorecard figures and their weights",
    },
    "budget": {"type": float, "help": "the amount to split"},
    "severity": {"choices": ["critical", "warning", "info"]},
    "text": {"help": "what to search for"},
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``jobs`` module, keyed by '<domain>.<function>'."""
    jobs = {}
    for domain in (
        package.name
        for package in pkgutil.iter_modules(plans.__path__)
        if package.ispkg
    ):
        module = importlib.import_module(f"{plans.__name__}.{domain}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[f"{domain}.{name}"] = function
    return jobs


def _run(arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in OPTIONS and value is not None
    }
    result = arguments.function(
        build_session(arguments.master), arguments.data_dir, **options
    )
    if arguments.save:
        write_csv(result, arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    source_feeds = feeds.all_feeds(splittable=arguments.splittable)
    run_load(
        spark,
        arguments.source_dir,
        arguments.target_dir,
        arguments.run_id,
        source_feeds,
        arguments.database,
    ).show()


def _stream(arguments: argparse.Namespace) -> None:
    job = STREAMING_JOBS[arguments.name](
        build_session(arguments.master), f"{arguments.out_dir}/{arguments.name}"
    )
    job.start(
        job.read_inbox(arguments.inbox, arguments.max_files), arguments.every
    ).awaitTermination()
    job.result().show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit set"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a batch job over the input tables"
    )
    run_parser.set_defaults(command=_run)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in discover_batch_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=function.__doc__.replace("%", "%%"), description=function.__doc__
        )
        job_parser.set_defaults(function=function)
        job_parser.add_argument(
            "data_dir", help="the folder with the input tables, as <name>.parquet"
        )
        job_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        job_parser.add_argument(
            "--save",
            metavar="DIR",
            help="write the whole result as CSV to this new folder instead",
        )
        for option, parameter in inspect.signature(function).parameters.items():
            if option in OPTIONS:
                required = parameter.default is parameter.empty
                job_parser.add_argument(
                    "--" + option.replace("_", "-"),
                    required=required,
                    **OPTIONS[option],
                )

    load_parser = subparsers.add_parser(
        "load", help="clean and load customer, order and product files"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument(
        "source_dir",
        help="the folder with customers/ and orders/ as CSV and products/ as JSON arrays",
    )
    load_parser.add_argument("target_dir")
    load_parser.add_argument("run_id", **OPTIONS["run_id"])
    load_parser.add_argument("--database", **OPTIONS["database"])
    splittable_help = "feeds without line breaks inside values, whose large files many tasks can then read"
    load_parser.add_argument(
        "--splittable",
        nargs="+",
        choices=feeds.CSV_FEEDS,
        default=(),
        help=splittable_help,
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current from arriving Parquet files"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("out_dir")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one increment"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    arguments.command(arguments)
