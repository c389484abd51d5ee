"""Loan-portfolio and call-center reporting on Apache Spark."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendpulse import dashboard, jobs, models, plans, streaming
from lendpulse.dashboard.backfill import backfill
from lendpulse.dashboard.catalog import metrics_from_config, publish_catalog
from lendpulse.dashboard.custom import publish_custom_metric
from lendpulse.dashboard.lead_service import publish_lead_service
from lendpulse.dashboard.refresh import refresh, refresh_from_landed
from lendpulse.dashboard.screens import (
    ALL_SCREENS,
    ROSTER_RELATION,
    DEFAULT_SCREENS,
    Edition,
)
from lendpulse.dashboard.store import Dashboard
from lendpulse.errors import SourceFailure
from lendpulse.functions.times import MONTH_NAMES
from lendpulse.jobs import lead_table
from lendpulse.jobs.catch_up import catch_up
from lendpulse.jobs.extract import GRAINS, extract
from lendpulse.jobs.loan_tape import export_tape
from lendpulse.jobs.quality import check_sources
from lendpulse.session import build_session, resolve_output_folder
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import CALL_CENTER, KPI_RELATIONS, LENDING
from lendpulse.sources.tables import Table
from lendpulse.streaming import agents, contacts, lending
from lendpulse.streaming.core import Job, read_relation_stream
from lendpulse.vocabulary import REPORTING_DATE, Vocabulary

log = logging.getLogger(__name__)

# Maps each streaming job name to its start function and input relations.
STREAMS = {
    "agent_productivity": (agents.start_agent_productivity, ["agent_stats"]),
    "agent_sessions": (agents.start_agent_sessions, ["agent_stats"]),
    "lead_ingest": (contacts.start_lead_ingest, ["lead_records"]),
    "loan_balances": (lending.start_loan_balances, ["loan_history"]),
    "payment_defaults": (lending.start_payment_defaults, ["payments"]),
    "returned_percent": (lending.start_returned_percent, ["payments"]),
    "same_day_contact": (contacts.start_same_day_contact, ["leads", "calls"]),
    "time_to_contact": (contacts.start_time_to_contact, ["calls"]),
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all `run_*` functions in the reporting packages, keyed by name without the prefix."""
    packages = (dashboard, jobs, models, plans, streaming)
    modules = (
        info.name
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if name.startswith("run_")
    }


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return Sources.configured(spark, args.config.get("sources", {}))


def _build_vocabulary(args: argparse.Namespace) -> Vocabulary:
    return Vocabulary.configured(args.config.get("vocabulary", {}))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    context = Edition(
        args.as_of, args.language, _build_vocabulary(args), args.loose_codes
    )
    sources = _build_sources(spark, args)
    catalog = metrics_from_config(args.config.get("metrics", ()))
    roster = (
        sources[args.roster_source].read(ROSTER_RELATION)
        if args.roster_source
        else None
    )
    dashboard_store = Dashboard.open(spark, args.dashboard)
    refresh_args = (
        dashboard_store,
        context,
        args.screens or DEFAULT_SCREENS,
        args.resume,
        roster,
    )
    if args.landed:
        refresh_from_landed(sources, args.landed, *refresh_args)
    else:
        refresh(sources, *refresh_args)
    if selected_metrics := [
        metric
        for metric in catalog
        if not args.screens or metric.screen in args.screens
    ]:
        publish_catalog(
            Sources.in_folder(spark, args.landed) if args.landed else sources,
            dashboard_store,
            selected_metrics,
            args.as_of,
        )


def _lead_service(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_lead_service(
        _build_sources(spark, args),
        args.dashboard,
        Edition(args.as_of, args.language, _build_vocabulary(args)),
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    metric_options = {
        name: getattr(args, name)
        for name in ("source", "relations", "label", "value", "screen", "metric")
    }
    dashboard_store = Dashboard.open(spark, args.dashboard)
    publish_custom_metric(
        _build_sources(spark, args),
        dashboard_store,
        args.statement,
        args.parameters,
        **metric_options,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    backfill(
        _build_sources(spark, args),
        Table(spark, args.history),
        args.first,
        args.last,
        _build_vocabulary(args),
    )


def _tape(spark: SparkSession, args: argparse.Namespace) -> None:
    export_tape(
        _build_sources(spark, args)[LENDING],
        args.output,
        args.as_of,
        _build_vocabulary(args),
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    relations_by_source = {args.only[0]: [args.only[1]]} if args.only else KPI_RELATIONS
    (catch_up if args.catch_up else extract)(
        _build_sources(spark, args), args.output, args.grain, relations_by_source
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    report = check_sources(
        _build_sources(spark, args),
        Table(spark, args.quarantine, partition_by="relation"),
    )
    report.orderBy("relation", "rule").show(truncate=False)


def _leads(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = _build_sources(spark, args)
    target = (sources, args.source, args.table)

    def get_rejects_table() -> Table:
        return Table(
            spark, resolve_output_folder(spark, args.rejects, "rejected-leads")
        )

    match args.action:
        case "clear":
            lead_table.clear_table(*target)
        case "load-recent":
            lead_table.append_recent_applications(
                *target, sources[LENDING].read("loans"), args.as_of
            )
        case "sync":
            lead_table.sync_applications(*target, sources[LENDING].read("loans"))
        case "append":
            lead_table.append_batches(
                *target,
                sources[LENDING].read("source_replies"),
                get_rejects_table(),
                args.columns,
            )
        case "save":
            lead_table.save_records(
                *target, sources[LENDING].read("lead_records"), get_rejects_table()
            )
        case "upsert":
            lead_table.upsert_records(*target, sources[LENDING].read("lead_records"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream, relations = STREAMS[args.name]
    streams = (
        read_relation_stream(spark, args.folder, relation) for relation in relations
    )
    job = Job(spark, args.output, args.every)
    job.finish(start_stream(*streams, job))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    report = discover_reports()[args.name]
    options = {
        name: value for name in ("as_of", "output") if (value := getattr(args, name))
    }
    if unsupported := options.keys() - inspect.signature(report).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result = report(spark, args.folder, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.orderBy(*result.columns).show(args.rows, truncate=False)


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        if config:
            subparser.add_argument(
                "--config",
                type=_json_file,
                required=True,
                help="JSON file naming the sources",
            )
        return subparser

    as_of_options = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "reporting date; default today",
    }

    subparser = add_command("refresh", _refresh, "recompute and publish the dashboard")
    subparser.add_argument("--dashboard", required=True, help="folder of the dashboard")
    subparser.add_argument("--as-of", **as_of_options)
    subparser.add_argument(
        "--screens",
        nargs="+",
        choices=ALL_SCREENS,
        help="default the usual three and all own metrics",
    )
    subparser.add_argument(
        "--roster-source",
        help="the source that holds agent_roster, if not the call center",
    )
    subparser.add_argument(
        "--language",
        choices=MONTH_NAMES,
        default="en",
        help="of the contact screen's labels",
    )
    subparser.add_argument(
        "--loose-codes",
        action="store_true",
        help="ignore case and trailing spaces in codes",
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="continue the last refresh if it was interrupted",
    )
    subparser.add_argument(
        "--landed",
        help="first catch up the landed tables in this folder, and compute from those",
    )

    subparser = add_command(
        "lead-service",
        _lead_service,
        "publish how fast fresh applications are contacted",
    )
    subparser.add_argument(
        "--dashboard",
        required=True,
        help="folder of the dashboard, and of the merged lead table",
    )
    subparser.add_argument("--as-of", **as_of_options)
    subparser.add_argument(
        "--language", choices=MONTH_NAMES, default="en", help="of the labels"
    )

    subparser = add_command(
        "publish", _publish, "publish the result of a Spark SQL query as a series"
    )
    subparser.add_argument(
        "statement", help="the query, with :name markers for its parameters"
    )
    subparser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="JSON object of parameter values",
    )
    subparser.add_argument("--source", required=True, help="the source to query")
    subparser.add_argument(
        "--relations",
        nargs="+",
        default=(),
        help="the tables it reads, if any is not a declared one",
    )
    subparser.add_argument(
        "--label", required=True, help="the result's column of labels"
    )
    subparser.add_argument(
        "--value", required=True, help="the result's column of numbers"
    )
    subparser.add_argument("--dashboard", required=True, help="folder of the dashboard")
    subparser.add_argument("--screen", required=True)
    subparser.add_argument("--metric", required=True)

    subparser = add_command(
        "backfill",
        _backfill,
        "store the headline figures of a range of reporting dates",
    )
    subparser.add_argument(
        "--history", required=True, help="folder of the history table"
    )
    subparser.add_argument("--first", type=date.fromisoformat, required=True)
    subparser.add_argument("--last", type=date.fromisoformat, required=True)

    subparser = add_command("tape", _tape, "store the loan tape of a reporting date")
    subparser.add_argument(
        "--output", required=True, help="folder of the table of tapes"
    )
    subparser.add_argument("--as-of", **as_of_options)

    subparser = add_command(
        "extract", _extract, "land the sources' relations as Parquet tables"
    )
    subparser.add_argument(
        "--output", required=True, help="folder of the landed tables"
    )
    subparser.add_argument(
        "--only",
        nargs=2,
        metavar=("SOURCE", "RELATION"),
        help="land this instead of the usual six",
    )
    subparser.add_argument(
        "--grain",
        choices=GRAINS,
        default="month",
        help="size of the tables' partitions",
    )
    subparser.add_argument(
        "--catch-up",
        action="store_true",
        help="apply only the rows that differ from the landed ones",
    )

    subparser = add_command("check", _check, "count and quarantine faulty input rows")
    subparser.add_argument(
        "--quarantine", required=True, help="folder of the quarantine table"
    )

    subparser = add_command(
        "leads", _leads, "change the lead table, with input from the lending source"
    )
    subparser.add_argument(
        "action", choices=("clear", "load-recent", "sync", "append", "save", "upsert")
    )
    subparser.add_argument(
        "--source", default=CALL_CENTER, help="the source that holds the table"
    )
    subparser.add_argument("--table", default=lead_table.LEAD_TABLE)
    subparser.add_argument(
        "--columns",
        nargs="+",
        default=(),
        help="the columns that append fills; default all",
    )
    subparser.add_argument(
        "--rejects", help="folder of the table of refused replies or records"
    )
    subparser.add_argument("--as-of", **as_of_options)

    subparser = add_command(
        "stream", _stream, "keep tables current from arriving files", config=False
    )
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--folder", required=True, help="folder in which the files arrive"
    )
    subparser.add_argument(
        "--output", required=True, help="folder of the job's checkpoint and tables"
    )
    subparser.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once caught up"
    )

    subparser = add_command(
        "run", _run, "run any report or job on a folder of Parquet tables", config=False
    )
    subparser.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="name",
        help="see the list command",
    )
    subparser.add_argument("--folder", required=True)
    subparser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"reporting date; default {REPORTING_DATE}",
    )
    subparser.add_argument(
        "--output", help="folder for what the job stores; default a scratch folder"
    )
    subparser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    subparser.add_argument("--rows", type=int, default=50, help="how many rows to show")

    add_command("list", None, "list what the run command can run", config=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, report in sorted(discover_reports().items()):
            print(f"{name:34}{report.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (SourceFailure, ValueError, FileNotFoundError) as error:
        print(
            f"lendpulse: {error}",
            *([error.__cause__] if error.__cause__ else []),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    return 0
