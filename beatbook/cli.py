"""Load, update, check and report on a mart of reported crime."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import hotspots
from beatbook.errors import BeatbookError
from beatbook.functions.dates import register_sql_functions
from beatbook.plans import audits, dashboards, reports
from beatbook.plans.deliveries import merge_deliveries
from beatbook.plans.mart import Mart, load_mart, load_mart_from_catalog
from beatbook.plans.refresh import LAYERS
from beatbook.queries import (
    analysis,
    auditing,
    changes,
    cleaning,
    learning,
    loading,
    reporting,
    streams,
)
from beatbook.runtime.session import build_session
from beatbook.sources.exports import Exports
from beatbook.sources.schemas import EXPORT_TABLES
from beatbook.storage.extract import FORMATS, write_extract
from beatbook.storage.tables import Warehouse
from beatbook.streaming.intake import (
    CurrentCrimes,
    MartUpdates,
    PrcsStaging,
    QualityRouting,
)
from beatbook.streaming.monitoring import DailyActivity, SevereOpenAlerts, StationTotals

REPORTS = {
    report.__name__: report
    for report in (
        reports.top_stations,
        reports.distribution_by_region_station,
        reports.severity_distribution,
        reports.severity_by_station,
        reports.type_concentration_by_area,
        reports.frequency_by_station_period,
        reports.gapless_station_periods,
        reports.resolution_by_region,
        reports.trend_by_type_month,
        reports.trend_by_year,
        reports.station_by_type,
        reports.station_performance,
        reports.resolved_by_station,
        reports.type_by_region,
        reports.peak_months,
        reports.total_by_city,
        reports.repeat_offences,
        reports.change_by_region_year,
        reports.resolved_bins,
        dashboards.hotspot_panels,
        dashboards.performance_panels,
        hotspots.drill_down,
        hotspots.worst_areas_by_year,
        hotspots.concentration,
    )
}

STREAMS = {
    job.name: job
    for job in (
        PrcsStaging,
        CurrentCrimes,
        MartUpdates,
        QualityRouting,
        StationTotals,
        DailyActivity,
        SevereOpenAlerts,
    )
}

QUERIES = {
    name: query
    for module in (
        cleaning,
        loading,
        reporting,
        auditing,
        changes,
        analysis,
        streams,
        learning,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the exports into a mart, or finish a load that stopped."""
    options = {
        name: getattr(args, name)
        for name in ("as_of", "through", "seed", "core_only", "hot_columns")
    }
    if args.catalog:
        names = {table: f"{args.sources}.{table}" for table in EXPORT_TABLES}
        _print_written_tables(
            load_mart_from_catalog(spark, names, args.mart, **options)
        )
    else:
        _print_written_tables(
            load_mart(spark, args.sources, args.mart, prefix=args.prefix, **options)
        )


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Bring a loaded mart up to date with the feed of updates."""
    mart = Mart.open(spark, args.mart)
    exports = Exports(spark, args.sources)
    if not args.by_delivery:
        return _print_written_tables(mart.update(exports))
    audit = merge_deliveries(mart.warehouse, exports)
    _print_written_tables(mart.refresh())
    return audit.orderBy("batch_no", "source_system")


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Account for every exported crime in a mart that has taken no updates yet."""
    return audits.reconcile(Exports(spark, args.sources), Mart.open(spark, args.mart))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a mart cheapest to read after many updates, and list the folders that it no longer uses."""
    print(*Mart.open(spark, args.mart).compact(), sep="\n")


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on a mart."""
    star = (
        Mart.open(spark, args.mart)
        .star()
        .selecting(region_name=args.region, crime_type_name=args.crime_type)
    )
    run = REPORTS[args.name]
    if not args.years:
        return run(star)
    return (
        run(star, tuple(args.years))
        if run is reports.resolution_by_region
        else run(star.between(*args.years))
    )


def stations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the dated versions of a mart's stations, with the crimes reported under each."""
    return Mart.open(spark, args.mart).station_versions()


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over a mart's fact, dimensions and reporting_view."""
    Mart.open(spark, args.mart).star().register_views()
    register_sql_functions(spark)
    return spark.sql(args.statement)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a mart's reporting view as plain files."""
    print(
        write_extract(
            Mart.open(spark, args.mart).star().reporting_view(),
            args.folder,
            args.format,
        )
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for ever."""
    job = STREAMS[args.name](
        Exports(spark, args.sources),
        Warehouse(spark, args.folder),
        files_per_batch=args.files,
    )
    job.start(args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any job straight from a folder of exports, without keeping a mart."""
    run = QUERIES[args.name]
    if args.into and "into" not in inspect.signature(run).parameters:
        raise BeatbookError(f"{args.name} has no tables of its own to keep")
    return (
        run(spark, args.sources, into=args.into)
        if args.into
        else run(spark, args.sources)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="beatbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    meanings = {
        "sources": "the folder of source tables",
        "mart": "the mart's folder",
        "folder": "where to write",
        "statement": "a SQL query",
    }

    def add(
        command: Command,
        *positionals: str,
        names: Sequence[str] = (),
        rows: bool = False,
    ):
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        if names:
            arguments.add_argument(
                "name", choices=sorted(names), metavar="name", help="one of %(choices)s"
            )
        for positional in positionals:
            arguments.add_argument(positional, help=meanings[positional])
        if rows:
            arguments.add_argument(
                "--show", type=int, default=20, metavar="N", help="print this many rows"
            )
            arguments.add_argument(
                "--csv",
                metavar="FOLDER",
                help="export all rows instead of printing some",
            )
        return arguments

    arguments = add(load, "sources", "mart")
    arguments.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="overrule updates up to this time",
    )
    arguments.add_argument(
        "--prefix",
        default="",
        help="what the names of this export's case tables start with",
    )
    arguments.add_argument(
        "--catalog",
        action="store_true",
        help="take the sources as a database in Spark's catalog",
    )
    arguments.add_argument(
        "--hot-columns",
        nargs="+",
        metavar="COLUMN",
        help="the columns of the hot table",
    )
    arguments.add_argument(
        "--seed", type=int, help="seed for filling missing dates and types"
    )
    arguments.add_argument(
        "--core-only",
        action=argparse.BooleanOptionalAction,
        help="do not store the tables that copy others",
    )
    arguments.add_argument(
        "--through", choices=LAYERS, default=LAYERS[-1], help="stop after this layer"
    )

    arguments = add(update, "sources", "mart", rows=True)
    arguments.add_argument(
        "--by-delivery",
        action="store_true",
        help="merge and audit each delivery on its own",
    )

    arguments = add(report, "mart", names=REPORTS, rows=True)
    arguments.add_argument(
        "--region", action="append", help="keep this region; may be repeated"
    )
    arguments.add_argument(
        "--crime-type", action="append", help="keep this type; may be repeated"
    )
    arguments.add_argument(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="keep this range of years",
    )

    arguments = add(stream, "sources", "folder", names=STREAMS)
    arguments.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '5 minutes'",
    )
    arguments.add_argument(
        "--files", type=int, metavar="N", help="take at most this many files per batch"
    )

    arguments = add(query, "sources", names=QUERIES, rows=True)
    arguments.add_argument(
        "--into",
        metavar="FOLDER",
        help="keep the tables that the job writes in this folder",
    )

    arguments = add(export, "mart", "folder")
    arguments.add_argument(
        "--format", choices=FORMATS, default="csv", help="the kind of files to write"
    )

    add(sql, "mart", "statement", rows=True)
    add(stations, "mart", rows=True)
    add(reconcile, "sources", "mart", rows=True)
    add(compact, "mart")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    try:
        rows = args.command(SparkSession.getActiveSession() or build_session(), args)
    except BeatbookError as refusal:
        print(f"beatbook: {refusal}", file=sys.stderr)
        return 1
    if rows is not None and args.csv:
        print(write_extract(rows, args.csv))
    elif rows is not None:
        rows.show(args.show, truncate=40)
    return 0


def _print_written_tables(tables: Sequence[str]) -> None:
    print(f"Wrote {', '.join(tables)}" if tables else "The mart is up to date")
