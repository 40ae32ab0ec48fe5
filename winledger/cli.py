"""Command-line interface: `python -m winledger <command>`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from winledger.catalog import all_queries
from winledger.dataset import StoredSalesData
from winledger.layers.raw import delete_header_rows
from winledger.layers.staging import stage_changes
from winledger.plans import file_loads, refresh
from winledger.plans.extracts import export_extracts
from winledger.plans.publishing import build_fact_quality_gate
from winledger.plans.quarters import merge_into_analytics
from winledger.quality.gate import POLICIES
from winledger.session import build_session
from winledger.sources.csv_exports import stream_lines
from winledger.sources.parquet import stream_source
from winledger.sources.schemas import SCHEMAS
from winledger.storage.warehouse import Warehouse
from winledger.streaming.alerts import IdleDealAlerts
from winledger.streaming.batches import run_available_now
from winledger.streaming.bookings import DailyBookings
from winledger.streaming.deals import CurrentDeals, FactChanges
from winledger.streaming.exports import ExportStaging
from winledger.streaming.matching import WinBookingMatcher
from winledger.streaming.rep_totals import RepTotals

STREAMS = (
    "exports",
    "fact-changes",
    "current-deals",
    "rep-totals",
    "daily-bookings",
    "win-bookings",
    "idle-alerts",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using the given SparkSession or creating one if needed."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in all_queries().items()
            )
        )
    else:
        options.run(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="winledger", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, requires_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder that holds the tables"
            )
            subparser.add_argument(
                "--prefix",
                default="",
                help="put before the names of the catalog namespaces",
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    load_parser = add_command("load", _load)
    rebuild_parser = add_command("rebuild", _rebuild)
    for subparser in (refresh_parser, load_parser):
        subparser.add_argument(
            "--source", required=True, help="the folder of <export>/<file>.csv"
        )
    for subparser in (refresh_parser, rebuild_parser):
        subparser.add_argument(
            "--policy",
            choices=POLICIES,
            help="publish the fact only if the load passes its checks",
        )
    rebuild_parser.add_argument(
        "--force", action="store_true", help="rebuild finished tables too"
    )
    table_names = [table.name for table in refresh.DERIVED_TABLES]
    add_command("rebuild-table", _rebuild_table).add_argument(
        "table", choices=table_names
    )
    add_command("merge", _merge).add_argument(
        "--changes", required=True, help="a Parquet file or folder of changes"
    )
    add_command("extract", _extract)
    add_command("delete-headers", _delete_headers)
    add_command("unused", _unused)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="the folder that holds one folder per feed"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute'; else catch up and stop",
    )

    query_parser = add_command("query", _query, requires_warehouse=False)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of <source>.parquet"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="may be repeated",
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    return parser


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace all tables from a full set of CSV exports."""
    warehouse = _warehouse(spark, options)
    refresh.refresh(warehouse, options.source, _build_quality_audit(warehouse, options))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the CSV files that have not been loaded yet to the raw tables."""
    print(
        f"loaded {file_loads.load_new_files(_warehouse(spark, options), options.source)} files"
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring staging and analytics up to date with the raw tables, resuming a run that stopped."""
    warehouse = _warehouse(spark, options)
    rebuilt = refresh.rebuild(
        warehouse, options.force, _build_quality_audit(warehouse, options)
    )
    print("rebuilt:", ", ".join(rebuilt) or "nothing")
    refresh.record_checks(warehouse)


def _rebuild_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite one derived table from its stored inputs, and name the tables that are now out of date."""
    warehouse = _warehouse(spark, options)
    refresh.rebuild_table(warehouse, options.table)
    print("stale:", ", ".join(refresh.find_stale_tables(warehouse)) or "nothing")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a batch of the change feed to the stored fact and both aggregates."""
    changes = stage_changes(
        spark.read.schema(SCHEMAS["opportunity_changes"]).parquet(options.changes)
    )
    merge_into_analytics(_warehouse(spark, options), [changes])


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the analytics tables as CSV files per office, and show their manifest."""
    export_extracts(_warehouse(spark, options)).show(50, truncate=False)


def _delete_headers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the raw tables without the header lines that were loaded as data."""
    delete_header_rows(_warehouse(spark, options))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data folders that no current table needs. Nothing is removed."""
    for folder in _warehouse(spark, options).unused_folders():
        print(folder)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job. Those that need dimensions take them from the warehouse's staging layer."""
    writer = _build_stream_writer(
        _warehouse(spark, options), options.job, options.source
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query."""
    query = all_queries()[options.name]
    parameters = dict(_parse_parameter(query, setting) for setting in options.set)
    result = query(spark, options.data, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=False)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _build_quality_audit(
    warehouse: Warehouse, options: argparse.Namespace
) -> refresh.Audit | None:
    return (
        build_fact_quality_gate(warehouse, POLICIES[options.policy])
        if options.policy
        else None
    )


def _build_stream_writer(
    warehouse: Warehouse, job_name: str, source_dir: str
) -> DataStreamWriter:
    def read_feed(name: str = "opportunity_changes") -> DataFrame:
        return stream_source(warehouse.spark, f"{source_dir}/{name}", name)

    data = StoredSalesData(warehouse)
    match job_name:
        case "exports":
            return ExportStaging(warehouse).writer(
                stream_lines(warehouse.spark, source_dir, "opportunities")
            )
        case "fact-changes":
            return FactChanges(warehouse, data.dimensions()).writer(read_feed())
        case "current-deals":
            return CurrentDeals(warehouse).writer(read_feed())
        case "rep-totals":
            return RepTotals(warehouse, data.staged("products")).writer(read_feed())
        case "daily-bookings":
            return DailyBookings(warehouse).writer(read_feed("bookings"))
        case "win-bookings":
            return WinBookingMatcher(warehouse).writer(
                read_feed(), read_feed("bookings")
            )
        case _:
            return IdleDealAlerts(warehouse).writer(read_feed())


def _parse_parameter(query: Callable, setting: str) -> tuple[str, Any]:
    """Parse `name=value` using the type of the parameter's default. Lists are comma-separated."""
    name, _, raw_value = setting.partition("=")
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }
    if name not in defaults:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
        )
    parsers = {
        date: date.fromisoformat,
        int: int,
        float: float,
        tuple: lambda value: value.split(","),
    }
    return name, parsers.get(type(defaults[name]), str)(raw_value)
