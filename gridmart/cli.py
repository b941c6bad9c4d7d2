"""CLI with one subcommand per job. Each writes its tables and prints a short summary."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridmart.olap import racing
from gridmart.olap.model import Summary
from gridmart.olap.summaries import (
    SUMMARIES_TABLE,
    store_summaries,
    read_summarized_cube,
)
from gridmart.operators.checks import count_table_rows
from gridmart.plans import database_transfer, full_load, report_run
from gridmart.plans.audit import utc_now
from gridmart.plans.checked_history import load_history_checked
from gridmart.plans.checked_publish import publish_checked
from gridmart.plans.checked_source import load_source_checked
from gridmart.plans.cube_process import process_cube
from gridmart.plans.cube_refresh import SEASONS_TABLE, refresh_cube, read_refreshed_cube
from gridmart.plans.history_load import HistoryLoad
from gridmart.plans.source_load import load_source
from gridmart.plans.sql_access import answer_sql
from gridmart.quality.comparison import compare_warehouses
from gridmart.quality.feed import run_all_checks
from gridmart.reports import overview
from gridmart.reports.history import lineage
from gridmart.reports.parameters import DEFAULTS, ReportParameters
from gridmart.session import build_session, clear_scratch
from gridmart.sources.catalog import publish_names
from gridmart.sources.csv_files import read_csv_folder
from gridmart.sources.database import Database
from gridmart.sources.feed import read_feed, snapshot
from gridmart.sources.layouts import LAP_TIMES
from gridmart.sources.store import TableStore
from gridmart.streaming.csv_ingest import CsvIngest
from gridmart.streaming.driver_history import DriverHistoryStream
from gridmart.streaming.lap_fact import LapFactStream
from gridmart.streaming.pit_measures import PitMeasuresStream
from gridmart.streaming.placement import DEFAULT_PERIOD, PERIODS
from gridmart.streaming.race_weekend import RaceWeekendStream
from gridmart.streaming.runner import read_stream
from gridmart.tables import MissingTableError, Tables

SUMMARY_ROWS = 100

_WAREHOUSES = ("star", "constellation", "history")

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in its own Spark session."""
    args = parse_args(argv)
    spark = build_session(f"gridmart {args.name}")
    try:
        args.command(spark, args).show(SUMMARY_ROWS, truncate=False)
    except full_load.LoadValidationError as exc:
        raise SystemExit(f"nothing was published: {exc}") from exc
    finally:
        clear_scratch(spark)
        spark.stop()


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The result's ``command`` is the subcommand handler."""
    parser = ArgumentParser(
        "gridmart", description="Load and query the racing warehouses."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, requires_output: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if requires_output:
            subparser.add_argument(
                "--to", required=True, help="folder to store the tables in"
            )
        return subparser

    def add_load_command(name: str, command: Command) -> ArgumentParser:
        subparser = add_command(name, command)
        subparser.set_defaults(command=partial(_load_and_publish_names, command))
        subparser.add_argument(
            "--database", help="catalog database that is to show the tables"
        )
        return subparser

    subparser = add_command("check", _validate_feed)
    subparser.add_argument("--feed", required=True, help="folder of the Parquet feed")
    subparser.add_argument(
        "--strict", action="store_true", help="fail if anything is found"
    )

    _add_delivery_options(
        _add_orphan_options(add_load_command("load-source", _load_source))
    )
    _add_delivery_options(add_command("export-constellation", _export_constellation))

    subparser = add_command("load-delivery", _load_delivery)
    _add_delivery_options(subparser)
    subparser.add_argument(
        "--stated", type=Path, required=True, help="JSON file of rows per table"
    )

    _add_reload_options(add_load_command("load-constellation", _load_constellation))
    subparser = _add_reload_options(add_load_command("load-star", _load_star))
    subparser.add_argument(
        "--strict", action="store_true", help="publish nothing if a check fails"
    )
    subparser = _add_reload_options(add_load_command("load-checked", _load_validated))
    subparser.add_argument(
        "--strict", action="store_true", help="publish nothing if a row is faulty"
    )
    subparser.add_argument(
        "--quarantine", required=True, help="folder for the faulty rows"
    )

    _add_audit_options(
        _add_orphan_options(add_load_command("load-history", _load_history))
    )
    _add_audit_options(add_load_command("repair-history", _repair_history))

    subparser = add_command("compare", _compare_warehouses)
    for warehouse in _WAREHOUSES:
        subparser.add_argument(
            f"--{warehouse}", required=True, help=f"a loaded {warehouse}"
        )

    add_command("process-cube", _process_cube).add_argument(
        "--star", required=True, help="a loaded star"
    )
    _add_source_options(add_command("refresh-cube", _refresh_cube))
    subparser = add_command("summarize-cube", _summarize_cube)
    subparser.add_argument(
        "--star", required=True, help="a loaded star or a processed cube"
    )
    subparser.add_argument(
        "--design", type=Path, help="JSON list of group, name, by and measures"
    )

    subparser = _add_query_output_options(
        add_command("ask-cube", _query_cube, requires_output=False)
    )
    subparser.add_argument(
        "--summaries", required=True, help="folder written by summarize-cube"
    )
    subparser.add_argument(
        "--star", required=True, help="read only if no summary can serve"
    )
    subparser.add_argument(
        "--by", nargs="*", default=[], help="the attributes to group by"
    )
    subparser.add_argument("--measures", nargs="+", required=True)

    subparser = _add_query_output_options(
        add_command("sql", _run_sql, requires_output=False)
    )
    subparser.add_argument(
        "query", help="a query in Spark SQL that names the warehouse's tables"
    )
    subparser.add_argument("--warehouse", help="folder of any stored warehouse or cube")
    subparser.add_argument(
        "--live", help="folder that streams write to; their tables are live_*"
    )
    subparser.add_argument(
        "--database", default="gridmart", help="catalog database for the names"
    )

    _add_report_options(add_command("report", _run_reports))

    _add_database_options(add_command("extract-source", _extract_source))
    subparser = _add_database_options(add_command("extract", _extract_query))
    subparser.add_argument("--query", default=database_transfer.RESULT_SOURCE_QUERY)
    subparser.add_argument(
        "--split-column", default="result_id", help="a whole-number column"
    )
    subparser.add_argument(
        "--table", default="result_extract", help="name of the stored table"
    )

    subparser = _add_database_options(
        add_command("publish", _publish, requires_output=False)
    )
    subparser.add_argument(
        "--constellation", required=True, help="a loaded constellation"
    )

    subparser = _add_source_options(add_command("stream", _run_stream), required=False)
    subparser.add_argument(
        "job", choices=["lap-lines", "drivers", "laps", "weekends", "pit-stops"]
    )
    subparser.add_argument(
        "--landing", required=True, help="folder with a subfolder per feed table"
    )
    subparser.add_argument(
        "--every", help="such as '30 seconds'; by default, catch up and stop"
    )
    subparser.add_argument(
        "--period",
        choices=PERIODS,
        default=DEFAULT_PERIOD,
        help="the races that share a partition",
    )
    return parser.parse_args(argv)


def _add_delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--csv", required=True, help="folder of the delivered CSV files"
    )
    parser.add_argument(
        "--read-as",
        nargs=2,
        action="append",
        default=[],
        metavar=("DELIVERED", "EXPECTED"),
        help="read a delivered file under another name",
    )


def _add_source_options(
    parser: ArgumentParser, required: bool = True
) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument("--feed", help="folder of the Parquet feed")
    source_group.add_argument(
        "--source", help="folder written by load-source or extract-source"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="date the load at this time, and see only what the feed held before it",
    )
    return parser


def _add_orphan_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--orphans",
        choices=["load", "set-aside", "refuse"],
        default="load",
        help="what becomes of rows without a parent; refuse fails the whole run on any fault",
    )
    return parser


def _add_audit_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-system", help="for the audit row; default: the input folder"
    )
    _add_source_options(parser)


def _add_query_output_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--to", help="a new folder for the whole answer, as Parquet")
    return parser


def _add_reload_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--by-season", action="store_true", help="partition facts by season"
    )
    return _add_source_options(parser)


def _add_database_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--url", required=True, help="JDBC URL")
    parser.add_argument("--properties", type=Path, help="JSON file of JDBC properties")
    parser.add_argument(
        "--connections", type=int, default=8, help="most connections per table"
    )
    return parser


def _add_report_options(parser: ArgumentParser) -> None:
    for warehouse in ("star", "constellation", "cube", "history"):
        parser.add_argument(
            f"--{warehouse}", help=f"run the reports on this stored {warehouse}"
        )
    parser.add_argument(
        "--feed", help="run the reports that need every edit on this feed"
    )
    for name, default in asdict(DEFAULTS).items():
        kwargs = (
            {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
        )
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _source(spark: SparkSession, args: Namespace) -> Tables:
    if args.feed:
        feed = read_feed(spark, args.feed)
        return snapshot(feed, before=args.as_of, keep_lap_copies=True)
    if args.source:
        return TableStore(spark, args.source).pinned()
    raise SystemExit("this job needs --feed or --source")


def _read_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_csv_folder(spark, args.csv, dict(args.read_as))


def _build_database_client(spark: SparkSession, args: Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties, args.connections)


def _load_and_publish_names(
    load: Command, spark: SparkSession, args: Namespace
) -> DataFrame:
    summary_df = load(spark, args)
    if args.database:
        publish_names(TableStore(spark, args.to), args.database)
    return summary_df


def _output_query_result(result_df: DataFrame, args: Namespace) -> DataFrame:
    if not args.to:
        return result_df
    result_df.write.parquet(args.to)
    return count_table_rows({"answer": result_df.sparkSession.read.parquet(args.to)})


def _validate_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the feed's keys, foreign keys, columns and hierarchies."""
    checks = run_all_checks(read_feed(spark, args.feed))
    counts_df = report_run.run_reports(checks, TableStore(spark, args.to))
    if args.strict and (
        failed_checks := sorted(name for name, count in counts_df.collect() if count)
    ):
        raise SystemExit(f"the feed has {', '.join(failed_checks)}; see {args.to}")
    return counts_df


def _load_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a CSV delivery into typed source tables."""
    lines_df = _read_delivery(spark, args)
    target = TableStore(spark, args.to)
    if args.orphans == "load":
        return load_source(lines_df, target)
    return load_source_checked(lines_df, target, strict=args.orphans == "refuse")


def _export_constellation(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the constellation from a CSV delivery and export it as CSV."""
    return full_load.export_constellation(_read_delivery(spark, args), args.to)


def _load_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a CSV delivery into source and star tables and reconcile against expected row counts."""
    expected_counts = json.loads(args.stated.read_text())
    return full_load.reconcile_delivery(
        _read_delivery(spark, args), expected_counts, args.to
    )


def _load_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the star warehouse."""
    target = TableStore(spark, args.to)
    return full_load.load_star(
        _source(spark, args), target, args.by_season, args.strict
    )


def _load_constellation(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the constellation warehouse."""
    target = TableStore(spark, args.to)
    return full_load.load_constellation(_source(spark, args), target, args.by_season)


def _load_validated(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the constellation from the fact rows that meet its constraints."""
    stores = TableStore(spark, args.to), TableStore(spark, args.quarantine)
    return publish_checked(_source(spark, args), *stores, args.strict, args.by_season)


def _get_audit_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[Tables, datetime, str]:
    source_system = args.source_system or args.feed or args.source
    return _source(spark, args), args.as_of or utc_now(), source_system


def _load_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load the history warehouse."""
    source, load_time, source_system = _get_audit_inputs(spark, args)
    warehouse = TableStore(spark, args.to)
    if args.orphans == "load":
        return HistoryLoad(warehouse).run(source, load_time, source_system)
    return load_history_checked(
        source, warehouse, load_time, args.orphans == "refuse", source_system
    )


def _repair_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Link facts in the history warehouse to late-arriving races, drivers and teams."""
    warehouse = TableStore(spark, args.to)
    HistoryLoad(warehouse).repair(*_get_audit_inputs(spark, args))
    return lineage(warehouse).orderBy(
        "audit_key", "table_name", ascending=[False, True]
    )


def _compare_warehouses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record missing, duplicated or differently linked facts across the three warehouses."""
    warehouses = (
        TableStore(spark, getattr(args, name)).pinned() for name in _WAREHOUSES
    )
    target = TableStore(spark, args.to)
    target.replace("differences", compare_warehouses(*warehouses))
    return target["differences"].groupBy("fact").count().orderBy("fact")


def _process_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute and store the cube's aggregates."""
    star = TableStore(spark, args.star).pinned()
    target = TableStore(spark, args.to)
    return count_table_rows(process_cube(racing.MODEL, star, target).tables)


def _refresh_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the cube's aggregates for the seasons that changed since the last refresh."""
    target = TableStore(spark, args.to)
    refresh_cube(_source(spark, args), target)
    return target[SEASONS_TABLE].groupBy("group_name", "changed_in").count()


def _summarize_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write summary tables at the given grains (default: results and laps by season and finer)."""
    summaries = overview.SUMMARIES
    if args.design:
        summaries = [
            Summary(**fields) for fields in json.loads(args.design.read_text())
        ]
    star = TableStore(spark, args.star).pinned()
    target = TableStore(spark, args.to)
    store_summaries(racing.MODEL, star, summaries, target)
    return target[SUMMARIES_TABLE]


def _query_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate measures by attributes, using the smallest summary table that covers the query."""
    star = TableStore(spark, args.star).pinned()
    summaries = TableStore(spark, args.summaries)
    cube = read_summarized_cube(racing.MODEL, star, summaries)
    return _output_query_result(cube.totals(args.by, args.measures), args)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against a warehouse's latest published load and live streaming tables."""
    if not (args.warehouse or args.live):
        raise SystemExit("this job needs --warehouse or --live")
    result_df = answer_sql(spark, args.query, args.warehouse, args.live, args.database)
    return _output_query_result(result_df, args)


def _build_cube_reports(store: TableStore, params: ReportParameters) -> Tables:
    tables = read_refreshed_cube(store).tables if SEASONS_TABLE in store else store
    return report_run.build_cube_reports(tables, params)


def _run_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run and store the predefined reports for the given warehouses."""
    params = ReportParameters(
        **{name: getattr(args, name) for name in asdict(DEFAULTS)}
    )
    report_builders = [
        (args.star, report_run.star_reports),
        (args.constellation, report_run.constellation_reports),
        (args.cube, _build_cube_reports),
        (args.history, report_run.history_reports),
    ]
    reports = [
        build(TableStore(spark, path).pinned(), params)
        for path, build in report_builders
        if path
    ]
    if args.feed:
        reports.append(report_run.build_feed_reports(read_feed(spark, args.feed)))
    if not reports:
        raise SystemExit("name at least one warehouse to report on")
    return report_run.run_reports(ChainMap(*reports), TableStore(spark, args.to))


def _extract_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the source tables from a relational database."""
    return database_transfer.land_source(
        _build_database_client(spark, args), TableStore(spark, args.to)
    )


def _extract_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract a query from a relational database in parallel."""
    target = TableStore(spark, args.to)
    extracted_df = database_transfer.land_extract(
        _build_database_client(spark, args),
        args.query,
        args.split_column,
        target,
        args.table,
    )
    return count_table_rows({args.table: extracted_df})


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate the constellation's tables in a relational database."""
    warehouse = TableStore(spark, args.constellation).pinned()
    return database_transfer.publish_constellation(
        warehouse, _build_database_client(spark, args)
    )


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming load on the Parquet files in a landing directory."""

    def read_landing_stream(table: str) -> DataFrame:
        return read_stream(spark, table, f"{args.landing}/{table}")

    if args.job == "lap-lines":
        ingest = CsvIngest(spark, LAP_TIMES, args.to)
        ingest.start(read_landing_stream("csv_lines"), args.every).awaitTermination()
        return ingest.outcomes().groupBy("outcome").count()

    race_streams = {
        "laps": (LapFactStream, ["lap_times"]),
        "pit-stops": (PitMeasuresStream, ["pit_stops"]),
        "weekends": (RaceWeekendStream, ["results", "pit_stops"]),
    }
    if args.job in race_streams:
        stream_cls, tables = race_streams[args.job]
        job = stream_cls(spark, _source(spark, args), args.to, args.period)
    else:
        job = DriverHistoryStream(spark, args.to)
        tables = ["drivers"]
    job.start(*map(read_landing_stream, tables), every=args.every).awaitTermination()
    try:
        return count_table_rows({args.job: job.table()})
    except MissingTableError:
        raise SystemExit(f"nothing has landed in {args.landing} yet") from None
