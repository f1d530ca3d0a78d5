"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from ringback.config import DEFAULT_RULES, Rules
from ringback.errors import RingbackError
from ringback.plans.warehouse.archive import finished_verifications, append_new_rows
from ringback.plans.warehouse.changes import split_sources, update_detail
from ringback.plans.warehouse.export import export_detail
from ringback.plans.warehouse.extract import describe_extracts, extract, snapshot
from ringback.plans.warehouse.refresh import (
    DETAIL_TABLE,
    MASTER_TABLE,
    Warehouse,
    refresh,
)
from ringback.registry import STREAM_JOBS, discover_queries
from ringback.session import build_session
from ringback.sources import schemas
from ringback.sources.catalog import Sources
from ringback.sources.jdbc import Database
from ringback.sources.scratch import scratch_scope
from ringback.sources.tables import Table
from ringback.sources.tsv import TsvTable
from ringback.streaming.runner import backfill

log = logging.getLogger(__name__)

_CALL_CENTER_TABLES = (
    schemas.CALLS,
    schemas.CASES,
    schemas.CONTACTS,
    schemas.QUESTIONS,
    schemas.RESPONSES,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ringback").setLevel(logging.INFO)
    spark = build_session(f"ringback-{options.command}")
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except RingbackError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="ringback",
        description="Reconcile sales with verification calls, survey answers and registrations.",
        epilog='A DB is a JSON file with "url" and any JDBC properties, such as "user".',
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, option_groups in (
        (
            "refresh",
            _run_refresh,
            [_add_refresh_options, _add_source_options, _add_rule_options],
        ),
        (
            "update",
            _run_update,
            [
                _add_update_options,
                _add_warehouse_option,
                _add_source_options,
                _add_rule_options,
            ],
        ),
        (
            "export",
            _run_export,
            [_add_export_options, _add_warehouse_option, _add_target_option],
        ),
        (
            "archive",
            _run_archive,
            [_add_warehouse_option, _add_target_option, _add_source_options],
        ),
        (
            "extract",
            _run_extract,
            [_add_extract_options, _add_target_option, _add_rule_options],
        ),
        (
            "stream",
            _run_stream,
            [_add_stream_options, _add_source_options, _add_rule_options],
        ),
        ("query", _run_query, [_add_query_options]),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help="folder to publish the two tables in")
    target_group.add_argument(
        "--warehouse-db", metavar="DB", help="database to publish them in"
    )
    parser.add_argument(
        "--after-load",
        action="append",
        default=[],
        metavar="SQL",
        help="statement to commit with each database load; {table} stands for the table",
    )
    for flag, name in (
        ("--detail-table", DETAIL_TABLE),
        ("--master-table", MASTER_TABLE),
    ):
        parser.add_argument(
            flag,
            default=name,
            metavar="[SCHEMA.]TABLE",
            help="in a database; default: %(default)s",
        )
    parser.add_argument("--run-date", type=date.fromisoformat, help="default: today")


def _add_update_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="earliest change to apply",
    )


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", choices=("detail", "master"), default="detail")


def _add_extract_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source-db", required=True, metavar="DB", help="database to copy from"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--home", required=True, help="folder of its inbox, checkpoint and tables"
    )
    parser.add_argument(
        "--backfill", action="store_true", help="first feed it the source tables"
    )
    parser.add_argument(
        "--interval", help='keep running at this interval, such as "1 minute"'
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--source", required=True, help="folder holding <table>.parquet"
    )
    parser.add_argument(
        "--target", help="folder to publish the result in; default: show its start"
    )


def _add_warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of an earlier refresh"
    )


def _add_target_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--target", required=True, help="folder to publish in")


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("sources")
    group.add_argument("--source", required=True, help="folder holding <table>.parquet")
    group.add_argument(
        "--archive-file", help="the call-sheet archive, if it lies elsewhere"
    )
    group.add_argument(
        "--source-db", metavar="DB", help="read calls, sales and surveys from here"
    )
    group.add_argument(
        "--registrations-db", metavar="DB", help="read registrations from here"
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=DEFAULT_RULES.cutoff,
        help="use calls and contacts created after this time; default: %(default)s",
    )
    group.add_argument(
        "--strict-answers", action="store_true", help="fail on repeated answers"
    )
    group.add_argument(
        "--normalize-all-phones", action="store_true", help="match on digits only"
    )
    group.add_argument(
        "--fill-blank-serials", action="store_true", help="use registered serials"
    )


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(
        cutoff=options.cutoff,
        repeated_answers="error" if options.strict_answers else "latest",
        normalize_all_phones=options.normalize_all_phones,
        fill_blank_serials=options.fill_blank_serials,
    )


def _load_database(spark: SparkSession, config_path: str) -> Database:
    config = json.loads(Path(config_path).read_text(encoding="utf-8"))
    return Database(spark, config.pop("url"), config)


def _load_sources(
    spark: SparkSession, options: argparse.Namespace, cutoff: datetime | None = None
) -> Sources:
    path_overrides = (
        {schemas.ARCHIVE: options.archive_file} if options.archive_file else {}
    )
    sources = Sources.from_folder(spark, options.source, path_overrides)
    for config_path, tables in (
        (options.source_db, _CALL_CENTER_TABLES),
        (options.registrations_db, [schemas.REGISTRATIONS]),
    ):
        if config_path:
            sources = sources.replacing(
                snapshot(_load_database(spark, config_path), tables, cutoff)
            )
    return sources


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild and publish the verification detail and the master call sheet."""
    if options.warehouse_db:
        database = _load_database(spark, options.warehouse_db)
        table_names = options.detail_table, options.master_table
        warehouse = Warehouse.in_database(database, options.after_load, *table_names)
    else:
        warehouse = Warehouse.in_folder(spark, options.warehouse)
    refresh(
        _load_sources(spark, options, options.cutoff),
        warehouse,
        options.run_date,
        _build_rules(options),
    )


def _run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the published detail for the phones of recently changed calls and sales."""
    detail_table = Warehouse.in_folder(spark, options.warehouse).detail
    sources = _load_sources(spark, options, options.cutoff)
    _, increment = split_sources(sources, options.since)
    update_detail(detail_table, sources, increment, _build_rules(options))


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a published table as tab-separated bulk-load files; the detail comes newest first."""
    target = TsvTable(spark, options.target)
    warehouse = Warehouse.in_folder(spark, options.warehouse)
    if options.table == "detail":
        export_detail(warehouse.detail.read(), target)
    else:
        target.replace(warehouse.master.read())
    print(*target.folders())


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the closed cases of the published detail to a stored copy of the archive."""
    archive_table = Table(spark, options.target)
    if not archive_table.exists():
        archive_table.replace(_load_sources(spark, options).archive)
    detail_df = Warehouse.in_folder(spark, options.warehouse).detail.read()
    append_new_rows(archive_table, finished_verifications(detail_df))


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the operational tables and the call report from a database to staging tables."""
    staged = extract(
        _load_database(spark, options.source_db), options.target, _build_rules(options)
    )
    describe_extracts(staged).show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream job on the Parquet files that land under <home>/inbox/<table>."""
    job = STREAM_JOBS[options.job](
        spark, options.home, _load_sources(spark, options), _build_rules(options)
    )
    if options.backfill:
        backfill(job)
    job.start(options.interval).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of source tables."""
    result_df = discover_queries()[options.name](spark, options.source)
    if options.target:
        Table(spark, options.target).replace(result_df)
    else:
        result_df.show()
