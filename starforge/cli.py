"""Command-line interface with one subcommand for each routine warehouse job."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.audit import LoadMetadata
from starforge.operators.privacy import EMAIL, IP
from starforge.plans.calendar import DEFAULT_CALENDAR, Period
from starforge.plans.models import TABLES, Models
from starforge.reports.dashboard import build_tiles
from starforge.session import build_session
from starforge.sources.lookup_files import load_lookup_files
from starforge.sources.raw import Sources
from starforge.sources.schemas import SchemaMismatch
from starforge.sources.tables import IncompleteTable
from starforge.warehouse.access import attach, publish_dictionary
from starforge.warehouse.build import (
    FACT_LOAD_STRATEGIES,
    build,
    check,
    summarize_models,
    refresh,
)
from starforge.warehouse.compaction import TARGET_FILE_BYTES, compact
from starforge.warehouse.erasure import erase_accounts, suppress_accounts
from starforge.warehouse.maintenance import repair_stale_keys
from starforge.warehouse.store import LAYOUTS, Warehouse

_MANUAL_TABLES = ("url_currency", "exchange_rates", "currency_rules", "currency_names")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. The exit code is 1 if it finds a problem and 2 if a table is unusable."""
    options = _build_parser().parse_args(argv)
    try:
        return options.run(spark or build_session(), options)
    except (IncompleteTable, SchemaMismatch) as error:
        print(f"starforge: {error}", file=sys.stderr)
        return 2


def _cmd_seed(spark: SparkSession, options: argparse.Namespace) -> int:
    files = {name: path for name in _MANUAL_TABLES if (path := getattr(options, name))}
    load_lookup_files(spark, files, options.sources)
    return 0


def _cmd_build(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = Sources(spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse)
    models = build(
        sources, warehouse, resume=options.resume, calendar=Period(*options.calendar)
    )
    _print_rows(summarize_models(models, TABLES))
    return 0


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = Sources(spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse)
    calendar = Period(*options.calendar)
    models = refresh(
        sources,
        warehouse,
        strategy=options.strategy,
        resume=options.resume,
        calendar=calendar,
    )
    _print_rows(summarize_models(models, TABLES))
    return 0


def _cmd_test(spark: SparkSession, options: argparse.Namespace) -> int:
    report = check(Sources(spark, options.sources), Warehouse(spark, options.warehouse))
    _print_rows(report.results.orderBy("passed", "test_kind", "test_name"))
    return 0 if report.passed else 1


def _cmd_dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    _print_rows(
        build_tiles(Warehouse(spark, options.warehouse).read("mart_sales")).orderBy(
            "tile", "label"
        )
    )
    return 0


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    attach(spark, options.warehouse, options.cleared_for)
    _print_rows(spark.sql(options.statement))
    return 0


def _cmd_dictionary(spark: SparkSession, options: argparse.Namespace) -> int:
    _print_rows(
        publish_dictionary(Warehouse(spark, options.warehouse)).orderBy("table_name")
    )
    return 0


def _cmd_repair(spark: SparkSession, options: argparse.Namespace) -> int:
    models = Models(Sources(spark, options.sources))
    warehouse = Warehouse(spark, options.warehouse)
    print(
        f"{repair_stale_keys(warehouse, models, LoadMetadata()).count()} fact rows repaired"
    )
    return 0


def _cmd_erase(spark: SparkSession, options: argparse.Namespace) -> int:
    requests = Sources(spark, options.sources)["erasure_requests"]
    warehouse = Warehouse(spark, options.warehouse)
    suppress_accounts(warehouse, requests)
    orphaned_dirs = erase_accounts(warehouse, requests, LoadMetadata())
    for path in orphaned_dirs:
        print(
            f"starforge: remove {path}, which a stopped run left behind",
            file=sys.stderr,
        )
    return 1 if orphaned_dirs else 0


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> int:
    compact(
        Warehouse(spark, options.warehouse).table(options.table), options.target_bytes
    )
    return 0


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    sources_parser = argparse.ArgumentParser(add_help=False)
    sources_parser.add_argument("sources", help="the folder of the raw tables")
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse", help="the folder of the warehouse")
    load_parser = argparse.ArgumentParser(
        add_help=False, parents=[sources_parser, warehouse_parser]
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="continue the latest run"
    )
    load_parser.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST_DAY", "LAST_DAY"),
        default=(DEFAULT_CALENDAR.first_day, DEFAULT_CALENDAR.last_day),
        help="the days of the date dimension (default: the year 2020)",
    )

    parser = argparse.ArgumentParser(
        prog="starforge", description="Keep a sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    seed_parser = add_command(
        "seed", _cmd_seed, "replace lookup tables with CSV files", sources_parser
    )
    for name in _MANUAL_TABLES:
        seed_parser.add_argument(f"--{name.replace('_', '-')}", metavar="CSV")
    add_command(
        "build",
        _cmd_build,
        "write all tables in full and store the test results",
        load_parser,
    )
    refresh_parser = add_command(
        "refresh", _cmd_refresh, "merge new sales and rebuild the rest", load_parser
    )
    refresh_parser.add_argument(
        "--strategy",
        choices=FACT_LOAD_STRATEGIES,
        default="high_water",
        help="how to load the sales fact",
    )
    add_command(
        "test",
        _cmd_test,
        "run all assertions; exit with 1 if one fails",
        sources_parser,
        warehouse_parser,
    )
    add_command(
        "dashboard", _cmd_dashboard, "print the six dashboard tiles", warehouse_parser
    )
    sql_parser = add_command(
        "sql",
        _cmd_sql,
        "run a statement on the models, masked by clearance",
        warehouse_parser,
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--cleared-for", nargs="+", choices=(EMAIL, IP), default=())
    add_command(
        "dictionary",
        _cmd_dictionary,
        "store and print the data dictionary",
        warehouse_parser,
    )
    add_command(
        "repair",
        _cmd_repair,
        "renew stale customer and location keys",
        sources_parser,
        warehouse_parser,
    )
    add_command(
        "erase",
        _cmd_erase,
        "erase the accounts in erasure_requests for good",
        sources_parser,
        warehouse_parser,
    )
    compact_parser = add_command(
        "compact", _cmd_compact, "merge a table's small files", warehouse_parser
    )
    compact_parser.add_argument("table", choices=LAYOUTS)
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    return parser
