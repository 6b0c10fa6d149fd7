"""The command line: ``python -m tillhouse --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalogue import named_queries
from tillhouse.functions.parsing import ReadingRules
from tillhouse.models.backtests import BACKTESTS
from tillhouse.plans.end_to_end import run_monthly_revenue_pipeline
from tillhouse.plans.export import export_dashboard_model
from tillhouse.plans.nightly import NightlyLoads
from tillhouse.plans.publish import WORKLOAD_QUERIES, ask, publish_kpi_reports
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.plans.update import update_warehouse, summarize_warehouse
from tillhouse.quality.comparison import compare_warehouses
from tillhouse.quality.validation import FINDINGS_TABLE
from tillhouse.session import create_session
from tillhouse.sources.csv_exports import read_export_lines
from tillhouse.sources.csv_folders import ingest_csv_folders
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.shop import ShopFolder
from tillhouse.streaming.jobs import LIVE_JOBS
from tillhouse.warehouse.star import Star

_CSV_HELP = "folder holding the folders orders, order_items, customers and products"
_DATA_HELP = "folder with the raw tables and feeds as <table>.parquet"


def _get_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    return Database(spark, options.database, options.location)


def _get_reading_rules(options: argparse.Namespace) -> ReadingRules:
    return ReadingRules(options.time_format, options.strict)


def _star(spark: SparkSession, options: argparse.Namespace) -> Star:
    raw = (
        ShopFolder(spark, options.data)
        if options.data
        else _get_database(spark, options)
    )
    return Star(raw, _get_reading_rules(options))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load folders of well-formed CSV files into the four raw tables."""
    ingest_csv_folders(
        options.csv, _get_database(spark, options), not options.single_line
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild and check the stored star schema."""
    database = _get_database(spark, options)
    refresh_warehouse(_star(spark, options), database, options.buckets, options.resume)
    return database[FINDINGS_TABLE]


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the key reports, computed from the stored star schema."""
    return publish_kpi_reports(_get_database(spark, options), _star(spark, options))


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the feeds' finished days into the stored star schema, check it and report on it."""
    database = _get_database(spark, options)
    feeds = ShopFolder(spark, options.feeds)
    update_warehouse(database, feeds, _star(spark, options), options.through)
    return summarize_warehouse(database)


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the keys whose rows differ from those of an earlier stored star schema."""
    earlier = Database(spark, options.earlier, options.earlier_location)
    return compare_warehouses(earlier, _get_database(spark, options))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the stored star schema for dashboard tools, and print where the files are."""
    star = _star(spark, options).stored_in(_get_database(spark, options))
    print(export_dashboard_model(star, options.output))


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one key report or check on the stored star schema."""
    return ask(_get_database(spark, options), options.name, _star(spark, options))


def _model(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a model on the stored star schema, and store its predictions and its quality."""
    database = _get_database(spark, options)
    backtest = BACKTESTS[options.name](_star(spark, options).stored_in(database))
    database.replace(f"{options.name}_predictions", backtest.reported(database))
    return database[f"{options.name}_quality"]


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of replaced and abandoned table versions, which are safe to delete."""
    database = _get_database(spark, options)
    for table in database.tables():
        for path in database.superseded_paths(table):
            print(path)


def _exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take untidy CSV exports through raw tables and the star schema to the monthly report."""
    lines = read_export_lines(spark, options.csv)
    return run_monthly_revenue_pipeline(
        lines, _get_database(spark, options), _get_reading_rules(options)
    )


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first rows of a stored table."""
    return _get_database(spark, options).preview(
        options.table, options.rows, options.order_by
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the feeds' finished days into the stored tables, and show the restated months."""
    loads = NightlyLoads(_star(spark, options), options.location, options.buckets)
    return loads.run(options.through, options.batches)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a live table current."""
    job = LIVE_JOBS[options.job](
        ShopFolder(spark, options.data), options.location, _get_reading_rules(options)
    )
    job.start(options.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run one of the ready-made queries straight from the raw tables."""
    result = named_queries()[options.name](spark, options.data)
    return result.write.parquet(options.output) if options.output else result


def _build_parser() -> argparse.ArgumentParser:
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--database", required=True, help="catalog name, created if missing"
    )
    database.add_argument(
        "--location", help="its folder (default: the catalog's choice)"
    )
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--time-format", help="Spark datetime pattern (default: day first)"
    )
    reading.add_argument(
        "--strict", action="store_true", help="fail on unreadable values"
    )
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help=_DATA_HELP)
    raw = argparse.ArgumentParser(add_help=False, parents=[database, reading])
    raw.add_argument(
        "--data", help=f"{_DATA_HELP} (default: the database's own raw tables)"
    )
    feeds = argparse.ArgumentParser(add_help=False, parents=[data, reading])
    feeds.add_argument(
        "--location", required=True, help="folder for the tables and their progress"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="An order warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.add_argument(
            "--rows", type=int, default=40, help="rows of the result to show"
        )
        added.set_defaults(run=run)
        return added

    ingest = command(_ingest, database)
    ingest.add_argument("csv", help=_CSV_HELP)
    ingest.add_argument(
        "--single-line", action="store_true", help="no value has a line break"
    )
    refresh = command(_refresh, raw)
    refresh.add_argument(
        "--buckets", type=int, help="default: from the size of the orders"
    )
    refresh.add_argument(
        "--resume", action="store_true", help="continue a build that stopped"
    )
    command(_publish, raw)
    update = command(_update, raw)
    update.add_argument(
        "--feeds", required=True, help="folder with the feeds as <table>.parquet"
    )
    update.add_argument(
        "--through", required=True, type=date.fromisoformat, help="last whole day"
    )
    compare = command(_compare, database)
    compare.add_argument("earlier", help="catalog name of the database to compare with")
    compare.add_argument(
        "--earlier-location", help="its folder (default: the catalog's choice)"
    )
    command(_dashboard, raw).add_argument(
        "output", help="folder to put the export under"
    )
    command(_ask, raw).add_argument("name", choices=WORKLOAD_QUERIES)
    command(_model, raw).add_argument("name", choices=BACKTESTS)
    command(_superseded, database)
    command(_exports, database, reading).add_argument("csv", help=_CSV_HELP)
    preview = command(_preview, database)
    preview.add_argument("table")
    preview.add_argument("--order-by")
    load = command(_load, feeds)
    load.add_argument(
        "--through", required=True, type=date.fromisoformat, help="last whole day"
    )
    load.add_argument(
        "--batches", type=int, default=1, help="batches to cut the backlog into"
    )
    load.add_argument(
        "--buckets", type=int, help="default: from the size of the orders"
    )
    stream = command(_stream, feeds)
    stream.add_argument("job", choices=LIVE_JOBS)
    stream.add_argument(
        "--every", help="such as '1 minute' (default: stop when caught up)"
    )
    query = command(_query, data)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, show its result and clear up the scratch folders that it made."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = create_session()
    with scratch_scope(spark):
        result = options.run(spark, options)
        if result is not None:
            result.show(options.rows, truncate=False)
