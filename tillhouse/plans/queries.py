"""Pipeline entry points that read a directory of raw tables and write to a new scratch database."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.queries import BACKLOG_BATCHES
from tillhouse.plans import end_to_end, export, publish, refresh, update
from tillhouse.quality import comparison
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.shop import ShopFolder
from tillhouse.warehouse import inspection
from tillhouse.warehouse.star import Star


def _build_database(spark: SparkSession, data_dir: str) -> Database:
    database = Database.in_scratch(spark)
    refresh.store_star(Star.from_folder(spark, data_dir), database)
    return database


def _apply_feeds(database: Database, data_dir: str) -> Database:
    shop = ShopFolder(database.spark, data_dir)
    update.update_warehouse(database, shop, Star(shop), max_batches=BACKLOG_BATCHES)
    return database


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the full star schema, then summarize the stored tables."""
    database = Database.in_scratch(spark)
    refresh.refresh_warehouse(Star.from_folder(spark, data_dir), database)
    return inspection.summarize_tables(database)


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema optimized for joins and lookups, then query each lookup column."""
    return inspection.summarize_lookup_columns(_build_database(spark, data_dir))


def publish_kpi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, publish its KPI reports, and return their control totals."""
    return publish.publish_kpi_reports(
        _build_database(spark, data_dir), Star.from_folder(spark, data_dir)
    )


def csv_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into raw tables and a validated star schema; return the monthly report."""
    csv_lines_df = ShopFolder(spark, data_dir)["csv_lines"]
    return end_to_end.run_monthly_revenue_pipeline(
        csv_lines_df, Database.in_scratch(spark)
    )


def dashboard_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard sales cube by month, state and category, including all subtotals."""
    return publish.publish_sales_cube(
        Star.from_folder(spark, data_dir), Database.in_scratch(spark)
    )


def daily_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, merge all four feeds, and summarize its tables, reports and checks."""
    return update.summarize_warehouse(
        _apply_feeds(_build_database(spark, data_dir), data_dir)
    )


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a key-level diff of the warehouse before and after applying all feeds."""
    baseline_db = _build_database(spark, data_dir)
    target_db = Database.in_scratch(spark)
    refresh.store_star(
        Star.from_folder(spark, data_dir).stored_in(baseline_db), target_db
    )
    return comparison.compare_warehouses(baseline_db, _apply_feeds(target_db, data_dir))


def export_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema with surrogate keys and unknown members, then summarize its joins."""
    star = Star.from_folder(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    return export.summarize_joins(
        spark, export.export_dashboard_model(star, export_dir)
    )
