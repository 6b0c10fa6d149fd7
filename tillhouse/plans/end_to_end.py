"""End-to-end pipeline from CSV exports to the monthly revenue report."""

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import DEFAULT_RULES, ReadingRules
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.reports.trends import monthly_revenue
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.csv_exports import route_lines_to_tables
from tillhouse.sources.database import Database
from tillhouse.warehouse.star import Star


def run_monthly_revenue_pipeline(
    csv_lines_df: DataFrame, database: Database, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Load a CSV export into the warehouse and return the monthly revenue report.

    Writes the raw tables, quarantine, star schema, validation findings and report.
    ``csv_lines_df`` must be a full export. Every table is overwritten, so reruns are idempotent.
    """
    tables = route_lines_to_tables(csv_lines_df)
    tables.update(
        {name: tables[name].select(*columns) for name, columns in RAW_COLUMNS.items()}
    )
    database.replace_all(tables)
    star = refresh_warehouse(Star(database, rules), database)
    return database.replace("monthly_revenue", monthly_revenue(star)).orderBy(
        "year", "month"
    )
