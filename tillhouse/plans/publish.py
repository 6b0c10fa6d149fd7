"""KPI report publishing from a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import union_all
from tillhouse.quality.validation import EXPECTED_COUNTS, report_findings, validate
from tillhouse.reports import customers, products, revenue, trends
from tillhouse.sources.database import Database
from tillhouse.sources.layout import Layout
from tillhouse.warehouse.star import Star

# Report name -> (report function, column summed as the control total for reconciliation).
KPI_REPORTS = {
    "executive_summary": (revenue.executive_summary, "total_revenue"),
    "revenue_by_status": (revenue.revenue_by_status, "total_revenue"),
    "monthly_revenue": (trends.monthly_revenue, "total_revenue"),
    "revenue_by_weekday": (trends.revenue_by_weekday, "total_revenue"),
    "revenue_by_state": (revenue.revenue_by_state, "total_revenue"),
    "top_categories": (products.top_categories, "total_product_revenue"),
    "top_customers": (customers.top_customers, "total_revenue"),
    "customer_rfm": (customers.customer_rfm, "monetary"),
    "customer_segments": (customers.customer_segments, "monetary"),
    "repeat_customer_rate": (customers.repeat_customer_rate, "total_customers"),
    "customer_retention": (customers.customer_retention, "total_customers"),
}
WORKLOAD_QUERIES = (*KPI_REPORTS, *EXPECTED_COUNTS)


def ask(database: Database, name: str, source: Star | None = None) -> DataFrame:
    """Run one KPI report or validation check against the stored tables without modifying them.

    Any required raw tables are read from ``source`` if given, otherwise from ``database``.
    """
    if name not in WORKLOAD_QUERIES:
        raise ValueError(f"{name!r} is none of {', '.join(WORKLOAD_QUERIES)}")
    star = (source or Star(database)).stored_in(database)
    return KPI_REPORTS[name][0](star) if name in KPI_REPORTS else validate(star, [name])


def publish_kpi_reports(database: Database, source: Star | None = None) -> DataFrame:
    """Write each KPI report to a table of the same name and return row counts and control totals.

    The warehouse is validated first. The category report needs the raw items, which are read from
    ``source`` (the star the warehouse was built from) if given, otherwise from ``database``.
    """
    star = (source or Star(database)).stored_in(database)
    report_findings(star, database)
    star.share_customer_totals()
    database.replace_all(
        {name: build_report(star) for name, (build_report, _) in KPI_REPORTS.items()}
    )
    return compute_control_totals(database)


def compute_control_totals(database: Database) -> DataFrame:
    """Return the row count and control total of each stored KPI report."""
    return union_all(
        database[name].agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            money_sum(control_col).alias("control_total"),
        )
        for name, (_, control_col) in KPI_REPORTS.items()
    )


def publish_sales_cube(star: Star, database: Database) -> DataFrame:
    """Write the sales cube partitioned by grouping set, since a dashboard tile reads only one."""
    cube_df = products.sales_cube(star)
    layout = Layout(partition_by="grouped_by", sort_by=("month_start",))
    return database.replace("dashboard_sales_cube", cube_df, layout).select(
        *cube_df.columns
    )
