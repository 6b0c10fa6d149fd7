"""Post-build validation of row counts, grain, revenue, dates and referential integrity."""

import logging
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import combine_summaries
from tillhouse.quality.keys import compare_keys, find_duplicate_keys
from tillhouse.sources.database import Database
from tillhouse.warehouse.star import Star

FINDINGS_TABLE = "warehouse_checks"

# Expected value per check, as SQL. NULL marks informational counts that neither pass nor fail.
EXPECTED_COUNTS = {
    "dim_customers_count": "NULL",
    "dim_date_count": "NULL",
    "raw_orders_count": "NULL",
    "fact_orders_count": "raw_orders_count",
    "duplicate_customer_ids": "0",
    "duplicate_product_ids": "0",
    "duplicate_order_ids": "0",
    "negative_revenue_orders": "0",
    "missing_order_dates": "0",
    "missing_customer_joins": "0",
    "missing_date_joins": "0",
}

_log = logging.getLogger(__name__)


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """Return the row count as a single-row DataFrame with a column named ``alias``."""
    return df.agg(F.count("*").alias(alias))


def dimension_sizes(star: Star) -> DataFrame:
    """Return one row with the row counts of the customer and date dimensions."""
    return combine_summaries(
        row_count(star.dim_customers, "dim_customers_count"),
        row_count(star.dim_date, "dim_date_count"),
    )


def count_reconciliation(star: Star) -> DataFrame:
    """Return one row with the raw order and fact row counts, which match in a valid build."""
    return combine_summaries(
        row_count(star.raw["raw_orders"], "raw_orders_count"),
        row_count(star.fact_orders, "fact_orders_count"),
    )


def date_range(star: Star) -> DataFrame:
    """Return one row with the date dimension's first date, last date and row count."""
    return star.dim_date.agg(
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
        F.count("*").alias("dim_date_count"),
    )


def missing_order_dates(star: Star) -> DataFrame:
    """Count the orders with a missing or unparseable purchase timestamp."""
    return row_count(star.orders.where(F.isnull("order_date")), "missing_order_dates")


def _aggregate_counts(df: DataFrame, **exprs: str) -> DataFrame:
    """Sum each count or boolean expression into a single row, returning 0 for empty input."""
    return df.selectExpr(
        *(
            f"coalesce(sum(bigint({expr})), 0) AS {alias}"
            for alias, expr in exprs.items()
        )
    )


def _check_orders(star: Star) -> DataFrame:
    order_counts_df = star.fact_orders.groupBy("order_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(total_revenue < 0) AS negative"),
    )
    return _aggregate_counts(
        order_counts_df,
        fact_orders_count="row_count",
        duplicate_order_ids="row_count > 1",
        negative_revenue_orders="negative",
    )


def _check_customers(star: Star) -> DataFrame:
    return _aggregate_counts(
        compare_keys(star.orders, star.dim_customers, "customer_id"),
        dim_customers_count="right_rows",
        duplicate_customer_ids="right_rows > 1",
        missing_customer_joins="left_unmatched",
    )


def _check_calendar(star: Star) -> DataFrame:
    dates_df = star.dim_date.withColumnRenamed("date_key", "order_date")
    return _aggregate_counts(
        compare_keys(star.orders, dates_df, "order_date"),
        dim_date_count="right_rows",
        missing_order_dates="if(key_value IS NULL, left_rows, 0)",
        missing_date_joins="left_unmatched",
    )


def missing_customers(star: Star) -> DataFrame:
    """Count the orders with no match in the customer dimension."""
    return _check_customers(star).select("missing_customer_joins")


def missing_date_keys(star: Star) -> DataFrame:
    """Count the orders with no match in the date dimension, including those with a null date."""
    return _check_calendar(star).select("missing_date_joins")


def _compute_check_summaries(star: Star, metrics: set[str]) -> Iterator[DataFrame]:
    """Yield single-row summaries covering ``metrics``. Metrics grouped by one key share a scan."""
    if "raw_orders_count" in metrics:
        yield row_count(star.raw["raw_orders"], "raw_orders_count")
    if "duplicate_product_ids" in metrics:
        yield row_count(
            find_duplicate_keys(star.dim_products, "product_id"),
            "duplicate_product_ids",
        )
    if metrics & {
        "fact_orders_count",
        "duplicate_order_ids",
        "negative_revenue_orders",
    }:
        yield _check_orders(star)
    if metrics & {
        "dim_customers_count",
        "duplicate_customer_ids",
        "missing_customer_joins",
    }:
        yield _check_customers(star)
    if metrics & {"dim_date_count", "missing_order_dates", "missing_date_joins"}:
        yield _check_calendar(star)


def validate(star: Star, checks: Collection[str] = tuple(EXPECTED_COUNTS)) -> DataFrame:
    """Return one row per check with the observed count and whether it passed."""
    metrics_df = combine_summaries(
        *_compute_check_summaries(
            star, {*checks, *(EXPECTED_COUNTS[name] for name in checks)}
        )
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {name} = {EXPECTED_COUNTS[name]}" for name in checks
    )
    return metrics_df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, observed, passed)"
    )


def report_findings(star: Star, database: Database) -> DataFrame:
    """Run the checks, write the results to ``warehouse_checks`` and log a warning per failure."""
    findings_df = database.replace(FINDINGS_TABLE, validate(star))
    for check in findings_df.where(~F.col("passed")).collect():
        _log.warning(
            "Check %s failed, observing %d", check["check_name"], check["observed"]
        )
    return findings_df
