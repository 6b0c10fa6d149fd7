"""Daily update: merge the four feeds into the warehouse, validate it, and publish reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY
from tillhouse.incremental.daily import get_pending_batch_end_dates
from tillhouse.incremental.dimensions import CustomerLoad, ProductLoad
from tillhouse.incremental.orders import FactLoad
from tillhouse.operators.joins import union_all
from tillhouse.plans.publish import publish_kpi_reports, compute_control_totals
from tillhouse.quality.validation import EXPECTED_COUNTS, FINDINGS_TABLE
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.shop import TableProvider
from tillhouse.warehouse import modelling
from tillhouse.warehouse.inspection import summarize_tables
from tillhouse.warehouse.star import ADDED_ITEMS_TABLE, Star
from tillhouse.warehouse.storage import estimate_bucket_count, build_table_layouts


def update_warehouse(
    database: Database,
    feeds: TableProvider,
    source: Star | None = None,
    end_date: date = date.max,
    max_batches: int | None = 1,
) -> None:
    """Merge feeds through ``end_date`` into an existing warehouse, validate, and publish reports.

    Each batch writes only the changed keys. Once all loads finish the final batch, the star tables
    are replaced with the merged data, in a layout optimized for reporting. Every step checkpoints
    its batch, so an interrupted update is safe to rerun. A full refresh resets the loads.
    Raw tables are read from ``source`` if given, otherwise from ``database``.
    """
    source = source or Star(database)
    build_id = database.labels("fact_orders")["build"]
    base_star = source.stored_in(database)
    path = f"{database.location}/loads-{build_id}"
    # Use the source's item totals: the fact table omits items whose order has not arrived yet.
    base_star.item_totals = source.item_totals
    # Copy the stored tables as is, since bucketing them would require a full shuffle.
    order_load = FactLoad(
        base_star, feeds["order_feed"], feeds["item_feed"], f"{path}/orders", buckets=0
    )
    customer_load = CustomerLoad(
        base_star, feeds["customer_feed"], f"{path}/customers", buckets=0
    )
    product_load = ProductLoad(
        base_star, feeds["product_feed"], f"{path}/products", buckets=0
    )

    loads = (order_load, customer_load, product_load)
    # An interrupted run may have left one load ahead, so the others must catch up to it.
    checkpoint_dates = (
        date.fromordinal(n) for load in loads if (n := load.table.last_batch()) > 0
    )
    batch_end_dates = sorted(
        {*checkpoint_dates, *get_pending_batch_end_dates(loads, end_date, max_batches)}
    )
    run_concurrently(
        database.spark, lambda load: [load.apply(day) for day in batch_end_dates], loads
    )
    if (batch_id := order_load.table.last_batch()) > 0:
        layouts = build_table_layouts(estimate_bucket_count(source.raw["raw_orders"]))
        merged_tables = {
            "dim_customers": customer_load.rows(),
            "dim_products": product_load.rows(),
            "dim_date": modelling.calendar(order_load.fact_orders()),
            "fact_orders": order_load.fact_orders(),
        }

        def publish_table(table: str) -> None:
            if (labels := database.labels(table)).get("batch") != batch_id:
                database.replace(
                    table,
                    merged_tables[table],
                    layouts[table],
                    **labels | {"batch": batch_id},
                )

        if database.labels("fact_orders").get("batch") != batch_id:
            database.replace(ADDED_ITEMS_TABLE, order_load.added_items.read())
        run_concurrently(database.spark, publish_table, merged_tables)
    publish_kpi_reports(database, source)


def summarize_warehouse(database: Database) -> DataFrame:
    """Return a count and control total for each stored table, KPI report and data quality check.

    A table's control total is its null cell count. A check's count is its number of violations.
    """
    violation_checks = [
        name for name, expected in EXPECTED_COUNTS.items() if expected == "0"
    ]
    checks_df = database[FINDINGS_TABLE].where(
        F.col("check_name").isin(violation_checks)
    )
    summaries = {
        "table": summarize_tables(database).select(
            "table_name", "row_count", "null_cells"
        ),
        "report": compute_control_totals(database),
        "check": checks_df.select("check_name", "observed", F.lit(None)),
    }
    return union_all(
        df.toDF("output_name", "row_count", "control_total")
        .select(F.lit(kind).alias("output_kind"), "*")
        .withColumn("control_total", F.col("control_total").cast(MONEY))
        for kind, df in summaries.items()
    )
