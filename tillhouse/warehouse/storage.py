"""Write star schema tables with physical layouts optimised for report joins and lookups."""

import math
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.layout import Layout
from tillhouse.warehouse.star import Star

LOOKUP_COLUMNS = {
    "dim_customers": ("customer_id", CUSTOMER_UNIQUE_ID),
    "dim_products": ("product_id",),
    "dim_date": ("date_key",),
    "fact_orders": ("order_id", "customer_id", "order_date", "order_status"),
}
_SOURCE_TABLES = {
    "dim_customers": "raw_customers",
    "dim_products": "raw_products",
    "dim_date": "raw_orders",
    "fact_orders": "raw_orders",
    "fact_order_items": "raw_order_items",
}
_TARGET_BUCKET_BYTES = 256 * 2**20


class RowCountError(RuntimeError):
    """Raised when a fact table's row count differs from that of its source table."""


def build_table_layouts(buckets: int) -> dict[str, Layout]:
    """Return each table's physical layout, optimised for its ``LOOKUP_COLUMNS``.

    Order status is a sort key rather than a partition column: it is heavily skewed towards one
    value, and partition directory names cannot distinguish empty strings from nulls or, on some
    file systems, values that differ only by case.
    """
    return {
        "dim_customers": Layout(
            "customer_id", buckets, ("customer_id",), (CUSTOMER_UNIQUE_ID,)
        ),
        "dim_products": Layout("product_id", buckets, ("product_id",)),
        "dim_date": Layout(sort_by=("date_key",)),
        "fact_orders": Layout(
            "customer_id",
            buckets,
            ("order_status", "order_date"),
            ("order_id", "customer_id"),
        ),
        "fact_order_items": Layout(bloom_filters=("order_id", "product_id")),
    }


def estimate_bucket_count(raw_df: DataFrame) -> int:
    """Estimate a bucket count, targeting 256 MB per bucket and at least one bucket per core."""
    spark = raw_df.sparkSession
    size_bytes = estimate_size_bytes(raw_df)
    if size_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(
        math.ceil(size_bytes / _TARGET_BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def store_table(
    star: Star,
    table: str,
    database: Database,
    buckets: int | None = None,
    **labels: Any,
) -> DataFrame:
    """Build and write a star schema table, overwriting any existing version, and read it back.

    A fact table is published only if the written row count matches its raw source table.
    """

    def check_row_count(written_df: DataFrame) -> None:
        source_table = _SOURCE_TABLES[table]
        actual_count = written_df.count()
        expected_count = star.raw[source_table].count()
        if actual_count != expected_count:
            raise RowCountError(
                f"{table} has {actual_count} rows, but {source_table} has {expected_count}"
            )

    buckets = buckets or estimate_bucket_count(star.raw[_SOURCE_TABLES[table]])
    audit = check_row_count if table.startswith("fact_") else None
    layout = build_table_layouts(buckets)[table]
    layout = replace(layout, arrives_bucketed=star.has_buckets(table, layout))
    return database.replace(table, star.table(table), layout, audit, **labels)


def store_tables(star: Star, database: Database, *tables: str) -> Star:
    """Write the given tables concurrently and return a star schema backed by them."""
    run_concurrently(
        database.spark, lambda table: store_table(star, table, database), tables
    )
    return star.stored_in(database)
