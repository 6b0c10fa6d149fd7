"""Key uniqueness and referential integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import union_all
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import TableProvider
from tillhouse.warehouse.star import Star

MAX_KEY_LENGTH = 50
PRIMARY_KEYS = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
}


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` for each key value, counting null and blank keys separately."""
    return df.groupBy(key).agg(F.count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that appear in more than one row."""
    return count_rows_by_key(df, key).where(F.col("row_count") > 1)


def find_star_duplicate_keys(star: Star) -> DataFrame:
    """Return duplicate customer, product and order keys that violate their table's grain."""
    grains = {
        "dim_customers": (star.dim_customers, "customer_id"),
        "dim_products": (star.dim_products, "product_id"),
        "fact_orders": (star.orders, "order_id"),
    }
    return union_all(
        find_duplicate_keys(df, key).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count"
        )
        for table, (df, key) in grains.items()
    )


def compare_keys(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return total and unmatched row counts in both tables for each ``key_value``.

    Null keys never match. A single aggregation checks both directions and avoids join skew.
    """
    combined_df = left_df.selectExpr(f"{key} AS key_value", "true AS is_left").union(
        right_df.selectExpr(key, "false")
    )
    counts_df = combined_df.groupBy("key_value").agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )
    return counts_df.selectExpr(
        "*",
        "if(key_value IS NULL OR right_rows = 0, left_rows, 0) AS left_unmatched",
        "if(key_value IS NULL OR left_rows = 0, right_rows, 0) AS right_unmatched",
    )


def _find_unmatched_keys(
    key: str,
    left_df: DataFrame,
    left_issue: str,
    right_df: DataFrame,
    right_issue: str | None,
) -> DataFrame:
    issues = {"left_unmatched": left_issue, "right_unmatched": right_issue}
    count_cols = [F.col(side).alias(issue) for side, issue in issues.items() if issue]
    issue_counts_df = compare_keys(left_df, right_df, key).unpivot(
        "key_value", count_cols, "issue", "row_count"
    )
    return issue_counts_df.where("row_count > 0").select(
        "issue", "key_value", "row_count"
    )


def orphan_keys(star: Star) -> DataFrame:
    """Return the unmatched join keys between orders, items, customers and products."""
    orders_df, items_df = star.orders, star.items
    customers_df = star.dim_customers
    products_df = star.dim_products
    relationships = (
        ("order_id", items_df, "item_without_order", orders_df, "order_without_items"),
        ("product_id", items_df, "item_without_product", products_df, None),
        (
            "customer_id",
            orders_df,
            "order_without_customer",
            customers_df,
            "customer_without_order",
        ),
    )
    return union_all(
        _find_unmatched_keys(*relationship) for relationship in relationships
    )


def key_verdicts(
    df: DataFrame, key: str, max_length: int = MAX_KEY_LENGTH
) -> DataFrame:
    """Return the row count, distinct row count and validation status for each key value."""
    status = (
        F.when(~is_not_blank("key_value"), "missing_key")
        .when(F.length("key_value") > max_length, "too_long")
        .when(F.col("versions") > 1, "conflict")
        .otherwise("kept")
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .withColumn("verdict", status)
    )


def enforce_primary_keys(
    raw_tables: TableProvider, database: Database, max_length: int = MAX_KEY_LENGTH
) -> DataFrame:
    """Write customers, products and orders with unique primary keys and return each key's status.

    ``keyed_<table>`` gets one row per valid key, with exact duplicates removed. All rows with an
    invalid key go to ``quarantined_<table>``, since conflicts need manual resolution.
    """
    trimmed_tables = {
        table: raw_tables[table].select(
            *(F.trim(name).alias(name) for name in RAW_COLUMNS[table])
        )
        for table in PRIMARY_KEYS
    }
    key_status_df = database.replace(
        "key_verdicts",
        union_all(
            key_verdicts(trimmed_tables[table], key, max_length).select(
                F.lit(table).alias("table_name"), "*"
            )
            for table, key in PRIMARY_KEYS.items()
        ),
    )
    # Most keys are valid and unique, so their rows can skip deduplication.
    flagged_keys_df = materialize(
        key_status_df.where("verdict <> 'kept' OR row_count > 1")
    )

    outputs = {}
    for table, key in PRIMARY_KEYS.items():
        df = trimmed_tables[table]
        entity = table.removeprefix("raw_")
        keys_df = flagged_keys_df.where(F.col("table_name") == table)
        join_condition = F.col(key).eqNullSafe(F.col("key_value"))
        flagged_rows_df = df.join(keys_df, join_condition).select(
            *df.columns, "verdict"
        )
        deduplicated_df = (
            flagged_rows_df.where("verdict = 'kept'").drop("verdict").distinct()
        )
        outputs[f"keyed_{entity}"] = df.join(
            keys_df, join_condition, "left_anti"
        ).union(deduplicated_df)
        outputs[f"quarantined_{entity}"] = flagged_rows_df.where("verdict <> 'kept'")
    database.replace_all(outputs)
    return key_status_df
