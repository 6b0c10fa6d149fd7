"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from tillhouse.schemas import RAW_COLUMNS
from tillhouse.warehouse.sql import cast_money, with_star_ctes, parse_column_sql

_COLUMNS = [
    (table, column) for table, columns in RAW_COLUMNS.items() for column in columns
]
_UNION_ALL = " UNION ALL ".join

RAW_LAYER_PROFILE = _UNION_ALL(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_count, count(*) FILTER (t = '') AS blank_count,
               count(*) FILTER (t <> '' AND t <> v) AS padded_count,
               count(DISTINCT nullif(t, '')) AS distinct_count, max(length(v))::INT AS max_length
        FROM (SELECT {column} AS v, trim({column}, ' ') AS t FROM {table})"""
    for table, column in _COLUMNS
)

UNREADABLE_VALUES = _UNION_ALL(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               trim({column}, ' ') AS raw_value, count(*) AS row_count
        FROM {table} WHERE raw_value <> '' AND {parse_column_sql(column)} IS NULL GROUP BY raw_value"""
    for table, column in _COLUMNS
)

PRODUCT_NULL_PROFILE = with_star_ctes("""
    SELECT count(*) AS total_products,
           nullif(count(*), 0) - count(product_category_name) AS null_category,
           nullif(count(*), 0) - count(product_weight_g) AS null_weight,
           nullif(count(*), 0) - count(product_length_cm) AS null_length,
           nullif(count(*), 0) - count(product_height_cm) AS null_height,
           nullif(count(*), 0) - count(product_width_cm) AS null_width
    FROM products""")


def _duplicate_keys_sql(table: str, key: str) -> str:
    counts_sql = (
        f"SELECT {key} AS key_value, count(*) AS row_count FROM {table} GROUP BY 1"
    )
    return f"({counts_sql}) WHERE row_count > 1"


def _anti_join_sql(left_table: str, right_table: str, join_key: str) -> str:
    return f"{left_table} ANTI JOIN {right_table} USING ({join_key})"


DUPLICATE_KEYS = with_star_ctes(f"""
    SELECT 'dim_customers' AS table_name, * FROM {_duplicate_keys_sql("customers", "customer_id")}
    UNION ALL SELECT 'dim_products', * FROM {_duplicate_keys_sql("products", "product_id")}
    UNION ALL SELECT 'fact_orders', * FROM {_duplicate_keys_sql("fact", "order_id")}""")

ORPHAN_KEYS = with_star_ctes(
    _UNION_ALL(
        f"""SELECT '{issue}' AS issue, {join_key} AS key_value, count(*) AS row_count
            FROM {_anti_join_sql(left_table, right_table, join_key)} GROUP BY key_value"""
        for issue, left_table, right_table, join_key in (
            ("item_without_order", "items", "fact", "order_id"),
            ("item_without_product", "items", "products", "product_id"),
            ("order_without_items", "fact", "items", "order_id"),
            ("order_without_customer", "fact", "customers", "customer_id"),
            ("customer_without_order", "customers", "fact", "customer_id"),
        )
    )
)

ENFORCE_PRIMARY_KEYS = _UNION_ALL(
    f"""SELECT '{table}' AS table_name, {RAW_COLUMNS[table][0]} AS key_value,
               count(*) AS row_count, count(DISTINCT whole_row) AS versions,
               CASE WHEN coalesce(key_value, '') = '' THEN 'missing_key'
                    WHEN length(key_value) > 50 THEN 'too_long'
                    WHEN versions > 1 THEN 'conflict' ELSE 'kept' END AS verdict
        FROM (SELECT trim(COLUMNS(*), ' ') FROM {table}) whole_row GROUP BY key_value"""
    for table in ("raw_customers", "raw_products", "raw_orders")
)

NEGATIVE_REVENUE = with_star_ctes("FROM fact WHERE total_revenue < 0")

REVERSED_STEPS = with_star_ctes("""
    SELECT order_id, steps[a] AS first_step, steps[b] AS second_step,
           date_diff('minute', times[b], times[a]) AS minutes_reversed
    FROM (SELECT order_id, ['purchase', 'approval', 'carrier', 'delivery'] AS steps,
                 [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                  order_delivered_customer_date] AS times
          FROM clean_orders), range(1, 5) x(a), range(1, 5) y(b)
    WHERE a < b AND times[b] < times[a]""")

PRICE_OUTLIERS = with_star_ctes("""
    WITH priced AS (FROM items WHERE product_id <> '' AND price > 0)
    SELECT order_id, product_id, price, median_price
    FROM priced JOIN (
        SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY product_id HAVING count(*) >= 5) USING (product_id)
    WHERE price >= 10 * median_price OR 10 * price <= median_price""")


def _sum_sql(amount_expr: str, from_clause: str) -> str:
    return cast_money(f"SELECT coalesce(sum({amount_expr}), 0) FROM {from_clause}")


_EITHER = "coalesce(price, 0) + coalesce(freight_value, 0)"
_BOTH = "price + freight_value"
_IN_FACT = _sum_sql("total_revenue", "fact")
_IN_REPORTS = _sum_sql("total_revenue", "sales")
_MATCHED_ITEM_REVENUE = _sum_sql(_BOTH, "items SEMI JOIN fact USING (order_id)")

REVENUE_RECONCILIATION = with_star_ctes(f"""
    SELECT {_sum_sql(_EITHER, "items")} AS item_amounts,
           {_sum_sql(_EITHER, f"items WHERE {_BOTH} IS NULL")} AS incomplete_items,
           {_sum_sql(_BOTH, _anti_join_sql("items", "fact", "order_id"))} AS orphan_items,
           {cast_money(f"{_IN_FACT} - {_MATCHED_ITEM_REVENUE}")} AS repeated_orders,
           {_IN_FACT} AS fact_revenue,
           {cast_money(f"{_IN_REPORTS} - {_IN_FACT}")} AS repeated_customers,
           {_IN_REPORTS} AS customer_report_revenue""")

DATE_RANGE = with_star_ctes("""
    SELECT min(order_date) AS first_date, max(order_date) AS last_date,
           count(DISTINCT order_date) AS dim_date_count
    FROM fact""")

_COUNT_SOURCES = {
    "dim_customers_count": "customers",
    "dim_date_count": "calendar",
    "raw_orders_count": "raw_orders",
    "fact_orders_count": "fact",
    "duplicate_customer_ids": _duplicate_keys_sql("customers", "customer_id"),
    "duplicate_product_ids": _duplicate_keys_sql("products", "product_id"),
    "duplicate_order_ids": _duplicate_keys_sql("fact", "order_id"),
    "negative_revenue_orders": "fact WHERE total_revenue < 0",
    "missing_order_dates": "fact WHERE order_date IS NULL",
    "missing_customer_joins": _anti_join_sql("fact", "customers", "customer_id"),
    "missing_date_joins": "fact ANTI JOIN calendar ON order_date = date_key",
}


def _row_counts_sql(*check_names: str) -> str:
    return "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {_COUNT_SOURCES[n]}) AS {n}" for n in check_names
    )


DIMENSION_SIZES = with_star_ctes(
    _row_counts_sql("dim_customers_count", "dim_date_count")
)
COUNT_RECONCILIATION = with_star_ctes(
    _row_counts_sql("raw_orders_count", "fact_orders_count")
)
MISSING_ORDER_DATES = with_star_ctes(_row_counts_sql("missing_order_dates"))
MISSING_CUSTOMERS = with_star_ctes(_row_counts_sql("missing_customer_joins"))
MISSING_DATE_KEYS = with_star_ctes(_row_counts_sql("missing_date_joins"))

VALIDATE_WAREHOUSE = with_star_ctes(
    f"""
    SELECT check_name, observed,
           CASE WHEN check_name = 'fact_orders_count'
                    THEN observed = (SELECT count(*) FROM raw_orders)
                WHEN NOT ends_with(check_name, '_count') THEN observed = 0 END AS passed
    FROM ({_row_counts_sql(*_COUNT_SOURCES)}) UNPIVOT (observed FOR check_name IN (COLUMNS(*)))"""
)
