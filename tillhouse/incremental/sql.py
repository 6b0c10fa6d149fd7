"""DuckDB SQL that fully recomputes each incremental load's output, as a reference for tests."""

from tillhouse.schemas import RAW_COLUMNS
from tillhouse.warehouse.sql import (
    CLEANED_TABLE_CTES,
    cleaned,
    build_cleaned_ctes,
    build_order_fact_sql,
    cast_money,
    with_star_ctes,
)

ORDER_MESSAGES = cleaned("(SELECT DISTINCT * FROM order_feed)", "raw_orders")
ITEM_MESSAGES = cleaned("(SELECT DISTINCT * FROM item_feed)", "raw_order_items")
CUSTOMER_MESSAGES = cleaned("(SELECT DISTINCT * FROM customer_feed)", "raw_customers")
PRODUCT_MESSAGES = cleaned("(SELECT DISTINCT * FROM product_feed)", "raw_products")


def latest_messages_sql(messages_sql: str, key_col: str) -> str:
    """Build a subquery that selects the latest message for each non-empty key."""
    return f"""(
        FROM {messages_sql} WHERE {key_col} <> ''
        QUALIFY row_number() OVER (
            PARTITION BY {key_col} ORDER BY changed_at DESC, message_id DESC) = 1)"""


def _upsert_sql(table: str, messages_sql: str, keep_condition: str = "true") -> str:
    key_col = RAW_COLUMNS[table][0]
    return f"""(
        SELECT {", ".join(RAW_COLUMNS[table])} FROM (
            FROM {cleaned(table)} ANTI JOIN {latest_messages_sql(messages_sql, key_col)} USING ({key_col})
            UNION ALL BY NAME FROM {latest_messages_sql(messages_sql, key_col)} WHERE {keep_condition}))"""


_FINAL_ORDERS = _upsert_sql("raw_orders", ORDER_MESSAGES, "NOT is_deleted")
_FINAL_ITEMS = f"""(
    FROM {cleaned("raw_order_items")}
    UNION ALL BY NAME FROM {ITEM_MESSAGES} WHERE order_id <> '')"""
_FINAL_FACT = build_order_fact_sql(_FINAL_ORDERS, _FINAL_ITEMS)


def with_feeds_applied(statement: str) -> str:
    """Rewrite a star schema query to read its tables with all four change feeds applied."""
    customers_sql = _upsert_sql("raw_customers", CUSTOMER_MESSAGES)
    products_sql = _upsert_sql("raw_products", PRODUCT_MESSAGES)
    final_ctes = build_cleaned_ctes(
        _FINAL_ORDERS, _FINAL_ITEMS, customers_sql, products_sql
    )
    return statement.replace(CLEANED_TABLE_CTES, final_ctes)


INCREMENTAL_FACT_LOAD = with_star_ctes(f"FROM {_FINAL_FACT}")

MONTHLY_REVENUE_RESTATEMENT = with_star_ctes(f"""
    SELECT date_trunc('month', order_date)::DATE AS month_start,
           count(DISTINCT order_id) FILTER (is_old) AS orders_before,
           {cast_money("sum(if(is_old, total_revenue, 0))")} AS revenue_before,
           count(DISTINCT order_id) FILTER (NOT is_old) AS orders_after,
           {cast_money("sum(if(is_old, 0, total_revenue))")} AS revenue_after,
           (orders_before, revenue_before) <> (orders_after, revenue_after) AS restated
    FROM (SELECT *, true AS is_old FROM fact UNION ALL SELECT *, false FROM {_FINAL_FACT})
    GROUP BY month_start""")

DIM_CUSTOMERS_UPSERT = with_star_ctes(f"""
    FROM customers ANTI JOIN {latest_messages_sql(CUSTOMER_MESSAGES, "customer_id")} USING (customer_id)
    UNION ALL BY NAME
    SELECT COLUMNS('^customer'), changed_at AS updated_at
    FROM {latest_messages_sql(CUSTOMER_MESSAGES, "customer_id")}""")

_CATEGORY_EVENTS = f"""(
    SELECT product_id, TIMESTAMP '-infinity' AS since, min(product_category_name) AS category
    FROM products WHERE product_id <> '' GROUP BY product_id
    UNION ALL
    SELECT product_id, changed_at, last(product_category_name ORDER BY message_id)
    FROM {PRODUCT_MESSAGES} WHERE product_id <> '' GROUP BY ALL)"""

DIM_PRODUCTS_HISTORY = with_star_ctes(f"""
    SELECT product_id, (row_number() OVER w)::INT AS version_no, category AS product_category_name,
           nullif(since, '-infinity') AS valid_from, lead(since) OVER w AS valid_to,
           valid_to IS NULL AS is_current
    FROM (FROM {_CATEGORY_EVENTS}
          QUALIFY lag([category]) OVER (PARTITION BY product_id ORDER BY since)
                  IS DISTINCT FROM [category])
    WINDOW w AS (PARTITION BY product_id ORDER BY since)""")

CATEGORY_REVENUE_AS_SOLD = with_star_ctes(f"""
    SELECT category_at_sale, category_now, count(*) AS total_items_sold,
           {cast_money("sum(price)")} AS total_product_revenue
    FROM (SELECT price, last(category ORDER BY since) AS category_now,
                 last(category ORDER BY since) FILTER (since <= changed_at) AS category_at_sale
          FROM {ITEM_MESSAGES} LEFT JOIN {_CATEGORY_EVENTS} USING (product_id)
          GROUP BY message_id, price)
    GROUP BY ALL""")
