"""DuckDB reference queries that the tests use to verify the streaming tables' final contents."""

from tillhouse.incremental.sql import (
    CUSTOMER_MESSAGES,
    ITEM_MESSAGES,
    ORDER_MESSAGES,
    latest_messages_sql,
)
from tillhouse.warehouse.sql import cast_money, with_star_ctes


def _sum_money(amount: str) -> str:
    return cast_money(f"coalesce(sum({amount}), 0)")


STREAM_FEED_LANDING = f"""
    SELECT message_id, changed_at, is_deleted, order_id, customer_id, order_status,
           order_purchase_timestamp::DATE AS order_date,
           date_sub('second', changed_at, received_at) AS delay_seconds,
           coalesce(order_id, '') = '' AS quarantined
    FROM {ORDER_MESSAGES}"""

STREAM_ORDER_STATUS = f"""
    SELECT order_id, w.order_status, min(m.changed_at) AS first_changed_at,
           w.changed_at AS last_changed_at, count(*) AS message_count
    FROM {latest_messages_sql(ORDER_MESSAGES, "order_id")} w JOIN {ORDER_MESSAGES} m USING (order_id)
    WHERE NOT w.is_deleted GROUP BY ALL"""

STREAM_UNAPPROVED_ORDERS = f"""
    SELECT order_id,
           min(changed_at) FILTER (order_status = 'created' AND NOT is_deleted) AS created_at,
           created_at + INTERVAL 48 HOURS AS deadline,
           min(changed_at) FILTER (is_deleted OR (order_status <> '' AND order_status <> 'created'))
               AS resolved_at
    FROM {ORDER_MESSAGES} WHERE order_id <> '' GROUP BY order_id
    HAVING deadline < (SELECT max(changed_at) FROM order_feed)
       AND deadline < coalesce(resolved_at, 'infinity')"""

STREAM_HOURLY_REVENUE = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start,
           count(DISTINCT nullif(order_id, '')) AS total_orders, count(*) AS total_items,
           {_sum_money("price")} AS product_revenue, {_sum_money("freight_value")} AS freight_revenue,
           {_sum_money("price + freight_value")} AS total_revenue
    FROM {ITEM_MESSAGES} GROUP BY ALL"""

STREAM_CATEGORY_REVENUE = with_star_ctes(f"""
    SELECT changed_at::DATE AS sale_date,
           (row_number() OVER (
               PARTITION BY sale_date
               ORDER BY sum(price) DESC NULLS LAST, product_category_name NULLS FIRST
           ))::INT AS category_rank,
           product_category_name, count(*) AS total_items_sold,
           {cast_money("sum(price)")} AS total_product_revenue
    FROM {ITEM_MESSAGES} LEFT JOIN products USING (product_id)
    GROUP BY sale_date, product_category_name QUALIFY category_rank <= 20""")

STREAM_ORDER_REVENUE = f"""
    SELECT o.message_id, o.order_id, o.changed_at AS created_at, count(i.message_id) AS total_items,
           {_sum_money("price + freight_value")} AS total_revenue
    FROM {ORDER_MESSAGES} o LEFT JOIN {ITEM_MESSAGES} i
      ON i.order_id = o.order_id
     AND i.changed_at BETWEEN o.changed_at - INTERVAL 6 HOURS AND o.changed_at + INTERVAL 6 HOURS
    WHERE NOT is_deleted AND o.order_id <> '' AND order_status = 'created' GROUP BY ALL"""

STREAM_CUSTOMER_ACTIVITY = with_star_ctes(f"""
    SELECT customer_unique_id, count(DISTINCT order_id) AS frequency,
           frequency - count(DISTINCT order_id) FILTER (r.message_id IS NULL) AS new_orders,
           max(order_purchase_timestamp)::DATE AS last_order_date,
           if(frequency = 1, 'One-time Customer', 'Repeat Customer') AS customer_type
    FROM (FROM clean_orders UNION ALL BY NAME FROM {ORDER_MESSAGES} WHERE NOT is_deleted) r
    JOIN (FROM customers UNION ALL BY NAME FROM {CUSTOMER_MESSAGES}) c USING (customer_id)
    WHERE customer_unique_id <> '' AND order_id <> ''
    GROUP BY customer_unique_id HAVING count(r.message_id) > 0""")
