"""DuckDB reference queries for tests: the rows each model must score, without the predictions."""

from tillhouse.reports.sql import RFM
from tillhouse.warehouse.sql import cast_money, with_star_ctes

_LAST_ORDER_DATE = "(SELECT max(order_date) FROM fact)"
_HISTORY_FILTER = f"order_date <= {_LAST_ORDER_DATE} - 180"
_KNOWN_CUSTOMERS = f"FROM sales WHERE customer_unique_id <> '' GROUP BY 1 HAVING bool_or({_HISTORY_FILTER})"

CUSTOMERS_TO_CLUSTER = with_star_ctes(f"""
    SELECT * EXCLUDE (last_order_date) FROM {RFM}
    WHERE customer_unique_id <> '' AND last_order_date IS NOT NULL""")

REPEAT_PURCHASE_OUTCOMES = with_star_ctes(f"""
    SELECT customer_unique_id, count(DISTINCT order_id) FILTER ({_HISTORY_FILTER}) AS past_orders,
           NOT bool_and({_HISTORY_FILTER}) AS bought_again
    {_KNOWN_CUSTOMERS}""")

FUTURE_VALUE_OUTCOMES = with_star_ctes(f"""
    SELECT customer_unique_id, {cast_money(f"sum(total_revenue) FILTER ({_HISTORY_FILTER})")} AS past_revenue,
           {cast_money(f"sum(if(NOT {_HISTORY_FILTER}, total_revenue, 0))")} AS future_revenue
    {_KNOWN_CUSTOMERS}""")

LATE_DELIVERY_OUTCOMES = with_star_ctes(
    f"""
    SELECT order_id, order_date,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS was_late
    FROM fact WHERE order_status = 'delivered' AND was_late IS NOT NULL AND NOT {_HISTORY_FILTER}"""
)

FREIGHT_TO_ESTIMATE = with_star_ctes("""
    SELECT order_id, product_id, freight_value FROM items
    WHERE order_id[-1] IN ('0', '1', '2') OR freight_value IS NULL""")

CATEGORIES_TO_SUGGEST = with_star_ctes("""
    SELECT product_id, product_category_name FROM products
    WHERE product_id[-1] IN ('0', '1', '2') OR product_category_name IS NULL""")

REVENUE_TO_FORECAST = with_star_ctes(
    f"""
    SELECT customer_state, forecast_date,
           {cast_money("sum(if(order_date = forecast_date, total_revenue, 0))")} AS actual_revenue
    FROM sales, (SELECT {_LAST_ORDER_DATE} - n::INT AS forecast_date FROM range(28) t(n))
    WHERE customer_state <> '' GROUP BY 1, 2 HAVING min(order_date) <= {_LAST_ORDER_DATE} - 28"""
)
