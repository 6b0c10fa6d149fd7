"""DuckDB SQL equivalents of the drill-downs, used as reference queries in tests."""

from tillhouse.reports.sql import ORDER_MEASURES, RFM, value_segment_sql
from tillhouse.schemas import (
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_SIZE_COLUMNS,
)
from tillhouse.warehouse.sql import cast_money, with_star_ctes, divide_rounded

_ORDER_SUMMARY_COLUMNS = "order_id, customer_id, order_status, order_date"
_ARRIVED = "order_delivered_customer_date::DATE"
_PROMISED = "order_estimated_delivery_date::DATE"
_SALES_MEASURES = f"count(*) AS units, {cast_money('sum(price)')} AS product_revenue"


def _revenue_by(period: str) -> str:
    return with_star_ctes(f"""
        SELECT {period}, {ORDER_MEASURES}
        FROM fact LEFT JOIN calendar ON order_date = date_key GROUP BY ALL""")


def _deliveries_by(period: str) -> str:
    return with_star_ctes(f"""
        SELECT {period}, count(*) AS deliveries,
               count(*) FILTER ({_ARRIVED} > {_PROMISED}) AS late_deliveries
        FROM fact WHERE {_ARRIVED} IS NOT NULL GROUP BY ALL""")


ORDER_STATEMENTS = with_star_ctes(f"""
    SELECT order_id, product_revenue AS goods, freight_revenue AS freight, total_revenue AS billed,
           {cast_money("goods + freight - billed")} AS unbilled
    FROM fact""")
ORDER_TIMELINES = with_star_ctes(
    f"SELECT order_id, {', '.join(ORDER_TIMESTAMP_COLUMNS)} FROM fact"
)
ORDER_AGES = with_star_ctes("""
    SELECT order_id, order_status, (max(order_date) OVER () - order_date)::INT AS age_days
    FROM fact""")
ORDERS_IN_TIME_ORDER = with_star_ctes(f"SELECT {_ORDER_SUMMARY_COLUMNS} FROM fact")
LARGEST_ORDERS = with_star_ctes("""
    SELECT order_id, total_items, total_revenue FROM fact
    ORDER BY 3 DESC, 1 NULLS FIRST LIMIT 20""")
HIGH_VALUE_DELIVERIES = with_star_ctes(f"""
    SELECT {_ORDER_SUMMARY_COLUMNS}, total_revenue FROM fact
    WHERE order_status = 'delivered' AND total_revenue >= 1000""")
ORDERS_WITH_CARRIER = with_star_ctes(f"""
    SELECT {_ORDER_SUMMARY_COLUMNS} FROM fact
    WHERE order_delivered_carrier_date IS NOT NULL AND {_ARRIVED} IS NULL""")
FREIGHT_SHARES = with_star_ctes(f"""
    SELECT order_id, {divide_rounded("100 * freight_revenue", "total_revenue")} AS freight_pct
    FROM fact""")
DELIVERY_LEAD_TIMES = with_star_ctes(f"""
    SELECT order_id, ({_PROMISED} - order_date)::INT AS promised_days,
           ({_ARRIVED} - order_date)::INT AS actual_days
    FROM fact""")
ORDER_FUNNEL = with_star_ctes("""
    SELECT sum((COLUMNS(*) IS NOT NULL)::INT)::BIGINT
    FROM (SELECT order_purchase_timestamp AS reached_purchase,
                 order_approved_at AS reached_approval,
                 order_delivered_carrier_date AS reached_carrier,
                 order_delivered_customer_date AS reached_delivery FROM fact)""")
ORDERS_BY_VALUE_BAND = with_star_ctes(f"""
    SELECT {value_segment_sql("total_revenue")} AS value_band, {ORDER_MEASURES}
    FROM fact GROUP BY ALL""")
FREIGHT_BY_STATUS = with_star_ctes(f"""
    SELECT order_status, {cast_money("sum(freight_revenue)")} AS freight_revenue
    FROM fact GROUP BY ALL""")
PURCHASE_PERIOD_BY_STATUS = with_star_ctes("""
    SELECT order_status, min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fact GROUP BY ALL""")

REVENUE_BY_YEAR = _revenue_by('"year"')
REVENUE_BY_QUARTER = _revenue_by('"year", "quarter"')
REVENUE_BY_MONTH_OF_YEAR = _revenue_by('"month"')
REVENUE_BY_DAY_OF_MONTH = _revenue_by('"day"')
REVENUE_THROUGH_THE_WEEK = _revenue_by('"year", day_of_week')
REVENUE_BY_HOUR = _revenue_by('hour(order_purchase_timestamp)::INT AS "hour"')
DELIVERIES_BY_DAY = _deliveries_by(f"{_ARRIVED} AS delivered_on")
DELIVERIES_BY_MONTH_NAME = _deliveries_by(f"monthname({_ARRIVED}) AS month_name")
DELIVERIES_BY_WEEKDAY = _deliveries_by(f"dayname({_ARRIVED}) AS day_name")

LISTING_DETAILS = with_star_ctes(
    f"SELECT product_id, {', '.join(PRODUCT_COUNT_COLUMNS)} FROM products"
)
PARCEL_SIZES = with_star_ctes(
    f"SELECT product_id, {', '.join(PRODUCT_SIZE_COLUMNS)} FROM products"
)
CATALOGUE_BY_CATEGORY = with_star_ctes("""
    SELECT product_category_name, count(*) AS products FROM products GROUP BY ALL""")
PRODUCTS_WITH_SALES = with_star_ctes(
    f"""
    SELECT product_id, product_category_name, units, product_revenue
    FROM products
    LEFT JOIN (SELECT product_id, {_SALES_MEASURES} FROM items GROUP BY 1) USING (product_id)"""
)
UNSOLD_PRODUCTS = with_star_ctes(
    """
    SELECT product_id, product_category_name FROM products ANTI JOIN items USING (product_id)"""
)
PRODUCTS_BY_UNITS = with_star_ctes(
    f"SELECT product_id, {_SALES_MEASURES} FROM items GROUP BY ALL"
)
AVERAGE_PRICES = with_star_ctes(f"""
    SELECT product_id, {divide_rounded("sum(price)", "count(price)")} AS average_price
    FROM items GROUP BY ALL""")
REPRICED_PRODUCTS = with_star_ctes("""
    SELECT product_id, min(price) AS lowest_price, max(price) AS highest_price
    FROM items GROUP BY ALL HAVING count(DISTINCT price) > 1""")
PRICE_POINTS = with_star_ctes("""
    SELECT (sign(price) * floor(abs(price) + 0.5))::BIGINT AS price_point, count(*) AS units
    FROM items GROUP BY ALL""")
ITEM_TOTALS = with_star_ctes(
    f"""
    SELECT {_SALES_MEASURES}, {cast_money("sum(freight_value)")} AS freight_revenue FROM items"""
)
BASKET_SIZES = with_star_ctes(f"""
    SELECT total_items, count(DISTINCT [order_id]) AS baskets,
           {cast_money("sum(price + freight_value)")} AS total_revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS total_items FROM items)
    GROUP BY ALL""")
ITEMS_WITH_WEIGHT = with_star_ctes(
    """
    SELECT i.*, product_weight_g
    FROM raw_order_items i LEFT JOIN products p ON p.product_id = trim(i.product_id, ' ')"""
)
ITEM_CHARGES_IN_CENTS = with_star_ctes("""
    SELECT order_id, product_id, (100 * price + 100 * freight_value)::BIGINT AS charge_cents
    FROM items""")
KNOWN_ITEM_CHARGES = with_star_ctes(f"""
    SELECT order_id, product_id,
           {cast_money("coalesce(price + freight_value, price, freight_value, 0)")} AS known_charge
    FROM items""")

CUSTOMER_PREVIEW = with_star_ctes("FROM customers ORDER BY ALL NULLS FIRST LIMIT 100")
CUSTOMER_RECORD_COUNT = "SELECT count(*) AS customer_records FROM raw_customers"
CUSTOMER_RECORDS_BY_CITY = with_star_ctes(
    """
    SELECT customer_state, customer_city, count(*) AS records FROM customers GROUP BY ALL"""
)
PEOPLE_BY_STATE = with_star_ctes("""
    SELECT customer_state, count(DISTINCT customer_unique_id) AS people
    FROM customers GROUP BY ALL""")
PEOPLE_WITH_SEVERAL_RECORDS = with_star_ctes("""
    SELECT customer_unique_id, count(*) AS row_count
    FROM customers GROUP BY ALL HAVING row_count > 1""")
CUSTOMERS_BY_ORDER_COUNT = with_star_ctes(
    f"""
    SELECT frequency AS total_orders, count(*) AS total_customers FROM {RFM} GROUP BY ALL"""
)
DELIVERY_AREAS = with_star_ctes("""
    SELECT DISTINCT customer_state, customer_zip_code_prefix FROM customers""")
ORDERS_WITH_ZIP_CODE = with_star_ctes("""
    SELECT order_id, order_status, customer_zip_code_prefix FROM sales""")
PADDED_CITY_NAMES = """
    SELECT trim(customer_city, ' ') AS city, count(*) AS records FROM raw_customers
    WHERE customer_city[1] = ' ' OR customer_city[-1] = ' ' GROUP BY ALL"""
