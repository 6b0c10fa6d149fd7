"""DuckDB SQL reference implementation of the warehouse, used to verify results in tests.

Other packages have their own reference queries. The SQL is deliberately naive: plain joins,
plain windows and all-pairs comparisons, without the Spark jobs' scalability optimisations.
"""

from tillhouse.schemas import (
    ITEM_AMOUNT_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_SIZE_COLUMNS,
    RAW_COLUMNS,
)

_NUMERIC_PATTERN = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
_TIMESTAMP_PATTERN = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?"


def parse_column_sql(column: str) -> str:
    """Return the SQL expression that cleans and parses a raw column."""
    trimmed = f"trim({column}, ' ')"
    numeric_text = (
        f"CASE WHEN regexp_full_match({column}, '{_NUMERIC_PATTERN}') THEN {column} END"
    )
    if column in ORDER_TIMESTAMP_COLUMNS:
        timestamp = f"try_strptime({trimmed}, '%d/%m/%Y %H:%M')"
        return f"CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') THEN {timestamp} END"
    if column in ITEM_AMOUNT_COLUMNS + PRODUCT_SIZE_COLUMNS:
        return f"TRY_CAST({numeric_text} AS DECIMAL(10, 2))"
    if column in PRODUCT_COUNT_COLUMNS:
        return (
            f"TRY_CAST(TRY_CAST({numeric_text} AS DECIMAL(18, 0)) AS UBIGINT)::BIGINT"
        )
    return f"nullif({trimmed}, '')" if column == "product_category_name" else trimmed


def cleaned(source: str, layout: str | None = None) -> str:
    """Return a subquery that cleans a raw table, or a feed with the raw schema named by ``layout``."""
    columns = ", ".join(
        f"{parse_column_sql(name)} AS {name}" for name in RAW_COLUMNS[layout or source]
    )
    return f"(SELECT * REPLACE ({columns}) FROM {source})"


def cast_money(amount: str) -> str:
    """Return SQL that casts an amount to the warehouse's money type."""
    return f"({amount})::DECIMAL(18, 2)"


def divide_rounded(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL for an exact division, rounded once to ``scale`` decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend, divisor = (
        f"(({operand})::DECIMAL(30, 2) * 100)::HUGEINT"
        for operand in (numerator, denominator)
    )
    abs_quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    signed_quotient = (
        f"(sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DECIMAL(28, 0)"
    )
    return f"({signed_quotient} * {10.0**-scale:.{scale}f})::DECIMAL({16 + scale}, {scale})"


def build_order_fact_sql(orders: str, items: str) -> str:
    """Return a subquery that builds the order fact table from cleaned orders and items."""
    return f"""(
        SELECT o.order_id, customer_id, order_purchase_timestamp::DATE AS order_date, order_status,
               {", ".join(ORDER_TIMESTAMP_COLUMNS)}, measures.*
        FROM {orders} o, LATERAL (
            SELECT count(*) AS total_items,
                   {cast_money("coalesce(sum(price), 0)")} AS product_revenue,
                   {cast_money("coalesce(sum(freight_value), 0)")} AS freight_revenue,
                   {cast_money("coalesce(sum(price + freight_value), 0)")} AS total_revenue
            FROM {items} i WHERE i.order_id = o.order_id) measures)"""


def build_cleaned_ctes(orders: str, items: str, customers: str, products: str) -> str:
    """Return CTE definitions for the four cleaned tables, for use in a ``WITH`` clause."""
    return f"""clean_orders AS {orders}, items AS {items},
               customers AS {customers}, products AS {products}"""


CLEANED_TABLE_CTES = build_cleaned_ctes(*map(cleaned, RAW_COLUMNS))


def with_star_ctes(query: str) -> str:
    """Wrap a query with CTEs for the cleaned tables, ``fact``, ``calendar`` and ``sales``."""
    return f"""
        WITH {CLEANED_TABLE_CTES},
             fact AS {build_order_fact_sql("clean_orders", "items")},
             calendar AS (
                SELECT d AS date_key, year(d)::INT AS "year", quarter(d)::INT AS "quarter",
                       month(d)::INT AS "month", monthname(d) AS month_name, day(d)::INT AS "day",
                       dayname(d) AS day_name, dayofweek(d)::INT + 1 AS day_of_week
                FROM (SELECT DISTINCT order_date AS d FROM fact) WHERE d IS NOT NULL),
             sales AS (SELECT * FROM fact LEFT JOIN customers USING (customer_id))
        SELECT * FROM ({query})"""


DIM_CUSTOMERS = with_star_ctes("FROM customers")
DIM_PRODUCTS = with_star_ctes("FROM products")
DIM_DATE = with_star_ctes("FROM calendar")
FACT_ORDERS = with_star_ctes("FROM fact")
CALENDAR_PREVIEW = with_star_ctes("FROM calendar ORDER BY date_key LIMIT 100")

FACT_ORDER_ITEMS = with_star_ctes(f"""
    SELECT order_id, product_id, order_date, customer_id, order_status,
           (SELECT min(product_category_name) FROM products p WHERE p.product_id = i.product_id)
               AS product_category_name,
           price, freight_value, {cast_money("price + freight_value")} AS total_revenue
    FROM items i LEFT JOIN (
        FROM fact QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY order_purchase_timestamp, customer_id, order_status) = 1
    ) USING (order_id)""")

ORDER_REVENUE_ROLLUP = STORED_ITEM_TOTALS = with_star_ctes(f"""
    SELECT order_id, count(*) AS total_items, {cast_money("sum(price)")} AS product_revenue,
           {cast_money("sum(freight_value)")} AS freight_revenue,
           {cast_money("sum(price + freight_value)")} AS total_revenue
    FROM items GROUP BY ALL""")

ORDERS_WITH_CUSTOMER = with_star_ctes("""
    SELECT order_id, order_date, total_revenue, customer_unique_id, customer_city, customer_state
    FROM sales""")

ORDERS_WITH_DATE = with_star_ctes("""
    SELECT order_id, order_date, "year", "month", month_name, day_name, total_revenue
    FROM fact LEFT JOIN calendar ON order_date = date_key""")
