"""DuckDB reference queries used by the tests to cross-check pipeline results."""

from collections.abc import Sequence

from tillhouse.functions.calendar import CALENDAR_FIELDS
from tillhouse.incremental.sql import with_feeds_applied
from tillhouse.quality.sql import VALIDATE_WAREHOUSE
from tillhouse.reports import sql as reports
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.sql import CSV_EXTRACT_LOAD
from tillhouse.warehouse.modelling import FACT_COLUMNS
from tillhouse.warehouse.sql import (
    FACT_ORDER_ITEMS,
    cleaned,
    build_order_fact_sql,
    cast_money,
    with_star_ctes,
)
from tillhouse.warehouse.storage import LOOKUP_COLUMNS

_UNION_ALL = " UNION ALL ".join
_SOURCES = {
    "dim_customers": "customers",
    "dim_products": "products",
    "dim_date": "calendar",
    "fact_orders": "fact",
}

BUILD_WAREHOUSE = with_star_ctes(
    _UNION_ALL(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
                   count(DISTINCT {LOOKUP_COLUMNS[table][0]}) AS distinct_keys,
                   (SELECT list_sum([*COLUMNS(*)])::BIGINT
                    FROM (SELECT count(*) - count(COLUMNS(*)) FROM {source})) AS null_cells,
                   {cast_money("sum(total_revenue)" if source == "fact" else "NULL")} AS total_revenue
            FROM {source}""" for table, source in _SOURCES.items())
)

TABLE_LAYOUT = with_star_ctes(
    _UNION_ALL(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count(v) AS null_rows, count(*) FILTER (v = '') AS blank_rows,
                   max(v) AS lookup_value, count(*) FILTER (v = highest) AS lookup_rows
            FROM (SELECT {column}::VARCHAR AS v, max(v) OVER () AS highest FROM {source})"""
        for table, source in _SOURCES.items()
        for column in LOOKUP_COLUMNS[table]
    )
)

DASHBOARD_SALES_CUBE = with_star_ctes(
    f"""
    SELECT ['month,state,category', 'month,state', 'month,category', 'month', 'state,category',
            'state', 'category', 'all']
               [1 + grouping(month_start, customer_state, product_category_name)] AS grouped_by,
           month_start, customer_state, product_category_name,
           count(DISTINCT order_id) AS total_orders, {reports.UNITS_AND_REVENUE}
    FROM items
    LEFT JOIN (SELECT order_id, min({reports.MONTH_START}) AS month_start,
                      min(nullif(customer_state, '')) AS customer_state
               FROM sales GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name
               FROM products GROUP BY ALL) USING (product_id)
    GROUP BY CUBE (month_start, customer_state, product_category_name) HAVING count(*) > 0"""
)

PUBLISH_KPI_REPORTS = _UNION_ALL(
    f"""SELECT '{name}' AS report_name, count(*) AS row_count,
               {cast_money(f"sum({control_col})")} AS control_total
        FROM ({report_sql})"""
    for name, report_sql, control_col in (
        ("executive_summary", reports.EXECUTIVE_SUMMARY, "total_revenue"),
        ("revenue_by_status", reports.REVENUE_BY_STATUS, "total_revenue"),
        ("monthly_revenue", reports.MONTHLY_REVENUE, "total_revenue"),
        ("revenue_by_weekday", reports.REVENUE_BY_WEEKDAY, "total_revenue"),
        ("revenue_by_state", reports.REVENUE_BY_STATE, "total_revenue"),
        ("top_categories", reports.TOP_CATEGORIES, "total_product_revenue"),
        ("top_customers", reports.TOP_CUSTOMERS, "total_revenue"),
        ("customer_rfm", reports.CUSTOMER_RFM, "monetary"),
        ("customer_segments", reports.CUSTOMER_SEGMENTS, "monetary"),
        ("repeat_customer_rate", reports.REPEAT_CUSTOMER_RATE, "total_customers"),
        ("customer_retention", reports.CUSTOMER_RETENTION, "total_customers"),
    )
)


def _cleaned_export_sql(table: str) -> str:
    fields = (
        f"field_values[{i}] AS {name}" for i, name in enumerate(RAW_COLUMNS[table], 1)
    )
    predicate = f"table_name = '{table}' AND outcome = 'loaded'"
    return cleaned(
        f"(SELECT {', '.join(fields)} FROM exports WHERE {predicate})", table
    )


CSV_TO_MONTHLY_REVENUE = f"""
    WITH exports AS ({CSV_EXTRACT_LOAD})
    SELECT year(order_date)::INT AS "year", month(order_date)::INT AS "month",
           monthname(order_date) AS month_name, {reports.ORDER_MEASURES}
    FROM {build_order_fact_sql(_cleaned_export_sql("raw_orders"), _cleaned_export_sql("raw_order_items"))} GROUP BY ALL"""

DAILY_WAREHOUSE_UPDATE = with_feeds_applied(f"""
    SELECT 'table' AS output_kind, table_name AS output_name, row_count,
           {cast_money("null_cells")} AS control_total
    FROM ({BUILD_WAREHOUSE})
    UNION ALL SELECT 'report', * FROM ({PUBLISH_KPI_REPORTS})
    UNION ALL SELECT 'check', check_name, observed, NULL FROM ({VALIDATE_WAREHOUSE})
              WHERE NOT ends_with(check_name, '_count')""")


def _table_diff_sql(table: str, columns: Sequence[str]) -> str:
    table_sql = with_star_ctes(f"FROM {_SOURCES[table]}")
    key = columns[0]

    def build_diff_predicate(list_agg: str) -> str:
        before, after = (
            f"list_sort({list_agg} FILTER (side = {side}))" for side in (-1, 1)
        )
        return f"{before} IS DISTINCT FROM {after}"

    changed_columns_sql = ", ".join(
        f"if({build_diff_predicate(f'list(DISTINCT t.{c})')}, ['{c}'], [])"
        for c in columns
    )
    revenue_change_sql = (
        "sum(side * total_revenue)" if "total_revenue" in columns else "NULL"
    )
    return f"""
        SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value,
               if(min(side) = 1, 'added', if(max(side) = -1, 'removed', 'changed')) AS change_type,
               count(*) FILTER (side = -1) AS rows_before, count(*) FILTER (side = 1) AS rows_after,
               if(min(side) < max(side), flatten([{changed_columns_sql}]), NULL) AS changed_columns,
               {cast_money(revenue_change_sql)} AS revenue_change
        FROM (SELECT *, r AS whole, -1 AS side FROM ({table_sql}) r
              UNION ALL SELECT *, r, 1 FROM ({with_feeds_applied(table_sql)}) r) t
        GROUP BY {key} HAVING {build_diff_predicate("list(whole)")}"""


COMPARE_WAREHOUSES = _UNION_ALL(
    [
        _table_diff_sql("dim_customers", RAW_COLUMNS["raw_customers"]),
        _table_diff_sql("dim_products", RAW_COLUMNS["raw_products"]),
        _table_diff_sql("dim_date", ["date_key", *CALENDAR_FIELDS]),
        _table_diff_sql("fact_orders", FACT_COLUMNS),
    ]
)

_DIMENSION_MEMBERS = {
    "dim_customers": (
        "customer_id",
        "SELECT DISTINCT customer_id id FROM customers WHERE id <> ''",
    ),
    "dim_products": (
        "product_id",
        "SELECT DISTINCT product_id id FROM products WHERE id <> ''",
    ),
    "dim_date": ("order_date", f"FROM {reports.DATE_SPINE}"),
}
EXPORT_DASHBOARD_MODEL = with_star_ctes(
    _UNION_ALL(
        f"""SELECT '{fact}' AS fact_name, '{dimension}' AS dimension_name,
                   (SELECT count(*) + 1 FROM ({members_sql})) AS dimension_rows,
                   count(*) AS joined_rows, count(DISTINCT [id]) AS used_members,
                   {cast_money("coalesce(sum(f.total_revenue), 0)")} AS total_revenue,
                   count(*) - count(id) AS unknown_rows,
                   {cast_money("coalesce(sum(f.total_revenue) FILTER (id IS NULL), 0)")}
                       AS unknown_revenue
            FROM ({fact_sql}) f LEFT JOIN ({members_sql}) m(id) ON id = {foreign_key}"""
        for fact, fact_sql in (
            ("fact_orders", "FROM fact"),
            ("fact_order_items", FACT_ORDER_ITEMS),
        )
        for dimension, (foreign_key, members_sql) in _DIMENSION_MEMBERS.items()
        if (fact, dimension) != ("fact_orders", "dim_products")
    )
)
