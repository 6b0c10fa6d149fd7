"""Reference implementations of the reports in DuckDB SQL, used to verify results in tests."""

from tillhouse.warehouse.sql import (
    FACT_ORDER_ITEMS,
    cast_money,
    with_star_ctes,
    divide_rounded,
)

_REVENUE = f"{cast_money('sum(total_revenue)')} AS total_revenue"
UNITS_AND_REVENUE = (
    f"count(*) AS total_items_sold, {cast_money('sum(price)')} AS total_product_revenue"
)
MONTH_START = "date_trunc('month', order_date)::DATE"
DATE_SPINE = """(
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d
    FROM fact)"""


def _revenue_per_row_sql(places: int) -> str:
    return (
        f"{divide_rounded('sum(total_revenue)', 'count(*)', places)} AS avg_order_value"
    )


def _revenue_per_order_sql(places: int) -> str:
    return divide_rounded("sum(total_revenue)", "count(DISTINCT order_id)", places)


def value_segment_sql(spend: str) -> str:
    return f"if({spend} >= 1000, 'High Value', if({spend} >= 500, 'Medium Value', 'Low Value'))"


ORDER_MEASURES = (
    f"count(DISTINCT order_id) AS total_orders, {_REVENUE}, {_revenue_per_row_sql(2)}"
)

_SUMMARY = f"""
    SELECT count(DISTINCT order_id) AS total_orders, {_REVENUE}, {_revenue_per_order_sql(2)} AS aov,
           {_revenue_per_row_sql(2)}, min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fact"""
_AOV = f"SELECT {_revenue_per_order_sql(5)} AS aov FROM fact"
_DELIVERED_AOV = f"""
    SELECT {_revenue_per_order_sql(5)} AS delivered_aov FROM fact WHERE order_status = 'delivered'"""
RFM = f"""(
    SELECT customer_unique_id, max(order_date) AS last_order_date,
           (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS frequency, {cast_money("sum(total_revenue)")} AS monetary
    FROM sales GROUP BY customer_unique_id)"""

EXECUTIVE_SUMMARY = with_star_ctes(_SUMMARY)
BUSINESS_OVERVIEW = with_star_ctes(
    f"SELECT * EXCLUDE (avg_order_value) FROM ({_SUMMARY})"
)
AOV_OVERALL = with_star_ctes(_AOV)
AOV_DELIVERED = with_star_ctes(_DELIVERED_AOV)
AOV_OVERALL_AND_DELIVERED = with_star_ctes(
    f"FROM ({_AOV}) POSITIONAL JOIN ({_DELIVERED_AOV})"
)

REVENUE_TOTALS = with_star_ctes(f"""
    SELECT {cast_money("sum(product_revenue)")} AS total_product_revenue,
           {cast_money("sum(freight_revenue)")} AS total_freight_revenue, {_REVENUE}
    FROM fact""")

REVENUE_BY_STATUS = with_star_ctes(f"""
    SELECT order_status, count(*) AS total_orders, {_REVENUE}, {_revenue_per_row_sql(5)}
    FROM fact GROUP BY ALL""")

AOV_BY_STATUS = with_star_ctes(
    f"SELECT order_status, count(*) AS total_orders, {_revenue_per_row_sql(8)} FROM fact GROUP BY ALL"
)

DELIVERED_VS_OTHER = with_star_ctes(f"""
    SELECT if(order_status = 'delivered', 'delivered', 'not_delivered') AS status_group,
           count(*) AS total_orders, {_REVENUE}, {_revenue_per_row_sql(5)}
    FROM fact GROUP BY ALL""")

REVENUE_BY_STATE = with_star_ctes(
    f"SELECT customer_state, {ORDER_MEASURES} FROM sales GROUP BY ALL"
)

REVENUE_BY_CITY = with_star_ctes(f"""
    SELECT lower(strip_accents(customer_state)) AS state_key,
           lower(strip_accents(customer_city)) AS city_key, {ORDER_MEASURES}
    FROM sales GROUP BY ALL""")

MONTHLY_REVENUE = with_star_ctes(f"""
    SELECT "year", "month", month_name, {ORDER_MEASURES}
    FROM fact LEFT JOIN calendar ON order_date = date_key GROUP BY ALL""")

REVENUE_BY_WEEKDAY = with_star_ctes(
    f"SELECT dayname(order_date) AS day_name, {ORDER_MEASURES} FROM fact GROUP BY ALL"
)

REVENUE_CALENDAR_ROLLUP = with_star_ctes(f"""
    SELECT CASE WHEN "month" IS NOT NULL THEN 'month'
                WHEN "quarter" IS NOT NULL THEN 'quarter' ELSE 'year' END AS period_level,
           "year", "quarter", "month", {ORDER_MEASURES}
    FROM fact JOIN calendar ON order_date = date_key GROUP BY "year", ROLLUP ("quarter", "month")
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, {ORDER_MEASURES} FROM fact""")


def _growth_pct_sql(prior_revenue: str) -> str:
    return f"if({prior_revenue} > 0, {divide_rounded(f'100 * (total_revenue - {prior_revenue})', prior_revenue)}, NULL)"


MONTHLY_REVENUE_GROWTH = with_star_ctes(f"""
    WITH months AS (
        SELECT date_trunc('month', d)::DATE AS month_start,
               {cast_money("coalesce(sum(total_revenue), 0)")} AS total_revenue
        FROM {DATE_SPINE} LEFT JOIN fact ON order_date = d GROUP BY ALL),
    compared AS (
        SELECT *, lag(total_revenue) OVER w AS a_month_ago,
               lag(total_revenue, 12) OVER w AS a_year_ago
        FROM months WINDOW w AS (ORDER BY month_start))
    SELECT month_start, total_revenue, {_growth_pct_sql("a_month_ago")} AS month_growth_pct,
           {_growth_pct_sql("a_year_ago")} AS year_growth_pct,
           (rank() OVER (ORDER BY total_revenue DESC))::INT AS revenue_rank
    FROM compared""")

DAILY_REVENUE_TREND = with_star_ctes(f"""
    SELECT *, {divide_rounded("sum(total_revenue) OVER w", "count(*) OVER w")} AS avg_revenue_7d,
           {cast_money("sum(total_revenue) OVER (ORDER BY order_date)")} AS running_revenue
    FROM (SELECT d AS order_date, count(DISTINCT order_id) AS total_orders,
                 {cast_money("coalesce(sum(total_revenue), 0)")} AS total_revenue
          FROM {DATE_SPINE} LEFT JOIN fact ON fact.order_date = d GROUP BY d)
    WINDOW w AS (ORDER BY order_date ROWS 6 PRECEDING)""")

TOP_CATEGORIES = with_star_ctes(f"""
    SELECT product_category_name, {UNITS_AND_REVENUE}
    FROM items LEFT JOIN products USING (product_id)
    GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST LIMIT 20""")

TOP_PRODUCTS_PER_CATEGORY = with_star_ctes(f"""
    SELECT product_category_name,
           (row_number() OVER (PARTITION BY product_category_name
                               ORDER BY sum(price) DESC, product_id))::INT AS product_rank,
           product_id, {UNITS_AND_REVENUE}
    FROM items LEFT JOIN products USING (product_id) WHERE product_id <> ''
    GROUP BY product_category_name, product_id QUALIFY product_rank <= 20""")

TOP_CUSTOMERS = with_star_ctes(f"""
    SELECT customer_unique_id, {ORDER_MEASURES}
    FROM sales GROUP BY ALL ORDER BY 3 DESC, 1 NULLS FIRST LIMIT 20""")

REPEAT_CUSTOMER_RATE = with_star_ctes(f"""
    SELECT count(*) AS total_customers, sum((frequency > 1)::INT)::BIGINT AS repeat_customers,
           {divide_rounded("100 * repeat_customers", "total_customers")}::DECIMAL(5, 2)
               AS repeat_customer_rate_pct
    FROM {RFM}""")

CUSTOMER_RETENTION = with_star_ctes(f"""
    SELECT if(frequency = 1, 'One-time Customer', 'Repeat Customer') AS customer_type,
           count(*) AS total_customers
    FROM {RFM} GROUP BY ALL""")

CUSTOMER_RFM = with_star_ctes(
    f"FROM {RFM} ORDER BY monetary DESC, 1 NULLS FIRST LIMIT 20"
)

CUSTOMER_SEGMENTS = with_star_ctes(f"""
    SELECT * EXCLUDE (last_order_date), {value_segment_sql("monetary")} AS customer_segment
    FROM {RFM} ORDER BY monetary DESC, 1 NULLS FIRST LIMIT 50""")

CUSTOMER_SEGMENTS_BY_STATE = with_star_ctes(f"""
    SELECT customer_state, {value_segment_sql("spend")} AS customer_segment,
           count(DISTINCT [customer_unique_id]) AS total_customers, {_REVENUE}
    FROM (SELECT *, sum(total_revenue) OVER (PARTITION BY customer_unique_id) AS spend FROM sales)
    GROUP BY ALL""")


def _quintile_score(measure: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {measure}) - 1) // count(*) OVER ())::INT"


RFM_NAMED_SEGMENTS = with_star_ctes(f"""
    SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                   WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
                   WHEN f_score >= 4 THEN 'Loyal Customers'
                   WHEN m_score = 5 THEN 'Big Spenders' ELSE 'Others' END AS rfm_segment
    FROM (SELECT customer_unique_id, {_quintile_score("last_order_date")} AS r_score,
                 {_quintile_score("frequency")} AS f_score, {_quintile_score("monetary")} AS m_score
          FROM {RFM} WHERE customer_unique_id <> '' AND last_order_date IS NOT NULL)""")

COHORT_RETENTION = with_star_ctes(f"""
    WITH purchases AS (
        SELECT customer_unique_id AS person, {MONTH_START} AS bought,
               min({MONTH_START}) OVER (PARTITION BY customer_unique_id) AS cohort_month
        FROM sales WHERE customer_unique_id <> '' AND order_date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, bought)::INT AS months_since, cohort_size,
           count(DISTINCT person) AS active_customers,
           {divide_rounded("100 * active_customers", "cohort_size")}::DECIMAL(5, 2) AS retention_pct
    FROM purchases JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3""")

CUSTOMER_ORDER_SEQUENCE = with_star_ctes(f"""
    SELECT customer_unique_id, order_id, purchased_at, row_number() OVER w AS order_number,
           (purchased_at::DATE - lag(purchased_at::DATE) OVER w)::INT AS days_since_previous,
           {cast_money("sum(total_revenue) OVER w")} AS cumulative_revenue
    FROM (SELECT customer_unique_id, order_id, total_revenue,
                 min(order_purchase_timestamp) AS purchased_at
          FROM sales WHERE customer_unique_id <> '' AND order_id <> '' AND order_date IS NOT NULL
          GROUP BY ALL)
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id)""")

CUSTOMER_CONCENTRATION = with_star_ctes(f"""
    WITH ranked AS (
        SELECT monetary,
               1 + 10 * (row_number() OVER (ORDER BY monetary DESC) - 1) // count(*) OVER () AS d
        FROM {RFM} WHERE customer_unique_id <> ''),
    deciles AS (
        SELECT d::INT AS decile, count(*) AS total_customers,
               {cast_money("sum(monetary)")} AS total_revenue, min(monetary) AS min_spend
        FROM ranked GROUP BY ALL)
    SELECT *, {divide_rounded("100 * sum(total_revenue) OVER w", "sum(total_revenue) OVER ()")}
                  AS cumulative_share_pct
    FROM deciles WINDOW w AS (ORDER BY decile)""")

DELIVERY_PERFORMANCE = with_star_ctes(f"""
    SELECT customer_state, {MONTH_START} AS month_start, count(*) AS delivered_orders,
           count(*) FILTER (order_delivered_customer_date::DATE
                            > order_estimated_delivery_date::DATE) AS late_orders,
           {divide_rounded("sum(took)", "count(*)")}::DECIMAL(10, 2) AS avg_days,
           list(took ORDER BY took)[(count(*) + 1) // 2] AS median_days,
           list(took ORDER BY took)[(9 * count(*) + 9) // 10] AS p90_days
    FROM (SELECT *, (order_delivered_customer_date::DATE - order_date)::INT AS took FROM sales)
    WHERE order_status = 'delivered' AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_customer_date >= order_purchase_timestamp
    GROUP BY ALL""")

OPEN_ORDER_BACKLOG = with_star_ctes(f"""
    SELECT d AS backlog_date, count(order_date) AS open_orders,
           count(*) FILTER (order_estimated_delivery_date::DATE < d) AS overdue_orders
    FROM {DATE_SPINE} LEFT JOIN (
        SELECT *, coalesce(order_delivered_customer_date::DATE, 'infinity') AS closed FROM fact
        WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
          AND (order_status IS DISTINCT FROM 'delivered'
               OR order_delivered_customer_date IS NOT NULL)
    ) ON order_date <= d AND d < closed
    GROUP BY d""")

_VOLUME_EFFECT = divide_rounded("(units - old_units) * old", "old_units")
REVENUE_CHANGES = f"""
    WITH sold AS (SELECT *, {MONTH_START} AS m FROM ({FACT_ORDER_ITEMS})
                  WHERE product_id <> '' AND price IS NOT NULL AND order_date IS NOT NULL)
    SELECT month_start, product_category_name,
           {cast_money("sum(old)")} AS previous_revenue, {cast_money("sum(new)")} AS current_revenue,
           {cast_money("sum(if(old_units = 0, new, 0))")} AS gained_revenue,
           {cast_money("sum(if(units = 0, old, 0))")} AS lost_revenue,
           {cast_money(f"sum(if(stays, {_VOLUME_EFFECT}, 0))")} AS volume_effect,
           {cast_money(f"sum(if(stays, new - old - {_VOLUME_EFFECT}, 0))")} AS price_effect
    FROM (SELECT (m + to_months(back))::DATE AS month_start, product_category_name, product_id,
                 sum(1 - back) AS units, sum(back) AS old_units, min(back) < max(back) AS stays,
                 sum(price * (1 - back)) AS new, sum(price * back) AS old
          FROM sold, (VALUES (0), (1)) t(back) GROUP BY ALL)
    WHERE month_start > (SELECT min(m) FROM sold) AND month_start <= (SELECT max(m) FROM sold)
    GROUP BY ALL"""
