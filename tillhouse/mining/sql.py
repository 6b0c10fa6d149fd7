"""DuckDB SQL reference implementations of the mining jobs, used to cross-check results in tests."""

from tillhouse.warehouse.sql import with_star_ctes

PRODUCTS_BOUGHT_TOGETHER = with_star_ctes("""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS held_by
        FROM (SELECT DISTINCT order_id, product_id FROM items
              WHERE order_id <> '' AND product_id <> ''))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.held_by AS orders_a, b.held_by AS orders_b,
           pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b)
               AS lift
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2, 4, 5 HAVING pair_orders >= 2""")

FREQUENT_CATEGORY_SETS = with_star_ctes("""
    WITH RECURSIVE members AS (
        SELECT DISTINCT order_id, product_category_name AS category
        FROM items JOIN products USING (product_id)
        WHERE order_id <> '' AND product_id <> '' AND category IS NOT NULL),
    holders AS (
        SELECT DISTINCT order_id, []::VARCHAR[] AS categories FROM members
        UNION ALL
        SELECT order_id, list_append(categories, category)
        FROM holders JOIN members USING (order_id) WHERE category > coalesce(categories[-1], '')
        QUALIFY count(*) OVER (PARTITION BY categories, category)
                >= greatest(5, (SELECT count(DISTINCT order_id) FROM members) / 1000))
    SELECT categories, len(categories)::INT AS set_size, count(*) AS total_orders
    FROM holders WHERE len(categories) > 0 GROUP BY ALL""")

CUSTOMER_IDENTITY_GROUPS = with_star_ctes("""
    WITH RECURSIVE people AS (
        SELECT DISTINCT nullif(customer_id, '') AS record, customer_unique_id AS id
        FROM customers WHERE id <> ''),
    links AS (SELECT a.id, b.id AS linked FROM people a JOIN people b USING (record)),
    reach AS (
        SELECT id AS origin, id FROM people
        UNION
        SELECT origin, linked FROM reach JOIN links USING (id))
    SELECT origin AS customer_unique_id, min(id) AS master_id, count(*) AS group_size
    FROM reach GROUP BY origin""")
