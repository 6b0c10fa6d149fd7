from pyspark.sql import functions as F

from tests.support import to_multiset, get_executed_plan, collect_rows
from tillhouse import Star
from tillhouse.warehouse import attribution
from tillhouse.warehouse.attribution import (
    find_skewed_customer_ids,
    preaggregate_skewed_orders,
    aggregate_by_customer_attributes,
)


def test_preaggregating_orders_preserves_totals(spark, awkward_dir, monkeypatch):
    star = Star.from_folder(spark, awkward_dir)

    def compute_totals():
        return to_multiset(
            aggregate_by_customer_attributes(
                star.fact_orders, star.dim_customers, "customer_state"
            )
        )

    expected = compute_totals()
    monkeypatch.setattr(attribution, "MASS_RECORDS", 2)
    assert compute_totals() == expected


def test_blank_key_on_both_sides_does_not_cause_join_explosion(spark):
    range_df = spark.range(100_000)
    orders_df = range_df.selectExpr(
        "string(id) AS order_id",
        "'' AS customer_id",
        "DATE '2024-01-01' AS order_date",
        "2.50 AS total_revenue",
    )
    customers_df = range_df.selectExpr(
        "'' AS customer_id", "string(id) AS customer_unique_id"
    )
    totals_df = aggregate_by_customer_attributes(
        orders_df, customers_df, "customer_unique_id"
    )
    counts_df = totals_df.groupBy("total_orders", "total_revenue").count()
    assert collect_rows(counts_df) == [(100_000, 250_000, 100_000)]


def test_non_skewed_orders_are_not_preaggregated_or_shuffled(spark):
    ids_df = spark.range(20_000).selectExpr(
        "if(id < 10000, '', string(id div 2)) AS customer_id", "id"
    )
    orders_df = ids_df.selectExpr(
        "customer_id", "string(id) AS order_id", "1L AS units"
    )
    preaggregated_df = preaggregate_skewed_orders(
        orders_df, find_skewed_customer_ids(ids_df), units=F.sum("units")
    )
    assert "Exchange" not in get_executed_plan(preaggregated_df)
    counts_df = preaggregated_df.groupBy("units", "merged_orders").count()
    assert to_multiset(counts_df) == to_multiset([(1, 0, 10_000), (10_000, 10_000, 1)])
