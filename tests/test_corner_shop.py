"""Check reports on seven orders against hand-calculated results, including row order."""

import pytest

from tests.shops import CORNER_SHOP, write_shop
from tillhouse import Star
from tillhouse.drilldowns.orders import orders_in_time_order
from tillhouse.drilldowns.products import products_by_units
from tillhouse.quality import keys, plausibility, validation
from tillhouse.reports import customers, delivery, loyalty, products, revenue, trends

EXPECTED = {
    revenue.business_overview: ["7 2039.99 291.43 2018-01-23 2018-02-10"],
    revenue.revenue_totals: ["2019.99 50.00 2039.99"],
    revenue.aov_overall_and_delivered: ["291.42714 388.75000"],
    revenue.revenue_by_status: [
        "delivered 4 1555.00 388.75000",
        "canceled 2 -15.00 -7.50000",
        "processing 1 499.99 499.99000",
    ],
    revenue.revenue_by_state: [
        "SP 2 1000.00 500.00",
        "RJ 1 500.00 500.00",
        "MG 1 499.99 499.99",
        "None 2 40.00 20.00",
        " 1 0.00 0.00",
    ],
    trends.monthly_revenue: [
        "None None None 1 499.99 499.99",
        "2018 1 January 2 1225.00 612.50",
        "2018 2 February 4 315.00 78.75",
    ],
    trends.revenue_by_weekday: [
        "Tuesday 2 1225.00 612.50",
        "None 1 499.99 499.99",
        "Saturday 4 315.00 78.75",
    ],
    products.top_categories: ["toys 4 860.00", "books 3 620.00", "None 2 549.99"],
    customers.repeat_customer_rate: ["5 2 40.00"],
    customers.customer_segments: [
        "u1 7 2 1000.00 High Value",
        "u2 18 1 500.00 Medium Value",
        "u4 None 1 499.99 Low Value",
        "None 0 2 40.00 Low Value",
        "u3 0 1 0.00 Low Value",
    ],
    plausibility.revenue_reconciliation: [
        "2080.99 30.00 11.00 0.00 2039.99 0.00 2039.99"
    ],
    validation.missing_customers: ["2"],
    validation.date_range: ["2018-01-23 2018-02-10 3"],
}
EXPECTED_UNORDERED = {
    loyalty.cohort_retention: [
        "2018-01-01 0 2 2 100.00",
        "2018-01-01 1 2 1 50.00",
        "2018-02-01 0 1 1 100.00",
    ],
    # With three customers, the rank-based scores are 1, 2 and 4.
    loyalty.rfm_named_segments: [
        "u1 2 4 4 At Risk",
        "u2 1 1 2 Others",
        "u3 4 1 1 Others",
    ],
}


def lines(df):
    return [" ".join(map(str, row)) for row in df.collect()]


def with_duplicate_row(table, index):
    return {**CORNER_SHOP, table: [*CORNER_SHOP[table], CORNER_SHOP[table][index]]}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return Star.from_folder(
        spark, write_shop(tmp_path_factory.mktemp("corner"), **CORNER_SHOP)
    )


@pytest.mark.parametrize("report", EXPECTED)
def test_report(star, report):
    assert lines(report(star)) == EXPECTED[report]


@pytest.mark.parametrize("report", EXPECTED_UNORDERED)
def test_unordered_report(star, report):
    assert sorted(lines(report(star))) == EXPECTED_UNORDERED[report]


def test_sorted_listings(spark, star, awkward_dir):
    orders_df = orders_in_time_order(spark, star.raw.path).select("order_id")
    assert lines(orders_df) == ["o5", "o1", "o3", "o2", "o4", "o6", "o7"]
    units = [row.units for row in products_by_units(spark, awkward_dir).collect()]
    assert len(set(units)) > 5 and units == sorted(units, reverse=True)


def test_sales_cube(star):
    assert set(lines(products.sales_cube(star))) >= {
        "all None None None 7 9 2029.99",
        "month 2018-01-01 None None 2 4 1220.00",
        "state None SP None 2 3 970.00",
        "category None None books 2 3 620.00",
        "month,category 2018-02-01 None toys 2 2 250.00",
        "month,state,category 2018-01-01 RJ books 1 2 520.00",
    }


def test_delivery_times_and_backlog(star_of):
    def make_order(order_id, status, *days):
        purchased_at, delivered_at, estimated_at = (
            f"{day}/1/2023 12:00" if day else "" for day in days
        )
        return (order_id, "c", status, purchased_at, "", "", delivered_at, estimated_at)

    star = star_of(
        raw_customers=[("c", "u", "SP")],
        raw_orders=[
            make_order("on time", "delivered", 1, 2, 2),
            make_order("late", "delivered", 1, 4, 2),
            make_order("slow", "delivered", 4, 11, 20),
            make_order("lost", "shipped", 2, None, 3),
            make_order("withdrawn", "canceled", 1, None, 2),
        ],
    )
    assert lines(delivery.delivery_performance(star)) == ["SP 2023-01-01 3 1 3.67 3 7"]
    assert sorted(lines(delivery.open_order_backlog(star))) == [
        "2023-01-01 2 0",
        "2023-01-02 2 0",
        "2023-01-03 2 1",
        "2023-01-04 2 1",
    ]


def test_fact_keeps_orders_without_items_and_excludes_incomplete_items_from_total(star):
    measures = ("total_items", "product_revenue", "freight_revenue", "total_revenue")
    assert lines(
        star.fact_orders.select("order_id", *measures).orderBy("order_id")
    ) == [
        "o1 2 700.00 25.00 725.00",
        "o2 1 270.00 5.00 275.00",
        "o3 2 520.00 10.00 500.00",
        "o4 0 0.00 0.00 0.00",
        "o5 1 499.99 0.00 499.99",
        "o6 1 50.00 5.00 55.00",
        "o7 1 -20.00 5.00 -15.00",
    ]


def test_duplicate_customer_inflates_revenue_but_not_order_count(star_of):
    star = star_of(**with_duplicate_row("raw_customers", 2))
    assert "RJ 1 1000.00 500.00" in lines(revenue.revenue_by_state(star))
    assert lines(keys.find_star_duplicate_keys(star)) == ["dim_customers c3 2"]


def test_duplicate_order_makes_per_order_and_per_row_averages_differ(star_of):
    summary_df = revenue.executive_summary(
        star_of(**with_duplicate_row("raw_orders", 0))
    )
    assert lines(summary_df) == ["7 2764.99 395.00 345.62 2018-01-23 2018-02-10"]


def test_thresholds_limits_and_status_are_configurable(star):
    segments_df = customers.customer_segments(star, high=500, medium=40, n=4)
    assert [row.customer_segment[0] for row in segments_df.collect()] == list("HHMM")
    assert lines(revenue.aov_delivered(star, status="canceled", places=2)) == ["-7.50"]
    assert lines(revenue.aov_delivered(star, status="lost")) == ["None"]


def test_few_customers_with_tied_spend_are_assigned_deciles_by_rank(star_of):
    star = star_of(
        raw_orders=[(f"o{n}", f"c{n}") for n in range(3)],
        raw_customers=[(f"c{n}", f"u{n}") for n in range(3)],
    )
    assert lines(loyalty.customer_concentration(star)) == [
        f"{decile} 1 0.00 0.00 None" for decile in (1, 4, 7)
    ]
