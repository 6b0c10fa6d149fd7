"""Tests that incremental load results are independent of batching, failures and replays."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.shops import CORNER_SHOP, message
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    get_executed_plan,
    collect_rows,
    settings,
)
from tillhouse import ShopFolder, Star
from tillhouse.incremental import sql
from tillhouse.incremental.dimensions import CustomerLoad
from tillhouse.incremental.orders import FactLoad
from tillhouse.incremental.products import ProductHistoryLoad
from tillhouse.plans.nightly import NightlyLoads
from tillhouse.reports.revenue import revenue_totals

LOADS = {
    "fact_orders": (FactLoad, ["order_feed", "item_feed"], sql.INCREMENTAL_FACT_LOAD),
    "dim_customers": (CustomerLoad, ["customer_feed"], sql.DIM_CUSTOMERS_UPSERT),
    "history": (ProductHistoryLoad, ["product_feed"], sql.DIM_PRODUCTS_HISTORY),
}


def july(day):
    return date(2024, 7, day)


@pytest.fixture(scope="module")
def troubled_loads(spark, in_background, awkward_dir, tmp_path_factory):
    shop = ShopFolder(spark, awkward_dir)
    root = tmp_path_factory.mktemp("loads")

    def simulate_crash(*_):
        raise SimulatedCrash

    def run_case(case):
        load_cls, feeds, expected_sql = LOADS[case]

        def create_load():
            return load_cls(
                Star(shop), *(shop[feed] for feed in feeds), str(root / case)
            )

        create_load().apply(july(2))
        # Crash after writing everything except the target table, then retry with a smaller batch.
        failing_load = create_load()
        failing_load.table.merge = simulate_crash
        with pytest.raises(SimulatedCrash):
            failing_load.apply(july(7))
        for day in (5, 5, 2):
            create_load().apply(july(day))
        load = create_load().catch_up(max_batches=1)
        assert_matches_sql(getattr(load, case)(), expected_sql, awkward_dir)

        missing_key = f"coalesce(trim({load.key}), '') = ''"
        expected = {
            (f, row.message_id)
            for f in feeds
            for row in shop[f].where(missing_key).collect()
        }
        quarantined = load.quarantine.read().select("feed", "message_id")
        assert expected and to_multiset(quarantined) == to_multiset(expected)

    return in_background(run_case)


@pytest.mark.parametrize("case", LOADS)
def test_failed_load_recovers_with_different_batch_boundaries(troubled_loads, case):
    troubled_loads[case].result()


def test_nightly_loads_restate_affected_months(spark, star_of, tmp_path):
    order_feed = [
        message(1, 9, True, "o1"),
        message(2, 9, False, "o3", "c3", "delivered", "01/03/2018 08:00"),
        # This late-arriving update predates the delete, so it must not restore the order.
        message(
            3, 8, False, "o1", "c1", "shipped", "23/01/2018 10:32", received_hour=30
        ),
        message(4, 31, False, "oX", "c1", "created", "02/07/2024 07:00"),
    ]
    item_feed = [
        message(1, 9, "oX", "p1", "4", "0"),
        *[message(2, 33, "o4", "p1", "1", "1")] * 2,
    ]
    star = star_of(**CORNER_SHOP, order_feed=order_feed, item_feed=item_feed)

    def run_nightly(day):
        months = NightlyLoads(star, str(tmp_path)).run(july(day)).drop("restated")
        return [(str(month)[:7], *metrics) for month, *metrics in collect_rows(months)]

    assert run_nightly(1) == [("2018-01", 2, 1225, 0, 0), ("2018-03", 0, 0, 1, 500)]
    assert run_nightly(2) == [("2018-02", 4, 315, 4, 317), ("2024-07", 0, 0, 1, 15)]
    assert run_nightly(2) == []
    current = NightlyLoads(star, str(tmp_path)).current_star()
    added_days = to_multiset(current.dim_date) - to_multiset(star.dim_date)
    assert sorted(row[0] for row in added_days.elements()) == [
        date(2018, 3, 1),
        july(2),
    ]
    assert revenue_totals(current).first().total_revenue == Decimal("1331.99")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            "before_batch_0.*Bucketed: true", get_executed_plan(current.fact_orders)
        )


def test_only_merged_rows_extend_dim_date_despite_crash_before_append(
    star_of, tmp_path
):
    order_feed = [
        message(1, 9, False, "o1", "c1", "shipped", "01/03/2018 08:00"),
        message(2, 7, False, "o1", "c1", "created", "08/08/2021 08:00"),
        message(
            3, 8, False, "o1", "c1", "created", "09/09/2021 08:00", received_hour=30
        ),
        message(4, 30, False, "o9", "c1", "created", "02/07/2024 06:00"),
    ]
    star = star_of(**CORNER_SHOP, order_feed=order_feed)

    def create_load():
        return FactLoad(
            star, star.raw["order_feed"], star.raw["item_feed"], str(tmp_path), 2
        )

    def simulate_crash(*_):
        raise SimulatedCrash

    create_load().apply(july(1))
    failing_load = create_load()
    failing_load.calendar.append = simulate_crash
    with pytest.raises(SimulatedCrash):
        failing_load.apply(july(2))
    added_days = to_multiset(create_load().catch_up().calendar.read()) - to_multiset(
        star.dim_date
    )
    assert sorted(row[0] for row in added_days.elements()) == [
        date(2018, 3, 1),
        july(2),
    ]
