"""Tests for building, rebuilding and resuming the persisted warehouse."""

import pytest

from tests.shops import CORNER_SHOP, message
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_executed_plan,
    collect_rows,
    settings,
)
from tillhouse import Database, ReadingRules, Star
from tillhouse.plans.export import get_current_export_path, export_dashboard_model
from tillhouse.plans.publish import ask
from tillhouse.plans.refresh import get_build_status, refresh_warehouse, store_star
from tillhouse.plans.update import update_warehouse
from tillhouse.quality import plausibility, validation
from tillhouse.sources.journal import CommitLog
from tillhouse.warehouse.modelling import orders_with_customer
from tillhouse.warehouse.star import STAR_TABLES
from tillhouse.warehouse.storage import RowCountError, store_table


def assert_star_schema_stored(star, database):
    for name in STAR_TABLES:
        assert to_multiset(database[name]) == to_multiset(star.table(name)), name


def test_refresh_overwrites_tables_and_logs_failed_checks(
    spark, star_of, awkward_dir, caplog
):
    database = Database(spark, "refreshed")
    store_star(star_of(**CORNER_SHOP), database)
    star = Star.from_folder(spark, awkward_dir)
    stored_star = refresh_warehouse(star, "refreshed")
    assert_star_schema_stored(star, database)
    assert "Check duplicate_order_ids failed" in caplog.text

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = orders_with_customer(
            stored_star.fact_orders, stored_star.dim_customers
        )
        assert "Exchange" not in get_executed_plan(joined_df)


def test_resumed_rebuild_skips_completed_tables(spark, star_of, database, monkeypatch):
    store_star(star_of(), database, buckets=2)
    star = star_of(**CORNER_SHOP)
    original_record = CommitLog.record

    def fail_on_date_or_fact_commit(commit_log, number, path=None, **kwargs):
        if path and ("dim_date" in path or "fact_orders" in path):
            raise SimulatedCrash
        original_record(commit_log, number, path, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "record", fail_on_date_or_fact_commit)
        store_star(star, database, buckets=2)
    committed_files = database["dim_customers"].inputFiles()
    assert database["fact_orders"].count() == 0

    reopened = Database(spark, database.name)
    store_star(star, reopened, resume=True)
    assert_star_schema_stored(star, reopened)
    assert reopened["dim_customers"].inputFiles() == committed_files
    runs = dict(
        collect_rows(get_build_status(reopened).select("table_name", "built_in_run"))
    )
    assert runs == {
        "dim_customers": 2,
        "dim_products": 2,
        "dim_date": 3,
        "fact_orders": 3,
    }


def test_fact_table_with_row_count_mismatch_is_rejected(star_of, database):
    star = star_of(**CORNER_SHOP)
    star.fact_orders = star.fact_orders.where("order_id <> 'o1'")
    with pytest.raises(RowCountError, match="6 rows, but raw_orders has 7"):
        store_table(star, "fact_orders", database)
    assert "fact_orders" not in database


def test_refresh_preserves_collation(star_of, database):
    raw = star_of(**{**CORNER_SHOP, "raw_customers": [("C1", "u1", "SP")]}).raw
    stored_star = refresh_warehouse(
        Star(raw, ReadingRules(collation="UNICODE_CI_AI")), database
    )
    joined_df = orders_with_customer(stored_star.fact_orders, stored_star.dim_customers)
    assert collect_rows(
        joined_df.where("customer_state = 'sp'").select("order_id")
    ) == [("o1",)]


def test_checks_and_reports_reflect_rows_missing_from_stored_tables(star_of, database):
    dated_orders = [order for order in CORNER_SHOP["raw_orders"] if order[0] != "o5"]
    star = star_of(**{**CORNER_SHOP, "raw_orders": dated_orders})
    store_star(star, database, buckets=2)

    def run_checks():
        return [
            ask(database, name, star).first()[1:]
            for name in ("fact_orders_count", "missing_date_joins")
        ]

    assert run_checks() == [(6, True), (0, True)]
    database.replace("fact_orders", database["fact_orders"].where("order_id <> 'o4'"))
    database.replace("dim_date", database["dim_date"].where("month <> 1"))
    assert run_checks() == [(5, False), (2, False)]
    stored_star = star.stored_in(database)
    assert collect_rows(validation.count_reconciliation(stored_star)) == [(6, 5)]
    assert collect_rows(validation.missing_date_keys(stored_star)) == [(2,)]
    monthly_df = ask(database, "monthly_revenue").select("month", "total_orders")
    assert collect_rows(monthly_df) == [(None, 2), (2, 3)]
    assert "LessThan(total_revenue" in get_executed_plan(
        plausibility.negative_revenue(stored_star)
    )


def test_failed_update_publishes_no_reports_and_resumes_on_retry(
    star_of, database, monkeypatch
):
    feeds = {
        "order_feed": [message(1, 9, True, "o1")],
        "item_feed": [message(1, 9, "o2", "p1", "40", "2")],
        "product_feed": [message(1, 30, "p1", "games")],
    }
    star = star_of(**CORNER_SHOP, **feeds)
    original_replace = database.replace
    store_star(star, database, buckets=2)

    def fail_on_fact_replace(table, *args, **kwargs):
        if table == "fact_orders":
            raise SimulatedCrash
        return original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(database, "replace", fail_on_fact_replace)
        update_warehouse(database, star.raw, star)
    assert "top_categories" not in database
    committed_files = database["dim_products"].inputFiles()

    update_warehouse(database, star.raw, star)
    assert database["dim_products"].inputFiles() == committed_files
    assert database["fact_orders"].count() == 6
    assert ("games", 5, 900) in collect_rows(database["top_categories"])


def test_new_export_supersedes_previous_export(spark, star_of, tmp_path):
    assert get_current_export_path(spark, str(tmp_path)) is None
    for star in (star_of(), star_of(**CORNER_SHOP)):
        export_dashboard_model(star, str(tmp_path))
    dates_df = spark.read.parquet(
        f"{get_current_export_path(spark, str(tmp_path))}/dim_date"
    )
    assert dates_df.count() == 20
    assert dates_df.where("day_key = 20180124").first().day_name == "Wednesday"
