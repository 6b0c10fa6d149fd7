"""Tests that streaming results are independent of batching, redelivery and replay."""

import random
from pathlib import Path

import pytest

from tests.shops import (
    append_parquet_file,
    generate_edge_case_shop,
    message,
    write_shop,
)
from tests.support import assert_matches_sql
from tillhouse import ShopFolder
from tillhouse.session import apply_defaults
from tillhouse.streaming import sql
from tillhouse.streaming.jobs import LIVE_JOBS, stalled_orders

STATEMENTS = {
    "feed_landing": sql.STREAM_FEED_LANDING,
    "order_status": sql.STREAM_ORDER_STATUS,
    "stalled_orders": sql.STREAM_UNAPPROVED_ORDERS,
    "hourly_revenue": sql.STREAM_HOURLY_REVENUE,
    "category_revenue": sql.STREAM_CATEGORY_REVENUE,
    "order_revenue": sql.STREAM_ORDER_REVENUE,
    "customer_activity": sql.STREAM_CUSTOMER_ACTIVITY,
}
DELIVERIES = 3


def remove_checkpoint_commit(job, batch_id):
    """Simulate a crash after a batch is written but before its checkpoint commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(job.path, "checkpoint", "commits", name).unlink()


@pytest.fixture(scope="module")
def troubled_streams(spark, in_background, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(case):
        tables = generate_edge_case_shop(seed=11)
        feeds = {name: tables.pop(name) for name in ("order_feed", "item_feed")}
        for messages in feeds.values():
            random.Random(0).shuffle(messages)
        data_dir = write_shop(root / case / "shop", **tables)
        for batch_id in range(DELIVERIES):
            for name, messages in feeds.items():
                append_parquet_file(data_dir, name, messages[batch_id::DELIVERIES])
            job = LIVE_JOBS[case](
                ShopFolder(spark, data_dir), str(root / case / "live")
            )
            result_df = job.catch_up()
            if batch_id == 1:
                remove_checkpoint_commit(job, batch_id)
        assert_matches_sql(result_df, STATEMENTS[case], data_dir)
        if case == "feed_landing":
            assert all(row.order_id for row in job.landed().collect())
            assert {row.order_id for row in job.quarantine().collect()} == {None, ""}

    return in_background(run)


@pytest.mark.parametrize("case", LIVE_JOBS)
def test_exactly_once_results_across_restarts_and_replays(troubled_streams, case):
    troubled_streams[case].result()


def test_alerts_fire_on_timeout_then_resolve_or_retract(spark, tmp_path):
    created_events = [
        message(n, 0, False, order_id, "c", "created")
        for n, order_id in enumerate("ab")
    ]
    data_dir = write_shop(
        tmp_path / "shop", order_feed=[*created_events, message(2, 48, False, "")]
    )
    job = stalled_orders(ShopFolder(spark, data_dir), str(tmp_path / "live"))
    query = job.start(every="200 milliseconds")

    def process_and_get_alerts(*messages):
        if messages:
            append_parquet_file(data_dir, "order_feed", messages)
        query.processAllAvailable()
        return {
            row.order_id: row.resolved_at is not None for row in job.result().collect()
        }

    try:
        assert process_and_get_alerts() == {}
        assert process_and_get_alerts(message(3, 49, False, "")) == {
            "a": False,
            "b": False,
        }
        on_time_shipment = message(4, 48, False, "a", "c", "shipped", received_hour=90)
        assert process_and_get_alerts(on_time_shipment, message(5, 60, True, "b")) == {
            "b": True
        }
    finally:
        query.stop()


def test_local_shuffle_partitions_default_to_core_count_unless_set(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, "999")
    assert apply_defaults(session).conf.get(conf_key) == "999"
    session.conf.unset(conf_key)
    assert (
        int(apply_defaults(session).conf.get(conf_key))
        == spark.sparkContext.defaultParallelism
    )
