"""Check that compaction reduces the file count without changing rows or affecting later loads."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.shops import append_parquet_file, message, write_shop
from tests.support import table
from tillhouse import ShopFolder
from tillhouse.sources import journal
from tillhouse.sources.day_table import DayPartitionedTable
from tillhouse.streaming.orders import FeedLanding
from tillhouse.warehouse.cleaning import clean_columns

SCHEMA = "id long, seen_at timestamp_ntz"


def create_dated_df(spark, days_by_id):
    rows = [(key, day and datetime(2024, 7, day)) for key, day in days_by_id.items()]
    return table(spark, SCHEMA, rows)


def ids(df):
    return sorted(row[0] for row in df.collect())


def count_stored_rows(table_dir):
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def test_rewrites_only_changed_partitions_and_expires_superseded_files(spark, tmp_path):
    day_table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, "seen_at")
    day_table.append(0, create_dated_df(spark, {0: 1, 1: 1, 2: 2, 3: None}))
    day_table.compact()
    first_day_files = list(tmp_path.glob("*/*=2024-07-01/*.parquet"))
    day_table.append(1, create_dated_df(spark, {4: 2, 5: 3}))
    pre_compaction_df = day_table.read()
    day_table.compact()
    day_table.expire()
    assert ids(pre_compaction_df) == list(range(6))

    day_table.append(2, create_dated_df(spark, {}))
    day_table.compact()
    day_table.expire(keep=1)
    assert ids(day_table.read()) == list(range(6)) and count_stored_rows(tmp_path) == 6
    assert list(tmp_path.glob("*/*=2024-07-01/*.parquet")) == first_day_files != []
    file_counts = {row.day: row.file_count for row in day_table.files().collect()}
    assert file_counts == dict.fromkeys(
        [None, *(date(2024, 7, day) for day in (1, 2, 3))], 1
    )


def test_interrupted_compaction_preserves_rows_and_restart_deletes_no_files(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    day_table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, "seen_at")
    day_table.append(0, create_dated_df(spark, {0: 1, 1: 2}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(journal.CommitLog, "record", simulate_crash)
        day_table.compact()
    existing_files = set(tmp_path.rglob("*.parquet"))

    monkeypatch.setattr(journal, "_own_paths", set())
    restarted = DayPartitionedTable(spark, str(tmp_path), SCHEMA, "seen_at")
    assert ids(restarted.read()) == [0, 1]
    restarted.compact()
    restarted.expire(keep=1)
    assert ids(restarted.read()) == [0, 1] and existing_files < set(
        tmp_path.rglob("*.parquet")
    )


def test_stream_auto_compacts_and_deduplicates_redelivered_messages(spark, tmp_path):
    first_batch = [
        message(0, 0, False, "a"),
        message(1, 30, False, "b"),
        message(2, 1, False, ""),
    ]
    data_dir = write_shop(tmp_path / "shop", order_feed=first_batch)
    orders_df = clean_columns(ShopFolder(spark, data_dir).stream("order_feed"))
    job = FeedLanding(orders_df, str(tmp_path / "live"), compact_every=1)
    job.catch_up()
    assert job.table.loose_batches() == 0

    append_parquet_file(
        data_dir,
        "order_feed",
        [*first_batch, message(3, 0, True, "a", received_hour=90)],
    )
    assert ids(job.catch_up()) == [0, 1, 2, 3]
    job.compact()
    assert count_stored_rows(tmp_path / "live" / "messages") == 3
    summary_rows = sorted(job.daily_summary().collect())
    assert [row[1:5] for row in summary_rows] == [(2, 1, 1, 1), (1, 0, 1, 1)]
