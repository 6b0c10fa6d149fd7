"""Shared logic for change feed loads: batching by arrival date and quarantining bad messages."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import union_all
from tillhouse.sources.batch_tables import AppendTable, BatchTable, MergeTable
from tillhouse.sources.scratch import scratch_scope
from tillhouse.warehouse.cleaning import clean_columns
from tillhouse.warehouse.star import Star
from tillhouse.warehouse.storage import estimate_bucket_count


def version(prefix: str = "") -> Column:
    """Return the struct that orders a key's messages by change time, then message ID."""
    return F.struct(f"{prefix}changed_at", f"{prefix}message_id")


def get_latest_messages(messages: DataFrame, key: str) -> DataFrame:
    """Return the latest message for each key as a struct column named ``message``."""
    latest = F.max_by(F.struct(*messages.columns), version())
    return messages.groupBy(key).agg(latest.alias("message"))


class DailyLoad(ABC):
    """Base class for incrementally loading a table from one or more change feeds.

    A batch ID is the ordinal of the last arrival date in the batch. Each table tracks its last
    committed batch and ingests only messages received after it. A load can therefore stop at any
    point and resume with different batch boundaries without losing or duplicating messages.
    """

    key: str
    table: MergeTable

    def __init__(self, star: Star, feeds: Mapping[str, DataFrame], path: str):
        self.star = star
        self.feeds = feeds
        self.spark = next(iter(feeds.values())).sparkSession
        self.quarantine = AppendTable(
            self.spark,
            f"{path}/quarantine",
            "feed string, message_id long, received_at timestamp_ntz, "
            "reason string, message string",
        )

    @abstractmethod
    def _start(self) -> None:
        """Write the initial tables, committing ``table`` last."""

    @abstractmethod
    def _merge(self, batch_id: int) -> None:
        """Merge changes through ``batch_id`` into the tables, committing ``table`` last."""

    def start(self) -> None:
        """Run the initial load from the raw tables, unless an earlier run has completed it."""
        if not self.table.is_started():
            with scratch_scope(self.spark):
                self._start()

    def apply(self, end_date: date) -> None:
        """Apply messages received on or before ``end_date``. That day's data must be complete."""
        self.start()
        batch_id = end_date.toordinal()
        if batch_id > self.table.last_batch():
            with scratch_scope(self.spark):
                self.quarantine.append(batch_id, self._rejected(batch_id))
                self._merge(batch_id)

    def catch_up(
        self, end_date: date = date.max, max_batches: int | None = None
    ) -> Self:
        """Apply pending days through ``end_date``, one by one or in at most ``max_batches``."""
        self.start()
        for batch_end_date in get_pending_batch_end_dates(
            [self], end_date, max_batches
        ):
            self.apply(batch_end_date)
        return self

    def _large_table(
        self, path: str, schema: str, source: str, num_buckets: int | None
    ) -> MergeTable:
        """Create a table sized for the raw table ``source``, which batches must not shuffle."""
        if num_buckets is None:
            num_buckets = estimate_bucket_count(self.star.raw[source])
        return MergeTable(
            self.spark,
            path,
            schema,
            [self.key],
            buckets=num_buckets,
            sifted=not num_buckets,
        )

    def _messages(self, feed_name: str, table: BatchTable, batch_id: int) -> DataFrame:
        """Return cleaned, valid messages pending for ``table`` as of a batch, with duplicates."""
        pending_messages = _filter_feed_to_batch(self.feeds[feed_name], table, batch_id)
        return clean_columns(pending_messages, self.star.rules).where(
            is_not_blank(self.key)
        )

    def _rejected(self, batch_id: int) -> DataFrame:
        return union_all(
            _filter_feed_to_batch(feed, self.quarantine, batch_id)
            .where(~is_not_blank(f"trim({self.key})"))
            .selectExpr(
                f"'{feed_name}' AS feed",
                "message_id",
                "received_at",
                f"'missing_{self.key}' AS reason",
                "to_json(struct(*)) AS message",
            )
            for feed_name, feed in self.feeds.items()
        ).distinct()


def get_pending_batch_end_dates(
    loads: Sequence[DailyLoad], end_date: date, max_batches: int | None
) -> list[date]:
    """Return batch end dates covering every load's pending messages through ``end_date``."""
    pending_messages = union_all(
        _filter_feed_to_batch(
            feed.select("received_at"), load.table, end_date.toordinal()
        )
        for load in loads
        for feed in load.feeds.values()
    )
    days = sorted(
        day
        for (day,) in pending_messages.select(F.to_date("received_at"))
        .distinct()
        .collect()
    )
    num_batches = min(len(days), max_batches or len(days))
    return [
        days[math.ceil(i * len(days) / num_batches) - 1]
        for i in range(1, num_batches + 1)
    ]


def _filter_feed_to_batch(
    feed: DataFrame, table: BatchTable, batch_id: int
) -> DataFrame:
    start_date = date.fromordinal(max(table.last_batch(), 0) + 1)
    return feed.where(
        f"to_date(received_at) BETWEEN DATE '{start_date}' AND DATE '{date.fromordinal(batch_id)}'"
    )
