"""Streaming jobs for the order feed: message ingestion, current status and stalled order alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import seconds_between
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import union_all
from tillhouse.sources.batch_tables import AppendTable, MergeTable
from tillhouse.sources.day_table import DayPartitionedTable
from tillhouse.streaming.live import STATUS_CREATED, LiveTable, deduplicate_messages
from tillhouse.warehouse.modelling import with_order_date


class FeedLanding(LiveTable):
    """Deduplicate and append cleaned order messages, quarantining those without an order id.

    A batch becomes visible in both tables atomically. The landing table is compacted every
    ``compact_every`` batches. Compaction rewrites every day partition that received a late message,
    so about once a day is enough.
    """

    output_mode = "append"

    def __init__(self, orders: DataFrame, path: str, compact_every: int = 1024):
        super().__init__(orders.sparkSession, path)
        self._compact_every = compact_every
        self.updates = deduplicate_messages(
            with_order_date(orders).select(
                "message_id",
                "changed_at",
                "is_deleted",
                "order_id",
                "customer_id",
                "order_status",
                "order_date",
                seconds_between("changed_at", "received_at").alias("delay_seconds"),
            )
        )
        self.table = DayPartitionedTable(
            self.spark, f"{path}/messages", self.updates.schema, "changed_at"
        )
        self._quarantine = AppendTable(
            self.spark, f"{path}/quarantine", self.updates.schema
        )
        self.side_tables = (self._quarantine,)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        messages = self._settled(updates)
        self._quarantine.append(batch_id, messages.where(~is_not_blank("order_id")))
        self.table.append(batch_id, messages.where(is_not_blank("order_id")))
        if self.table.loose_batches() >= self._compact_every:
            self.table.compact()

    def result(self) -> DataFrame:
        messages = union_all([self.landed(), self.quarantine()])
        return messages.withColumn("quarantined", ~is_not_blank("order_id"))

    def landed(self) -> DataFrame:
        """Return the valid messages from the landing table."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the messages quarantined for a missing order id."""
        return self._quarantine.read(through=self.table.last_batch())

    def compact(self) -> None:
        """Compact the landing table and delete the old files written by this process.

        Call this only while the stream is stopped. The deduplication state is unaffected, so
        redelivered messages are still counted once.
        """
        self.table.compact()
        self.table.expire(keep=1)

    def daily_summary(self) -> DataFrame:
        """Summarize the landing table's messages, deletions, orders and files by change date."""
        by_date = self.landed().groupBy(F.to_date("changed_at").alias("change_date"))
        counts = by_date.agg(
            F.count("*").alias("message_count"),
            F.count_if("is_deleted").alias("deletion_count"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        files = self.table.files().withColumnRenamed("day", "change_date")
        return counts.join(files, "change_date")


class OrderStatus(LiveTable):
    """Track each order's latest status. A deleted order has no row until a later message restores it."""

    def __init__(self, orders: DataFrame, path: str):
        super().__init__(orders.sparkSession, path)
        status_columns = ("changed_at", "message_id", "is_deleted", "order_status")
        self.updates = (
            deduplicate_messages(
                orders.where(is_not_blank("order_id")).select(
                    "order_id", *status_columns
                )
            )
            .groupBy("order_id")
            .agg(
                F.max(F.struct(*status_columns)).alias("latest"),
                F.min("changed_at").alias("first_changed_at"),
                F.count("*").alias("message_count"),
            )
            .selectExpr(
                "order_id",
                "latest.order_status",
                "first_changed_at",
                "latest.changed_at AS last_changed_at",
                "message_count",
                "latest.is_deleted",
            )
        )
        schema = self.updates.drop("is_deleted").schema
        self.table = MergeTable(
            self.spark, f"{path}/order_status", schema, ["order_id"]
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, updates, removed="is_deleted")


class StalledOrders(LiveTable):
    """Raise alerts for new orders that made no progress within ``hours``.

    Deadlines are checked against event time: the latest ``changed_at`` seen so far. The table holds
    the orders with no progress by their deadline. An alert is raised when event time passes the
    deadline, resolved by later progress, and retracted if a late message shows on-time progress.
    """

    def __init__(self, orders: DataFrame, path: str, hours: int = 48):
        super().__init__(orders.sparkSession, path)
        is_creation = (
            f"NOT is_deleted AND order_status = '{STATUS_CREATED}' AND order_id <> ''"
        )
        is_progress = f"is_deleted OR order_status NOT IN ('{STATUS_CREATED}', '')"
        # Duplicates do not affect min and max, so no deduplication state is needed.
        self.updates = (
            orders.groupBy("order_id")
            .agg(
                F.expr(f"min(if({is_creation}, changed_at, NULL)) AS created_at"),
                F.expr(f"min(if({is_progress}, changed_at, NULL)) AS resolved_at"),
                F.max("changed_at").alias("clock"),
            )
            .withColumn("deadline", F.expr(f"created_at + INTERVAL {hours:d} HOURS"))
        )
        schema = (
            "order_id string, created_at timestamp_ntz, deadline timestamp_ntz, "
            "resolved_at timestamp_ntz, is_alert boolean"
        )
        self.table = MergeTable(
            self.spark, f"{path}/stalled_orders", schema, ["order_id"]
        )
        self._clock = AppendTable(self.spark, f"{path}/clock", "clock timestamp_ntz")
        self.side_tables = [self._clock]

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        updates = self._settled(updates)
        event_times = self._clock.read(after=batch_id - 2).union(
            updates.select("clock")
        )
        self._clock.append(batch_id, event_times.agg(F.max("clock").alias("clock")))
        is_overdue = F.col("deadline") < self._clock.read(after=batch_id - 1).scalar()

        created_orders = updates.where("created_at IS NOT NULL")
        newly_overdue = self.table.read().where("NOT is_alert").where(is_overdue)
        changes = union_all(
            [
                created_orders,
                newly_overdue.join(created_orders, "order_id", "left_anti"),
            ]
        )
        self.table.merge(
            batch_id,
            changes.withColumn("is_alert", is_overdue),
            "resolved_at <= deadline",
        )

    def result(self) -> DataFrame:
        return self.table.read().where("is_alert").drop("is_alert")
