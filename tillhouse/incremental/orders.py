"""Incrementally load the order fact table from the order and item feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.daily import DailyLoad, get_latest_messages, version
from tillhouse.operators.joins import union_all
from tillhouse.sources.batch_tables import AppendTable, BatchTable
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import modelling
from tillhouse.warehouse.modelling import FACT_COLUMNS, MEASURES, ORDER_COLUMNS
from tillhouse.warehouse.star import Star


def filter_fact_rows(df: DataFrame) -> DataFrame:
    """Select the fact rows of a ``FactLoad`` table, excluding tombstones and placeholders."""
    return df.where("is_listed").select(*FACT_COLUMNS)


class FactLoad(DailyLoad):
    """Incremental load of order updates, deletes and late items into the fact and date tables.

    An order's latest message replaces or deletes all its rows, and each item message adds one item.
    The table also stores rows with ``is_listed`` set to false: tombstones for deleted orders and
    placeholders for items whose order has not arrived yet. These retain the item totals in case
    the order appears later, and prevent an out-of-order message from undoing a delete.

    If ``buckets`` is 0, the initial rows are written without a shuffle.
    """

    key = "order_id"

    def __init__(
        self,
        star: Star,
        order_feed: DataFrame,
        item_feed: DataFrame,
        path: str,
        buckets: int | None = None,
    ):
        super().__init__(star, {"order_feed": order_feed, "item_feed": item_feed}, path)
        metadata_ddl = "changed_at timestamp_ntz, message_id long, is_listed boolean"
        schema = f"{star.fact_orders.schema.toDDL()}, {metadata_ddl}"
        self.table = self._large_table(
            f"{path}/fact_orders", schema, "raw_orders", buckets
        )
        self.calendar = AppendTable(
            self.spark, f"{path}/dim_date", star.dim_date.schema
        )
        self.added_items = AppendTable(
            self.spark, f"{path}/added_items", star.items.schema
        )

    def fact_orders(self) -> DataFrame:
        """Return the fact table as of the last committed batch."""
        return filter_fact_rows(self.table.read())

    def start(self) -> None:
        """Run the initial load, or backfill the date dimension after an interrupted run."""
        super().start()
        self._extend_calendar()

    def _start(self) -> None:
        star = self.star
        order_ids = star.orders.select("order_id").distinct()
        orphan_totals = star.item_totals.join(order_ids, "order_id", "left_anti")
        initial_rows = union_all(
            [
                star.fact_orders.withColumn("is_listed", F.lit(True)),
                orphan_totals.withColumn("is_listed", F.lit(False)),
            ]
        )
        self.calendar.append(0, star.dim_date)
        self.table.start(
            initial_rows.selectExpr("*", "NULL AS changed_at", "NULL AS message_id")
        )

    def _merge(self, batch_id: int) -> None:
        self.added_items.append(batch_id, self._items(self.added_items, batch_id))
        changes = materialize(self._changes(batch_id))
        changed_keys = changes.select("order_id")
        existing_rows = materialize(self.table.read(among=changed_keys))
        new_keys = changed_keys.join(
            existing_rows.select("order_id").distinct(), "order_id", "left_anti"
        )
        rows = union_all(
            [existing_rows, new_keys.withColumn("is_listed", F.lit(False))]
        )
        rows = rows.join(changes, "order_id").withColumns(
            {
                name: F.expr(f"coalesce({name}, 0) + coalesce(added.{name}, 0)")
                for name in MEASURES
            }
        )

        is_superseded = F.isnotnull("message") & (version("message.") > version())
        updated_rows = rows.where(is_superseded).selectExpr(
            *(
                f"message.{name}"
                for name in (*ORDER_COLUMNS, "changed_at", "message_id")
            ),
            *MEASURES,
            "NOT message.is_deleted AS is_listed",
        )
        self.table.merge(
            batch_id, union_all([updated_rows.distinct(), rows.where(~is_superseded)])
        )
        self._extend_calendar()

    def _changes(self, batch_id: int) -> DataFrame:
        """Return one row per changed order with its latest ``message`` and ``added`` totals."""
        order_messages = modelling.with_order_date(
            self._messages("order_feed", self.table, batch_id)
        )
        item_totals = modelling.aggregate_items_by_order(
            self._items(self.table, batch_id)
        )
        item_deltas = item_totals.select("order_id", F.struct(*MEASURES).alias("added"))
        return get_latest_messages(order_messages, "order_id").join(
            item_deltas, "order_id", "full"
        )

    def _items(self, table: BatchTable, batch_id: int) -> DataFrame:
        # Duplicate messages share an arrival time, so deduplicating within the batch is enough.
        items = self._messages("item_feed", table, batch_id)
        return items.select("message_id", *self.added_items.schema.names).distinct()

    def _extend_calendar(self) -> None:
        """Append missing dates from newly merged rows. Superseded messages add no dates."""
        calendar_batch_id = self.calendar.last_batch()
        fact_batch_id = self.table.last_batch()
        if fact_batch_id > calendar_batch_id:
            dates = modelling.calendar(
                filter_fact_rows(
                    self.table.changes_between(calendar_batch_id, fact_batch_id)[1]
                )
            )
            self.calendar.append(
                fact_batch_id, dates.join(self.calendar.read(), "date_key", "left_anti")
            )
