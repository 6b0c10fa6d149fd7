"""Streaming order counts and repeat status for the customers in the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import lookup, union_all
from tillhouse.reports.customers import customer_type
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.sources.batch_tables import MergeTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.live import LiveTable
from tillhouse.warehouse.attribution import (
    count_orders_per_unique_customer,
    get_customer_id_mapping,
)
from tillhouse.warehouse.modelling import with_order_date
from tillhouse.warehouse.storage import estimate_bucket_count

_ORDER_CUSTOMER_KEYS = ["order_id", "customer_id"]


class CustomerActivity(LiveTable):
    """Track each unique customer's distinct order count, new order count and last purchase date.

    Known (order id, customer id) pairs are stored as table rows rather than as sets in streaming
    state, so entries stay the same size even for a reseller with millions of orders. Each batch
    applies the delta between its orders' current and previous counts, so redelivered messages
    have no effect. Delete messages are ignored. Historical orders and customer records are read
    once, on the first start. The stored tables are bucketed by key, so no batch shuffles them.
    """

    output_mode = "append"

    def __init__(
        self, orders: DataFrame, history: DataFrame, customers: DataFrame, path: str
    ):
        """``orders`` is the stream, ``history`` the past orders, ``customers`` all customer records."""
        super().__init__(orders.sparkSession, path)
        self._history = history
        self._customers = customers
        self.updates = with_order_date(orders.where("NOT is_deleted")).select(
            "customer_id", "order_id", "order_date"
        )

        def create_bucketed_table(name: str, key: str, value_schema: str) -> MergeTable:
            schema = f"{key} string, {value_schema}"
            buckets = estimate_bucket_count(customers)
            return MergeTable(
                self.spark, f"{path}/{name}", schema, [key], buckets=buckets
            )

        self._people = create_bucketed_table(
            "people", "customer_id", f"{CUSTOMER_UNIQUE_ID} string"
        )
        self._known = create_bucketed_table(
            "known_orders", "order_id", "customer_id string"
        )
        self.side_tables = [self._known]
        self.table = create_bucketed_table(
            "customer_activity",
            CUSTOMER_UNIQUE_ID,
            "frequency long, new_orders long, last_order_date date, is_active boolean",
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        if not self.table.is_started():
            self._take_in_history()
        return super().start(every)

    def result(self) -> DataFrame:
        active_customers = self.table.read().where("is_active").drop("is_active")
        return active_customers.withColumn(
            "customer_type", customer_type(F.col("frequency"))
        )

    def _take_in_history(self) -> None:
        history = self._history.where(is_not_blank("order_id"))
        self._people.start(get_customer_id_mapping(self._customers).distinct())
        self._known.start(history.select(*_ORDER_CUSTOMER_KEYS).distinct())
        signed_orders = self._known.read().withColumn("sign", F.lit(1))
        initial_activity = _aggregate_activity(
            history, signed_orders, self._people.read()
        ).drop("is_active")
        self.table.start(
            initial_activity.selectExpr(
                "*", "orders AS frequency", "0 AS new_orders", "false AS is_active"
            )
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        batch_orders = self._settled(updates).where(is_not_blank("order_id"))
        previous_pairs = materialize(
            self._known.read(through=batch_id - 1, among=batch_orders)
        )
        current_pairs = previous_pairs.union(
            batch_orders.select(*_ORDER_CUSTOMER_KEYS)
        ).distinct()
        self._known.merge(batch_id, current_pairs)
        signed_orders = current_pairs.withColumn("sign", F.lit(1)).union(
            previous_pairs.withColumn("sign", F.lit(-1))
        )
        deltas = _aggregate_activity(
            batch_orders,
            signed_orders,
            materialize(self._people.read(among=current_pairs)),
        )
        deltas = materialize(
            deltas.selectExpr("*", "orders AS frequency", "orders AS new_orders")
        )
        combined_activity = union_all([self.table.read(among=deltas), deltas])
        updated_activity = combined_activity.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.sum("frequency").alias("frequency"),
            F.sum("new_orders").alias("new_orders"),
            F.max("last_order_date").alias("last_order_date"),
            F.max("is_active").alias("is_active"),
        )
        self.table.merge(batch_id, updated_activity)


def _aggregate_activity(
    orders: DataFrame, signed_orders: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return each unique customer's net order count, last order date and presence in ``orders``."""
    last_order_dates = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("order_date")
    )
    active_customers = lookup(id_mapping, last_order_dates, "customer_id", "inner")
    return (
        union_all(
            [
                active_customers,
                count_orders_per_unique_customer(signed_orders, id_mapping),
            ]
        )
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.sum("orders").alias("orders"),
            F.max("order_date").alias("last_order_date"),
            (F.count("customer_id") > 0).alias("is_active"),
        )
    )
