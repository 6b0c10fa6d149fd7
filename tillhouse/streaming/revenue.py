"""Streaming revenue aggregations on the item feed: by hour, by category and day, and by new order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import hour_start
from tillhouse.functions.money import MONEY, money_or_zero, money_sum_or_zero
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import filter_by_keys, union_all
from tillhouse.operators.running import with_running_columns
from tillhouse.reports.products import SALES_MEASURES, category_sales
from tillhouse.schemas import CATEGORY_COLUMN, ITEM_AMOUNT_COLUMNS
from tillhouse.sources.batch_tables import AppendTable, MergeTable
from tillhouse.streaming.live import STATUS_CREATED, LiveTable, deduplicate_messages
from tillhouse.warehouse.modelling import item_revenue


class HourlyRevenue(LiveTable):
    """Aggregate orders, items and revenue by hour. A late item updates its event-time hour.

    Streams do not support distinct counts, and a set of order ids per hour would grow in a single
    state row. Instead, each distinct (hour, order id) pair is emitted as its own row and counted.
    """

    def __init__(self, items: DataFrame, path: str):
        super().__init__(items.sparkSession, path)
        items_with_hour = items.withColumn("hour_start", hour_start("changed_at"))
        sales = deduplicate_messages(
            items_with_hour.select("message_id", "hour_start", *ITEM_AMOUNT_COLUMNS)
        )
        distinct_orders = (
            items_with_hour.where(is_not_blank("order_id"))
            .select("hour_start", "order_id")
            .distinct()
        )
        self.updates = (
            union_all([sales, distinct_orders])
            .groupBy("hour_start")
            .agg(
                F.count("order_id").alias("total_orders"),
                F.count("message_id").alias("total_items"),
                money_sum_or_zero("price").alias("product_revenue"),
                money_sum_or_zero("freight_value").alias("freight_revenue"),
                money_sum_or_zero(item_revenue()).alias("total_revenue"),
            )
        )
        self.table = MergeTable(
            self.spark, f"{path}/hourly_revenue", self.updates.schema, ["hour_start"]
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, updates)


class CategoryRevenue(LiveTable):
    """Store units and revenue for every day and category, and return each day's top ``n``."""

    output_mode = "append"

    def __init__(self, items: DataFrame, products: DataFrame, path: str, n: int = 20):
        super().__init__(items.sparkSession, path)
        self._products, self._n = products, n
        self.updates = deduplicate_messages(
            items.selectExpr(
                "message_id", "date(changed_at) AS sale_date", "product_id", "price"
            )
        )
        schema = (
            f"sale_date date, {CATEGORY_COLUMN} string, "
            f"total_items_sold long, total_product_revenue {MONEY}"
        )
        merge_keys = ["sale_date", CATEGORY_COLUMN]
        self.table = MergeTable(self.spark, f"{path}/category_days", schema, merge_keys)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        items = self._settled(updates)
        existing_totals = self.table.read(among=items.select("sale_date"))
        sold_products = self._products.join(
            items.select("product_id").distinct(), "product_id", "left_semi"
        )
        totals = (
            existing_totals.unionByName(
                category_sales(items, sold_products, "sale_date")
            )
            .groupBy(*self.table.key)
            .agg(*(F.sum(name).alias(name) for name in SALES_MEASURES))
        )
        self.table.merge(batch_id, totals)

    def result(self) -> DataFrame:
        day_window = Window.partitionBy("sale_date").orderBy(
            F.desc("total_product_revenue"), CATEGORY_COLUMN
        )
        rank = F.row_number().over(day_window).alias("category_rank")
        ranked = self.table.read().select(
            "sale_date", rank, CATEGORY_COLUMN, *SALES_MEASURES
        )
        return ranked.where(F.col("category_rank") <= self._n)


class NewOrderRevenue(LiveTable):
    """For each order creation message, aggregate the order's items sold within ``hours`` of it.

    A stream-stream outer join would delay orders without items until the watermark passed, and
    drop data arriving after it. Instead, both feeds are appended to one event log, and each batch
    recomputes its affected orders from that log. An order appears immediately and is updated later.
    """

    output_mode = "append"

    def __init__(self, orders: DataFrame, items: DataFrame, path: str, hours: int = 6):
        super().__init__(orders.sparkSession, path)
        self._reach = f"INTERVAL {hours:d} HOURS"
        common_columns = (
            "message_id",
            "order_id",
            "changed_at",
            "to_date(changed_at) AS changed_on",
        )
        creation_events = orders.where(
            f"NOT is_deleted AND order_status = '{STATUS_CREATED}'"
        )
        sales = items.withColumn("revenue", money_or_zero(item_revenue()))
        self.updates = (
            creation_events.selectExpr(
                *common_columns, "0 AS units", f"CAST(0 AS {MONEY}) AS revenue"
            )
            .union(sales.selectExpr(*common_columns, "1 AS units", "revenue"))
            .where(is_not_blank("order_id"))
            .dropDuplicates(["units", "message_id"])
        )
        self._log = AppendTable(
            self.spark, f"{path}/log", self.updates.schema, ["changed_on"]
        )
        self.side_tables = [self._log]
        schema = (
            "message_id long, order_id string, created_at timestamp_ntz, "
            f"total_items long, total_revenue {MONEY}"
        )
        self.table = MergeTable(
            self.spark, f"{path}/order_revenue", schema, ["message_id"]
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        batch_events = self._settled(updates)
        self._log.append(batch_id, batch_events)
        # The date bounds limit which orders can be affected and let the scan skip the rest of the log.
        date_bounds = batch_events.selectExpr(
            *(f"to_date(min(changed_at) - {n} * {self._reach})" for n in (2, 1)),
            *(f"to_date(max(changed_at) + {n} * {self._reach})" for n in (1, 2)),
        ).first()
        events = filter_by_keys(
            self._log.read(), batch_events.select("order_id").distinct(), "left_semi"
        )
        sales = events.where("units = 1").where(
            F.col("changed_on").between(date_bounds[0], date_bounds[3])
        )
        creation_events = events.where("units = 0").where(
            F.col("changed_on").between(date_bounds[1], date_bounds[2])
        )
        self.table.merge(batch_id, self._totals_around(creation_events, sales))

    def _totals_around(self, creation_events: DataFrame, sales: DataFrame) -> DataFrame:
        """Compute totals as the order's running total at the window's end minus that at its start."""
        window_bounds = creation_events.selectExpr(
            "message_id",
            "order_id",
            "changed_at AS created_at",
            "units",
            "revenue",
            f"stack(2, changed_at - {self._reach}, -1, changed_at + {self._reach}, 1)"
            " AS (at, sign)",
        )
        timeline = union_all(
            [window_bounds, sales.selectExpr("*", "changed_at AS at", "0 AS sign")]
        )
        running_totals = {
            "units_so_far": F.col("units"),
            "revenue_so_far": F.col("revenue"),
        }
        return (
            with_running_columns(
                timeline,
                ["order_id"],
                ["at", "sign", "message_id"],
                totals=running_totals,
            )
            .where("sign <> 0")
            .groupBy("message_id", "order_id", "created_at")
            .agg(
                F.expr("sum(sign * units_so_far) AS total_items"),
                F.expr("sum(sign * revenue_so_far) AS total_revenue"),
            )
        )
