"""Nightly job that runs all incremental loads and updates the downstream monthly aggregates."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.incremental.dimensions import CustomerLoad
from tillhouse.incremental.orders import FactLoad
from tillhouse.incremental.products import ProductHistoryLoad
from tillhouse.incremental.restatement import MonthlyRevenue
from tillhouse.session import run_concurrently
from tillhouse.warehouse.star import Star


class NightlyLoads:
    """Incremental tables under ``path``, initialized from ``star`` and updated from its feeds."""

    def __init__(self, star: Star, path: str, buckets: int | None = None):
        self._star, feeds = star, star.raw
        self._spark = star.orders.sparkSession
        self.orders = FactLoad(
            star, feeds["order_feed"], feeds["item_feed"], f"{path}/orders", buckets
        )
        self.customers = CustomerLoad(
            star, feeds["customer_feed"], f"{path}/customers", buckets
        )
        self.products = ProductHistoryLoad(
            star, feeds["product_feed"], f"{path}/products"
        )
        self.months = MonthlyRevenue(self.orders, f"{path}/monthly_revenue")

    def run(self, end_date: date, max_batches: int | None = 1) -> DataFrame:
        """Load all tables through ``end_date`` (inclusive) and return the restated months."""
        loads = (self.orders, self.customers, self.products)
        run_concurrently(
            self._spark, lambda load: load.catch_up(end_date, max_batches), loads
        )
        last_reported_batch = self.months.table.last_batch()
        self.months.update()
        return (
            self.months.restatement(last_reported_batch)
            .where("restated")
            .orderBy("month_start")
        )

    def current_star(self) -> Star:
        """Return a star over loaded orders, dates and customers, for order or customer reports."""
        return self._star.stored_in(
            {
                "fact_orders": self.orders.fact_orders(),
                "dim_date": self.orders.calendar.read(),
                "dim_customers": self.customers.dim_customers(),
                "dim_products": self._star.dim_products,
            }
        )
