"""A single interface to the star schema tables, derived on demand or read from storage."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_fields
from tillhouse.functions.parsing import DEFAULT_RULES, ReadingRules
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.sources.database import Database
from tillhouse.sources.layout import Layout
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import ShopFolder, TableProvider
from tillhouse.warehouse import modelling
from tillhouse.warehouse.attribution import aggregate_by_customer_attributes
from tillhouse.warehouse.cleaning import clean_columns

STAR_TABLES = ("dim_customers", "dim_products", "dim_date", "fact_orders")
ADDED_ITEMS_TABLE = "added_order_items"


class Star:
    """The star schema as lazy DataFrames over the raw tables.

    Nothing is computed until a report runs, and unused columns are pruned.
    """

    def __init__(self, raw: TableProvider, rules: ReadingRules = DEFAULT_RULES):
        self.raw = raw
        self.rules = rules

    @staticmethod
    def from_folder(
        spark: SparkSession, path: str, rules: ReadingRules = DEFAULT_RULES
    ) -> "Star":
        """Create a star schema from a directory of raw Parquet tables."""
        return Star(ShopFolder(spark, path), rules)

    def stored_in(self, database: TableProvider) -> "Star":
        """Return this star schema backed by the four tables a refresh wrote to ``database``."""
        return StoredStar(self.raw, self.rules, database)

    def table(self, name: str) -> DataFrame:
        """Return a dimension or fact table by name."""
        return getattr(self, name)

    def has_buckets(self, name: str, layout: Layout) -> bool:
        """Return whether the table is read with the bucketing specified by ``layout``."""
        return False

    @cached_property
    def orders(self) -> DataFrame:
        """The order fact table without measures, for queries that do not need item data."""
        return modelling.with_order_date(
            clean_columns(self.raw["raw_orders"], self.rules)
        )

    @cached_property
    def items(self) -> DataFrame:
        """One row per unit sold, with amounts parsed as decimals."""
        return clean_columns(self.raw["raw_order_items"], self.rules)

    @cached_property
    def item_totals(self) -> DataFrame:
        """Item count and revenue measures, one row per order ID."""
        return modelling.aggregate_items_by_order(self.items)

    @cached_property
    def dim_customers(self) -> DataFrame:
        """One row per customer record."""
        return clean_columns(self.raw["raw_customers"], self.rules)

    @cached_property
    def dim_products(self) -> DataFrame:
        """One row per product record."""
        return clean_columns(self.raw["raw_products"], self.rules)

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per distinct purchase date."""
        return modelling.calendar(self.orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        """One row per source order record, with its item count and revenue totals."""
        return modelling.build_order_fact(self.orders, self.item_totals)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        """One row per unit sold, with its order attributes and product category."""
        return modelling.build_item_fact(self.items, self.orders, self.dim_products)

    @cached_property
    def customer_totals(self) -> DataFrame:
        """One row per ``customer_unique_id`` with an order, the null and the blank one included."""
        return aggregate_by_customer_attributes(
            self.fact_orders, self.dim_customers, CUSTOMER_UNIQUE_ID
        )

    @cached_property
    def customer_order_counts(self) -> DataFrame:
        """``total_orders`` per customer, as in ``customer_totals`` but without reading items."""
        zero_revenue_orders = self.orders.withColumn("total_revenue", F.lit(0))
        return aggregate_by_customer_attributes(
            zero_revenue_orders, self.dim_customers, CUSTOMER_UNIQUE_ID
        ).select(CUSTOMER_UNIQUE_ID, "total_orders")

    def fact_with_calendar(self) -> DataFrame:
        """Return the order fact table with date attributes, null where ``order_date`` is null."""
        return self.fact_orders.select("*", *calendar_fields("order_date"))

    def rare_orders(self, condition: str) -> DataFrame:
        """Return the order fact rows whose measures match a highly selective SQL predicate.

        Item totals are filtered before the join, so only matching rows are built. The predicate
        must reject all-zero measures, because the join drops orders without items.
        """
        matching_totals = materialize(self.item_totals.where(condition))
        return self.orders.join(matching_totals, "order_id").select(
            *modelling.FACT_COLUMNS
        )

    def share_customer_totals(self) -> None:
        """Materialize the customer totals once for reuse by subsequent customer reports."""
        self.customer_totals = materialize(self.customer_totals)
        self.customer_order_counts = self.customer_totals.select(
            CUSTOMER_UNIQUE_ID, "total_orders"
        )

    def latest_order_date(self) -> Column:
        """Return the latest order date as a scalar subquery.

        Recency is measured from this date rather than the current date.
        """
        return self.orders.agg(F.max("order_date")).scalar()

    def cutoff_day(self, holdout_days: int) -> Column:
        """Return the inclusive training cutoff date as a literal, or null if no order has a date."""
        cutoff_date = self.orders.agg(
            F.date_sub(F.max("order_date"), holdout_days)
        ).first()[0]
        return F.lit(cutoff_date).cast("date")


class StoredStar(Star):
    """A star schema that reads persisted tables as is, loading each on first access."""

    def __init__(
        self, raw: TableProvider, rules: ReadingRules, stored_tables: TableProvider
    ):
        super().__init__(raw, rules)
        self._stored = stored_tables

    def has_buckets(self, name: str, layout: Layout) -> bool:
        is_stored = name in STAR_TABLES and isinstance(self._stored, Database)
        return is_stored and self._stored.has_buckets(name, layout)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._stored["dim_customers"]

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._stored["dim_products"]

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored["dim_date"]

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._stored["fact_orders"]

    @cached_property
    def orders(self) -> DataFrame:
        return self.fact_orders.select(*modelling.ORDER_COLUMNS)

    @cached_property
    def items(self) -> DataFrame:
        """Cleaned source items, plus those added incrementally since the last fact table rebuild."""
        source_items = clean_columns(self.raw["raw_order_items"], self.rules)
        stored_tables = self._stored
        is_updated = isinstance(
            stored_tables, Database
        ) and "batch" in stored_tables.labels("fact_orders")
        return (
            source_items.unionByName(stored_tables[ADDED_ITEMS_TABLE])
            if is_updated
            else source_items
        )

    @cached_property
    def item_totals(self) -> DataFrame:
        return self.fact_orders.select("order_id", *modelling.MEASURES).distinct()

    def fact_with_calendar(self) -> DataFrame:
        dates = self.dim_date.withColumnRenamed("date_key", "order_date")
        return self.fact_orders.join(dates, "order_date", "left")

    def rare_orders(self, condition: str) -> DataFrame:
        return self.fact_orders.where(condition)
