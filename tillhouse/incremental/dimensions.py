"""Upsert change feeds into the customer and product dimensions."""

from pyspark.sql import DataFrame

from tillhouse.incremental.daily import DailyLoad, get_latest_messages
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.warehouse.star import Star


class DimensionLoad(DailyLoad):
    """SCD Type 1 load in which the latest message for a key replaces all rows with that key.

    If ``buckets`` is 0, the initial rows are written without a shuffle.
    """

    dimension: str
    source: str
    feed: str

    def __init__(
        self, star: Star, messages: DataFrame, path: str, buckets: int | None = None
    ):
        super().__init__(star, {self.feed: messages}, path)
        dimension_ddl = star.table(self.dimension).schema.toDDL()
        schema = f"{dimension_ddl}, changed_at timestamp_ntz, message_id long"
        self.table = self._large_table(
            f"{path}/{self.dimension}", schema, self.source, buckets
        )

    def rows(self, *extra_exprs: str) -> DataFrame:
        """Return the dimension as of the last committed batch, plus any extra SQL expressions."""
        return self.table.read().selectExpr(*RAW_COLUMNS[self.source], *extra_exprs)

    def _start(self) -> None:
        initial_rows = self.star.table(self.dimension)
        self.table.start(
            initial_rows.selectExpr("*", "NULL AS changed_at", "NULL AS message_id")
        )

    def _merge(self, batch_id: int) -> None:
        messages = self._messages(self.feed, self.table, batch_id).drop("received_at")
        # Only rows from the feed can be newer than a message. The scan skips files without any.
        existing_rows = self.table.read(among=messages).where("message_id IS NOT NULL")
        latest_messages = get_latest_messages(
            messages.unionByName(existing_rows), self.key
        )
        self.table.merge(batch_id, latest_messages.select("message.*"))


class CustomerLoad(DimensionLoad):
    """Incremental load of new, late-arriving and corrected records into the customer dimension."""

    key, dimension, source, feed = (
        "customer_id",
        "dim_customers",
        "raw_customers",
        "customer_feed",
    )

    def dim_customers(self) -> DataFrame:
        """Return the dimension with ``updated_at``, which is null for rows never updated."""
        return self.rows("changed_at AS updated_at")


class ProductLoad(DimensionLoad):
    """Incremental load of new and updated products into the product dimension."""

    key, dimension, source, feed = (
        "product_id",
        "dim_products",
        "raw_products",
        "product_feed",
    )
