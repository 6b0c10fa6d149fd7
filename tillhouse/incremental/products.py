"""Product category history (SCD Type 2) and point-in-time revenue by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.functions.parsing import is_not_blank
from tillhouse.incremental.daily import DailyLoad
from tillhouse.operators.joins import lookup, filter_by_keys, union_all
from tillhouse.operators.running import join_as_of, with_running_columns
from tillhouse.schemas import CATEGORY_COLUMN
from tillhouse.sources.batch_tables import AppendTable, MergeTable
from tillhouse.warehouse.cleaning import clean_columns
from tillhouse.warehouse.modelling import resolve_product_categories
from tillhouse.warehouse.star import Star


def _build_initial_events(star: Star) -> DataFrame:
    """Build one initial event per raw product, with a null timestamp so that it sorts first."""
    categories = resolve_product_categories(
        star.dim_products.where(is_not_blank("product_id"))
    )
    null_timestamp = "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at"
    return categories.selectExpr("*", null_timestamp, "0L AS message_id")


def _deduplicate_events(events: DataFrame) -> DataFrame:
    latest_category = F.max_by(CATEGORY_COLUMN, "message_id").alias(CATEGORY_COLUMN)
    return events.groupBy("product_id", "changed_at").agg(latest_category)


def build_category_versions(events: DataFrame) -> DataFrame:
    """Build a numbered version with a validity interval for each product category change."""
    window_columns = (["product_id"], ["changed_at"])
    lagged_events = with_running_columns(
        _deduplicate_events(events),
        *window_columns,
        previous={"before": F.struct(CATEGORY_COLUMN)},
    )
    changes = lagged_events.where(
        f"before IS NULL OR before.{CATEGORY_COLUMN} IS DISTINCT FROM {CATEGORY_COLUMN}"
    )
    versions = with_running_columns(
        changes.drop("before"), *window_columns, totals={"version_no": F.lit(1)}
    )
    end_times = versions.selectExpr(
        "product_id", "version_no - 1 AS version_no", "changed_at AS valid_to"
    )
    return versions.join(end_times, ["product_id", "version_no"], "left").selectExpr(
        "product_id",
        "version_no",
        CATEGORY_COLUMN,
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


class ProductHistoryLoad(DailyLoad):
    """Incremental load of product category history as a Type 2 slowly changing dimension.

    A late-arriving message can split a version or turn an earlier no-op message into a real change.
    All messages are therefore retained, and history is rebuilt for each product in a batch.
    """

    key = "product_id"

    def __init__(self, star: Star, product_feed: DataFrame, path: str):
        super().__init__(star, {"product_feed": product_feed}, path)
        event_schema = _build_initial_events(star).schema
        self._events = AppendTable(
            self.spark, f"{path}/events", event_schema, sort_by=[self.key]
        )
        history_schema = (
            f"product_id string, version_no int, {CATEGORY_COLUMN} string, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
        )
        self.table = MergeTable(
            self.spark, f"{path}/dim_products_history", history_schema, [self.key]
        )

    def history(self) -> DataFrame:
        """Return all versions as of the last committed batch. ``valid_to`` is exclusive."""
        return self.table.read()

    def _start(self) -> None:
        self._events.append(0, _build_initial_events(self.star))
        self.table.start(
            self._events.read(through=0).selectExpr(
                "*",
                "1 AS version_no",
                "NULL AS valid_from",
                "NULL AS valid_to",
                "true AS is_current",
            )
        )

    def _merge(self, batch_id: int) -> None:
        self._events.append(
            batch_id, self._messages("product_feed", self._events, batch_id)
        )
        changed_keys = self._events.read(after=max(self.table.last_batch(), 0)).select(
            self.key
        )
        events = filter_by_keys(
            self._events.read(), changed_keys.distinct(), "left_semi"
        )
        self.table.merge(batch_id, build_category_versions(events))


def category_revenue_as_sold(
    star: Star, product_feed: DataFrame, item_feed: DataFrame
) -> DataFrame:
    """Aggregate item feed sales by category at the time of sale and current category."""
    messages = clean_columns(product_feed, star.rules).where(is_not_blank("product_id"))
    versions = _deduplicate_events(union_all([_build_initial_events(star), messages]))
    current_categories = versions.groupBy("product_id").agg(
        F.max_by(CATEGORY_COLUMN, F.struct("changed_at")).alias("category_now")
    )
    sales = (
        clean_columns(item_feed, star.rules)
        .select("message_id", "product_id", "changed_at", "price")
        .distinct()
        .groupBy("product_id", "changed_at")
        .agg(F.count("*").alias("units"), money_sum("price").alias("revenue"))
    )
    return (
        lookup(
            join_as_of(sales, versions, "product_id", "changed_at", CATEGORY_COLUMN),
            current_categories,
            "product_id",
        )
        .groupBy(F.col(CATEGORY_COLUMN).alias("category_at_sale"), "category_now")
        .agg(
            F.sum("units").alias("total_items_sold"),
            money_sum("revenue").alias("total_product_revenue"),
        )
    )
