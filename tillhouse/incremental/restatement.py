"""Keep monthly revenue in sync with the incrementally loaded fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import MONEY, money_sum_or_zero
from tillhouse.incremental.orders import FactLoad, filter_fact_rows
from tillhouse.operators.joins import union_all
from tillhouse.sources.batch_tables import NO_BATCH_ID, MergeTable
from tillhouse.sources.scratch import materialize, scratch_scope

_METRIC_COLUMNS = ("order_rows", "total_orders", "total_revenue")


def _aggregate_monthly_metrics(df: DataFrame, sign: int = 1) -> DataFrame:
    return (
        filter_fact_rows(df)
        .groupBy(month_start("order_date"))
        .agg(
            F.expr(f"{sign} * count(*) AS order_rows"),
            F.expr(f"{sign} * count(DISTINCT order_id) AS total_orders"),
            F.expr(f"{sign} * sum(total_revenue) AS total_revenue"),
        )
    )


class MonthlyRevenue:
    """Materialized monthly order counts and revenue, updated from changed orders only.

    A load replaces all rows for an order ID together, so subtracting the old rows' metrics and
    adding the new rows' metrics is exact, even for the distinct count.
    """

    def __init__(self, load: FactLoad, path: str):
        self._fact = load.table
        schema = f"month_start date, order_rows long, total_orders long, total_revenue {MONEY}"
        self.table = MergeTable(load.spark, path, schema, ["month_start"])

    def update(self) -> None:
        """Upsert the months affected since the last update, and delete those with no orders."""
        self.table.start(
            _aggregate_monthly_metrics(self._fact.read(through=NO_BATCH_ID))
        )
        last_batch_id = self.table.last_batch()
        fact_batch_id = self._fact.last_batch()
        if fact_batch_id <= last_batch_id:
            return
        old_rows, new_rows = self._fact.changes_between(last_batch_id, fact_batch_id)
        with scratch_scope(self.table.spark):
            deltas = materialize(
                _aggregate_monthly_metrics(old_rows, -1).union(
                    _aggregate_monthly_metrics(new_rows)
                )
            )
            monthly_totals = (
                union_all([self.table.read(among=deltas), deltas])
                .groupBy("month_start")
                .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
            )
            self.table.merge(fact_batch_id, monthly_totals, removed="order_rows = 0")

    def restatement(self, baseline_batch_id: int = NO_BATCH_ID) -> DataFrame:
        """Compare current monthly metrics with those as of a baseline batch and flag changes."""
        snapshots = {
            "before": self.table.read(through=baseline_batch_id),
            "after": self.table.read(),
        }
        combined = union_all(
            snapshot.selectExpr(
                "month_start",
                f"total_orders AS orders_{suffix}",
                f"total_revenue AS revenue_{suffix}",
            )
            for suffix, snapshot in snapshots.items()
        )
        agg_exprs = (
            agg_expr
            for suffix in snapshots
            for agg_expr in (
                F.expr(f"coalesce(sum(orders_{suffix}), 0) AS orders_{suffix}"),
                money_sum_or_zero(f"revenue_{suffix}").alias(f"revenue_{suffix}"),
            )
        )
        is_restated = F.expr(
            "orders_before <> orders_after OR revenue_before <> revenue_after"
        )
        return (
            combined.groupBy("month_start")
            .agg(*agg_exprs)
            .withColumn("restated", is_restated)
        )
