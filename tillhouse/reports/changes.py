"""Price-volume analysis of month-over-month changes in product revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import money_sum, money_sum_or_zero, ratio
from tillhouse.functions.parsing import is_not_blank
from tillhouse.schemas import CATEGORY_COLUMN
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star


def revenue_changes(star: Star) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four components.

    Products sold in only one of the two months count as gained or lost revenue. For the rest, the
    volume effect is the change in units at the previous month's average price, and the price
    effect is the remainder.
    """
    valid_items_df = star.fact_order_items.where(is_not_blank("product_id")).dropna(
        subset=["order_date", "price"]
    )
    monthly_df = materialize(
        valid_items_df.groupBy(
            "product_id", CATEGORY_COLUMN, month_start("order_date")
        ).agg(F.count("*").alias("units"), money_sum("price").alias("revenue"))
    )
    first_month, last_month = (
        monthly_df.agg(agg_fn("month_start")).scalar() for agg_fn in (F.min, F.max)
    )
    previous_month_df = monthly_df.selectExpr(
        "product_id",
        f"{CATEGORY_COLUMN} AS old_category",
        "add_months(month_start, 1) AS month_start",
        "units AS old_units",
        "revenue AS old_revenue",
    )
    joined_df = monthly_df.join(
        previous_month_df, ["product_id", "month_start"], "full"
    )

    volume_effect = ratio(
        F.expr("(units - old_units) * old_revenue"), F.col("old_units")
    )
    return (
        joined_df.where(
            (F.col("month_start") > first_month) & (F.col("month_start") <= last_month)
        )
        .groupBy(
            "month_start",
            F.coalesce(CATEGORY_COLUMN, "old_category").alias(CATEGORY_COLUMN),
        )
        .agg(
            money_sum_or_zero("old_revenue").alias("previous_revenue"),
            money_sum_or_zero("revenue").alias("current_revenue"),
            money_sum_or_zero(F.expr("if(old_units IS NULL, revenue, NULL)")).alias(
                "gained_revenue"
            ),
            money_sum_or_zero(F.expr("if(units IS NULL, old_revenue, NULL)")).alias(
                "lost_revenue"
            ),
            money_sum_or_zero(volume_effect).alias("volume_effect"),
            money_sum_or_zero(F.expr("revenue - old_revenue") - volume_effect).alias(
                "price_effect"
            ),
        )
    )
