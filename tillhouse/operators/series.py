"""Time series helpers. Series length is bounded by the date range, not by order volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(
    df: DataFrame, period_col: str, unit: str = "day"
) -> DataFrame:
    """Add a null-valued row for each missing day or month between the first and last period.

    ``df`` must already be aggregated to one row per ``period_col``. A null period is dropped.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    next_period = F.lead(period_col).over(Window.orderBy(period_col))
    ranges_df = df.withColumn(
        "_until", F.coalesce(F.date_sub(next_period, 1), F.col(period_col))
    )
    filled_df = ranges_df.withColumn(
        "_period", F.explode(F.sequence(period_col, "_until", step))
    )
    is_original = F.col("_period") == F.col(period_col)
    return filled_df.select(
        F.col("_period").alias(period_col),
        *(
            F.when(is_original, F.col(name)).alias(name)
            for name in df.columns
            if name != period_col
        ),
    )
