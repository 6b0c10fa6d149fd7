"""Loyalty reports: RFM segments, cohort retention, order sequences and revenue concentration.

Unlike the customer reports, these exclude orders with a null or blank ``customer_unique_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY, money_sum, percentage, integer_divide
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.running import with_running_columns
from tillhouse.reports.customers import rfm
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.attribution import get_active_months, join_identified_customers
from tillhouse.warehouse.star import Star

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def rfm_by_person(star: Star) -> DataFrame:
    """Return RFM measures for each identified customer with at least one dated order."""
    return rfm(star).where(
        is_not_blank(CUSTOMER_UNIQUE_ID) & F.col("last_order_date").isNotNull()
    )


def rfm_named_segments(star: Star) -> DataFrame:
    """Assign each customer exact RFM quintile scores (1 to 5) and a named segment.

    To avoid ranking customers, the four quintile boundaries of each measure come from a histogram.
    A score is 1 plus the number of boundaries below the customer's value, so ties share a score.
    """
    score_columns = ("r_score", "f_score", "m_score")
    rfm_df = materialize(
        rfm_by_person(star)
        .select(
            CUSTOMER_UNIQUE_ID,
            F.unix_date("last_order_date"),
            "frequency",
            F.col("monetary") * 100,
        )
        .toDF(CUSTOMER_UNIQUE_ID, *score_columns)
        .withColumns({name: F.col(name).cast("long") for name in score_columns})
    )
    unpivoted_df = rfm_df.unpivot([], list(score_columns), "measure", "value")
    quintiles = exact_quantiles(unpivoted_df, "measure", "value", _QUINTILES).collect()
    boundaries = {
        row["measure"]: [row[name] for name in _QUINTILES] for row in quintiles
    }

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            (F.col(name) > boundary).cast("int")
            for boundary in boundaries.get(name, ())
        )
        return sum(exceeded_flags, F.lit(1))

    recency, frequency, monetary = map(F.col, score_columns)
    segment = (
        F.when(F.least(recency, frequency, monetary) >= 4, "Champions")
        .when((recency <= 2) & (frequency >= 4), "At Risk")
        .when(frequency >= 4, "Loyal Customers")
        .when(monetary == 5, "Big Spenders")
        .otherwise("Others")
    )
    scored_df = rfm_df.withColumns(
        {name: compute_score(name) for name in score_columns}
    )
    return scored_df.withColumn("rfm_segment", segment)


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly retention rates for cohorts defined by first purchase month."""
    active_months_df = get_active_months(star.orders, star.dim_customers)
    # Each set is bounded by the number of months and is partially aggregated before the shuffle.
    customers_df = active_months_df.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.collect_set("month_start").alias("months")
    )
    activity_df = (
        customers_df.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        percentage(F.col("active_customers"), F.col("cohort_size"))
        .cast("decimal(5,2)")
        .alias("retention_pct"),
    )


def customer_order_sequence(star: Star) -> DataFrame:
    """Number each customer's orders by time, with days between orders and cumulative revenue."""
    dated_orders_df = star.fact_orders.where(
        is_not_blank("order_id") & F.col("order_date").isNotNull()
    )
    orders_df = (
        join_identified_customers(dated_orders_df, star.dim_customers)
        .groupBy(CUSTOMER_UNIQUE_ID, "order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("purchased_at"),
            F.max("total_revenue").alias("revenue"),
        )
    )
    order_date = F.to_date("purchased_at")
    sequence_df = with_running_columns(
        orders_df,
        [CUSTOMER_UNIQUE_ID],
        ["purchased_at", "order_id"],
        totals={"order_number": F.lit(1), "cumulative_revenue": F.col("revenue")},
        previous={"previous_day": order_date},
    )
    return sequence_df.select(
        CUSTOMER_UNIQUE_ID,
        "order_id",
        "purchased_at",
        "order_number",
        F.datediff(order_date, "previous_day").alias("days_since_previous"),
        F.col("cumulative_revenue").cast(MONEY),
    )


def customer_concentration(star: Star) -> DataFrame:
    """Return revenue and cumulative revenue share by customer decile, highest spend first.

    Customers with equal spend are ranked as one group, which is split across the deciles that
    its rank range overlaps.
    """
    histogram_df = (
        star.customer_totals.where(is_not_blank(CUSTOMER_UNIQUE_ID))
        .groupBy(F.col("total_revenue").alias("spend"))
        .agg(F.count("*").alias("people"))
    )
    ranked_df = with_running_columns(
        histogram_df, [], [F.desc("spend")], totals={"end": F.col("people")}
    )
    customer_count = ranked_df.agg(F.sum("people")).first()[0] or 1
    start = F.col("end") - F.col("people")
    end = F.col("end")
    decile = F.col("decile")

    def get_decile(rank: Column) -> Column:
        return integer_divide(rank * 10, customer_count) + 1

    def get_decile_end(decile_number: Column) -> Column:
        return integer_divide(decile_number * customer_count + 9, 10)

    overlap_count = F.least(end, get_decile_end(decile)) - F.greatest(
        start, get_decile_end(decile - 1)
    )
    deciles_df = (
        ranked_df.withColumn(
            "decile", F.explode(F.sequence(get_decile(start), get_decile(end - 1)))
        )
        .where(overlap_count > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap_count).alias("total_customers"),
            money_sum(overlap_count * F.col("spend")).alias("total_revenue"),
            F.min("spend").alias("min_spend"),
        )
    )
    revenue = F.sum("total_revenue")
    running_window = Window.orderBy(decile)
    global_window = Window.partitionBy()
    cumulative_share = percentage(
        revenue.over(running_window), revenue.over(global_window)
    )
    return deciles_df.withColumns(
        {"decile": decile.cast("int"), "cumulative_share_pct": cumulative_share}
    ).orderBy("decile")
