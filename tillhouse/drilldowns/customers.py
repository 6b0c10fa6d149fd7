"""Drill-down queries on customer records and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_left
from tillhouse.operators.ranking import top_n
from tillhouse.quality.keys import find_duplicate_keys
from tillhouse.quality.validation import row_count
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.warehouse.star import Star

_ZIP = "customer_zip_code_prefix"


def customer_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the first ``n`` customer records, sorted so the preview is deterministic."""
    customers_df = Star.from_folder(spark, data_dir).dim_customers
    return top_n(customers_df, n, *customers_df.columns)


def customer_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer record count as a single row."""
    return row_count(
        Star.from_folder(spark, data_dir).dim_customers, "customer_records"
    )


def customer_records_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records by state and city, treating spelling variants as distinct."""
    customers_df = Star.from_folder(spark, data_dir).dim_customers
    return customers_df.groupBy("customer_state", "customer_city").agg(
        F.count("*").alias("records")
    )


def people_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct ``customer_unique_id`` values by state."""
    customers_df = Star.from_folder(spark, data_dir).dim_customers
    return customers_df.groupBy("customer_state").agg(
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("people")
    )


def people_with_several_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``customer_unique_id`` values shared by multiple customer records."""
    return find_duplicate_keys(
        Star.from_folder(spark, data_dir).dim_customers, CUSTOMER_UNIQUE_ID
    )


def customers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    order_counts_df = Star.from_folder(spark, data_dir).customer_order_counts
    return order_counts_df.groupBy("total_orders").agg(
        F.count("*").alias("total_customers")
    )


def delivery_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of state and zip code prefix."""
    return (
        Star.from_folder(spark, data_dir)
        .dim_customers.select("customer_state", _ZIP)
        .distinct()
    )


def orders_with_zip_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with the zip code prefix of each matching customer record."""
    star = Star.from_folder(spark, data_dir)
    joined_df = join_left(star.orders, star.dim_customers, "customer_id")
    return joined_df.select("order_id", "order_status", _ZIP)


def padded_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw customer records with leading or trailing spaces in the city name, by city."""
    raw_customers_df = Star.from_folder(spark, data_dir).raw["raw_customers"]
    trimmed_city = F.trim("customer_city")
    padded_df = raw_customers_df.where(trimmed_city != F.col("customer_city"))
    return padded_df.groupBy(trimmed_city.alias("city")).agg(
        F.count("*").alias("records")
    )
