"""Column names and explicit schemas for the input tables and feeds."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ITEM_AMOUNT_COLUMNS = ("price", "freight_value")
PRODUCT_COUNT_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
)
PRODUCT_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

CATEGORY_COLUMN = "product_category_name"
CUSTOMER_UNIQUE_ID = "customer_unique_id"

RAW_COLUMNS = {
    "raw_orders": ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS),
    "raw_order_items": ("order_id", "product_id", *ITEM_AMOUNT_COLUMNS),
    "raw_customers": (
        "customer_id",
        CUSTOMER_UNIQUE_ID,
        "customer_state",
        "customer_city",
        "customer_zip_code_prefix",
    ),
    "raw_products": (
        "product_id",
        CATEGORY_COLUMN,
        *PRODUCT_COUNT_COLUMNS,
        *PRODUCT_SIZE_COLUMNS,
    ),
}


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def _build_feed_schema(raw_table: str, *flags: str) -> StructType:
    return StructType(
        [
            StructField("message_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            StructField("received_at", TimestampNTZType()),
            *(StructField(flag, BooleanType()) for flag in flags),
            *build_string_schema(RAW_COLUMNS[raw_table]),
        ]
    )


INPUT_SCHEMAS = {
    **{table: build_string_schema(columns) for table, columns in RAW_COLUMNS.items()},
    "order_feed": _build_feed_schema("raw_orders", "is_deleted"),
    "item_feed": _build_feed_schema("raw_order_items"),
    "customer_feed": _build_feed_schema("raw_customers"),
    "product_feed": _build_feed_schema("raw_products"),
    "csv_lines": StructType(
        [
            StructField("file_path", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
}
