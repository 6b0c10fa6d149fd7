"""Star schema export for BI tools, modeled so that joins never drop or double-count revenue.

Each dimension is deduplicated on its natural key and given an integer surrogate key and an unknown
member for unmatched foreign keys. The date dimension has no gaps. Fact tables retain every row and
reference the surrogate keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_fields
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.series import fill_missing_periods
from tillhouse.quality.keys import compare_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.journal import CommitLog
from tillhouse.warehouse.star import Star

UNKNOWN_MEMBER_KEY = -1
# Dimension -> (surrogate key, natural key, foreign key column in the fact tables).
_DIMENSION_KEYS = {
    "dim_customers": ("customer_key", "customer_id", "customer_id"),
    "dim_products": ("product_key", "product_id", "product_id"),
    "dim_date": ("day_key", "date_key", "order_date"),
}
_DIMENSIONS_BY_FACT = {
    "fact_orders": ("dim_customers", "dim_date"),
    "fact_order_items": tuple(_DIMENSION_KEYS),
}
_FACT_DIMENSION_PAIRS = [
    (fact, dimension)
    for fact, dimensions in _DIMENSIONS_BY_FACT.items()
    for dimension in dimensions
]


class ExportError(RuntimeError):
    """Raised when the exported files contain a duplicate key or an unmatched foreign key."""


def export_dashboard_model(star: Star, export_dir: str) -> str:
    """Write the five tables as plain Parquet, validate their keys, and return the output path.

    Each export goes to a new directory under ``export_dir``. ``get_current_export_path`` returns
    it only once it is complete, so a dashboard never mixes keys from two exports.
    """
    spark = star.orders.sparkSession
    export_log = CommitLog(spark, export_dir, "export")
    version = (export_log.last() or 0) + 1
    path = export_log.unused_path(version)

    def write_dimension(name: str) -> None:
        surrogate_key = _DIMENSION_KEYS[name][0]
        dimension_df, key_expr = _prepare_dimension(star, name)
        unknown_member_df = spark.range(
            UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
        ).toDF(surrogate_key)
        keyed_df = dimension_df.select(key_expr.alias(surrogate_key), "*")
        union_all([keyed_df, unknown_member_df]).write.parquet(f"{path}/{name}")

    def write_fact(name: str) -> None:
        keyed_df = fact_df = star.table(name)
        for dimension in _DIMENSIONS_BY_FACT[name]:
            surrogate_key, natural_key, foreign_key = _DIMENSION_KEYS[dimension]
            keys_df = spark.read.parquet(f"{path}/{dimension}").select(
                surrogate_key, natural_key
            )
            keyed_df = keyed_df.join(
                keys_df.toDF(surrogate_key, foreign_key), foreign_key, "left"
            ).fillna(UNKNOWN_MEMBER_KEY, surrogate_key)
        surrogate_keys = (
            _DIMENSION_KEYS[dimension][0] for dimension in _DIMENSIONS_BY_FACT[name]
        )
        keyed_df.select(*fact_df.columns, *surrogate_keys).write.parquet(
            f"{path}/{name}"
        )

    def validate_keys(table_pair: tuple[str, str]) -> None:
        fact_df, dimension_df = (
            spark.read.parquet(f"{path}/{name}") for name in table_pair
        )
        key_counts_df = compare_keys(
            fact_df, dimension_df, _DIMENSION_KEYS[table_pair[1]][0]
        )
        if not key_counts_df.where("right_rows > 1 OR left_unmatched > 0").isEmpty():
            raise ExportError(
                f"The keys between {' and '.join(table_pair)} in {path} are broken"
            )

    for step, items in (
        (write_dimension, _DIMENSION_KEYS),
        (write_fact, _DIMENSIONS_BY_FACT),
        (validate_keys, _FACT_DIMENSION_PAIRS),
    ):
        run_concurrently(spark, step, items)
    export_log.record(version, path)
    return path


def get_current_export_path(spark: SparkSession, export_dir: str) -> str | None:
    """Return the path of the latest committed export under ``export_dir``, if any."""
    export_log = CommitLog(spark, export_dir, "export")
    return export_log.path(version) if (version := export_log.last()) else None


def summarize_joins(spark: SparkSession, path: str) -> DataFrame:
    """Return overall and unknown-member rows and revenue for each exported fact-dimension join."""

    def summarize_join(fact: str, dimension: str) -> DataFrame:
        surrogate_key = _DIMENSION_KEYS[dimension][0]
        grouped_facts = spark.read.parquet(f"{path}/{fact}").groupBy(surrogate_key)
        totals_df = grouped_facts.agg(
            F.count("*").alias("rows"), F.sum("total_revenue").alias("revenue")
        )
        is_unknown = F.col(surrogate_key) == UNKNOWN_MEMBER_KEY
        return lookup(
            spark.read.parquet(f"{path}/{dimension}"), totals_df, surrogate_key
        ).agg(
            F.lit(fact).alias("fact_name"),
            F.lit(dimension).alias("dimension_name"),
            F.count("*").alias("dimension_rows"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("joined_rows"),
            F.count("rows").alias("used_members"),
            money_sum_or_zero("revenue").alias("total_revenue"),
            F.coalesce(F.sum(F.when(is_unknown, F.col("rows"))), F.lit(0)).alias(
                "unknown_rows"
            ),
            money_sum_or_zero(F.when(is_unknown, F.col("revenue"))).alias(
                "unknown_revenue"
            ),
        )

    return union_all(
        summarize_join(*table_pair) for table_pair in _FACT_DIMENSION_PAIRS
    )


def _prepare_dimension(star: Star, dimension: str) -> tuple[DataFrame, Column]:
    """Return the deduplicated dimension and an expression for its non-negative surrogate key."""
    if dimension == "dim_date":
        dates_df = fill_missing_periods(star.dim_date.select("date_key"), "date_key")
        key_expr = F.date_format("date_key", "yyyyMMdd").cast("long")
        return dates_df.select("*", *calendar_fields("date_key")), key_expr
    natural_key = _DIMENSION_KEYS[dimension][1]
    deduplicated_df = (
        star.table(dimension)
        .where(is_not_blank(natural_key))
        .dropDuplicates([natural_key])
    )
    return deduplicated_df, F.monotonically_increasing_id()
