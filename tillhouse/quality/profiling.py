"""Data profiling: raw column statistics, parse failures and null counts."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import DEFAULT_RULES, ReadingRules
from tillhouse.operators.joins import union_all
from tillhouse.schemas import CATEGORY_COLUMN, RAW_COLUMNS
from tillhouse.sources.shop import TableProvider
from tillhouse.warehouse.cleaning import TYPED_PARSERS

PRODUCT_NULL_COLUMNS = {
    "null_category": CATEGORY_COLUMN,
    "null_weight": "product_weight_g",
    "null_length": "product_length_cm",
    "null_height": "product_height_cm",
    "null_width": "product_width_cm",
}


def raw_layer_profile(raw_tables: TableProvider) -> DataFrame:
    """Return row, null, blank, padded and distinct counts and the maximum length per raw column.

    Each table is scanned once. Grouping by value distributes the exact distinct counts across
    the cluster and pre-aggregates frequent values before the shuffle.
    """
    all_columns = [
        (table, column) for table, columns in RAW_COLUMNS.items() for column in columns
    ]
    unpivoted_df = union_all(
        raw_tables[table]
        .select(F.posexplode(F.array(*columns)).alias("position", "text"))
        .select(
            (F.col("position") + all_columns.index((table, columns[0]))).alias(
                "column_no"
            ),
            "text",
        )
        for table, columns in RAW_COLUMNS.items()
    )
    value_counts_df = unpivoted_df.groupBy(
        "column_no", F.trim("text").alias("value")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("text") != F.trim("text")).alias("padded"),
        F.max(F.length("text")).alias("length"),
    )

    def sum_if(count_column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_column))), F.lit(0))

    # Add a placeholder row per column so that empty tables still appear in the profile.
    placeholders_df = unpivoted_df.sparkSession.range(
        len(all_columns), numPartitions=1
    ).toDF("column_no")
    value = F.col("value")
    profile_df = (
        union_all([value_counts_df, placeholders_df])
        .groupBy("column_no")
        .agg(
            sum_if("rows", F.lit(True)).alias("row_count"),
            sum_if("rows", value.isNull()).alias("null_count"),
            sum_if("rows", value == "").alias("blank_count"),
            sum_if("padded", value != "").alias("padded_count"),
            F.count_if(value != "").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )
    column_index = F.col("column_no").cast("int")
    table_name, column_name = (
        F.get(F.lit(list(names)), column_index) for names in zip(*all_columns)
    )
    return profile_df.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        *profile_df.columns[1:],
    )


def unreadable_values(
    raw_tables: TableProvider, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the non-blank raw values that parse to null, with a row count for each."""
    lenient_rules = replace(rules, strict=False)

    def find_parse_failures(table: str, columns: list[str]) -> DataFrame:
        failures_df = raw_tables[table].selectExpr(
            *(
                f"if({TYPED_PARSERS[name](lenient_rules, name)} IS NULL, trim({name}), NULL) AS {name}"
                for name in columns
            )
        )
        return failures_df.unpivot(
            [F.lit(table).alias("table_name")], columns, "column_name", "raw_value"
        )

    typed_columns = {
        t: [c for c in columns if c in TYPED_PARSERS]
        for t, columns in RAW_COLUMNS.items()
    }
    return (
        union_all(
            find_parse_failures(table, columns)
            for table, columns in typed_columns.items()
            if columns
        )
        .where(F.col("raw_value") != "")
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def null_profile(
    df: DataFrame, total_alias: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the row count as ``total_alias`` and each column's null count under its given alias."""
    null_counts = (
        F.sum(F.isnull(column).cast("long")).alias(name)
        for name, column in columns.items()
    )
    return df.agg(F.count("*").alias(total_alias), *null_counts)
