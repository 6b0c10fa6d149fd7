"""Profiling metrics for stored tables, used to validate the output of a warehouse build."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY, money_sum
from tillhouse.operators.joins import union_all
from tillhouse.sources.database import Database
from tillhouse.warehouse.star import STAR_TABLES
from tillhouse.warehouse.storage import LOOKUP_COLUMNS


def summarize_tables(database: Database) -> DataFrame:
    """Return row, distinct key and null cell counts per star table, plus ``fact_orders`` revenue."""

    def summarize_table(table: str) -> DataFrame:
        df = database[table]
        non_null_cells = sum(F.count(name) for name in df.columns)
        revenue = (
            money_sum("total_revenue")
            if table == "fact_orders"
            else F.lit(None).cast(MONEY)
        )
        totals = df.agg(
            F.count("*").alias("row_count"),
            (F.count("*") * len(df.columns) - non_null_cells).alias("null_cells"),
            revenue.alias("total_revenue"),
        )
        # Aggregate separately so that the distinct count shuffles only the key column.
        key_count = df.agg(F.count_distinct(df.columns[0]).alias("distinct_keys"))
        return union_all([totals, key_count]).withColumn("table_name", F.lit(table))

    metric_columns = ("row_count", "distinct_keys", "null_cells", "total_revenue")
    return (
        union_all(map(summarize_table, STAR_TABLES))
        .groupBy("table_name")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )


def summarize_lookup_columns(database: Database) -> DataFrame:
    """Count rows, nulls, blanks and rows matching the maximum value for each lookup column."""

    def profile_columns(table: str) -> DataFrame:
        profile_structs = (
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(name)).alias("null_rows"),
                F.count_if(F.col(name).cast("string") == "").alias("blank_rows"),
                F.max(name).cast("string").alias("lookup_value"),
            )
            for name in LOOKUP_COLUMNS[table]
        )
        return (
            database[table]
            .agg(F.array(*profile_structs).alias("columns"))
            .select(F.inline("columns"))
        )

    def count_lookup_matches(profile: Row) -> DataFrame:
        # Filter on a literal, as a user's query would, so the scan can skip buckets and pages.
        is_match = F.col(profile["column_name"]) == profile["lookup_value"]
        profile_literals = (
            F.lit(profile[f.name]).cast(f.dataType).alias(f.name)
            for f in profiles.schema
        )
        matches = database[profile["table_name"]].where(is_match)
        return matches.agg(*profile_literals, F.count("*").alias("lookup_rows"))

    profiles = union_all(map(profile_columns, LOOKUP_COLUMNS))
    return union_all(map(count_lookup_matches, profiles.collect()))
