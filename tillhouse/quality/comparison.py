"""Diffs between two stored warehouses, for verifying a migration or auditing a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import match_few_keys, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import STAR_TABLES


def compare_warehouses(before_db: Database, after_db: Database) -> DataFrame:
    """Run ``diff_tables`` on the four star tables and union the results, adding ``table_name``."""
    diffs = run_concurrently(
        before_db.spark,
        lambda table: diff_tables(before_db[table], after_db[table]),
        STAR_TABLES,
    )
    return union_all(
        df.select(F.lit(t).alias("table_name"), "*") for t, df in diffs.items()
    )


def diff_tables(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between two tables, taking duplicate counts into account.

    The first column is the key, and each key is classified as added, removed or changed. For a
    changed key, ``changed_columns`` lists the columns whose distinct values differ. Keys are
    compared by summing row hashes, so full rows are shuffled only for changed keys.
    """
    key, *value_cols = columns = before_df.columns
    combined_df = before_df.withColumn("side", F.lit(-1)).union(
        after_df.select(*columns, F.lit(1))
    )
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    revenue_change = money_sum(
        F.expr("side * total_revenue" if "total_revenue" in columns else "NULL")
    )
    change_type = F.expr(
        "if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'changed'))"
    )
    diff_df = materialize(
        combined_df.groupBy(key)
        .agg(
            F.expr("count_if(side < 0) AS rows_before"),
            F.expr("count_if(side > 0) AS rows_after"),
            F.sum(F.col("side") * row_hash).alias("imbalance"),
            revenue_change.alias("revenue_change"),
        )
        .where("imbalance <> 0 OR rows_before <> rows_after")
        .withColumn("change_type", change_type)
    )

    changed_keys_df = diff_df.where("change_type = 'changed'").select(key)
    changed_rows_df = match_few_keys(combined_df, changed_keys_df, "left_semi")
    values = F.array(*(F.col(name).cast("string") for name in value_cols))
    changed_positions_df = (
        changed_rows_df.select(
            F.col(key).alias("changed_key"), "side", F.posexplode(values)
        )
        .groupBy("changed_key", "pos", "col")
        .agg(F.expr("min(side) = max(side) AS one_sided"))
        .groupBy("changed_key")
        .agg(F.expr("sort_array(collect_set(if(one_sided, pos, NULL))) AS places"))
    )
    return diff_df.join(
        changed_positions_df, F.col(key).eqNullSafe(F.col("changed_key")), "left"
    ).select(
        F.col(key).cast("string").alias("key_value"),
        "change_type",
        "rows_before",
        "rows_after",
        F.transform("places", lambda pos: F.lit(value_cols)[pos]).alias(
            "changed_columns"
        ),
        "revenue_change",
    )
