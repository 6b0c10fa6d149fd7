"""Skew-tolerant joins that split hot keys across tasks and avoid fan-out from duplicate rows.

None of them forces a table to be broadcast. Spark broadcasts a side that it finds to be small, and
otherwise shuffles both sides and lets adaptive query execution (AQE) split skewed partitions. These
functions keep the join plan eligible for that optimization.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tillhouse.operators import skew

COPIES = "copies"
_SIEVE_WORDS = 2**19


def lookup(
    rows: DataFrame, aggregated_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was just aggregated by ``key``.

    Spark would run the final aggregation in the same stage as the join, which prevents AQE from
    splitting skewed partitions. Wrapping the key in a no-op expression forces a separate shuffle
    of the aggregated side, so skew join handling applies again.
    """
    key_expr = F.expr(f"if({key} IS NULL, NULL, {key})")
    return rows.join(aggregated_df.withColumn(key, key_expr), key, how)


def _find_hot_join_keys(table: DataFrame, key: str) -> DataFrame | None:
    keys = table.select(key).dropna()
    return (
        None
        if skew.fits_broadcast(keys)
        else skew.find_hot_keys(keys, key, skew.TASK_ROWS)
    )


def join_left(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames, handling hot keys on either side."""
    return salted_left_join(rows, right_df, key, _find_hot_join_keys(right_df, key))


def salted_left_join(
    rows: DataFrame, right_df: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Left join, salting the right side's ``hot_keys`` as returned by ``skew.find_hot_keys``.

    AQE splits only the left side of a left join, so right rows with a hot key are salted and the
    left rows are replicated to every salt bucket. A hot key always has matches, so a replica that
    lands in an empty bucket is dropped rather than kept as unmatched.
    """
    if hot_keys is None:
        return rows.join(right_df, key, "left")
    num_salts = F.coalesce("crowds", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salt = F.pmod(F.xxhash64(*right_df.columns, F.spark_partition_id()), num_salts)
    replicated_df = rows.join(hot_keys, key, "left").withColumn("_strip", all_salts)
    salted_df = right_df.join(hot_keys, key, "left").select(
        *right_df.columns, salt.alias("_strip"), F.lit(True).alias("_found")
    )
    joined = replicated_df.join(salted_df, [key, "_strip"], "left").where(
        "_found OR crowds IS NULL"
    )
    return joined.drop("_strip", "_found", "crowds")


def count_dimension_versions(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's distinct attribute combinations, with their row count as ``copies``."""
    return dimension.groupBy(key, *attributes).agg(F.count("*").alias(COPIES))


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join dimension attributes, with ``copies`` holding each row's multiplicity in a plain join.

    A duplicate dimension key makes a fact row count several times. Pre-aggregating identical
    dimension rows preserves those semantics without producing or shuffling the duplicates.
    """
    versions = count_dimension_versions(dimension, key, attributes)
    if how != "left":
        return rows.join(versions, key, how)
    return salted_left_join(
        rows, versions, key, _find_hot_join_keys(dimension, key)
    ).fillna(1, COPIES)


def weight_by_copies(amount: str) -> Column:
    """Multiply an amount by its row's ``copies``."""
    return F.expr(f"{amount} * {COPIES}")


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``.

    ``keys`` should be deduplicated. As in ``lookup``, a no-op expression forces a separate shuffle.
    """
    aliased_keys = keys.selectExpr(
        *(f"if({k} IS NULL, NULL, {k}) AS _wanted_{k}" for k in keys.columns)
    )
    join_condition = " AND ".join(f"{k} <=> _wanted_{k}" for k in keys.columns)
    return rows.join(aliased_keys, F.expr(join_condition), how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    ``rows`` is not shuffled. The Bloom filter has a fixed size, so its false positive rate grows
    with the number of keys.
    """
    type_pairs = [
        (keys.schema[name].dataType, rows.schema[name].dataType)
        for name in keys.columns
    ]
    # Equal values of other types, such as collated strings, can have different hashes.
    if any(
        key_type != row_type or key_type not in (LongType(), StringType())
        for key_type, row_type in type_pairs
    ):
        return rows, rows.limit(0)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod({key_hash}, {_SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    words = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    bloom_filter = F.broadcast(words)
    might_match = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def match_few_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply ``filter_by_keys`` with a Bloom prefilter, for keys that match few rows.

    Very few non-matching rows are shuffled. Both inputs may be scanned more than once, so they
    should be materialized.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys)
    filtered_df = filter_by_keys(candidates_df, keys, how)
    return filtered_df if how == "left_semi" else unmatched_df.union(filtered_df)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with disjoint column names into one row."""
    unioned = union_all(summaries)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
