"""Salting helpers that partition a group too large for one task into a grid of blocks.

The ``rows`` and ``columns`` columns hold the grid dimensions. A record replicated across a grid row
shares exactly one block with any record replicated across a grid column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_salt(count_col: str, key_col: str) -> Column:
    """Hash ``key_col`` to a salt in ``[0, count_col)``."""
    return F.pmod(F.xxhash64(key_col), F.col(count_col))


def all_salts(count_col: str) -> Column:
    """Return an array of all salts in ``[0, count_col)``."""
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def row_blocks(key_col: str) -> Column:
    """Return the block ids in the grid row that ``key_col`` hashes to."""
    row_offset = assign_salt("rows", key_col) * F.col("columns")
    return F.transform(all_salts("columns"), lambda column: row_offset + column)


def column_blocks(key_col: str) -> Column:
    """Return the block ids in the grid column that ``key_col`` hashes to."""
    return F.transform(
        all_salts("rows"),
        lambda row: row * F.col("columns") + assign_salt("columns", key_col),
    )
