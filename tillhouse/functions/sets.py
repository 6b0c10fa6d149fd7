"""Hash-based set comparison across groups, without collecting a set into a single row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_digest(column: str) -> Column:
    """Compute an order-independent 128-bit hash of a group's values, which must be distinct."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), column)).alias(salt) for salt in "ab")
    )
