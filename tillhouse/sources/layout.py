"""Physical table layout: bucketing, sorting, partitioning and Bloom filters in place of indexes."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.operators import skew


@dataclass(frozen=True)
class Layout:
    """A table's physical storage layout, which does not affect its contents.

    Attributes:
        bucket_by: join key. Tables with the same key and bucket count join without a shuffle, and
            a point lookup reads only one bucket.
        buckets: number of buckets.
        sort_by: sort order within files, so filters skip row groups and pages by min/max statistics.
        bloom_filters: high-cardinality columns used in point lookups.
        partition_by: a low-cardinality partition column. It must never be blank, since blank
            partition values are read back as null. It becomes the table's last column.
        arrives_bucketed: whether the input is already bucketed this way and so needs no shuffle.
    """

    bucket_by: str | None = None
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    partition_by: str | None = None
    arrives_bucketed: bool = False

    def suited_to(self, rows: DataFrame) -> "Layout":
        """Return this layout, unbucketed if the key has a collation, which Spark cannot bucket."""
        key_type = rows.schema[self.bucket_by].dataType if self.bucket_by else None
        is_collated = isinstance(key_type, StringType) and key_type != StringType()
        return self.unbucketed() if is_collated else self

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a Parquet writer for ``rows`` with this layout."""
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.bucket_by:
            # Each task writes whole buckets, except that a skewed bucket is split across tasks.
            rebalanced_df = rows.hint("rebalance", self.buckets, self.bucket_by)
            writer = (rows if self.arrives_bucketed else rebalanced_df).write
            writer = writer.bucketBy(self.buckets, self.bucket_by)
            writer = writer.sortBy(*self.sort_by) if self.sort_by else writer
        elif self.sort_by:
            writer = rows.sortWithinPartitions(*partition_columns, *self.sort_by).write
        else:
            writer = rows.write
        writer = writer.partitionBy(*partition_columns) if partition_columns else writer
        # The tables are mostly IDs, which Snappy barely compresses.
        writer = writer.option("compression", "zstd")
        for column in self.bloom_filters:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        return writer.option("parquet.bloom.filter.adaptive.enabled", True).format(
            "parquet"
        )

    def clause(self) -> str:
        """Return the partitioning and bucketing clauses for ``CREATE TABLE``."""
        clauses = (
            [f"PARTITIONED BY (`{self.partition_by}`)"] if self.partition_by else []
        )
        if self.bucket_by:
            clauses.append(
                f"CLUSTERED BY (`{self.bucket_by}`) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)

    def heavy_rows(self, rows: DataFrame) -> str | None:
        """Return a SQL predicate for hot keys (more rows than an average bucket), or None.

        Spark reads each bucket in a single task, so these rows are better stored separately. The
        number of hot keys is roughly bounded by the number of buckets.
        """
        if not self.bucket_by or skew.fits_broadcast(rows.select(self.bucket_by)):
            return None
        key = self.bucket_by
        threshold = max(skew.TASK_ROWS, rows.count() // self.buckets)
        if (hot_keys := skew.find_hot_keys(rows, key, threshold)) is None:
            return None
        hex_keys = [
            value
            for (value,) in hot_keys.select(F.hex(F.col(key).cast("string"))).collect()
        ]
        key_type = rows.schema[key].dataType.simpleString()
        key_literals = [
            f"CAST(string(X'{value}') AS {key_type})"
            for value in hex_keys
            if value is not None
        ]
        predicates = [f"`{key}` IN ({', '.join(key_literals)})"] if key_literals else []
        return " OR ".join(predicates + [f"`{key}` IS NULL"] * (None in hex_keys))

    def unbucketed(self) -> "Layout":
        """Return this layout without bucketing, so any number of tasks can read the rows."""
        return replace(self, bucket_by=None)


DEFAULT_LAYOUT = Layout()
