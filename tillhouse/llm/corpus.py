"""Shared helpers for corpus operators: table reads, document deduplication and materialization."""

import math
from collections.abc import Callable, Iterator
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.session import apply_defaults
from tillhouse.sources.scratch import materialize, releasing_shuffles, scratch_scope


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and release its upstream shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, compression="zstd")


def store_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, materialize its result and delete its intermediate outputs."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, job())


def deduplicate_by_key(rows: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    The duplicate check reads only the keys, so full rows are never shuffled if keys are unique.
    """
    rows = rows.where(F.col(key_col).isNotNull())
    if rows.groupBy(key_col).count().where("count > 1").isEmpty():
        return rows
    max_row = F.max_by(F.struct("*"), F.struct(order_col, F.to_json(F.struct("*"))))
    return rows.groupBy(key_col).agg(max_row.alias("chosen")).select("chosen.*")


def get_document_texts(documents_df: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` per document, for operators that compare documents.

    Null texts become empty strings, and rows with a null ``doc_id`` are dropped. Rows are
    deduplicated by ``doc_id``, keeping the greatest text. Other columns are ignored.
    """
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return deduplicate_by_key(texts_df, "doc_id", "text")


def total_bytes(rows: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return rows.agg(F.sum(F.octet_length(column))).first()[0] or 0


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_group_count(
    spark: SparkSession, total_size: float, max_group_size: float
) -> int:
    """Return a multiple of the shuffle partition count that keeps groups within the size limit."""
    n_partitions = get_shuffle_partition_count(spark)
    return n_partitions * max(1, math.ceil(total_size / max_group_size / n_partitions))


def map_groups(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``group``, an ID below a ``compute_group_count`` result.

    Groups are assigned to partitions round-robin, since hash partitioning so few keys causes skew.
    A task's memory use depends on the size of one group, not on how many groups it processes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in arrays.iter_complete_groups(batches, "group"):
            yield from map(func, groups)

    n_partitions = get_shuffle_partition_count(rows.sparkSession)
    partitioned_df = rows.repartitionById(
        n_partitions, (F.col("group") % n_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("group").mapInArrow(
        process_partition, schema
    )
