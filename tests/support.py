"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import INPUT_SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def table(spark, schema, rows):
    """Create a DataFrame from the given rows without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def to_multiset(rows):
    """Convert rows to a multiset, rounding doubles to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9e}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(statement, data_dir):
    """Run a statement in DuckDB and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        types = (str(dtype).lower() for dtype in result.types)
        columns = [
            (n, _SPARK_TYPE_NAMES.get(t, t)) for n, t in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    assert df.dtypes == columns
    actual = to_multiset(df)
    expected = to_multiset(rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the row count written by each shuffle, largest first."""

    def get_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_counts(node.plan())
        children = node.children()
        records_written = node.metrics().get("shuffleRecordsWritten")
        node_counts = (
            [records_written.get().value()] if node.nodeName() == "Exchange" else []
        )
        return node_counts + [
            n for i in range(children.size()) for n in get_counts(children.apply(i))
        ]

    df.collect()
    return sorted(get_counts(df._jdf.queryExecution().executedPlan()), reverse=True)


def create_no_broadcast_session(spark):
    """Create a separate session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
