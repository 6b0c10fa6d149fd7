"""Load messy CSV exports, where headers differ between files and some lines are malformed.

The input has one row per line: ``file_path``, ``line_no`` and ``line_text``. Each line is joined
to its file's header for validation, so even a very large file is processed by many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.schemas import RAW_COLUMNS, build_string_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_tables import AppendTable
from tillhouse.sources.csv_folders import get_export_folder_name
from tillhouse.sources.scratch import materialize

QUARANTINE_TABLE = "csv_quarantine"
OUTCOME_LOADED = "loaded"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the files in the folders under ``root`` as numbered lines.

    Large files are read in splits. A line's number is its position in its split plus the line
    count of the file's preceding splits, which avoids sorting the file.
    """
    lines = materialize(
        spark.read.text(root, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "substring_index(_metadata.file_path, '/', -2) AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    offset_expr = (
        "sum(lines) OVER (PARTITION BY file ORDER BY split) - last_serial AS shift"
    )
    offsets = materialize(split_stats.selectExpr("file", "split", offset_expr))
    return lines.join(offsets, ["file", "split"]).selectExpr(
        "url_decode(replace(file, '+', '%2B')) AS file_path",
        "serial + shift AS line_no",
        "line_text",
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Spark's CSV parser is not used because it silently repairs lines that must be rejected here.
    """

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(fields, unquote)
    )


def _belongs_to_table(table: str) -> Column:
    return F.col("file_path").startswith(f"{get_export_folder_name(table)}/")


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each valid header's field count and raw column positions (0 if a column is absent)."""
    header = F.regexp_replace("content", "\\A\ufeff", "")
    headers_df = lines.where((F.col("line_no") == 1) & (header != "")).select(
        "file_path", split_fields(header).alias("names")
    )
    positions = [
        F.when(
            _belongs_to_table(table),
            F.array(*(F.array_position("names", c) for c in columns)),
        )
        for table, columns in RAW_COLUMNS.items()
    ]
    return headers_df.where(F.col("names").isNotNull()).select(
        "file_path",
        F.size("names").alias("width"),
        F.coalesce(*positions).cast("array<int>").alias("positions"),
    )


def validate_lines(csv_lines: DataFrame) -> DataFrame:
    """Return each data line with its ``table_name``, ``outcome``, fields and header metadata."""
    lines = csv_lines.withColumns(
        {
            "table_name": F.coalesce(
                *(F.when(_belongs_to_table(t), t) for t in RAW_COLUMNS)
            ),
            "content": F.when(
                F.col("line_text").endswith("\r"),
                F.left("line_text", F.length("line_text") - 1),
            ).otherwise(F.col("line_text")),
        }
    ).where(F.col("table_name").isNotNull())
    outcome = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.col("width"), "bad_field_count")
        .otherwise(OUTCOME_LOADED)
    )
    return (
        lines.where((F.col("line_no") != 1) & (F.col("content") != ""))
        .join(materialize(_parse_file_headers(lines)), "file_path", "left")
        .withColumn("fields", split_fields(F.col("content")))
        .withColumn("outcome", outcome)
    )


def route_lines_to_tables(csv_lines: DataFrame) -> dict[str, DataFrame]:
    """Route lines to the four raw tables or the quarantine, keeping file path and line number.

    Lines are parsed once and materialized in partitions, so each table scans only its own rows.
    """
    is_loaded = F.col("outcome") == OUTCOME_LOADED
    validated_df = materialize(
        validate_lines(csv_lines)
        .withColumn("line_text", F.when(~is_loaded, F.col("line_text")))
        .drop("content", "width"),
        partition_by=["table_name", "outcome"],
    )

    def select_records(table: str) -> DataFrame:
        values = (
            F.coalesce(F.get("fields", F.get("positions", index) - 1), F.lit("")).alias(
                name
            )
            for index, name in enumerate(RAW_COLUMNS[table])
        )
        loaded_df = validated_df.where((F.col("table_name") == table) & is_loaded)
        return loaded_df.select(*values, "file_path", "line_no")

    rejected_df = validated_df.where(~is_loaded).select(
        "file_path",
        "line_no",
        "table_name",
        "line_text",
        F.col("outcome").alias("reason"),
    )
    return {
        **{table: select_records(table) for table in RAW_COLUMNS},
        QUARANTINE_TABLE: rejected_df,
    }


class ExportLoader:
    """Incrementally loads each export file exactly once into the raw and quarantine tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schemas = {
            table: build_string_schema([*columns, "file_path"]).add("line_no", "long")
            for table, columns in RAW_COLUMNS.items()
        }
        schemas[QUARANTINE_TABLE] = (
            "file_path string, line_no long, table_name string, line_text string, reason string"
        )
        self._tables = {
            name: AppendTable(spark, f"{path}/{name}", schema)
            for name, schema in schemas.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        """Read a raw table without its lineage columns, or the full quarantine table."""
        return self._tables[name].read().select(*RAW_COLUMNS.get(name, "*"))

    def load(self, csv_lines: DataFrame) -> None:
        """Append whole files. Each table skips files it has loaded, so retries are idempotent."""
        incoming_dfs = route_lines_to_tables(csv_lines)

        def append_new_files(name: str) -> None:
            table = self._tables[name]
            df = incoming_dfs[name]
            batch_id = table.last_batch() + 1
            if batch_id:
                loaded_files = materialize(table.read().select("file_path").distinct())
                df = df.join(loaded_files, "file_path", "left_anti")
            table.append(batch_id, df)

        run_concurrently(self.spark, append_new_files, self._tables)

    def outcomes(self) -> DataFrame:
        """Return the outcome of every stored line, with field values for the loaded lines."""
        loaded_dfs = [
            self._tables[table]
            .read()
            .select(
                "file_path",
                "line_no",
                F.lit(table).alias("table_name"),
                F.lit(OUTCOME_LOADED).alias("outcome"),
                F.array(*columns).alias("field_values"),
            )
            for table, columns in RAW_COLUMNS.items()
        ]
        quarantine_df = self._tables[QUARANTINE_TABLE].read()
        rejected_df = quarantine_df.withColumnRenamed("reason", "outcome").drop(
            "line_text"
        )
        return union_all([*loaded_dfs, rejected_df])
