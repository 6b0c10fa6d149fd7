"""Load folders of well-formed CSV files into the raw layer, preserving values exactly."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import union_all
from tillhouse.schemas import RAW_COLUMNS, build_string_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.files import read_first_line

# Standard CSV: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?{}\[\]]")


def get_export_folder_name(table: str) -> str:
    """Return the name of the landing folder for a raw table's CSV files."""
    return table.removeprefix("raw_")


def read_csv_folder(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read ``columns`` as strings, matched by header name. Empty fields become empty strings.

    Column order and line ending may vary by file; files that share both are read together. If no
    value contains a line break, disable ``multiline`` so that Spark can split large files across
    tasks. Use ``csv_exports`` for files with missing columns or malformed lines.
    """
    files = spark.read.text(path).inputFiles()
    first_lines = run_concurrently(
        spark, lambda f: read_first_line(spark, f), map(unquote, files)
    )
    files_by_format = defaultdict(list)
    for file, line in first_lines.items():
        if header := line.decode("utf-8-sig"):
            line_sep = header[len(header.rstrip("\r\n")) :] or "\n"
            files_by_format[tuple(next(csv.reader([header]))), line_sep].append(file)

    def read_files(
        header: Sequence[str], line_sep: str, paths: Sequence[str]
    ) -> DataFrame:
        if missing := [name for name in columns if name not in header]:
            raise ValueError(f"{paths[0]} lacks the columns {missing}")
        # Set lineSep explicitly: auto-detection would also normalize line endings inside values.
        reader = spark.read.options(
            **CSV_DIALECT, multiLine=multiline, lineSep=line_sep
        )
        schema = build_string_schema(f"field_{index}" for index in range(len(header)))
        df = reader.schema(schema).csv(
            [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file) for file in paths]
        )
        return df.select(*(schema[header.index(name)].name for name in columns)).toDF(
            *columns
        )

    if not files_by_format:
        return spark.createDataFrame([], build_string_schema(columns))
    return union_all(
        read_files(*fmt, paths) for fmt, paths in files_by_format.items()
    ).na.fill("")


def ingest_csv_folders(root: str, database: Database, multiline: bool = True) -> None:
    """Replace the four raw tables with the contents of their folders under ``root``."""

    def ingest_table(table: str) -> None:
        path = f"{root}/{get_export_folder_name(table)}"
        df = read_csv_folder(database.spark, path, RAW_COLUMNS[table], multiline)
        database.replace(table, df)

    run_concurrently(database.spark, ingest_table, RAW_COLUMNS)
