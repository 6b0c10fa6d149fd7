"""Tests for CSV ingestion, using synthetic files that are deliberately malformed."""

import csv
import gzip
from itertools import product

import pytest

from tests.support import to_multiset, get_executed_plan, collect_rows, settings, table
from tillhouse import ShopFolder
from tillhouse.schemas import INPUT_SCHEMAS, RAW_COLUMNS
from tillhouse.sources.csv_exports import (
    QUARANTINE_TABLE,
    ExportLoader,
    validate_lines,
    read_export_lines,
    route_lines_to_tables,
)
from tillhouse.sources.csv_folders import read_csv_folder

COLUMNS = RAW_COLUMNS["raw_order_items"]
RECORDS = [
    (" padded ", "\ttab\t", "00120", ""),
    ("a,b", 'say "hi"', '"', '""'),
    ("back\\", '\\"', "two\nlines", "ends\n"),
    ("#not a comment", "Sa\u0303o", "🙂", "NULL"),
    ("return\r", "both\r\nends", "\u00a0", "x" * 5000),
    ('"\0', "\0,", "\0", "\u2028"),
    ("", "", "", ""),
    ("", "", "", ""),
]


def write_csv(path, header, records, encoding="utf-8", **dialect):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *records])


@pytest.mark.parametrize(
    "style",
    [
        {"lineterminator": "\n"},
        {"lineterminator": "\r\n", "encoding": "utf-8-sig"},
        {"lineterminator": "\n", "quoting": csv.QUOTE_ALL},
    ],
    ids=["plain", "spreadsheet", "all quoted"],
)
def test_read_csv_folder_preserves_values_exactly(spark, tmp_path, style):
    for name in ("a.csv", "b.csv"):
        records = [("extra", *record[::-1]) for record in RECORDS]
        write_csv(tmp_path / name, ("note", *COLUMNS[::-1]), records, **style)
    assert to_multiset(read_csv_folder(spark, str(tmp_path), COLUMNS)) == to_multiset(
        RECORDS * 2
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    write_csv(tmp_path / "a.csv", COLUMNS[:-1], [])
    with pytest.raises(ValueError, match="freight_value"):
        read_csv_folder(spark, str(tmp_path), COLUMNS)


@pytest.mark.parametrize(
    "endings", [("\n", "\r\n"), ("\r\n", "\n")], ids=["LF first", "CRLF first"]
)
def test_detects_line_ending_and_column_order_per_file(spark, tmp_path, endings):
    for index, (ending, step) in enumerate(product(endings, (1, -1))):
        records = [record[::step] for record in RECORDS]
        write_csv(
            tmp_path / f"{index} [50%].csv",
            COLUMNS[::step],
            records,
            lineterminator=ending,
        )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((tmp_path / "3 [50%].csv").read_bytes())
    )
    assert to_multiset(read_csv_folder(spark, str(tmp_path), COLUMNS)) == to_multiset(
        RECORDS * 5
    )


def test_export_lines_are_parsed_once(spark, awkward_dir):
    lines = ShopFolder(spark, awkward_dir)["csv_lines"]
    assert get_executed_plan(validate_lines(lines)).count("regexp_extract_all") == 1
    assert not any(
        "regexp" in get_executed_plan(df)
        for df in route_lines_to_tables(lines).values()
    )


def test_export_loader_quarantines_invalid_lines_and_skips_loaded_files(
    spark, tmp_path
):
    def make_lines(path, *texts):
        return [(path, line_no, text) for line_no, text in enumerate(texts, 1)]

    quotes = '""' * 20_000
    header = "﻿price,order_id\r"
    first = make_lines(
        "order_items/1.csv", header, f'"1,5","{quotes}"\r', "", '2,"o', "3"
    )
    second = make_lines(
        "order_items/2.csv", "order_id,order_id,product_id", "o2,ignored, p "
    )
    for batch in (first, first + second):
        loader = ExportLoader(spark, str(tmp_path))
        loader.load(table(spark, INPUT_SCHEMAS["csv_lines"], batch))
    expected = [('"' * 20_000, "", "1,5", ""), ("o2", " p ", "", "")]
    assert to_multiset(loader["raw_order_items"]) == to_multiset(expected)
    assert collect_rows(
        loader[QUARANTINE_TABLE]
        .select("line_no", "line_text", "reason")
        .sort("line_no")
    ) == [
        (4, '2,"o', "bad_quoting"),
        (5, "3", "bad_field_count"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "orders/big file.csv": ["order_id\r", "", *(f"o{n}\rx" for n in range(500))],
        "products/small.csv": ["product_id", "p1"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert to_multiset(read_export_lines(spark, str(tmp_path))) == to_multiset(
            expected
        )
        products = read_export_lines(spark, str(tmp_path)).where(
            "file_path LIKE 'products/%'"
        )
        assert to_multiset(products) == to_multiset(expected[-2:])
