"""End-to-end CLI tests, from input files to printed output."""

import csv

import pytest

from tests.shops import CORNER_SHOP, message, write_shop
from tests.support import collect_rows
from tillhouse import cli
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.csv_folders import get_export_folder_name


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def csv_dir(tmp_path):
    for name, columns in RAW_COLUMNS.items():
        export_dir = tmp_path / "csv" / get_export_folder_name(name)
        export_dir.mkdir(parents=True)
        with (export_dir / "export.csv").open("w", newline="") as file:
            records = (
                (*row, *[""] * (len(columns) - len(row))) for row in CORNER_SHOP[name]
            )
            csv.writer(file).writerows([columns, *records])
    return tmp_path / "csv"


def test_ingests_csv_files_and_publishes_reports(run, csv_dir, tmp_path):
    common_args = ["--database", "corner", "--location", tmp_path / "warehouse"]
    run("ingest", csv_dir, *common_args)
    assert "missing_customer_joins" in run("refresh", "--buckets", 2, *common_args)
    assert run("publish", *common_args).count("2039.99") == 8
    lowest_revenue_output = run(
        "preview",
        "monthly_revenue",
        "--order-by",
        "total_revenue",
        "--rows",
        1,
        *common_args,
    )
    assert "February" in lowest_revenue_output
    assert "Saturday" in run("ask", "revenue_by_weekday", *common_args)
    assert "false" in run("ask", "negative_revenue_orders", *common_args)
    assert "accuracy" in run("model", "categories", *common_args)
    assert "warehouse_checks/version-1-" in run("superseded", *common_args)


def test_update_compare_and_dashboard_commands(run, tmp_path):
    data_dir = write_shop(
        tmp_path / "shop", **CORNER_SHOP, order_feed=[message(1, 9, True, "o1")]
    )
    for name in ("yesterday", "today"):
        run("refresh", "--buckets", 2, "--data", data_dir, "--database", name)
    common_args = ["--data", data_dir, "--database", "today"]
    assert "1314.99" in run(
        "update", "--feeds", data_dir, "--through", "2024-07-01", *common_args
    )
    diff_output = run("compare", "yesterday", "--database", "today")
    assert diff_output.count("removed") == 1 and "-725.00" in diff_output
    assert "export-1-" in run("dashboard", tmp_path / "export", *common_args)


def test_exports_command_is_idempotent(spark, run, csv_dir):
    with (csv_dir / "orders" / "export.csv").open("a") as file:
        file.write("a made-up line that is cut short\n")
    first, second = (run("exports", csv_dir, "--database", "rerun") for _ in range(2))
    assert "1225.00" in first and first == second
    assert [
        spark.table(f"rerun.{t}").count() for t in ("raw_orders", "csv_quarantine")
    ] == [7, 1]


def test_list_query_and_stream_commands(spark, run, tmp_path):
    item_feed = [message(1, 0, "o1", "p1", "12", "0.34")]
    data_dir = write_shop(tmp_path / "shop", **CORNER_SHOP, item_feed=item_feed)
    assert "customer_record_count" in run("list")
    run(
        "query",
        "customer_record_count",
        "--data",
        data_dir,
        "--output",
        tmp_path / "result",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [(5,)]
    assert "12.34" in run(
        "stream", "hourly_revenue", "--data", data_dir, "--location", tmp_path / "t"
    )
