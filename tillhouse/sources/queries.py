"""Ingestion jobs that read from an input folder and write to the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.csv_exports import ExportLoader
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.shop import ShopFolder


def csv_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the raw and quarantine tables and return each line's outcome."""
    loader = ExportLoader(spark, new_scratch_path(spark, "exports"))
    loader.load(ShopFolder(spark, data_dir)["csv_lines"])
    return loader.outcomes()
