"""Read the shop's raw tables and change feeds from a folder of Parquet files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.session import apply_defaults
from tillhouse.sources.files import Folder


class TableProvider(Protocol):
    """Any object that looks up tables by name, such as a ``ShopFolder``, ``Database`` or dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ShopFolder:
    """Reads ``<path>/<table>.parquet``, a file or a folder of files, with its declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_defaults(spark)
        self.path = str(path).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_batch: int = 10_000) -> DataFrame:
        """Read a feed as a file stream. A backlog is split across multiple micro-batches."""
        path = f"{self.path}/{name}.parquet"
        if not Folder(self.spark, path).exists():
            # The file source requires a folder or a glob; braces turn a file name into a glob.
            path = f"{self.path}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        options = {"maxFilesPerTrigger": max_files_per_batch, "maxFileAge": "36500d"}
        return reader.options(**options).parquet(path)
