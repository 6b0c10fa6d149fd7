"""An append-only table whose small batches are compacted into a few large files per day."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.batch_tables import BatchTable
from tillhouse.sources.journal import CommitLog

_DAY_PARTITION_COLUMN = "stored_day"
_FILE_STATS_SCHEMA = "day date, file_count long, file_bytes long"


class DayPartitionedTable(BatchTable):
    """An append-only table whose batches ``compact`` merges into daily partitions.

    Compaction rewrites only the days that received rows since the previous compaction, so its cost
    does not grow with the table's history. Like a batch, it is visible only once committed, so a
    failure leaves the table unchanged. It must not run concurrently with any other write.

    Args:
        time: the column whose date determines a row's partition. Nulls get their own partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time: str
    ):
        super().__init__(spark, path, schema)
        self._time = time
        self._compactions = CommitLog(spark, path, "compacted")
        self._expired_for: list[int] = []

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows, unless this batch is already committed."""
        if batch_id > self.last_batch():
            self._write(batch_id, self._conform(df))

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._scan(self._current_folders(), self.schema)

    def loose_batches(self) -> int:
        """Return the number of batches appended since the latest compaction."""
        return len(self._batches.numbers(self._compactions.last()))

    def compact(self, file_rows: int = 4_000_000) -> None:
        """Merge new batches into daily partitions, with at most one file per ``file_rows`` rows."""
        last_compaction_id = self._compactions.last()
        batch_id = self.last_batch()
        if not (uncompacted_paths := self._folders(last_compaction_id, batch_id)):
            return
        partitions = self._days(last_compaction_id)
        row_counts = dict(
            self._scan(uncompacted_paths, self.schema)
            .groupBy(self._day())
            .count()
            .collect()
        )
        days_to_rewrite = row_counts.keys() & partitions.keys()
        for day in days_to_rewrite:
            row_counts[day] += partitions[day]["rows"]

        df = self._scan(
            [*uncompacted_paths, *self._day_folders(partitions, days_to_rewrite)],
            self.schema,
        )
        file_counts = (
            (day, max(1, count // file_rows)) for day, count in row_counts.items()
        )
        files_per_day = F.create_map(
            *map(F.lit, chain.from_iterable(file_counts))
        ).cast("map<string, long>")
        file_index = F.pmod(
            F.xxhash64(*df.columns), files_per_day[F.col(_DAY_PARTITION_COLUMN)]
        )
        repartitioned_df = df.withColumn(
            _DAY_PARTITION_COLUMN, self._day()
        ).repartition(_DAY_PARTITION_COLUMN, file_index)
        path = self._compactions.unused_path(batch_id)
        repartitioned_df.sortWithinPartitions(
            _DAY_PARTITION_COLUMN, self._time
        ).write.partitionBy(_DAY_PARTITION_COLUMN).parquet(path)
        new_partitions = {
            day: {"compaction": batch_id, "rows": count}
            for day, count in row_counts.items()
        }
        self._compactions.record(batch_id, path, days=partitions | new_partitions)

    def expire(self, keep: int = 2) -> None:
        """Delete data written by this process that the last ``keep`` compactions no longer need.

        Retaining two lets readers that started before the latest compaction finish.
        """
        retained_ids = self._compactions.numbers()[-keep:]
        if len(retained_ids) < keep or retained_ids == self._expired_for:
            return
        live_partitions = defaultdict(set)
        for compaction_id in retained_ids:
            for day, metadata in self._days(compaction_id).items():
                live_partitions[metadata["compaction"]].add(
                    f"{_DAY_PARTITION_COLUMN}={day}"
                )
        self._batches.remove_own_folders(self._batches.numbers(retained_ids[0]))
        self._compactions.remove_own_folders(live_partitions)
        for compaction_id, partition_names in live_partitions.items():
            self._compactions.remove_own_parts(compaction_id, keep=partition_names)
        self._expired_for = retained_ids

    def files(self) -> DataFrame:
        """Return ``file_count`` and ``file_bytes`` per ``day``, for the files holding its rows."""
        if not (folders := self._current_folders()):
            return self._scan([], StructType.fromDDL(_FILE_STATS_SCHEMA))
        files_df = self._scan(folders, self.schema).select(
            F.to_date(self._time).alias("day"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        aggregates = F.count("*").alias("file_count"), F.sum("file_size").alias(
            "file_bytes"
        )
        return files_df.distinct().groupBy("day").agg(*aggregates)

    def _day(self) -> Column:
        return F.coalesce(F.to_date(self._time).cast("string"), F.lit("none"))

    def _days(self, compaction_id: int | None) -> dict[str, dict[str, int]]:
        """Return each day's row count and the compaction that wrote it, as of ``compaction_id``."""
        return (
            {}
            if compaction_id is None
            else self._compactions.details(compaction_id)["days"]
        )

    def _day_folders(
        self, partitions: dict[str, dict[str, int]], days: Iterable[str]
    ) -> list[str]:
        return [
            f"{self._compactions.path(partitions[day]['compaction'])}/{_DAY_PARTITION_COLUMN}={day}"
            for day in days
        ]

    def _current_folders(self) -> list[str]:
        last_compaction_id = self._compactions.last()
        partitions = self._days(last_compaction_id)
        return [
            *self._day_folders(partitions, partitions),
            *self._folders(last_compaction_id),
        ]
