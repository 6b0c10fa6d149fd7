"""Persistent tables written incrementally in numbered batches, with exactly-once semantics.

A batch writes only its own rows and leaves existing files untouched. Batch ids must be strictly
increasing. Already committed batches are skipped, which makes retries idempotent. Each table
expects a single writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup, match_few_keys, filter_by_keys
from tillhouse.sources.database import Database
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.layout import DEFAULT_LAYOUT, Layout

NO_BATCH_ID = -1


class BatchTable:
    """A directory of Parquet batches with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = parsed_schema.toNullable()
        self._batches = CommitLog(spark, path, "batch")

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or ``NO_BATCH_ID`` if there is none."""
        last_id = self._batches.last()
        return NO_BATCH_ID if last_id is None else last_id

    def _conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self.schema
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def _write(self, batch_id: int, df: DataFrame) -> None:
        path = self._batches.unused_path(batch_id)
        df.write.parquet(path)
        self._batches.record(batch_id, path)

    def _folders(self, after: int | None, through: int | None = None) -> list[str]:
        return [
            self._batches.path(batch_id)
            for batch_id in self._batches.numbers(after, through)
        ]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)


class AppendTable(BatchTable):
    """An append-only table with periodic compaction.

    Every ``merge_every`` batches are compacted into one directory, together with any earlier
    compacted directory that is no larger. A read therefore opens fewer than
    ``merge_every + log2(batches)`` directories, and no row is rewritten more than
    ``log2(batches)`` times. Compacted rows are sorted by ``sort_by``, so that a filter on those
    columns skips most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_by: Sequence[str] = (),
        merge_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._sort_by = sort_by
        self._merge_every = merge_every
        self._merged = CommitLog(spark, path, "merged")

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows, unless this batch is already committed."""
        if batch_id > self.last_batch():
            self._write(batch_id, self._conform(df))
            self._merge_if_due(batch_id)

    def read(
        self, *, after: int | None = None, through: int | None = None
    ) -> DataFrame:
        """Read all batches, or a range of batches that has not expired."""
        compaction_ids = self._merged_in_use() if after is None else []
        compaction_ids = [
            end_id for end_id in compaction_ids if through is None or end_id <= through
        ]
        uncompacted_paths = self._folders(
            compaction_ids[-1] if compaction_ids else after, through
        )
        return self._scan(
            [*map(self._merged.path, compaction_ids), *uncompacted_paths], self.schema
        )

    def expire(self) -> None:
        """Delete data written by this process that was superseded before the latest compaction."""
        if (latest_id := self._merged.last()) is not None:
            previous_ids = self._merged.details(latest_id)["previous"]
            self._batches.remove_own_folders(
                self._batches.numbers(max(previous_ids, default=None))
            )
            self._merged.remove_own_folders([*previous_ids, latest_id])

    def _merged_in_use(self) -> list[int]:
        """Return the last batch id of each active compacted directory.

        Together, these directories cover all batches up to the latest compaction.
        """
        latest_id = self._merged.last()
        return (
            []
            if latest_id is None
            else [*self._merged.details(latest_id)["kept"], latest_id]
        )

    def _merge_if_due(self, batch_id: int) -> None:
        previous_ids = self._merged_in_use()
        input_paths = self._folders(max(previous_ids, default=None))
        if len(input_paths) < self._merge_every:
            return
        retained_ids = list(previous_ids)
        batch_count = len(input_paths)
        while (
            retained_ids
            and (size := self._merged.details(retained_ids[-1])["batches"])
            <= batch_count
        ):
            input_paths.append(self._merged.path(retained_ids.pop()))
            batch_count += size
        df = self._scan(input_paths, self.schema)
        path = self._merged.unused_path(batch_id)
        sort_keys = [*self._sort_by, F.xxhash64(*df.columns)]
        (
            df.orderBy(*sort_keys) if self._sort_by else df.hint("rebalance")
        ).write.parquet(path)
        self._merged.record(
            batch_id,
            path,
            batches=batch_count,
            kept=retained_ids,
            previous=previous_ids,
        )


class MergeTable(BatchTable):
    """A merge-on-read table in which each batch replaces or deletes all rows for its keys.

    A key may have multiple rows. Reads apply recent batches on top of the latest snapshot. Older
    snapshots and batches are needed only for time travel.

    Args:
        key: the key columns. Keys are compared null-safely, unless the table is bucketed.
        snapshot_every: the number of batches between snapshots, which limits how many batches
            a read has to merge.
        buckets: the bucket count, for a large table with a single key column that is never null
            in a batch. Snapshots are bucketed by the key, so merges and reads avoid shuffling them.
        sifted: whether to pre-filter snapshots at scan time, for a large unbucketed table. Rows
            are filtered by the relevant keys, so that few non-matching rows are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        snapshot_every: int = 32,
        buckets: int | None = None,
        sifted: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._snapshot_every = snapshot_every
        self._snapshot_folder = Folder(spark, f"{path}/snapshots")
        self._snapshots_taken = CommitLog(spark, path, "snapshot")
        self._own_snapshots: list[int] = []
        self._layout = Layout(self.key[0], buckets) if buckets else DEFAULT_LAYOUT
        self._match_snapshot = match_few_keys if sifted else self._match

    def is_started(self) -> bool:
        """Return whether the table has been initialized with a snapshot."""
        return self._last_snapshot() is not None

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot that precedes the first batch, unless already initialized."""
        if not self.is_started():
            self._take_snapshot(NO_BATCH_ID, self._conform(df))

    def merge(self, batch_id: int, df: DataFrame, removed: str = "false") -> None:
        """Upsert ``df``, replacing all rows for its keys, unless this batch is already committed.

        A row matching the SQL predicate ``removed`` is a tombstone: it deletes the existing rows
        for its key and is not inserted.
        """
        if batch_id <= self.last_batch():
            return
        metadata_exprs = (f"({removed}) IS TRUE AS _removed", f"{batch_id}L AS _batch")
        self._write(batch_id, self._conform(df, *metadata_exprs))
        if len(self._batches.numbers(self._last_snapshot())) >= self._snapshot_every:
            self._take_snapshot(batch_id, self.read())

    def read(
        self, *, through: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state as of batch ``through`` (inclusive).

        If ``among`` is given, semi-join against it on whichever key columns it contains.
        """
        snapshot_id = self._last_snapshot(through)
        batch_paths = self._folders(snapshot_id, through)
        changed_keys, upserts = self._net_effect(batch_paths)

        def apply_key_filter(
            df: DataFrame, join_fn: Callable[..., DataFrame] = self._match
        ) -> DataFrame:
            if among is None:
                return df
            keys = among.select(*(name for name in self.key if name in among.columns))
            return join_fn(df, keys.distinct(), "left_semi")

        if snapshot_id is None:
            return apply_key_filter(upserts)
        snapshot = apply_key_filter(
            self._snapshots[_snapshot_name(snapshot_id)], self._match_snapshot
        )
        if not batch_paths:
            return snapshot
        join_fn = self._match_snapshot if among is None else self._match
        return join_fn(snapshot, changed_keys, "left_anti").unionByName(
            apply_key_filter(upserts)
        )

    def changes_between(self, after: int, through: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for the keys changed by a range of batches."""
        changed_keys, upserts = self._net_effect(self._folders(after, through))
        return self.read(through=after, among=changed_keys), upserts

    def expire(self) -> None:
        """Delete history written by this process that predates the last two snapshots."""
        latest_commit = self._snapshots_taken.last()
        previous_id = (
            None
            if latest_commit is None
            else self._snapshots_taken.details(latest_commit)["previous"]
        )
        if previous_id is None:
            return
        self._batches.remove_own_folders(self._batches.numbers(previous_id))
        while self._own_snapshots and self._own_snapshots[0] < previous_id:
            self._snapshots.expire(_snapshot_name(self._own_snapshots.pop(0)), keep=0)

    def _net_effect(self, batch_paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the keys changed by the batches and their latest rows, excluding tombstones."""
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_batch", "long")
        )
        changes = self._scan(batch_paths, schema)
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("_batch").alias("_batch")
        )
        if len(batch_paths) > 1:
            changes = filter_by_keys(changes, latest_versions, "left_semi")
        return latest_versions.drop("_batch"), changes.where("NOT _removed").drop(
            "_removed", "_batch"
        )

    def _match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self._layout.bucket_by:
            # Spark uses bucketing only for plain equality joins, not null-safe ones.
            return lookup(df, keys, self._layout.bucket_by, how).select(*df.columns)
        return filter_by_keys(df, keys, how)

    @cached_property
    def _snapshots(self) -> Database:
        location = self._snapshot_folder.uri
        return Database(
            self.spark, f"snapshots_{uuid5(NAMESPACE_URL, location).hex}", location
        )

    def _last_snapshot(self, through: int | None = None) -> int | None:
        """Return the id of the last batch included in the latest committed snapshot."""
        latest_commit = self._snapshots_taken.last(
            None if through is None else through + 1
        )
        return None if latest_commit is None else latest_commit - 1

    def _take_snapshot(self, batch_id: int, df: DataFrame) -> None:
        self._snapshots.replace(_snapshot_name(batch_id), df, self._layout)
        self._snapshots_taken.record(batch_id + 1, previous=self._last_snapshot())
        self._own_snapshots.append(batch_id)


def _snapshot_name(batch_id: int) -> str:
    return f"before_batch_{batch_id + 1}"
