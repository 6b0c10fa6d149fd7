"""A catalog database whose tables are replaced in full, without exposing partial writes."""

import re
from collections.abc import Callable, Mapping
from threading import Lock
from typing import Any, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.parsing import to_sql_literal
from tillhouse.session import apply_defaults, run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.layout import DEFAULT_LAYOUT, Layout
from tillhouse.sources.scratch import new_scratch_path

_IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)
_PART_SUFFIXES = ("__buckets", "__heavy")


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"Names may hold only letters, digits and underscores, not {name!r}"
        )
    return name


class Database:
    """Versioned Parquet tables, queryable in SQL as ``<name>.<table>``.

    A table is replaced by writing a new version alongside the old one and then pointing the catalog
    at it, so a failed build leaves the previous version available. The commit log is stored with
    the data. A session without a persistent catalog can therefore reopen the database by its
    location, and each table is registered in the catalog on first read.

    If hot keys would skew the buckets, the table is a view over two parts: a bucketed table without
    those keys, and an unbucketed table of the hot-key rows that can be read in parallel.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        """Open the database, creating it if it does not exist."""
        self.spark = apply_defaults(spark)
        self.name = _validate_identifier(name)
        requested_uri = location and Folder(spark, location).uri
        location_clause = (
            f" LOCATION {to_sql_literal(requested_uri)}" if requested_uri else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location_clause}")
        self.location = Folder(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        ).uri
        if requested_uri and requested_uri != self.location:
            raise ValueError(f"Database {name} already exists, at {self.location}")
        self._journals: dict[str, CommitLog] = {}
        self._in_catalog: dict[str, int] = {}
        self._catalog_lock = Lock()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty database in the shared scratch space."""
        return cls(
            spark, f"tillhouse_{uuid4().hex}", new_scratch_path(spark, "database")
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table's latest version. Also works for tables created outside this class."""
        version = self._versions(table).last()
        with self._catalog_lock:
            if version and version != self._in_catalog.get(table):
                self._register(table, version)
                self._in_catalog[table] = version
        return self.spark.table(self._qualified(table))

    def __contains__(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._versions(table).last() is not None

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        audit: Callable[[DataFrame], None] | None = None,
        **labels: Any,
    ) -> DataFrame:
        """Create or replace ``table`` with ``rows`` and return the new version.

        ``audit`` runs on the written rows before they are published and can raise to abort the
        commit. ``labels`` are stored as metadata on the committed version.
        """
        commit_log = self._versions(table)
        version = (commit_log.last() or 0) + 1
        path = commit_log.unused_path(version)
        layout = layout.suited_to(rows)
        parts = {"": self._write(rows, layout, path)}
        staged_df = self.spark.read.schema(rows.schema).parquet(path)
        if audit:
            audit(staged_df)
        if is_hot_key := layout.heavy_rows(staged_df):
            staged_path = path
            path = commit_log.unused_path(version)
            non_hot_df = staged_df.where(f"({is_hot_key}) IS NOT TRUE")
            parts = {
                "buckets": self._write(non_hot_df, layout, f"{path}/buckets"),
                "heavy": self._write(
                    staged_df.where(is_hot_key), layout.unbucketed(), f"{path}/heavy"
                ),
            }
            Folder(self.spark, staged_path).remove()
        commit_log.record(version, path, parts=parts, heavy=is_hot_key, labels=labels)
        return self[table]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda t: self.replace(t, tables[t]), tables
        )

    def labels(self, table: str) -> dict[str, Any]:
        """Return the labels of the table's current version, or an empty dict if there is none."""
        commit_log = self._versions(table)
        version = commit_log.last()
        return commit_log.details(version)["labels"] if version else {}

    def has_buckets(self, table: str, layout: Layout) -> bool:
        """Return whether the table's current version is bucketed as ``layout`` specifies."""
        commit_log = self._versions(table)
        if not layout.bucket_by or not (version := commit_log.last()):
            return False
        parts = commit_log.details(version)["parts"]
        return any(
            definition.endswith(layout.clause()) for definition in parts.values()
        )

    def preview(
        self, table: str, n: int = 100, order_by: str | None = None
    ) -> DataFrame:
        """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is omitted."""
        df = self[table]
        return (df.orderBy(order_by) if order_by else df).limit(n)

    def tables(self) -> list[str]:
        """List the tables that have a committed version."""
        names = Folder(self.spark, self.location).names()
        return sorted(
            name
            for name in names
            if _IDENTIFIER_PATTERN.fullmatch(name) and name in self
        )

    def expire(self, table: str, keep: int = 1) -> None:
        """Delete versions written by this process, committed or not, except the latest ``keep``.

        DataFrames that still reference them will fail. Versions written by other processes are
        never deleted; use ``superseded_paths`` to list them.
        """
        commit_log = self._versions(table)
        commit_log.remove_own_folders(commit_log.numbers()[::-1][:keep])
        if not keep:
            self._unregister(table)

    def superseded_paths(self, table: str) -> list[str]:
        """List the paths of replaced versions and uncommitted writes started before the latest."""
        commit_log = self._versions(table)
        folder = Folder(self.spark, f"{self.location}/{table}")
        latest = commit_log.last() or 0
        attempts = (name for name in folder.names() if name.startswith("version-"))
        paths = {
            f"{folder.path}/{name}"
            for name in attempts
            if int(name.split("-")[1]) <= latest
        }
        return sorted(paths - {commit_log.path(latest)}) if latest else []

    def _write(self, rows: DataFrame, layout: Layout, path: str) -> str:
        """Write ``rows`` to ``path`` and return the DDL fragment for a table over those files."""
        if layout.bucket_by:
            # Bucketed writes must go through the catalog. Dropping an external table keeps its files.
            staging_table = self._qualified(f"draft_{uuid4().hex}")
            layout.writer(rows).saveAsTable(staging_table, path=path)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            layout.writer(rows).save(path)
        return f"({rows.schema.toNullable().toDDL()}) USING parquet {layout.clause()}"

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{_validate_identifier(table)}`"

    def _versions(self, table: str) -> CommitLog:
        if table not in self._journals:
            path = f"{self.location}/{_validate_identifier(table)}"
            self._journals[table] = CommitLog(self.spark, path, "version")
        return self._journals[table]

    def _register(self, table: str, version: int) -> None:
        commit_log = self._versions(table)
        metadata = commit_log.details(version)
        path = commit_log.path(version)
        if not metadata["heavy"]:
            return self._point_at(table, metadata["parts"][""], path)
        for part, definition in metadata["parts"].items():
            self._point_at(f"{table}__{part}", definition, f"{path}/{part}")
        name, bucketed_table, hot_key_table = (
            self._qualified(table + suffix) for suffix in ("", *_PART_SUFFIXES)
        )
        if not self._is_view(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        # The predicate lets lookups on any other key skip the hot-key table.
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS "
            f"TABLE {bucketed_table} UNION ALL SELECT * FROM {hot_key_table} WHERE {metadata['heavy']}"
        )

    def _is_view(self, table: str) -> bool:
        name = self._qualified(table)
        catalog = self.spark.catalog
        return catalog.tableExists(name) and catalog.getTable(name).tableType == "VIEW"

    def _unregister(self, table: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        is_view = self._is_view(table)
        self.spark.sql(
            f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {self._qualified(table)}"
        )
        for suffix in _PART_SUFFIXES if is_view else ():
            self._unregister(table + suffix)

    def _point_at(self, table: str, definition: str, path: str) -> None:
        """Set a catalog table's location to ``path``, atomically if its definition allows."""
        name = self._qualified(table)
        run_sql = self.spark.sql
        table_exists = self.spark.catalog.tableExists(name)
        properties = (
            dict(run_sql(f"SHOW TBLPROPERTIES {name}").collect())
            if table_exists
            else {}
        )
        if properties.get("files") == path:
            return

        # Partitions have their own locations, which SET LOCATION on the table would not update.
        has_partitions = "PARTITIONED BY" in definition
        if properties.get("definition") == definition and not has_partitions:
            run_sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(path)}")
        else:
            if table_exists:
                self._unregister(table)
            run_sql(f"CREATE TABLE {name} {definition} LOCATION {to_sql_literal(path)}")
            if has_partitions:
                self.spark.catalog.recoverPartitions(name)
        properties_sql = (
            f"definition = {to_sql_literal(definition)}, files = {to_sql_literal(path)}"
        )
        run_sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties_sql})")
