"""A durable commit log for table writes.

Each write goes to its own folder and becomes visible only once it is committed here. A job that
fails midway therefore leaves the table unchanged, and no job needs to overwrite existing data.
"""

import json
import math
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.sources.files import Folder

# The log is paginated so that the latest commits can be found without listing all of them.
_PAGE_SIZE = 256
# Data folders created by this process, which are the only ones it may delete.
_own_paths: set[str] = set()


class CommitLog:
    """Numbered commits under ``<table_path>/_<name>``, each pointing to a complete data folder."""

    def __init__(self, spark: SparkSession, table_path: str, name: str):
        self._spark = spark
        self._table_path = table_path.rstrip("/")
        self._name = name
        self._folder = lru_cache(8)(
            lambda page: _AppendOnlyLog(spark, f"{table_path}/_{name}/{page}")
        )
        self._entry = lru_cache(_PAGE_SIZE)(
            lambda commit_id: self._folder(commit_id // _PAGE_SIZE).read_text(
                f"{commit_id}.json"
            )
        )

    def numbers(
        self, after: int | None = None, through: int | None = None
    ) -> list[int]:
        """List commit IDs in ascending order, optionally limited to ``(after, through]``."""
        return list(
            takewhile(lambda n: after is None or n > after, self._back_from(through))
        )[::-1]

    def last(self, through: int | None = None) -> int | None:
        """Return the latest commit ID, up to ``through`` if given, or None if there is none."""
        return next(self._back_from(through), None)

    def unused_path(self, commit_id: int) -> str:
        """Allocate a unique data path for one write attempt."""
        path = f"{self._table_path}/{self._name}-{commit_id}-{uuid4().hex[:12]}"
        _own_paths.add(path)
        return path

    def record(self, commit_id: int, path: str | None = None, **metadata: Any) -> None:
        """Write a log entry that commits the data in ``path``."""
        if path:
            metadata["folder"] = path.rsplit("/", 1)[1]
        self._folder(commit_id // _PAGE_SIZE).create_text(
            f"{commit_id}.json", json.dumps(metadata)
        )

    def details(self, commit_id: int) -> dict[str, Any]:
        """Return a commit's metadata."""
        return json.loads(self._entry(commit_id))

    def path(self, commit_id: int) -> str:
        """Return a commit's data path."""
        return f"{self._table_path}/{self.details(commit_id)['folder']}"

    def remove_own_folders(self, keep: Collection[int]) -> None:
        """Delete data written by this process, committed or not, except the commits in ``keep``."""
        prefix = f"{self._table_path}/{self._name}-"
        owned_paths = {path for path in list(_own_paths) if path.startswith(prefix)}
        for path in owned_paths.difference(map(self.path, keep)):
            Folder(self._spark, path).remove()
            _own_paths.discard(path)

    def remove_own_parts(self, commit_id: int, keep: Collection[str]) -> None:
        """If this process wrote a commit's folder, delete its entries except those in ``keep``."""
        if (path := self.path(commit_id)) in _own_paths:
            for name in set(Folder(self._spark, path).names()).difference(keep):
                Folder(self._spark, f"{path}/{name}").remove()

    def _back_from(self, through: int | None) -> Iterator[int]:
        max_id = math.inf if through is None else through
        for page in reversed(self._folder("").numbers()):
            if page * _PAGE_SIZE <= max_id:
                yield from (
                    n for n in reversed(self._folder(page).numbers()) if n <= max_id
                )


class _AppendOnlyLog(Folder):
    """An append-only folder of numbered entries."""

    _seen: tuple[str, ...] = ()

    def numbers(self) -> list[int]:
        """List entry numbers in ascending order. The listing is cached until the count changes."""
        if self.count() != len(self._seen):
            self._seen = tuple(self.names())
        return sorted(
            int(name.removesuffix(".json")) for name in self._seen if name[0].isdigit()
        )
