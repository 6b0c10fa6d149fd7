"""Tests for table durability across failed writes, retries and catalog loss."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import SimulatedCrash, to_multiset, collect_rows, table
from tillhouse import Database
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_tables import AppendTable, MergeTable
from tillhouse.sources.layout import Layout
from tillhouse.sources.scratch import materialize, scratch_scope

SCHEMA = "key string, value long"


def test_replace_supports_self_overwrite_and_schema_change(spark, database):
    database.replace("numbers", spark.range(3))
    database.replace("numbers", database["numbers"].selectExpr("id + 1 AS id"))
    assert collect_rows(spark.sql(f"SELECT sum(id) FROM {database.name}.numbers")) == [
        (6,)
    ]
    database.replace("numbers", spark.range(5).selectExpr("-id AS n"), Layout("n", 2))
    assert collect_rows(database.preview("numbers", 2, order_by="n")) == [(-4,), (-3,)]
    assert database.preview("numbers", 3).count() == 3
    assert len(database.superseded_paths("numbers")) == 2


def test_replace_drops_stale_partitions(spark, database):
    for rows in ([("a,b", 1), ("c", 2)], [("a,b", 3)]):
        database.replace(
            "parted", table(spark, SCHEMA, rows), Layout(partition_by="key")
        )
    assert collect_rows(database["parted"]) == [(3, "a,b")]


def test_version_failing_audit_is_not_published(spark, database):
    def failing_audit(_):
        raise SimulatedCrash

    database.replace("old", spark.range(3))
    for name in ("old", "new"):
        with pytest.raises(SimulatedCrash):
            database.replace(name, spark.range(9), audit=failing_audit)
    assert database["old"].count() == 3
    assert "new" not in database
    assert [entry.name for entry in spark.catalog.listTables(database.name)] == ["old"]


def test_database_recovers_tables_from_its_location(spark, tmp_path):
    location = str(tmp_path / "it's a shop")
    Database(spark, "reopened", location).replace(
        "numbers", spark.range(4), Layout("id", 2), run=7
    )
    spark.sql("DROP TABLE reopened.numbers")
    database = Database(spark, "reopened", location)
    assert database["numbers"].count() == 4
    assert database.labels("numbers") == {"run": 7}
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, "reopened", str(tmp_path / "elsewhere"))


def test_replace_rejects_path_traversal_in_table_name(spark, database):
    with pytest.raises(ValueError):
        database.replace("../escape", spark.range(1))


def test_append_table_ignores_duplicate_and_stale_batches(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert append_table.read().count() == 0
    for batch_id, key in ((1, "a"), (1, "again"), (4, "b"), (2, "stale")):
        append_table.append(batch_id, table(spark, SCHEMA, [(key, batch_id)]))
    assert to_multiset(append_table.read()) == to_multiset([("a", 1), ("b", 4)])
    assert collect_rows(append_table.read(after=1)) == [("b", 4)]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_merge_table_upserts_and_deletes_all_rows_per_key(
    spark, tmp_path, snapshot_every
):
    initial_rows = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("kept", 4), ("kept", 4)]
    batches = [
        [("a", 5), ("b", -1), ("c", 6), ("c", 7)],
        [(None, 8), ("c", -1), ("unknown", -1)],
        [("b", 9), ("a", 10)],
    ]
    merge_table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every)
    merge_table.start(table(spark, SCHEMA, initial_rows))
    states = [initial_rows]
    for batch_id, rows in enumerate(batches, 1):
        merge_table.merge(batch_id, table(spark, SCHEMA, rows), removed="value < 0")
        merge_table.merge(batch_id, table(spark, SCHEMA, [("retry", 0)]))
        unchanged_rows = [row for row in states[-1] if row[0] not in dict(rows)]
        states.append(unchanged_rows + [row for row in rows if row[1] >= 0])
    for batch_id, state in enumerate(states):
        assert to_multiset(merge_table.read(through=batch_id)) == to_multiset(state)
    before_df, after_df = merge_table.changes_between(1, 3)
    assert to_multiset(states[1]) - to_multiset(before_df) + to_multiset(
        after_df
    ) == to_multiset(states[3])


def get_input_dirs(df):
    return {Path(file).parent for file in df.inputFiles()}


def get_parquet_dirs(root):
    return {file.parent for file in root.rglob("*.parquet")}


def test_append_table_compaction_and_expiry_limit_directory_count(spark, tmp_path):
    append_table = AppendTable(
        spark, str(tmp_path), SCHEMA, sort_by=["value"], merge_every=8
    )
    for batch_id in range(200, 300):
        append_table.append(batch_id, table(spark, SCHEMA, [("a", batch_id)]))
        append_table.expire()
    reopened = AppendTable(spark, str(tmp_path), SCHEMA)
    assert to_multiset(reopened.read()) == to_multiset(
        ("a", batch_id) for batch_id in range(200, 300)
    )
    assert (
        reopened.read(after=290).count() == 9
        and reopened.read(through=297).count() == 98
    )
    # Two compacted directories (64 and 32 batches) plus four single-batch directories.
    assert len(get_input_dirs(reopened.read())) == 6
    assert len(get_parquet_dirs(tmp_path)) <= 16


def test_merge_table_retains_only_last_two_snapshots(spark, tmp_path):
    merge_table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_id in range(1, 10):
        merge_table.merge(
            batch_id, table(spark, SCHEMA, [(str(batch_id % 7), batch_id)])
        )
        merge_table.expire()
    assert to_multiset(merge_table.read()) == to_multiset(
        (str(batch_id % 7), batch_id) for batch_id in range(3, 10)
    )
    assert merge_table.read(through=6).count() == 6
    assert (
        len(get_input_dirs(merge_table.read())),
        len(get_parquet_dirs(tmp_path)),
    ) == (2, 5)


def test_expire_only_deletes_versions_written_by_current_process(
    spark, database, monkeypatch
):
    with monkeypatch.context() as other_process:
        other_process.setattr("tillhouse.sources.journal._own_paths", set())
        external_dirs = get_input_dirs(database.replace("numbers", spark.range(1)))
    for size in (2, 3):
        database.replace("numbers", spark.range(size))
    database.expire("numbers")
    assert database["numbers"].count() == 3
    assert {Path(p).name for p in database.superseded_paths("numbers")} == {
        d.name for d in external_dirs
    }


def test_scratch_scope_only_cleans_up_its_own_directories(spark):
    def materialize_to_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_path = materialize_to_path(spark.range(1))
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        scoped_paths = run_concurrently(
            spark, lambda n: materialize_to_path(spark.range(n)), [1, 2]
        ).values()
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
