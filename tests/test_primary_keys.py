from collections import defaultdict

from tests.support import to_multiset, collect_rows
from tillhouse import ShopFolder
from tillhouse.quality.keys import PRIMARY_KEYS, enforce_primary_keys


def test_enforce_primary_keys_deduplicates_or_quarantines_rows(
    spark, awkward_dir, database
):
    shop = ShopFolder(spark, awkward_dir)
    key_statuses = defaultdict(dict)
    for row in enforce_primary_keys(shop, database).collect():
        key_statuses[row.table_name][row.key_value] = row.verdict
    assert set(key_statuses["raw_orders"].values()) == {
        "kept",
        "conflict",
        "too_long",
        "missing_key",
    }

    for table in PRIMARY_KEYS:
        rows = [
            tuple(value and value.strip(" ") for value in row)
            for row in collect_rows(shop[table])
        ]
        rows_with_status = [(*row, key_statuses[table][row[0]]) for row in rows]
        valid_rows = {row[:-1] for row in rows_with_status if row[-1] == "kept"}
        quarantined_rows = [row for row in rows_with_status if row[-1] != "kept"]
        assert len({row[0] for row in valid_rows}) == len(valid_rows)
        assert to_multiset(database[table.replace("raw", "keyed")]) == to_multiset(
            valid_rows
        )
        assert to_multiset(
            database[table.replace("raw", "quarantined")]
        ) == to_multiset(quarantined_rows)
