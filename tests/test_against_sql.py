"""Check that every query with reference SQL matches DuckDB's rows and types on three datasets."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from tillhouse.catalogue import named_queries


def iter_queries_with_sql():
    for name, query in named_queries().items():
        sql_module = f"{query.__module__.rpartition('.')[0]}.sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            yield name, (query, getattr(import_module(sql_module), name.upper()))


QUERIES_WITH_SQL = dict(iter_queries_with_sql())
CASES = [
    (dataset, name)
    for dataset in ("awkward", "empty", "sample")
    for name in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def comparisons(spark, in_background, awkward_dir, empty_dir, sample_dir):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir, "sample": sample_dir}

    def compare(case):
        data_dir, (query, statement) = data_dirs[case[0]], QUERIES_WITH_SQL[case[1]]
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    return in_background(compare)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
