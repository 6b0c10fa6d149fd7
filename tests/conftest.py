import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import shops
from tillhouse import Database, Star, create_session

_OUTCOMES = pytest.StashKey[dict]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all of a directory's ``concurrent`` tests in a thread pool when the first is reached."""
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None

    def resolve_arguments(item):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        fixtures = inspect.signature(item.function).parameters.keys() - params.keys()
        return params | {
            name: pyfuncitem._request.getfixturevalue(name) for name in fixtures
        }

    futures = pyfuncitem.session.stash.setdefault(_OUTCOMES, {})
    if pyfuncitem not in futures:
        with ThreadPoolExecutor(max_workers=8) as pool:
            for item in pyfuncitem.session.items:
                in_same_dir = item.path.parent == pyfuncitem.path.parent
                if in_same_dir and item.get_closest_marker("concurrent"):
                    futures[item] = pool.submit(
                        item.function, **resolve_arguments(item)
                    )
    futures[pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # The suite runs thousands of jobs too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A generated shop dataset of about 8,000 orders, with realistic data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small shop dataset in which nearly every row is an edge case."""
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), **shops.generate_edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A shop dataset with empty tables."""
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def in_background(request):
    """Run the ``case`` of every selected test in a module ahead of time in a thread pool.

    Small Spark jobs spend most of their time waiting, so this makes the suite several times faster.
    Yields a callable that takes a function to run on each case and returns ``{case: future}``.
    """
    cases = dict.fromkeys(
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=8)
    yield lambda run_case: {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def star_of(spark, tmp_path_factory):
    """Return a factory that builds a star schema from the rows given for each table."""

    def build_star(**tables):
        return Star.from_folder(
            spark, shops.write_shop(tmp_path_factory.mktemp("shop"), **tables)
        )

    return build_star


@pytest.fixture
def database(spark):
    return Database.in_scratch(spark)
