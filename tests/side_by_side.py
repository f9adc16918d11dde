"""Pytest plugin that runs independent tests concurrently in a shared Spark session.

Jobs on small tables spend most of their time in query planning, so this roughly halves the suite's runtime.
A Spark test runs concurrently if it requests only the fixtures listed below. All other tests, such as those
that change settings, run first and serially.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterbook import Store
from tests.books import BillingDataBuilder

THREADS = 6
SHARED_FIXTURES = ("spark", "awkward", "awkward_rows", "folders")
PER_TEST_FIXTURES = ("tmp_path", "books", "store")


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return (
        inspect.signature(test.function).parameters.keys()
        - _get_parameters(test).keys()
    )


def _can_run_concurrently(test: pytest.Function) -> bool:
    uses_default_session = (
        "spark" in test.fixturenames and "settings" not in test.fixturenames
    )
    return uses_default_session and _get_fixture_names(test) <= {
        *SHARED_FIXTURES,
        *PER_TEST_FIXTURES,
    }


def pytest_collection_modifyitems(items):
    items.sort(key=_can_run_concurrently)


@pytest.fixture(scope="session")
def started_tests(request, tmp_path_factory):
    shared_fixtures = {name: request.getfixturevalue(name) for name in SHARED_FIXTURES}
    spark = shared_fixtures["spark"]
    executor = ThreadPoolExecutor(THREADS)

    def submit_test(test):
        folder = tmp_path_factory.mktemp("test")
        fixtures = shared_fixtures | {
            "tmp_path": folder,
            "books": BillingDataBuilder(spark, folder),
            "store": Store(spark, folder / "store"),
        }
        return executor.submit(
            test.function,
            **_get_parameters(test),
            **{name: fixtures[name] for name in _get_fixture_names(test)}
        )

    yield {
        test: submit_test(test)
        for test in request.session.items
        if _can_run_concurrently(test)
    }
    executor.shutdown(cancel_futures=True)


@pytest.fixture(autouse=True)
def started_test(request):
    return (
        request.getfixturevalue("started_tests")[request.node]
        if _can_run_concurrently(request.node)
        else None
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for an already submitted test and report its result instead of running it again."""
    future = pyfuncitem.funcargs["started_test"]
    if future is None:
        return None
    future.result()
    return True
