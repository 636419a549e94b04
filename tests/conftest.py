import os
from functools import partial
from pathlib import Path

import pytest

from spyhop.operators.skew import HOT_KEY_SETTING
from spyhop.session import build_session
from tests.support.awkward import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="comma-separated folders below TEST_DATA_DIR; 'awkward' names the tables that the tests make up",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a zone with daylight saving and a half-hour offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(request, sql_settings) -> str:
    """Return the directory of each selected dataset. The edge-case dataset uses a low hot-key threshold."""
    if request.param == "awkward":
        sql_settings({HOT_KEY_SETTING: "6"})
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("samples") / request.param)


@pytest.fixture
def sql_settings(spark, request):
    """Return a function that overrides Spark session settings until the end of the test."""

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            previous = spark.conf.get(key, None)
            restore = (
                partial(spark.conf.unset, key)
                if previous is None
                else partial(spark.conf.set, key, previous)
            )
            request.addfinalizer(restore)
            spark.conf.set(key, value)

    return override_settings
