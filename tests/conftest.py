import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from panelkit.session import build_session
from panelkit.sources.aliases import Aliases
from tests.warehouses import make_edge_case_rows, write_warehouse

# Each example runs a Spark job, so report failures without shrinking them.
settings.register_profile(
    "spark", deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, data_root, tmp_path_factory) -> str:
    """Write a copy of the smallest warehouse with edge-case rows added to every table."""
    warehouse_dir = tmp_path_factory.mktemp("awkward")
    return write_warehouse(
        warehouse_dir, make_edge_case_rows(), base=data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def aliases(spark) -> Aliases:
    return Aliases.of(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
