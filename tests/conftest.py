from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from kilnwatch.session import build_session
from tests import odd_fleet

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC Spark session to expose time zone dependencies. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark settings for one test. Teardown resets them to their defaults, not their previous values."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    odd_fleet.write(directory)
    return str(directory)


@pytest.fixture(scope="session")
def data_dirs(odd_dir: str) -> dict[str, str]:
    """Return the paths of the sample datasets (a dozen to over a thousand sensors) and the edge-case dataset."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "odd": odd_dir,
    }


@pytest.fixture(params=["medium", "odd"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]
