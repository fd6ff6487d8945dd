from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tastemill.session import build_session, configured
from tests import awkward
from tests.support import TINY_LIMITS, data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use an unusual session time zone to verify that results do not depend on it.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("tastemill-tests", "local[*]", conf)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request) -> None:
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    """Return the sample data directory, or the edge-case one with tiny limits to force large-table code paths."""
    if request.param == "sample":
        return data_dir("sf0.001")
    request.getfixturevalue("tiny_limits")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics logged so far as ``(title, figures)`` pairs."""
    caplog.set_level("INFO", logger="tastemill")
    return lambda: [
        (r.title, r.figures) for r in caplog.records if r.name == "tastemill"
    ]
