"""Fixtures shared by all tests."""

import os
import uuid
from contextlib import nullcontext
from pathlib import Path

import pytest

from tests.odd_tables import build_edge_case_tables
from tidemill.session import build_session
from tidemill.workspace import scratch_scope


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a half-hour UTC offset to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # Enlarge the code cache because a single JVM compiles the generated code for the whole suite.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidemill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def scratch_tables(request):
    """Clean up intermediate tables after each test that uses Spark."""
    with (
        scratch_scope(request.getfixturevalue("spark"))
        if "spark" in request.fixturenames
        else nullcontext()
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_DATA_SETS", "sf0.01,odd,built-1").split(","),
)
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return the path of each dataset in `TEST_DATA_SETS`. `built-SEED` generates a small edge-case dataset."""
    if request.param.startswith("built-"):
        output_dir = tmp_path_factory.mktemp("built")
        build_edge_case_tables(
            output_dir,
            data_root / "sf0.001",
            seed=int(request.param.removeprefix("built-")),
        )
        return str(output_dir)
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("The optional odd data set is not installed.")
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    """Return the path of the smallest sample dataset."""
    return str(data_root / "sf0.001")
