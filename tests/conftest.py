import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from typetrail.operators.running import MIN_HOT_ROWS_SETTING
from typetrail.session import build_session, overridden
from typetrail.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def small_tasks(spark):
    """Lower the skew threshold so that a key with a few dozen rows counts as a hot key."""
    with overridden(spark, {MIN_HOT_ROWS_SETTING: "4"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
