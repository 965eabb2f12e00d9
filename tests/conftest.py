"""Shared fixtures, including one Spark session in a time zone with a half-hour offset and daylight saving.

Results must not depend on the session time zone, and using an unusual one makes every test verify that.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from carbonmix.session import build_session
from carbonmix.sources.store import create_temp_store
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the medium-sized sample tables."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the directory of the smallest sample tables."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_data_dir(spark, tmp_path_factory):
    """Generate the edge-case tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["data_dir", "awkward_data_dir"])
def tables(request):
    """Parametrize tests over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Map each `plan` parameter of the module's selected tests to a future of its result on `tables`.

    Stage scheduling dominates the runtime on small tables, so several plans run concurrently.
    """
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and "plan" in item.fixturenames
    )
    plans = dict.fromkeys(item.callspec.params["plan"] for item in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        plan: pool.submit(lambda plan: plan(spark, tables).toArrow(), plan)
        for plan in plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark):
    """Create an empty Parquet store."""
    return create_temp_store(spark)


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's query plan as if its tables were too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    yield get_plan_text
    for name in settings:
        spark.conf.unset(name)


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
