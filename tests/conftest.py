import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from loadaudit.session import (
    FAN_OUT_ROWS,
    PAIR_ROWS,
    SORT_ROWS,
    THRESHOLDS,
    build_session,
)
from tests.campuses import generate_dirty_tables, write_campus
from tests.runs import PlanRecorder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving to expose code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/Toronto",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_plan(request, settings):
    """Run a test twice: with default thresholds, and with all but the smallest groups treated as skewed."""
    settings(
        {SORT_ROWS: 5, PAIR_ROWS: 5, FAN_OUT_ROWS: 2}
        if request.param == "hot keys"
        else THRESHOLDS
    )


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_campus(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_campus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_campus(tmp_path_factory):
    return write_campus(tmp_path_factory.mktemp("awkward"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_campus(tmp_path_factory):
    return write_campus(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def running(spark, request):
    """Run a module's selected queries concurrently in separate sessions; yield futures by (name, campus).

    On tables this small, query time is dominated by planning, which is single-threaded.
    """
    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items if "running" in item.fixturenames]
    with pytest.MonkeyPatch.context() as patch:
        pool = ThreadPoolExecutor(4)
        run_query = PlanRecorder(patch).run
        yield {
            (name, campus): pool.submit(
                run_query,
                spark,
                name,
                request.getfixturevalue(campus),
                with_plans=campus == "small_campus",
            )
            for name, campus in dict.fromkeys(
                (case["name"], case["campus"]) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)
