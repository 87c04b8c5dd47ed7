import pytest

from tests import awkward
from tests.support import write_tables
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose unintended dependencies on the session time zone.
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.driver.memory": "4g",
        # Reduce per-query overhead, which would dominate the runtime on inputs this small.
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillbook tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
