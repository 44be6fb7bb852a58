from contextlib import contextmanager

import pytest

from tests import odd_data
from tests.support import get_executed_plan, get_sample_dir
from tillroll.plans.warehouse import Warehouse
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write_data_folder(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to exercise the join strategy used when both sides are large."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def scans_of(spark, settings, monkeypatch):
    """Return a function that runs a job and lists the file scans planned for each DataFrame it writes or collects."""
    df_class = type(spark.range(0))

    def capture_scans(job):
        scans = []

        def record_scans(action):
            def wrapper(df):
                scans.extend(
                    line
                    for line in get_executed_plan(df).splitlines()
                    if "FileScan" in line
                )
                return action(df)

            return wrapper

        # Disable adaptive query execution so that reused subplans are visible before the query runs.
        plan_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(plan_conf), monkeypatch.context() as patch:
            for name in ("collect", "count", "isEmpty"):
                patch.setattr(df_class, name, record_scans(getattr(df_class, name)))
            patch.setattr(
                df_class, "write", property(record_scans(df_class.write.fget))
            )
            job()
        return scans

    return capture_scans


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize over the data directories. Edge-case data disables broadcasts to cover both join strategies."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)
