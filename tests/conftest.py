import os

import pytest

from tests import samples
from verigrid import runtime

# Tests run thousands of tiny queries, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = runtime.build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table_spec, rows in samples.tables():
        samples.append_rows(data_dir, table_spec, rows)
    return str(data_dir)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcasting so that joins use the same strategy as on large data."""
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
