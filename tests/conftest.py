import os
from functools import cache

import pytest

from tests.brute_force.study import Study
from tests.deliveries import generate_edge_case_tables, write_delivery
from unbasket import build_session
from unbasket.operators import lookups

brute_force_study = cache(Study)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.driver.memory": "3g",
        # Jobs on small test inputs finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    """Lower the thresholds so lookups are too large to broadcast and keys with over 50 rows count as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lookups, "MAX_SMALL_ROWS", 1)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a small delivery of edge-case rows."""
    return write_delivery(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def sample():
    """Path to a realistic sample delivery."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["awkward", "sample"])
def delivery(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def expected(delivery):
    """Expected results for ``delivery``, computed by the brute-force reference implementation."""
    return brute_force_study(delivery)


@pytest.fixture
def expected_awkward(awkward):
    return brute_force_study(awkward)


@pytest.fixture
def expected_sample(sample):
    return brute_force_study(sample)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
