"""Shared SparkSession and data directory fixtures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.boundary_data import write_boundary_tables
from tests.hostile_data import write_adversarial_tables
from tests.support import get_sample_dir, write_tables
from vigia.session import build_session

# Force small tables to use the same query plans as large ones, in a time zone that observes DST.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.session.timeZone": "America/Chicago",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log))
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_adversarial_tables(
        get_sample_dir("sf0.01"), str(tmp_path_factory.mktemp("hostile"))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def settings(spark, cluster_like, hostile_dir, empty_dir, tmp_path_factory):
    """Map each test dataset name to its SparkSession and data directory."""
    return {
        "sample": (spark, get_sample_dir("sf0.01")),
        "hostile": (cluster_like, hostile_dir),
        "boundary": (spark, write_boundary_tables(tmp_path_factory.mktemp("boundary"))),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def ahead_of_time(request):
    """Provide a function that submits a check to a thread pool for each selected test case.

    Small Spark jobs leave most cores idle, so running a module's cases concurrently is several
    times faster. Submitting returns a function that blocks on the result for the given parameters.
    """
    pool = ThreadPoolExecutor(5)

    def submit_checks(check):
        tests = [
            item for item in request.session.items if item.module is request.module
        ]
        cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
        futures = {
            frozenset(case.items()): pool.submit(check, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_checks
    pool.shutdown(cancel_futures=True)
