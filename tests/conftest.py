"""Shared fixtures for the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row, SparkSession

from fairsketch.plans.journal import Journal
from fairsketch.streaming.job import GrowingStateJob, StreamJob
from fairsketch.streaming.sender_time import EventTimeJob
from fairsketch.streaming.watermarked import WatermarkedJob
from tests.awkward_tables import write_edge_case_tables

# On inputs this small, the JVM's optimising compiler costs more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "2")
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(Path(sample_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(request, running_queries, query, data_dir) -> list[Row]:
    """Return the collected result of running the test's ``query`` on its ``data_dir``."""
    return running_queries[request.node].result()


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run a module's queries concurrently, since each uses only one core on tiny tables."""

    def run_query(query, folder):
        return query(spark, folder).collect()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module and "rows" in test.fixturenames:
            folder = request.getfixturevalue(test.callspec.params["data_dir"])
            futures[test] = pool.submit(
                run_query, test.callspec.params["query"], folder
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["before", "after"])
def crash_once(request, monkeypatch):
    """Fail each job's second micro-batch just before or after it commits, and resume in a new job.

    The new job recovers solely from the state persisted in its folder, then replaces the crashed
    job in place.
    """
    original_append = Journal.append
    original_catch_up = StreamJob.catch_up
    crashed_folders = []

    def capture_init_args(original_init):
        def wrapped_init(job, *args, **kwargs):
            original_init(job, *args, **kwargs)
            job.build_again = partial(type(job), *args, **kwargs)

        return wrapped_init

    for base in (StreamJob, GrowingStateJob, EventTimeJob, WatermarkedJob):
        for subclass in base.__subclasses__():
            monkeypatch.setattr(
                subclass, "__init__", capture_init_args(subclass.__init__)
            )

    def failing_append(journal, entry):
        if journal.folder in crashed_folders or len(journal) != 1:
            return original_append(journal, entry)
        if request.param == "after":
            original_append(journal, entry)
        crashed_folders.append(journal.folder)
        raise RuntimeError("simulated crash")

    def catch_up_with_restart(job, stream):
        try:
            original_catch_up(job, stream)
        except StreamingQueryException as error:
            assert "simulated crash" in str(error)
            vars(job).update(vars(job.build_again()))
            original_catch_up(job, stream)

    monkeypatch.setattr(Journal, "append", failing_append)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    yield crashed_folders
    assert crashed_folders
