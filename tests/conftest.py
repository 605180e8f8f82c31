import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from eventlens.operators.segments import MIN_ROWS_CONFIG_KEY
from eventlens.session import get_session
from eventlens.sources.generated import create_dataframe
from eventlens.streaming.run import Run
from tests import odd_tables
from tests.feed import Feed

pytest.register_assert_rewrite("tests.compare")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        # Allow one retry per task, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "2",
            # Low enough to trigger key splitting even on small test datasets.
            MIN_ROWS_CONFIG_KEY: "10",
            # Results must not depend on the session time zone, so use one with a half-hour offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty data directories, each containing all tables."""
    return {
        "sample": os.path.join(data_root, "sf0.001"),
        "odd": odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"), rows=300),
        "empty": odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture
def table(spark):
    """Return a DataFrame factory: ``table("a int, b string", (1, "x"), ...)``."""
    return lambda schema, *rows: create_dataframe(spark, rows, schema)


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run.fresh(spark, str(tmp_path / "job"))


@pytest.fixture
def feed(spark, tmp_path_factory):
    """Return a factory for streaming sources that tests can append rows to: ``feed(schema)``."""
    return lambda schema: Feed(spark, tmp_path_factory.mktemp("feed"), schema)


@pytest.fixture(scope="module")
def concurrently(request) -> Iterator[Callable[[str, Callable], dict[tuple, Future]]]:
    """Yield a function that submits all selected cases of a parametrized test to a thread pool.

    Small streaming queries are mostly idle, so this makes the suite several times faster.
    """
    with ThreadPoolExecutor(6) as pool:

        def submit_cases(test_name: str, run_case: Callable) -> dict[tuple, Future]:
            items = (
                item for item in request.session.items if item.originalname == test_name
            )
            cases = [dict(sorted(item.callspec.params.items())) for item in items]
            return {
                tuple(case.values()): pool.submit(run_case, **case) for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
