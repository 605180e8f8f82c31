"""Test that results are unchanged when tasks fail partway (e.g. on executor loss) and retry."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from eventlens.folders import Folder
from eventlens.plans.text.lines import copy_and_count
from eventlens.plans.ticks.delivery import split_to_parquet
from eventlens.streaming.run import Run
from tests.compare import to_multiset


@pytest.fixture
def failing_once(tmp_path):
    failure_marker = str(tmp_path / "failed")

    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise RuntimeError("a failure made up for the test")

    yield lambda df: df.mapInArrow(yield_then_fail_first_attempt, df.schema)
    assert Path(failure_marker).exists()


def test_retried_rows_are_counted_and_copied_exactly_once(
    spark, failing_once, tmp_path
):
    root = Folder(spark, str(tmp_path / "copy"))
    report = copy_and_count(failing_once(spark.range(1000, numPartitions=3)), root)
    assert to_multiset(report) == Counter([("counter", 1000)])
    copied = spark.read.parquet(Run.latest(spark, root.path).output().path)
    assert to_multiset(copied) == to_multiset(spark.range(1000))


def test_direct_bucket_read_excludes_rows_from_failed_attempts(
    spark, failing_once, feed, run
):
    ticks = feed("id long, ts_ms long")
    ticks.add(*((tick, 0) for tick in range(30)))
    split_to_parquet(failing_once(ticks.stream), run).catch_up()
    bucket = spark.read.parquet((run.output() / "bucket=3").path)
    assert to_multiset(bucket.select("id")) == Counter([(3,), (13,), (23,)])
