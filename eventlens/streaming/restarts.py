"""Restart failed jobs from their checkpoints."""

import logging
import time

from pyspark.errors import StreamingQueryException

from eventlens.functions.time import Duration, to_millis
from eventlens.streaming.job import Job

log = logging.getLogger(__name__)


class RestartsExhaustedError(RuntimeError):
    """Raised when a job fails on its first attempt and on every restart."""

    def __init__(self, failed_runs: int, last_error: Exception):
        super().__init__(f"gave up after {failed_runs} failed runs: {last_error}")
        self.failed_runs = failed_runs


def run_with_restarts(
    job: Job,
    restarts: int = 3,
    delay: Duration = "5 seconds",
    every: Duration | None = None,
) -> int:
    """Run ``job``, restarting it on failure, and return the number of failed attempts.

    The job stops after processing the available input. If ``every`` is set, it keeps running and
    checkpoints at that interval. Raises :class:`RestartsExhaustedError` if the last restart fails.
    """
    failed_runs = 0
    while True:
        try:
            if every is None:
                job.catch_up()
            else:
                job.follow(every)
            return failed_runs
        except StreamingQueryException as error:
            failed_runs += 1
            if failed_runs > restarts:
                raise RestartsExhaustedError(failed_runs, error) from error
            log.warning("restart %d of %d follows in %s", failed_runs, restarts, delay)
            time.sleep(to_millis(delay) / 1000)
