"""Lookup joins against a key-value table or an external service."""

import asyncio
import logging
from collections.abc import Awaitable, Callable, Iterator
from contextlib import AbstractAsyncContextManager, AsyncExitStack
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from eventlens.functions.time import Duration, to_millis

Fetch = Callable[[Any], Awaitable[Any]]


@dataclass(frozen=True)
class AsyncLookupService:
    """An external store. ``connect()`` is an async context manager that yields ``fetch(key)``.

    Each task connects once and runs at most ``capacity`` concurrent requests. A request that raises
    returns null; one that exceeds ``timeout`` fails the job.
    """

    connect: Callable[[], AbstractAsyncContextManager[Fetch]]
    value_type: DataType = StringType()
    capacity: int = 100
    timeout: Duration = "10 seconds"


def lookup_join(
    df: DataFrame, key: str, value: str, store: DataFrame | AsyncLookupService
) -> DataFrame:
    """Add the store's ``value`` for each row's ``key``, or null if the key is null or not found.

    A lookup table must have one row per key. Spark broadcasts it if it is below the session's
    broadcast threshold; otherwise it shuffles and adaptive query execution handles skewed keys.
    """
    if not isinstance(store, AsyncLookupService):
        return df.join(store.select(key, value), key, "left").select(*df.columns, value)

    def enrich_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exit_stack = AsyncExitStack()
        with asyncio.Runner() as runner:
            fetch = runner.run(exit_stack.enter_async_context(store.connect()))
            try:
                for batch in batches:
                    distinct_keys = batch[key].drop_null().unique()
                    results = runner.run(
                        _fetch_all(store, fetch, distinct_keys.to_pylist())
                    )
                    values = pa.array(results, to_arrow_type(store.value_type))
                    yield batch.append_column(
                        value, values.take(pc.index_in(batch[key], distinct_keys))
                    )
            finally:
                runner.run(exit_stack.aclose())

    return df.mapInArrow(
        enrich_batches, StructType([*df.schema, StructField(value, store.value_type)])
    )


async def _fetch_all(service: AsyncLookupService, fetch: Fetch, keys: list) -> list:
    semaphore = asyncio.Semaphore(service.capacity)
    timeout_seconds = to_millis(service.timeout) / 1000

    async def fetch_or_none(key):
        try:
            return await fetch(key)
        except Exception as error:
            logging.getLogger(__name__).warning(
                "the lookup of %r failed: %r", key, error
            )
            return None

    async def fetch_with_timeout(key):
        async with semaphore:
            try:
                return await asyncio.wait_for(fetch_or_none(key), timeout_seconds)
            except TimeoutError:
                raise TimeoutError(
                    f"the lookup of {key!r} took over {service.timeout}"
                ) from None

    return await asyncio.gather(*map(fetch_with_timeout, keys))
