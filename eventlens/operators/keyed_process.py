"""User-defined keyed stream processing, backed by Spark's state store and event-time timers."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType


class KeyContext:
    """The current ``key``, with access to its state and timers.

    Timers are event times in epoch milliseconds. Times at or before the epoch are clamped to 1 ms.
    """

    def __init__(self, handle: StatefulProcessorHandle, state_schema: str):
        self.key: tuple = ()
        self._handle = handle
        self._state = handle.getValueState("state", state_schema)

    @property
    def state(self) -> tuple | None:
        """The key's state, as a tuple matching ``state_schema``. Set it to None to clear it."""
        return self._state.get()

    @state.setter
    def state(self, value: tuple | None) -> None:
        if value is None:
            self._state.clear()
        else:
            self._state.update(value)

    def set_timer(self, timestamp_ms: int) -> None:
        self._handle.registerTimer(max(timestamp_ms, 1))

    def delete_timer(self, timestamp_ms: int) -> None:
        self._handle.deleteTimer(max(timestamp_ms, 1))


class KeyedProcessFunction:
    """Base class for keyed processing. Both handlers return output tuples matching ``schema``."""

    schema: str
    state_schema: str

    def set_up(self) -> None:
        """Called once per task, before any rows are processed."""

    def on_row(self, row: Row, context: KeyContext) -> Iterable[tuple]:
        raise NotImplementedError

    def on_timer(self, timestamp_ms: int, context: KeyContext) -> Iterable[tuple]:
        return ()


def process_keyed(
    stream: DataFrame, keys: Sequence[str], func: KeyedProcessFunction
) -> DataFrame:
    """Apply ``func`` to each key of a watermarked stream and return the output stream.

    Within a micro-batch, a key's rows are unordered and all go to one task, so pre-aggregate hot
    keys. Timers fire after the rows are processed, once the watermark has reached them.
    """
    processor = _KeyedProcessAdapter(func)
    return stream.groupBy(*keys).transformWithState(
        processor, func.schema, "append", "EventTime"
    )


class _KeyedProcessAdapter(StatefulProcessor):
    def __init__(self, func: KeyedProcessFunction):
        self._logic = func
        self._fields = StructType.fromDDL(func.schema).names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._context = KeyContext(handle, self._logic.state_schema)
        self._logic.set_up()

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        self._context.key = key
        for row in rows:
            yield from self._as_rows(self._logic.on_row(row, self._context))

    def handleExpiredTimer(
        self, key: tuple, timerValues, expiredTimerInfo
    ) -> Iterator[Row]:
        self._context.key = key
        outputs = self._logic.on_timer(
            expiredTimerInfo.getExpiryTimeInMs(), self._context
        )
        return self._as_rows(outputs)

    def _as_rows(self, outputs: Iterable[tuple]) -> Iterator[Row]:
        return starmap(Row(*self._fields), outputs)
