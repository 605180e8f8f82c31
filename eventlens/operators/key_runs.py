"""Per-key iteration over the Arrow batches of a sorted partition."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield the key and batch slices for each group of consecutive rows with equal ``keys``.

    Only one batch is held in memory at a time. Null and NaN are valid keys; nested types are not.
    """

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            is_start = np.arange(batch.num_rows) == 0
            for values in batch.select(keys).columns:
                is_equal = pc.equal(values[1:], values[:-1]).fill_null(False)
                is_null = values.is_null().to_numpy(zero_copy_only=False)
                is_start[1:] |= ~is_equal.to_numpy(zero_copy_only=False) & ~(
                    is_null[1:] & is_null[:-1]
                )
            starts = np.flatnonzero(is_start)
            key_values = [batch[name].take(starts).to_pylist() for name in keys]
            for (start, end), *key in zip(
                pairwise([*starts.tolist(), batch.num_rows]), *key_values
            ):
                # Normalize NaNs to np.nan, since tuples holding the same NaN object compare equal.
                yield tuple(np.nan if part != part else part for part in key), batch[
                    start:end
                ]

    for key, group in groupby(iter_slices(), lambda entry: entry[0]):
        yield key, (batch_slice for _, batch_slice in group)


def to_arrow_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert tuples matching ``schema`` to Arrow record batches."""
    row_type, rows = to_arrow_type(schema), iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))
