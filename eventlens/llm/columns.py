"""Helpers to evaluate expensive columns once per row and run Arrow UDFs on size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

SLICE_SIZE = 1 << 20

# Added to each row's size, so that a slice of empty rows is bounded too.
ROW_OVERHEAD = 256


def bounded_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about ``SLICE_SIZE`` bytes or list elements each.

    Rows are never split, so task memory scales with the larger of ``SLICE_SIZE`` and the longest row.
    """
    sizes = ROW_OVERHEAD + sum(_row_sizes(column) for column in columns)
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_SIZE
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def sliced_udf(
    return_type: str, func_factory: Callable[[], Callable[[pa.Array], pa.Array]]
) -> Callable[[Column | str], Column]:
    """Build a UDF that calls ``func_factory`` once per task and applies the result to each slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for row_slice in bounded_slices(batch):
                yield func(batch[row_slice])

    return arrow_udf(apply, return_type)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct is wrapped in ``explode`` so that filter pushdown cannot cause it to be re-evaluated.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode(array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def document_key() -> Column:
    """Return the key for joining results back to their documents. Unlike ``doc_id``, it is never
    null or shared by different texts."""
    return F.struct(col("doc_id"), xxhash64(text_or_empty("text")).alias("text_hash"))


def _row_sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)
