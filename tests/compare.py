"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                path = Path(table_path(data_dir, name))
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def to_multiset(df: DataFrame) -> Counter:
    """Return a Counter of row tuples, with timestamps converted to epoch milliseconds."""
    columns = [
        (
            [
                None if micros is None else micros // 1000
                for micros in c.cast(pa.int64()).to_pylist()
            ]
            if pa.types.is_timestamp(c.type)
            else c.to_pylist()
        )
        for c in df.toArrow().columns
    ]
    return Counter(zip(*columns, strict=True))


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows read by the file scans of an already collected DataFrame."""

    def sum_scan_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(plan.plan())
        return sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows. Doubles get a tolerance for summation order."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for i, (actual_value, expected_value) in enumerate(pairs):
            assert _is_close(actual_value, expected_value), [
                t.slice(i, 1).to_pylist() for t in (actual, expected)
            ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def _normalize_table(table: pa.Table) -> pa.Table:
    """Normalize timestamps to UTC and sort by all columns, with doubles as the last sort keys."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
