"""Column expressions that run in the JVM and are independent of the session time zone."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*values: ColumnOrName) -> Column:
    """Check that no value is null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(and_, (to_column(value).isNotNull() for value in values))
