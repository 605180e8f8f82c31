"""SQL UDFs that can be called from both SQL and the DataFrame API.

They are declared as SQL expressions, which Spark inlines, so they run in the JVM in both batch and
streaming queries. Logic that needs Python is registered with ``spark.udf`` or ``spark.udtf``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit

from eventlens.functions import ColumnOrName


@dataclass(frozen=True)
class ScalarFunction:
    """A scalar UDF with declared ``parameters`` and a SQL expression as its ``body``."""

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters})"
            f" RETURNS {self.returns} RETURN {self.body}"
        )

    def __call__(self, *arguments: ColumnOrName | int | float) -> Column:
        """Call the registered function. Strings are column names, and numbers are literals."""
        columns = (a if isinstance(a, ColumnOrName) else lit(a) for a in arguments)
        return call_function(self.name, *columns)


@dataclass(frozen=True)
class TableFunction:
    """A table-valued function that explodes the ``body`` array into rows with schema ``columns``.

    Call it from SQL with ``JOIN LATERAL NAME(...)``. Spark plans a left lateral join as an
    aggregation, which a streaming query cannot run, so ``NAME_outer`` is also registered: it
    returns a row of nulls when the function returns no rows.
    """

    name: str
    parameters: str
    columns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        for suffix in ("", "_outer"):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}{suffix}({self.parameters})"
                f" RETURNS TABLE ({self.columns}) RETURN SELECT inline{suffix}({self.body})"
            )

    def join(self, df: DataFrame, *arguments: str, outer: bool = False) -> DataFrame:
        """Lateral join ``df`` with the registered function. ``arguments`` are SQL expressions."""
        call = f"{self.name}{'_outer' if outer else ''}({', '.join(arguments)})"
        return df.sparkSession.sql("SELECT * FROM {rows} JOIN LATERAL " + call, rows=df)


SUBSTRING_BETWEEN = ScalarFunction(
    name="substring_between",
    parameters="text STRING, begin_at INT, end_before INT",
    returns="STRING",
    body="substring(text, begin_at + 1, end_before - begin_at)",
)

# Splits on single spaces. Trailing empty tokens are dropped, so a string of only spaces yields no
# words, while an empty string yields one empty word. Lengths are in UTF-16 code units.
SPLIT_WORDS = TableFunction(
    name="split_words",
    parameters="text STRING",
    columns="word_no INT, word STRING, word_length INT",
    body="""
        transform(
            CASE WHEN text = '' OR rtrim(text) != '' THEN split(rtrim(text), ' ') END,
            (word, i) -> struct(i + 1, word, shiftright(octet_length(encode(word, 'UTF-16BE')), 1))
        )
    """,
)
