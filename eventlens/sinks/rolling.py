"""The rolling policy for file sinks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from eventlens.functions.codecs import encode_csv
from eventlens.functions.time import Duration

UNLIMITED = 0


@dataclass(frozen=True)
class Rolling:
    """A policy that rolls files at the ``every`` interval and before exceeding a row or byte limit.

    Size is measured on CSV-encoded records, so compressed files stay well below the byte limit.
    """

    every: Duration = "60 seconds"
    max_rows: int | None = None
    max_bytes: int | None = None

    def rows_per_file(self, df: DataFrame) -> int:
        """Return the maximum rows per file that satisfies both limits.

        Spark only limits files by row count, so the byte limit is converted using the largest row.
        """
        row_limits = [self.max_rows] if self.max_rows else []
        if self.max_bytes:
            max_row_bytes = (
                df.agg(F.max(octet_length(encode_csv(*df.columns)))).first()[0] or 0
            )
            row_limits.append(max(1, self.max_bytes // (max_row_bytes + len("\n"))))
        return min(row_limits, default=UNLIMITED)
