"""Column expressions for validating, parsing and formatting numbers."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, when
from pyspark.sql.types import StringType


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for anything else."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def format_shortest_decimal(number: Column | str) -> Column:
    """Format a double as its shortest round-trip string, using Python's `repr`.

    A cast is unsuitable for byte-exact output: it produces `1.0E-4` for `0.0001`, and before
    Java 19 it sometimes emits an extra digit.
    """

    def format_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else repr(v) for v in values.to_pylist()], pa.string()
        )

    return arrow_udf(format_values, StringType())(number)
