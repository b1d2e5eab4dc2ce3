"""Expressions over array columns that hold feature vectors or weights."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from hingeline.functions.numbers import is_finite


def to_double_vector(vector: str) -> Column:
    """Cast a vector column to `array<double>`."""
    return col(vector).cast("array<double>")


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite elements. Never returns null.

    Unlike `forall`, the functions used here support codegen. When the value is absent,
    `array_contains` returns null instead of false if and only if the array contains a null.
    """
    no_nan_or_null = array_contains(vector, lit("NaN").cast("float")).eqNullSafe(False)
    return no_nan_or_null & is_finite(array_max(vector)) & is_finite(array_min(vector))


def is_valid_vector(vector: Column | str, width: int) -> Column:
    """Check that a vector has exactly `width` elements, all finite. Never returns null."""
    return array_size(vector).eqNullSafe(width) & all_finite(vector)


def vector_sum(vector: Column | str) -> Column:
    """Sum the elements in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def position_weighted_sum(vector: Column | str) -> Column:
    """Compute an order-sensitive checksum: the sum of each element times its 1-based index."""
    return vector_sum(transform(vector, lambda x, i: x.cast("double") * (i + 1)))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length vectors in double precision."""
    return vector_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))
