"""Column expressions for text, and a helper to join results back to their source documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Results are keyed by both id and text hash, so ids may be null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Return the `text_hash` column of `DOCUMENT_KEY`."""
    return xxhash64(text_or_empty()).alias("text_hash")


def words(text: Column) -> Column:
    """Split a text into words on whitespace."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(
    items: Column, value_fn: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Sum the integer `value_fn(item)` over the items of an array."""
    return aggregate(
        items, lit(0).cast("long"), lambda total, item: total + value_fn(item)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row instead of per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def join_documents(
    results: DataFrame,
    documents: DataFrame,
    distinct: bool = False,
    **extra_keys: Column
) -> DataFrame:
    """Join results to documents on `DOCUMENT_KEY`, adding the source row as the struct `document`.

    If a result depends on more than the text, `extra_keys` maps additional join key names to
    expressions over the document row. With `distinct`, documents with the same keys are
    deduplicated. Texts are shuffled at most once, on a key as evenly distributed as the ids.
    """
    # Distinct ids have distinct hashes, and a null id has a non-null hash. Unlike a null-safe
    # comparison, plain join keys let deduplication reuse the join's partitioning.
    id_hash = xxhash64(col("doc_id").cast("long")).alias("_id")
    extra_columns = (key.alias(name) for name, key in extra_keys.items())
    rows = documents.select(
        id_hash, text_hash(), *extra_columns, struct("*").alias("document")
    )
    joined = rows.join(results.select("*", id_hash), ["_id", "text_hash", *extra_keys])
    return (
        joined.dropDuplicates(["_id", *results.columns]) if distinct else joined
    ).drop("_id")
