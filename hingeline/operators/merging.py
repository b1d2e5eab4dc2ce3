"""Deduplicate and upsert rows by key.

These functions use aggregates rather than windows to handle skew: each task partially aggregates
its rows, so even a hot key with a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` (nulls lowest) per key, plus named aggregates."""
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    grouped = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "winner.*", *aggregates)


def upsert_latest(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest row per key across both inputs, keeping the existing row on a tie.

    `action` is `inserted` for a new key, otherwise `updated` or `kept`.
    """
    is_new = col("is_new")
    candidates = updates.withColumn("is_new", lit(True)).unionByName(
        existing.select(*updates.columns, lit(False).alias("is_new"))
    )
    merged = get_latest_per_key(
        candidates, keys, [*order_by, ~is_new], was_stored=bool_or(~is_new)
    )
    action = (
        when(~col("was_stored"), "inserted").when(is_new, "updated").otherwise("kept")
    )
    return merged.select(*updates.columns, action.alias("action"))
