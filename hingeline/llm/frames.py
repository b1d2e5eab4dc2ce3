"""Skew-resistant DataFrame helpers for joins, running totals and bucket tiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hingeline.runtime import new_scratch_path

# Maximum estimated size of a lookup table that can be broadcast.
LOOKUP_BYTES = 1024 * 1024
# Salt at most this many of the most frequent keys. Any other has under 1 / HOT_KEYS of the rows.
HOT_KEYS = 50_000
ROWS_PER_SALT = 100


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has a known size.
    """
    path = new_scratch_path(rows.sparkSession, "corpus")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(namespace: str, *columns: Column | str) -> Column:
    """Hash the arguments to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(namespace), *columns), 12) + 0.5) / float(
        2**52
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe join, salting the join keys that are skewed in `rows`.

    Rows with a hot key are salted by hashing `spread_by`, and the matching lookup rows are
    replicated for each salt. Only the hashes of at most `HOT_KEYS` keys are broadcast.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    n_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(4 * get_shuffle_partitions(rows))
    )
    key_counts = rows.groupBy(key_hash).count().where(col("count") > ROWS_PER_SALT)
    top_keys = key_counts.orderBy(desc("count"), "_hash").limit(HOT_KEYS)
    hot_keys = broadcast(top_keys.select("_hash", n_salts.alias("_salts")))
    salts_per_key = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_hash", key_hash).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")

    left = add_salt(rows, pmod(xxhash64(spread_by), salts_per_key))
    right = add_salt(lookup, explode(sequence(lit(0), salts_per_key - 1)))
    return _null_safe_join(left, right, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if `lookup` fits in `LOOKUP_BYTES`, otherwise use `salted_join`.

    `lookup` should be materialized and contain only scalar columns.
    """
    string_cols = [name for name, dtype in lookup.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * len(lookup.columns)
    if (lookup.select(F.sum(row_bytes)).first()[0] or 0) <= LOOKUP_BYTES:
        return _null_safe_join(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, spread_by, how)


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")
    )


def with_running_total(
    rows: DataFrame,
    group: Sequence[str],
    position: Column,
    amount: Column,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add `before`, the exclusive running sum of `amount` by `position`, and the group's `total`.

    To avoid sorting a whole group in one task, each unit of `position` is split into many ranges
    that are summed and sorted independently. Positions must therefore be well distributed, for
    example by adding `uniform` to them.
    """
    bucketed = rows.withColumns(
        {
            "_group": struct(*group) if group else lit(0),
            "_range": floor(position * (4 * get_shuffle_partitions(rows))),
        }
    )
    range_sums = bucketed.groupBy("_group", "_range").agg(F.sum(amount).alias("_sum"))
    group_window = Window.partitionBy("_group")
    offsets = range_sums.select(
        "_group",
        "_range",
        (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
            "_offset"
        ),
        F.sum("_sum").over(group_window).alias("total"),
    )
    range_window = Window.partitionBy("_group", "_range").orderBy(
        position, *tiebreakers
    )
    running_sum = F.sum(amount).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = bucketed.join(offsets, ["_group", "_range"])
    exclusive_sum = col("_offset") + running_sum - amount
    return with_offsets.withColumn("before", exclusive_sum).drop(
        "_group", "_range", "_offset"
    )


def with_row_index(rows: DataFrame, order: Column) -> DataFrame:
    """Add `place`, a zero-based row index ordered by a unique sort key.

    Range partitions are sorted independently. Only their row counts are sent to a single task.
    """
    partitioned = materialize(
        rows.repartitionByRange(order).withColumn("_range", spark_partition_id())
    )
    n_preceding = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", n_preceding.alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *rows.columns, (col("_offset") + row_number - 1).alias("place")
    )


def tile_buckets(
    rows: DataFrame,
    bucket: Sequence[str],
    id_col: str,
    slice_rows: int,
    clique: str | None = None,
) -> DataFrame:
    """Split buckets into bounded-size tiles so that every pair of rows in a bucket shares a tile.

    Each bucket is split into slices of about `slice_rows` rows, and each row is replicated to every
    tile (`low_slice`, `high_slice`) that includes its `slice`. Most buckets have one slice and one
    tile. Rows in the same `clique` need not be compared, so a bucket's largest clique gets
    dedicated slices that are only paired with slices outside the clique.
    """
    clique_id = col(clique) if clique else lit(None).cast("long")
    largest_clique = F.max(when(isnotnull("_clique"), struct("count", "_clique")))
    clique_size = zeroifnull(largest_clique["count"])
    sizes = rows.groupBy(*bucket, clique_id.alias("_clique")).count()
    slice_counts = sizes.groupBy(*bucket).agg(
        F.sum("count").alias("_rows"),
        largest_clique["_clique"].alias("_clique"),
        ceil(clique_size / slice_rows).alias("_inner"),
        ceil(greatest(F.sum("count") - clique_size, lit(1)) / slice_rows).alias(
            "_outer"
        ),
    )
    large_buckets = materialize(slice_counts.where(col("_rows") > slice_rows))
    in_clique = clique_id == col("_clique")
    id_hash = xxhash64(id_col)
    n_inner = zeroifnull("_inner")
    n_outer = coalesce("_outer", lit(1))
    slice_id = when(in_clique, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    tiles_per_row = when(in_clique, n_outer).otherwise(n_outer + n_inner)
    return (
        lookup_join(rows, large_buckets, bucket, id_col)
        .withColumn("slice", slice_id)
        .withColumn("_other", explode(sequence(lit(0), tiles_per_row - 1)))
        .withColumn("low_slice", least("slice", "_other"))
        .withColumn("high_slice", greatest("slice", "_other"))
        .select(*rows.columns, "slice", "low_slice", "high_slice")
    )
