"""Build config DataFrames from submitted requests, a parameter grid or the classes in the data."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    when,
)

from hingeline.runtime import create_local_df
from hingeline.schemas import (
    ALL,
    CONFIG_COLUMNS,
    CONFIG_SCHEMA,
    DEFAULT_ITERATIONS,
    DEFAULT_THRESHOLD,
)


def build_config_grid(
    spark: SparkSession,
    class1: str,
    class2: str | Iterable[str] = ALL,
    thresholds: int | Iterable[int] = DEFAULT_THRESHOLD,
    iterations: int | Iterable[int] = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return the distinct combinations of the arguments, given as scalars or iterables."""
    axes = [
        to_distinct_list(values) for values in (class1, class2, thresholds, iterations)
    ]
    return create_local_df(
        spark,
        [dict(zip(CONFIG_COLUMNS, point)) for point in product(*axes)],
        CONFIG_SCHEMA,
    )


def to_distinct_list(values: str | int | Iterable) -> list:
    """Convert a scalar or iterable to a list of distinct values, preserving order."""
    return [values] if isinstance(values, str | int) else list(dict.fromkeys(values))


def expand_configs(configs: DataFrame, **settings: Iterable) -> DataFrame:
    """Expand each config over every combination of `settings`, such as `penalty=[0.01, 0.1]`."""
    for name, values in settings.items():
        configs = configs.withColumn(name, explode(lit(list(values))))
    return configs


def requested_configs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested configs, with `n_requests` and `forced`.

    Missing settings use their defaults. Requests with a null `class1` are ignored.
    """

    def explode_or_default(column: str, default: int):
        values = coalesce(column, array(lit(default)))
        return explode(array_distinct(array_compact(values)))

    return (
        requests.where(isnotnull("class1"))
        .withColumn("class2", coalesce("class2", lit(ALL)))
        .withColumn(
            "nb_training_data",
            explode_or_default("index_thresholds", DEFAULT_THRESHOLD),
        )
        .withColumn(
            "iteration_model",
            explode_or_default("iteration_limits", DEFAULT_ITERATIONS),
        )
        .groupBy(*CONFIG_COLUMNS)
        .agg(
            count("*").alias("n_requests"),
            bool_or(col("force_training").eqNullSafe(True)).alias("forced"),
        )
    )


def one_vs_all_configs(
    samples: DataFrame, threshold: int, iterations: int
) -> DataFrame:
    """Build a one-vs-all config for each class that has a training row.

    Feature vectors are not read, so a class may have no valid ones. Filter the trained configs
    with `has_class1_samples`.
    """
    classes = (
        samples.where(col("sample_index") <= threshold).select("class_name").distinct()
    )
    settings = (lit(value) for value in (ALL, threshold, iterations))
    return classes.select("class_name", *settings).toDF(*CONFIG_COLUMNS)


def one_vs_one_configs(
    samples: DataFrame, threshold: int, iterations: int
) -> DataFrame:
    """Build a one-vs-one config for each pair of classes that have training rows.

    `class1` sorts first by code point. Only class names are paired, never samples. Feature
    vectors are not read, so filter the trained configs with `has_both_labels`.
    """
    classes = (
        samples.where(col("sample_index") <= threshold).select("class_name").distinct()
    )
    ranked = classes.withColumn(
        "number", row_number().over(Window.orderBy("class_name"))
    )
    n_partitions = samples.sparkSession.sparkContext.defaultParallelism
    lower_rank = explode(sequence(lit(1), col("number") - 1)).alias("number")
    class2_df = ranked.where(col("number") > 1).repartition(n_partitions)
    pairs = ranked.join(
        class2_df.select(col("class_name").alias("class2"), lower_rank), "number"
    )
    configs = pairs.select("class_name", "class2", lit(threshold), lit(iterations))
    return configs.toDF(*CONFIG_COLUMNS).withColumn("pair_only", lit(True))


def normalize_class_pairs(pairs: DataFrame) -> DataFrame:
    """Swap a class named `All` into `class1`, so the pair is not mistaken for one-vs-all."""
    needs_swap = col("class2") == ALL
    return pairs.withColumns(
        {
            "class1": when(needs_swap, col("class2")).otherwise(col("class1")),
            "class2": when(needs_swap, col("class1")).otherwise(col("class2")),
        }
    )
