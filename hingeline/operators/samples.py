"""Filter, label and split samples.

A valid sample has a `class_name`, a `sample_index` and a finite `features` vector of the expected
width. class1 gets label 0 and every other class gets label 1. The train/test split is
deterministic: the threshold is an inclusive upper bound on the training index, not a row count.

Operators that take a `width` skip vectors that do not match it, so `filter_labelled_rows` is
sufficient for their input. The others expect the output of `filter_valid_samples`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hingeline.functions.vectors import is_valid_vector
from hingeline.operators.splits import scope, scopes_used
from hingeline.runtime import broadcast_if_small, checkpoint_df
from hingeline.schemas import ALL, CONFIG_COLUMNS, DEFAULT_THRESHOLD


def is_valid_sample(width: int) -> Column:
    """Return a non-null boolean column that is true for valid samples."""
    return (
        isnotnull("class_name")
        & isnotnull("sample_index")
        & is_valid_vector("features", width)
    )


def filter_labelled_rows(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null `class_name` and `sample_index`."""
    return vectors.where(isnotnull("class_name") & isnotnull("sample_index"))


def filter_valid_samples(vectors: DataFrame, width: int) -> DataFrame:
    """Keep rows with a class, an index and a valid feature vector."""
    return vectors.where(is_valid_sample(width))


def select_classes(samples: DataFrame, class1: str, class2: str = ALL) -> DataFrame:
    """Filter samples to the two classes, or keep all samples if `class2` is `All`."""
    return (
        samples
        if class2 == ALL
        else samples.where(col("class_name").isin(class1, class2))
    )


def label_and_split(
    samples: DataFrame,
    class1: str,
    class2: str = ALL,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Filter to the selected classes and add `label` and `split_name` (`train` or `test`)."""
    return select_classes(samples, class1, class2).withColumns(
        {
            "label": (col("class_name") != class1).cast("double"),
            "split_name": when(col("sample_index") <= threshold, "train").otherwise(
                "test"
            ),
        }
    )


def training_set(
    samples: DataFrame,
    class1: str,
    class2: str = ALL,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the training samples of the selected classes, with a `label` column."""
    train_df = samples.where(col("sample_index") <= threshold)
    return label_and_split(train_df, class1, class2, threshold).drop("split_name")


def count_splits(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Add `train_class1`, `train_other`, `test_class1` and `test_other` counts to configs.

    Samples are pre-aggregated by index, both per class and across all classes. Each config then
    joins to two of these histograms, regardless of the number of samples and classes.
    """
    counts = (
        samples.groupingSets(
            [["class_name", "sample_index"], ["sample_index"]],
            "class_name",
            "sample_index",
        )
        .count()
        .withColumn("scope", scope(col("class_name")))
    )
    required_scopes = array_union(
        scopes_used(configs.columns), array(scope(col("class1")))
    )
    config_scopes = configs.select(
        *CONFIG_COLUMNS, explode(required_scopes).alias("scope")
    ).distinct()
    is_class1 = col("class_name") == col("class1")

    def build_count_columns(part: str, in_split: Column) -> list[Column]:
        def sum_counts(condition: Column) -> Column:
            return F.sum(when(in_split & condition, col("count")))

        class1_count = coalesce(sum_counts(is_class1), lit(0))
        other_count = coalesce(
            sum_counts(isnull("class_name")) - class1_count, sum_counts(~is_class1)
        )
        return [
            class1_count.alias(f"{part}_class1"),
            other_count.alias(f"{part}_other"),
        ]

    is_training = col("sample_index") <= col("nb_training_data")
    per_config = config_scopes.join(counts, "scope").groupBy(*CONFIG_COLUMNS)
    per_config = per_config.agg(
        *build_count_columns("train", is_training),
        *build_count_columns("test", ~is_training),
    )
    return configs.join(per_config, list(CONFIG_COLUMNS), "left").fillna(
        0, per_config.columns[len(CONFIG_COLUMNS) :]
    )


def describe_classes(
    vectors: DataFrame, width: int, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return per-class row and sample counts, plus image, index and split stats for valid samples."""
    validated = vectors.where(isnotnull("class_name")).withColumn(
        "valid", is_valid_sample(width)
    )
    valid_index = when(col("valid"), col("sample_index"))
    return validated.groupBy("class_name").agg(
        count("*").alias("n_rows"),
        count(valid_index).alias("n_samples"),
        count_distinct(when(col("valid"), col("image_path"))).alias("n_images"),
        count_distinct(valid_index).alias("n_indices"),
        F.min(valid_index).alias("min_index"),
        F.max(valid_index).alias("max_index"),
        count_if(valid_index <= threshold).alias("n_train"),
        count_if(valid_index > threshold).alias("n_test"),
    )


def index_within_class(vectors: DataFrame, unique_id: str) -> DataFrame:
    """Add `sample_index`, a 1-based row number within each class, ordered by `unique_id`.

    The ids are range-partitioned evenly and numbered per partition, so no single task has to sort
    an entire class.
    """
    ids = vectors.select("class_name", unique_id).repartitionByRange(
        "class_name", unique_id
    )
    range_key = struct("class_name", spark_partition_id().alias("number")).alias(
        "stretch"
    )
    partitioned_ids = checkpoint_df(ids.select(unique_id, range_key))
    class_window = Window.partitionBy("stretch.class_name").orderBy("stretch.number")
    offset = (F.sum("count").over(class_window) - col("count")).alias("earlier")
    offsets = partitioned_ids.groupBy("stretch").count().select("stretch", offset)
    sample_index = col("earlier") + row_number().over(
        Window.partitionBy("stretch").orderBy(unique_id)
    )
    indexed_ids = partitioned_ids.join(offsets, "stretch").select(
        unique_id, sample_index.cast("int")
    )
    return vectors.join(
        broadcast_if_small(indexed_ids.toDF(unique_id, "sample_index")), unique_id
    )


def random_shard(unique_id: str, n_shards: int, seed: int) -> Column:
    """Hash each id to a shard in [0, `n_shards`), deterministically across runs and retries."""
    return pmod(xxhash64(unique_id, lit(seed)), lit(n_shards)).cast("int")
