"""Train and evaluate separate models for each data set.

The number of models grows with the data, so they are not broadcast. Samples and models are
co-partitioned by `data_set` in a single shuffle instead.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, inline, struct, when

from hingeline.functions.vectors import dot
from hingeline.operators.blocks import LocalBlocks
from hingeline.operators.scoring import MODEL_PARAM_COLUMNS, extend_schema
from hingeline.operators.svm import TRAINED_MODEL_SCHEMA, fit, train
from hingeline.runtime import to_arrow_batch, checkpoint_df
from hingeline.schemas import ALL, CONFIG_COLUMNS

DATA_SET_CONFIG_KEY = ("data_set", *CONFIG_COLUMNS)
# Maximum size of the training data for a single task.
TASK_BYTES = 128 * 1024 * 1024


def count_samples(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute `n_train` and `n_test` for each config in each non-empty data set."""
    config_array = configs.agg(collect_list(struct(*CONFIG_COLUMNS))).scalar()
    histogram = samples.groupBy("data_set", "class_name", "sample_index").count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(_is_selected() & condition, col("count")).otherwise(0))

    per_config = histogram.select("*", inline(config_array)).groupBy(
        *DATA_SET_CONFIG_KEY
    )
    return per_config.agg(
        count_where(_is_training()).alias("n_train"),
        count_where(~_is_training()).alias("n_test"),
    )


def train_per_data_set(samples: DataFrame, configs: DataFrame, width: int) -> DataFrame:
    """Train each config as `train` does, using only the samples from its `data_set`.

    A data set within `TASK_BYTES` is trained entirely in one task. Larger ones use distributed
    training with the same algorithm.
    """
    configs = configs.select(*DATA_SET_CONFIG_KEY)
    cutoffs = configs.groupBy("data_set").agg(
        F.max("nb_training_data").alias("nb_training_data")
    )
    training = (
        samples.join(cutoffs, "data_set").where(_is_training()).select(samples.columns)
    )
    sizes = training.groupBy("data_set").count()
    oversized = checkpoint_df(
        sizes.where(8 * width * col("count") > TASK_BYTES).select("data_set")
    )
    schema = extend_schema(configs, TRAINED_MODEL_SCHEMA).toNullable()

    def train_local(group_samples: pa.Table, group_configs: pa.Table) -> pa.Table:
        config_rows = group_configs.to_pylist()
        models = fit(config_rows, LocalBlocks(group_samples, width))
        return pa.table(
            to_arrow_batch(
                [a | b for a, b in zip(config_rows, models, strict=True)], schema
            )
        )

    def train_distributed(name: str) -> DataFrame:
        in_data_set = col("data_set") == name
        return checkpoint_df(
            train(samples.where(in_data_set), configs.where(in_data_set), width)
        )

    small_samples, small_configs = (
        df.join(oversized, "data_set", "anti").groupBy("data_set")
        for df in (training, configs)
    )
    models = small_samples.cogroup(small_configs).applyInArrow(train_local, schema)
    distributed_models = (
        train_distributed(name) for (name,) in oversized.coalesce(1).toLocalIterator()
    )
    return reduce(DataFrame.unionByName, distributed_models, models)


def count_misclassified(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add `n_wrong` to each model: the number of misclassified test samples in its data set.

    Uses a plain equi-join so that adaptive query execution can split skewed data sets.
    """
    joined = samples.join(
        models.select(*DATA_SET_CONFIG_KEY, *MODEL_PARAM_COLUMNS), "data_set"
    )
    predicts_other = dot("features", "weights") + col("intercept") > col("threshold")
    is_misclassified = predicts_other == (col("class_name") == col("class1"))
    per_model = joined.where(_is_selected() & ~_is_training()).groupBy(
        *DATA_SET_CONFIG_KEY
    )
    counts = per_model.agg(count_if(is_misclassified).alias("n_wrong"))
    return models.join(counts, list(DATA_SET_CONFIG_KEY), "left").fillna(0, ["n_wrong"])


def _is_selected() -> Column:
    return (col("class2") == ALL) | col("class_name").isin(col("class1"), col("class2"))


def _is_training() -> Column:
    return col("sample_index") <= col("nb_training_data")
