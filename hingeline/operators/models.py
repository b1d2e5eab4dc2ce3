"""Validate, deduplicate and look up saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from hingeline.functions.names import model_name
from hingeline.functions.numbers import is_finite
from hingeline.functions.parsing import parse_strict_json
from hingeline.functions.vectors import all_finite, is_valid_vector
from hingeline.operators.merging import get_latest_per_key
from hingeline.schemas import ALL, CONFIG_COLUMNS, DEFAULT_ITERATIONS, DEFAULT_THRESHOLD

METADATA_SCHEMA = "struct<numFeatures bigint, numClasses double>"
MODEL_NAME_PATTERN = r"(?s)\Amodel_(.*)_(0|-?[1-9][0-9]*)_(0|-?[1-9][0-9]*)\z"


def filter_valid_models(models: DataFrame, width: int) -> DataFrame:
    """Return the models that have `width` weights and only finite parameters."""
    is_valid = (
        is_valid_vector("weights", width)
        & is_finite("intercept")
        & is_finite("threshold")
    )
    return models.where(is_valid).select(
        "model_id", *CONFIG_COLUMNS, "weights", "intercept", "threshold"
    )


def get_earliest_models(
    models: DataFrame, keys: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Return the model with the lowest id per key, since a saved model is never replaced."""
    return get_latest_per_key(models, keys, [bitwise_not("model_id")])


def class_models(
    models: DataFrame,
    width: int,
    threshold: int = DEFAULT_THRESHOLD,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return each class's valid one-vs-rest model for the given threshold and iteration limit."""
    candidates = filter_valid_models(models, width).where(
        (col("class2") == ALL)
        & (col("nb_training_data") == threshold)
        & (col("iteration_model") == iterations)
    )
    return get_earliest_models(candidates)


def validate_models(models: DataFrame) -> DataFrame:
    """Add each saved model's `status`: `imported`, or the first reason it was rejected.

    The reasons are `bad_numbers`, `bad_metadata`, `width_mismatch` and `duplicate`.
    """
    meta = col("meta")
    has_finite_params = (
        all_finite("weights") & is_finite("intercept") & is_finite("threshold")
    )
    rejection_reason = (
        when(~has_finite_params, "bad_numbers")
        .when(
            meta.numFeatures.isNull() | ~meta.numClasses.eqNullSafe(2), "bad_metadata"
        )
        .when(meta.numFeatures != array_size("weights"), "width_mismatch")
    )
    validated = models.withColumn(
        "meta", parse_strict_json(col("meta_json"), METADATA_SCHEMA)
    )
    validated = validated.withColumn("fault", rejection_reason)
    valid_id = when(isnull("fault"), col("model_id"))
    first_ids = validated.groupBy(*CONFIG_COLUMNS).agg(
        F.min(valid_id).alias("first_id")
    )
    dedup_status = when(col("model_id") == col("first_id"), "imported").otherwise(
        "duplicate"
    )
    status = coalesce("fault", dedup_status).alias("status")
    return validated.join(first_ids, list(CONFIG_COLUMNS)).select(
        *models.columns, status
    )


def look_up_models(configs: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Add `model_id`, `needs_training` and `name_clash` to configs that have a `forced` column.

    `name_clash` warns that a tool which looks up models by name could load another config's model.
    """
    model_ids = (
        filter_valid_models(models, width)
        .groupBy(*CONFIG_COLUMNS)
        .agg(F.min("model_id").alias("model_id"))
    )
    config = struct(*CONFIG_COLUMNS)
    configs_by_name = models.groupBy(model_name().alias("model_name")).agg(
        F.min(config).alias("first_bearer"), F.max(config).alias("last_bearer")
    )
    has_name_collision = (col("first_bearer") != config) | (
        col("last_bearer") != config
    )
    return (
        configs.withColumn("model_name", model_name())
        .join(model_ids, list(CONFIG_COLUMNS), "left")
        .join(configs_by_name, "model_name", "left")
        .select(
            *configs.columns,
            "model_id",
            (isnull("model_id") | col("forced")).alias("needs_training"),
            has_name_collision.eqNullSafe(True).alias("name_clash"),
        )
    )


def with_parsed_configs(models: DataFrame, classes: DataFrame) -> DataFrame:
    """Add `n_readings`, the number of valid parses of `model_name`, and the config if unambiguous.

    Each `_` in the name is tried as the end of class1 and checked against the known `class_name`s.
    """
    class_pair, threshold, limit = (
        regexp_extract("model_name", MODEL_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    parts = split(class_pair, "_")
    split_index = col("cut")
    model_names = models.select("model_name").distinct()
    candidates = (
        model_names.where(size(parts) > 1)
        .withColumn("cut", explode(sequence(lit(1), size(parts) - 1)))
        .select(
            "model_name",
            array_join(F.slice(parts, lit(1), split_index), "_"),
            array_join(F.slice(parts, split_index + 1, size(parts)), "_"),
            threshold.try_cast("int"),
            limit.try_cast("int"),
        )
        .toDF("model_name", *CONFIG_COLUMNS)
        .dropna()
    )
    known_classes = classes.select("class_name").distinct()
    valid_configs = (
        candidates.join(known_classes.toDF("class1"), "class1", "semi")
        .join(known_classes, col("class2") == col("class_name"), "left")
        .where(isnotnull("class_name") | (col("class2") == ALL))
    )
    unique_config = when(count("*") == 1, F.max(struct(*CONFIG_COLUMNS))).alias(
        "config"
    )
    configs_by_name = valid_configs.groupBy("model_name").agg(
        count("*").alias("n_readings"), unique_config
    )
    return models.join(configs_by_name, "model_name", "left").select(
        *models.columns, zeroifnull("n_readings").alias("n_readings"), "config.*"
    )
