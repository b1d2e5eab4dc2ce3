"""Queries on the model store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from hingeline.functions.names import model_name
from hingeline.functions.vectors import norm
from hingeline.operators.models import look_up_models
from hingeline.plans.data_sets import import_model_folders
from hingeline.plans.models import import_models, refresh_models, init_model_store
from hingeline.queries.inputs import WIDTH, read_configs, read_samples
from hingeline.runtime import new_scratch_path
from hingeline.schemas import CONFIG_COLUMNS
from hingeline.sources.catalog import read_table


def model_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved models against their metadata and import the valid ones into a store."""
    saved_models = read_table(spark, data_dir, "saved_models")
    return import_models(saved_models, new_scratch_path(spark, "import")).select(
        "model_id",
        model_name().alias("model_name"),
        "status",
        array_size("weights").alias("n_weights"),
        when(col("status") == "imported", norm("weights")).alias("weight_norm"),
    )


def model_import_from_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import valid model folders from all datasets, parsing each config from the folder name."""
    files = read_table(spark, data_dir, "model_files")
    known_classes = read_table(spark, data_dir, "feature_vectors").select("class_name")
    return import_model_folders(files, known_classes, new_scratch_path(spark, "import"))


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requested configs to saved models, flagging required training and name collisions."""
    saved_models = read_table(spark, data_dir, "saved_models")
    lookup_results = look_up_models(read_configs(spark, data_dir), saved_models, WIDTH)
    return lookup_results.select(
        *CONFIG_COLUMNS, "model_id", "needs_training", "name_clash"
    )


def model_store_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forced configs on the typed samples and upsert their models into the store."""
    store_dir = new_scratch_path(spark, "refresh")
    init_model_store(read_table(spark, data_dir, "saved_models"), store_dir, WIDTH)
    forced_configs = read_configs(spark, data_dir).where("forced")
    return refresh_models(
        read_samples(spark, data_dir), forced_configs, store_dir, WIDTH
    ).select(
        *CONFIG_COLUMNS,
        "action",
        norm("weights").alias("weight_norm"),
        "intercept",
        "threshold"
    )
