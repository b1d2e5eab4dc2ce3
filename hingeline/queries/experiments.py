"""Queries for single experiments, sweeps, experiment requests and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from hingeline.functions.names import model_name
from hingeline.functions.vectors import is_valid_vector
from hingeline.operators.configs import build_config_grid
from hingeline.operators.samples import index_within_class
from hingeline.plans.chain import run_pipeline
from hingeline.plans.data_sets import run_data_sets
from hingeline.plans.experiments import (
    resume_sweep,
    retrain_forced,
    train_and_evaluate_configs,
    run_experiment,
    run_requests,
    run_sweep,
)
from hingeline.plans.features import ingest_features
from hingeline.plans.models import init_model_store
from hingeline.plans.reports import init_run_table
from hingeline.queries.inputs import CLASS1, CLASS2, WIDTH, read_configs, read_network
from hingeline.runtime import new_scratch_path
from hingeline.schemas import ALL, CONFIG_COLUMNS, FULL_WIDTH, CLASS_PAIR_COLUMNS
from hingeline.sources.catalog import read_table

METRIC_COLUMNS = ("n_train", "n_test", "n_wrong", "error")
SWEEP_THRESHOLDS = range(10, 200, 10)
ONE_VS_ALL_LIMITS = [10, 20, 30]
EMBEDDING_WIDTH = 64


def _run_single_experiment(
    spark: SparkSession, data_dir: str, class2: str, width: int
) -> DataFrame:
    files = read_table(spark, data_dir, "feature_files")
    output_dir = new_scratch_path(spark, "experiment")
    result = run_experiment(spark, output_dir, CLASS1, class2, width=width, files=files)
    return result.select(*CONFIG_COLUMNS, *METRIC_COLUMNS, "weight_norm")


def experiment_one_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default one-vs-all experiment for `CLASS1` on the feature files."""
    return _run_single_experiment(spark, data_dir, ALL, WIDTH)


def experiment_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the one-vs-one experiment for `CLASS1` and `CLASS2`."""
    return _run_single_experiment(spark, data_dir, CLASS2, WIDTH)


def experiment_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `CLASS1` vs `CLASS2` on the feature lines with 4096-dimensional vectors."""
    return _run_single_experiment(spark, data_dir, CLASS2, FULL_WIDTH)


def experiment_from_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feature files once, then run `CLASS1` vs `CLASS2` from the typed table only."""
    output_dir = new_scratch_path(spark, "experiment")
    ingested = ingest_features(
        read_table(spark, data_dir, "feature_files"), output_dir, WIDTH
    )
    result = run_experiment(
        spark, output_dir, CLASS1, CLASS2, width=WIDTH, files=ingested
    )
    return result.select(*CONFIG_COLUMNS, *METRIC_COLUMNS, "weight_norm")


def experiment_per_data_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-vs-one and one-vs-all per dataset, reusing its saved models or training new ones."""
    feature_files, model_files = (
        read_table(spark, data_dir, name) for name in ("feature_files", "model_files")
    )
    output_dir = new_scratch_path(spark, "data-sets")
    results = run_data_sets(
        spark,
        feature_files,
        model_files,
        output_dir,
        CLASS1,
        [CLASS2, ALL],
        width=WIDTH,
    )
    return results.select(
        "data_set", *CLASS_PAIR_COLUMNS, "model_source", *METRIC_COLUMNS, "weight_norm"
    )


def _run_threshold_sweep(
    spark: SparkSession, data_dir: str, class2: str, iteration_limits: list[int]
) -> DataFrame:
    files = read_table(spark, data_dir, "feature_files")
    output_dir = new_scratch_path(spark, "sweep")
    return run_sweep(
        spark,
        output_dir,
        CLASS1,
        class2,
        SWEEP_THRESHOLDS,
        iteration_limits,
        width=WIDTH,
        files=files,
    )


def sweep_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-one learning curve over 19 split thresholds and 3 iteration limits."""
    return _run_threshold_sweep(spark, data_dir, CLASS2, [10, 25, 50]).select(
        *CONFIG_COLUMNS, *METRIC_COLUMNS
    )


def sweep_one_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-all learning curve for `CLASS1`."""
    return _run_threshold_sweep(spark, data_dir, ALL, ONE_VS_ALL_LIMITS).select(
        *CONFIG_COLUMNS, *METRIC_COLUMNS
    )


def sweep_point_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report durations per one-vs-all grid point, to compare error rate against runtime."""
    return _run_threshold_sweep(spark, data_dir, ALL, ONE_VS_ALL_LIMITS).select(
        *CONFIG_COLUMNS,
        "steps_run",
        "error",
        "training_duration",
        "prediction_duration",
        "total_duration",
        col("batch_seconds").alias("sweep_seconds"),
    )


def sweep_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a sweep, running only the grid points missing from the run history."""
    output_dir = new_scratch_path(spark, "sweep")
    init_run_table(read_table(spark, data_dir, "run_history"), output_dir)
    files = read_table(spark, data_dir, "feature_files")
    results = resume_sweep(
        spark,
        output_dir,
        CLASS1,
        CLASS2,
        range(25, 200, 25),
        [10, 25],
        width=WIDTH,
        files=files,
    )
    return results.select(*CONFIG_COLUMNS, "origin", "error")


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct requested configs with their model names."""
    return read_configs(spark, data_dir).withColumn("model_name", model_name())


def _run_on_requests(job, spark: SparkSession, data_dir: str) -> DataFrame:
    output_dir = new_scratch_path(spark, "requests")
    init_model_store(read_table(spark, data_dir, "saved_models"), output_dir, WIDTH)
    requests = read_table(spark, data_dir, "experiment_requests")
    return job(
        requests,
        output_dir,
        width=WIDTH,
        files=read_table(spark, data_dir, "feature_files"),
    )


def experiment_reuse_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each requested config, reusing any saved model unless retraining is forced."""
    results = _run_on_requests(run_requests, spark, data_dir)
    return results.select(
        *CONFIG_COLUMNS, "model_source", "newly_saved", "n_test", "n_wrong", "error"
    )


def experiment_forced_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forced configs and compare each error rate with that of the saved model."""
    return _run_on_requests(retrain_forced, spark, data_dir).select(
        *CONFIG_COLUMNS,
        "n_test",
        col("error").alias("fresh_error"),
        "saved_model_id",
        "saved_error",
    )


def experiment_shared_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run experiments on 64-dimensional embeddings with numeric labels and no sample index."""
    split_threshold, iterations = 25, 10
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(isnotnull("label") & is_valid_vector("embedding", EMBEDDING_WIDTH))
        .select("vec_id", col("label").cast("string"), "embedding")
        .toDF("vec_id", "class_name", "features")
    )
    samples = index_within_class(vectors, "vec_id")
    configs = build_config_grid(spark, "0", ["1", ALL], split_threshold, iterations)
    return train_and_evaluate_configs(samples, configs, EMBEDDING_WIDTH).select(
        *CLASS_PAIR_COLUMNS, *METRIC_COLUMNS
    )


def images_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract image features, sweep six configs, and write the result files and final report."""
    images = read_table(spark, data_dir, "image_files")
    network = read_network(spark, data_dir)
    output_dir = new_scratch_path(spark, "chain")
    return run_pipeline(
        spark, images, network, output_dir, CLASS1, [CLASS2, ALL], [50, 100, 150], 25
    )
