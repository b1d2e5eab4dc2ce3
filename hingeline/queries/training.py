"""Model training queries: weights, convergence, hyperparameters and alternative solvers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from hingeline.functions.vectors import norm
from hingeline.operators.configs import (
    build_config_grid,
    one_vs_all_configs,
    expand_configs,
)
from hingeline.operators.metrics import with_balanced_error
from hingeline.operators.samples import training_set
from hingeline.operators.scoring import CONFUSION_COLUMNS, evaluate
from hingeline.operators.solvers import Solution, train_minibatch, train_to_optimum
from hingeline.operators.svm import has_both_labels, train, has_training_samples
from hingeline.plans.models import continue_training, init_model_store
from hingeline.plans.studies import (
    compare_pca_widths,
    cross_validate,
    search_hyperparameters,
    trace_convergence,
)
from hingeline.queries.inputs import CLASS1, CLASS2, WIDTH, read_models, read_samples
from hingeline.runtime import create_local_df, new_scratch_path
from hingeline.schemas import DEFAULT_THRESHOLD
from hingeline.sources.catalog import read_table
from hingeline.sources.models import ModelStore


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model for the two main classes, then reload it and return its weights."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    model_df = train(
        read_samples(spark, data_dir), build_config_grid(spark, CLASS1, CLASS2), WIDTH
    )
    store.add(model_df.where(has_training_samples()))
    return store.read().select(
        posexplode("weights").alias("dim", "weight"), "steps_run"
    )


def svm_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace per-step convergence for the two main classes to help choose an iteration limit."""
    return trace_convergence(
        read_samples(spark, data_dir), WIDTH, CLASS1, CLASS2, max_steps=150
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three iteration limits using five-fold cross-validation."""
    folds_df = cross_validate(
        read_samples(spark, data_dir), WIDTH, CLASS1, CLASS2, [10, 25, 50]
    )
    return folds_df.select(
        "fold", "iteration_model", "n_train", "n_test", "n_wrong", "error"
    )


def svm_continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each saved model ten more steps on current samples; report error before and after."""
    store_dir = new_scratch_path(spark, "continued")
    init_model_store(read_table(spark, data_dir, "saved_models"), store_dir, WIDTH)
    samples_df = read_samples(spark, data_dir)
    models_df = read_models(spark, data_dir)
    return continue_training(samples_df, models_df, store_dir, WIDTH, steps=10).select(
        "model_id",
        "n_train",
        "error_before",
        "error_after",
        norm("weights").alias("weight_norm"),
    )


def svm_penalty_step_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 3x3 grid search over penalty and step size for the main class's one-vs-all model."""
    results_df = search_hyperparameters(
        read_samples(spark, data_dir),
        WIDTH,
        build_config_grid(spark, CLASS1, iterations=25),
        penalty=[0.001, 0.01, 0.1],
        step_size=[0.01, 0.1, 1.0],
    )
    weight_norm = norm("weights").alias("weight_norm")
    return results_df.select(
        "penalty", "step_size", "steps_run", weight_norm, "n_wrong", "error"
    )


def svm_balanced_one_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate one-vs-all models with balanced class weights to detect rare classes."""
    samples_df = read_samples(spark, data_dir)
    configs_df = one_vs_all_configs(samples_df, DEFAULT_THRESHOLD, iterations=25)
    models_df = train(
        samples_df, expand_configs(configs_df, balanced=[True], tolerance=[0.0]), WIDTH
    )
    valid_models_df = models_df.where(has_both_labels())
    results_df = with_balanced_error(
        evaluate(samples_df, valid_models_df, WIDTH, ("class1",))
    )
    return results_df.select("class1", *CONFUSION_COLUMNS, "balanced_error")


def _build_weights_df(spark: SparkSession, solution: Solution) -> DataFrame:
    weights = enumerate(solution.weights if solution.n_train else [])
    rows = [
        solution._asdict() | {"dim": dim, "weight": weight} for dim, weight in weights
    ]
    return create_local_df(
        spark, rows, "dim int, weight double, objective double, n_train bigint"
    )


def svm_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main class's one-vs-all model for 100 steps, each on a random 10% mini-batch."""
    training_data = training_set(read_samples(spark, data_dir), CLASS1)
    return _build_weights_df(
        spark, train_minibatch(training_data, WIDTH, steps=100)
    ).drop("objective")


def svm_to_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main class's one-vs-all model to within 0.003 of the optimal objective."""
    training_data = training_set(read_samples(spark, data_dir), CLASS1)
    return _build_weights_df(
        spark, train_to_optimum(training_data, WIDTH, max_gap=0.003)
    )


def reduced_width_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test error for the two main classes using 16, 32 and 64 principal components."""
    samples_df = read_samples(spark, data_dir)
    return compare_pca_widths(
        samples_df, WIDTH, CLASS1, CLASS2, [16, 32, 64], iterations=25
    ).select(
        col("leading_features").alias("width"),
        "variance_kept",
        "n_test",
        "n_wrong",
        "error",
    )
