"""Queries that evaluate every valid saved model on the typed samples."""

from pyspark.sql import DataFrame, SparkSession

from hingeline.operators.calibration import calibrate
from hingeline.operators.curves import compute_roc_auc, tune_thresholds
from hingeline.operators.metrics import (
    compare_model_pairs,
    estimate_errors,
    compute_margin_quantiles,
    get_misclassified,
    find_most_misclassified,
    with_rates,
)
from hingeline.operators.scoring import CONFUSION_COLUMNS, evaluate, score
from hingeline.plans.models import write_predictions
from hingeline.queries.inputs import WIDTH, read_models, read_samples
from hingeline.runtime import new_scratch_path


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    return read_samples(spark, data_dir), read_models(spark, data_dir), WIDTH


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's predictions on its test samples, and read them back."""
    samples, models, width = _read_inputs(spark, data_dir)
    return write_predictions(samples, models, new_scratch_path(spark, "scoring"), width)


def misclassified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that each model misclassifies."""
    sample_columns = ("sample_id", "image_path", "class_name")
    misclassified = get_misclassified(
        score(*_read_inputs(spark, data_dir), sample_columns=sample_columns)
    )
    return misclassified.select("model_id", *sample_columns, "margin", "mistake")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion counts and error, with a constant-prediction baseline error."""
    return with_rates(evaluate(*_read_inputs(spark, data_dir))).select(
        "model_id",
        *CONFUSION_COLUMNS,
        "error",
        "baseline_error",
        "class1_recall",
        "class1_precision"
    )


def roc_auc_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, which is insensitive to class imbalance."""
    return compute_roc_auc(*_read_inputs(spark, data_dir))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's decision threshold on its training set, and report the test set gain."""
    return tune_thresholds(*_read_inputs(spark, data_dir))


def hardest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 images per class that are misclassified by the most models."""
    return find_most_misclassified(*_read_inputs(spark, data_dir), places=20)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models of the same class pair on the samples that neither was trained on."""
    return compare_model_pairs(*_read_inputs(spark, data_dir))


def margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model's test margins per label."""
    return compute_margin_quantiles(score(*_read_inputs(spark, data_dir)))


def sampled_error_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's test error from a random 10% of its test samples."""
    return estimate_errors(*_read_inputs(spark, data_dir), share=0.1)


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps each model's margin to a probability, and report its Brier score."""
    return calibrate(*_read_inputs(spark, data_dir))
