"""Multiclass classification queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hingeline.operators.configs import one_vs_all_configs, one_vs_one_configs
from hingeline.operators.multiclass import confusion_matrix, rank_classes, vote
from hingeline.operators.svm import has_both_labels, has_class1_samples, train
from hingeline.plans.experiments import run_one_vs_rest, run_one_vs_one
from hingeline.plans.models import train_and_save_classifier
from hingeline.queries.inputs import WIDTH, read_class_models, read_samples
from hingeline.runtime import new_scratch_path
from hingeline.schemas import DEFAULT_ITERATIONS, DEFAULT_THRESHOLD, CLASS_PAIR_COLUMNS
from hingeline.sources.catalog import read_table

PAIR_ITERATIONS = 10
SAMPLE_COLUMNS = ("sample_id", "class_name")


def _filter_test_samples(samples: DataFrame) -> DataFrame:
    return samples.where(col("sample_index") > DEFAULT_THRESHOLD)


def every_class_vs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-vs-all per class; `n_predicted` reveals models that never predict their class."""
    results = run_one_vs_rest(
        read_samples(spark, data_dir), new_scratch_path(spark, "classes"), WIDTH
    )
    return results.select(
        "class1",
        (col("class1_right") + col("class1_missed")).alias("n_class1"),
        (col("class1_right") + col("false_alarms")).alias("n_predicted"),
        "n_wrong",
        "error",
    )


def all_class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-vs-one experiment for every class pair to find easily confused classes."""
    samples = read_samples(spark, data_dir)
    output_dir = new_scratch_path(spark, "pairs")
    results = run_one_vs_one(samples, output_dir, WIDTH, iterations=PAIR_ITERATIONS)
    return results.select(*CLASS_PAIR_COLUMNS, "n_train", "n_test", "n_wrong", "error")


def multiclass_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-vs-all model per class and predict each test sample's class."""
    samples = read_samples(spark, data_dir)
    configs = one_vs_all_configs(samples, DEFAULT_THRESHOLD, DEFAULT_ITERATIONS)
    models = train(samples, configs, WIDTH).where(has_class1_samples())
    predictions = rank_classes(
        _filter_test_samples(samples), models, WIDTH, SAMPLE_COLUMNS
    )
    return predictions.select(
        *SAMPLE_COLUMNS, "predicted_class", (0 - col("score")).alias("margin")
    )


def multiclass_pairwise_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test sample's class by voting across all one-vs-one models."""
    samples = read_samples(spark, data_dir)
    configs = one_vs_one_configs(samples, DEFAULT_THRESHOLD, PAIR_ITERATIONS)
    models = train(samples, configs, WIDTH).where(has_both_labels())
    return vote(_filter_test_samples(samples), models, WIDTH, SAMPLE_COLUMNS)


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiclass confusion matrix from the saved one-vs-all models."""
    test_samples = _filter_test_samples(read_samples(spark, data_dir))
    models = read_class_models(spark, data_dir)
    return confusion_matrix(rank_classes(test_samples, models, WIDTH, SAMPLE_COLUMNS))


def top_classes_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three predicted classes for each stored vector, including unlabelled ones."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    models = read_class_models(spark, data_dir)
    return rank_classes(vectors, models, WIDTH, ("sample_id",), places=3).drop(
        "probability"
    )


def multiclass_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a multiclass classifier, then return test predictions with probabilities."""
    samples = read_samples(spark, data_dir)
    train_samples = samples.where(col("sample_index") <= DEFAULT_THRESHOLD)
    classifier = train_and_save_classifier(
        train_samples, new_scratch_path(spark, "classifier"), WIDTH
    )
    predictions = rank_classes(
        _filter_test_samples(samples), classifier, WIDTH, SAMPLE_COLUMNS
    )
    return predictions.select(*SAMPLE_COLUMNS, "predicted_class", "probability")
