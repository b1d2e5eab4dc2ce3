"""Queries that run a streaming job over a stored table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from hingeline.operators.samples import filter_labelled_rows
from hingeline.plans.features import summed
from hingeline.queries.images import LABEL_COLUMNS, feature_checksums
from hingeline.queries.inputs import (
    CLASS1,
    CLASS2,
    WIDTH,
    read_class_models,
    read_models,
    read_network,
)
from hingeline.runtime import new_scratch_path
from hingeline.schemas import REPORT_KEY
from hingeline.streaming import features, models, runs
from hingeline.streaming.batches import stream_table

NUM_BATCHES = 3
NUM_TRAINING_BATCHES = 5


def stream_extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from a stream of images with exactly-once semantics."""
    images_df = stream_table(spark, data_dir, "image_files", NUM_BATCHES)
    output_dir = _folder(spark)
    features.start_extraction(
        images_df, read_network(spark, data_dir), output_dir
    ).awaitTermination()
    return (
        features.extracted_features(spark, output_dir)
        .read()
        .select(*LABEL_COLUMNS, *feature_checksums())
    )


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid line of each feature file as files arrive or are rewritten."""
    files_df = stream_table(spark, data_dir, "feature_files", NUM_BATCHES)
    output_dir = _folder(spark)
    features.start_feature_upsert(files_df, output_dir, WIDTH).awaitTermination()
    latest_df = features.delivered_features(spark, output_dir).read(summed)
    return latest_df.select(
        "file_path",
        "file_id",
        "written_at",
        "class_name",
        "sample_index",
        "feature_sum",
    )


def stream_classify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming feature file with the saved one-vs-all models."""
    files_df = stream_table(spark, data_dir, "feature_files", NUM_BATCHES)
    output_dir = _folder(spark)
    class_models_df = read_class_models(spark, data_dir)
    models.start_classification(
        files_df, class_models_df, output_dir, WIDTH
    ).awaitTermination()
    predictions_df = models.classified_files(spark, output_dir).read()
    return predictions_df.select(
        "file_id", "class_name", "predicted_class", "score", "accepted"
    )


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's daily test error from a stream of labelled vectors."""
    vectors_df = stream_table(spark, data_dir, "feature_vectors", NUM_BATCHES)
    output_dir = _folder(spark)
    samples_df = filter_labelled_rows(vectors_df)
    models_df = read_models(spark, data_dir)
    models.start_daily_errors(
        samples_df, models_df, output_dir, WIDTH
    ).awaitTermination()
    return models.daily_errors(spark, output_dir).read()


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model for the two main classes incrementally, without revisiting past batches."""
    vectors_df = stream_table(spark, data_dir, "feature_vectors", NUM_TRAINING_BATCHES)
    samples_df = filter_labelled_rows(vectors_df)
    output_dir = _folder(spark)
    models.start_online_training(
        samples_df, output_dir, WIDTH, CLASS1, CLASS2
    ).awaitTermination()
    return (
        models.online_model(spark, output_dir).read().select("dim", "weight", "n_train")
    )


def stream_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the deduplicated report as result files arrive."""
    files_df = stream_table(spark, data_dir, "result_files", NUM_BATCHES)
    output_dir = _folder(spark)
    runs.start_report(files_df, output_dir).awaitTermination()
    report_df = runs.live_report(spark, output_dir).read()
    return report_df.select(
        *REPORT_KEY,
        "training_duration",
        "prediction_duration",
        "source_file",
        "n_records"
    )


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track run status from phase events to show which runs finished and which need a restart."""
    marks_df = stream_table(spark, data_dir, "run_marks", NUM_BATCHES)
    output_dir = _folder(spark)
    runs.start_run_status(marks_df, output_dir).awaitTermination()
    status_df = runs.run_status(spark, output_dir).read()
    return status_df.select(
        "run_id", "status", "n_marks", "last_mark_at", "total_duration"
    )


def _folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
