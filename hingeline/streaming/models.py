"""Streaming inference, model monitoring and online training."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from hingeline.operators.multiclass import rank_classes
from hingeline.operators.samples import training_set
from hingeline.operators.scoring import (
    confusion_total,
    n_wrong,
    partial_confusion_counts,
)
from hingeline.operators.svm import train
from hingeline.runtime import checkpoint_df, create_local_df
from hingeline.schemas import ALL, CONFIG_COLUMNS, CONFIG_SCHEMA, DEFAULT_THRESHOLD
from hingeline.sources.tables import KeyedTable, AtomicTable
from hingeline.sources.workspace import Workspace
from hingeline.streaming.batches import start_foreach_batch
from hingeline.streaming.features import start_feature_line_stream

CLASSIFIED = "classified_files"
DAILY_ERRORS = "daily_errors"
ONLINE_MODEL = "online_model"
ONLINE_STATE_SCHEMA = "dim int, weight double, n_train bigint"


def classified_files(spark: SparkSession, folder: str) -> AtomicTable:
    """Return the predictions table that `start_classification` appends to."""
    return Workspace(spark, folder).table(CLASSIFIED)


def start_classification(
    files_df: DataFrame,
    models_df: DataFrame,
    folder: str,
    width: int,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Classify each incoming feature file using a one-vs-rest model per class.

    A prediction is `accepted` if the top-scoring model also predicts the positive class on its own.
    """
    table = classified_files(files_df.sparkSession, folder)
    models_df = checkpoint_df(models_df)

    def write_batch(lines_df: DataFrame, label: str) -> None:
        id_columns = [name for name in lines_df.columns if name != "features"]
        predictions_df = rank_classes(lines_df, models_df, width, id_columns).drop(
            "place", "probability"
        )
        table.append(predictions_df.withColumn("accepted", col("score") >= 0), label)

    return start_feature_line_stream(
        files_df, folder, width, CLASSIFIED, write_batch, trigger
    )


def _aggregate_daily_errors(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("model_id", "extracted_on").agg(
        F.sum("n_test").alias("n_test"), F.sum("n_wrong").alias("n_wrong")
    )
    return totals_df.withColumn("error", col("n_wrong") / col("n_test"))


def daily_errors(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_daily_errors`: counts and error rate per model and day."""
    return KeyedTable(
        Workspace(spark, folder).table(DAILY_ERRORS), _aggregate_daily_errors
    )


def start_daily_errors(
    samples_df: DataFrame,
    models_df: DataFrame,
    folder: str,
    width: int,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain each model's test error per extraction date, including arbitrarily late samples."""
    workspace = Workspace(samples_df.sparkSession, folder)
    table = daily_errors(workspace.spark, folder)
    dated_df = samples_df.where(isnotnull("extracted_at"))
    extraction_date = col("extracted_at").cast("date")
    counts_df = partial_confusion_counts(
        dated_df, models_df, width, group=extraction_date
    ).withColumns(
        {
            "extracted_on": col("group"),
            "n_test": confusion_total(),
            "n_wrong": n_wrong(),
        }
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(_aggregate_daily_errors(batch_df), label)

    return start_foreach_batch(counts_df, workspace, DAILY_ERRORS, write_batch, trigger)


def online_model(spark: SparkSession, folder: str) -> AtomicTable:
    """Return the model table written by `start_online_training`, with one row per feature."""
    return Workspace(spark, folder).table(ONLINE_MODEL)


def start_online_training(
    samples_df: DataFrame,
    folder: str,
    width: int,
    class1: str,
    class2: str = ALL,
    threshold: int = DEFAULT_THRESHOLD,
    steps_per_batch: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Incrementally train a binary linear classifier without reprocessing earlier batches.

    Each batch runs `steps_per_batch` gradient descent steps from the saved weights. The update is
    weighted by the batch's fraction of all samples seen, so a small or imbalanced batch cannot
    undo earlier training. The only state is one weight per feature and the sample count.
    """
    workspace = Workspace(samples_df.sparkSession, folder)
    table = online_model(workspace.spark, folder)
    if not table.exists():
        table.replace(create_local_df(workspace.spark, [], ONLINE_STATE_SCHEMA))
    config = dict(
        zip(CONFIG_COLUMNS, (class1, class2, threshold, steps_per_batch), strict=True)
    )

    def train_on_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            return
        state_rows = sorted(table.read().collect())
        weights = (
            np.array([row.weight for row in state_rows])
            if state_rows
            else np.zeros(width)
        )
        warm_start = [config | {"start_weights": weights}]
        config_df = create_local_df(
            batch_df.sparkSession,
            warm_start,
            f"{CONFIG_SCHEMA}, start_weights array<double>",
        )
        model = train(batch_df, config_df, width).first()
        if model.n_train:
            n_seen = model.n_train + (state_rows[0].n_train if state_rows else 0)
            weights += (model.weights - weights) * model.n_train / n_seen
            updated_rows = [
                {"dim": i, "weight": w, "n_train": n_seen}
                for i, w in enumerate(weights)
            ]
            table.replace(
                create_local_df(
                    workspace.spark, updated_rows, ONLINE_STATE_SCHEMA
                ).coalesce(1),
                label,
            )

    training_df = training_set(samples_df, class1, class2, threshold)
    projected_df = training_df.select("class_name", "sample_index", "features")
    return start_foreach_batch(
        projected_df, workspace, ONLINE_MODEL, train_on_batch, trigger
    )
