"""Multiclass prediction from binary classifiers: one-vs-rest ranking and one-vs-one voting.

Each task scores its own vectors against one slice of models at a time, which avoids a shuffle.
`identity` lists the columns to pass through; they need not form a unique key.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hingeline.functions.matrices import dot_products, iter_feature_matrices
from hingeline.operators.scoring import (
    MODEL_PARAM_COLUMNS,
    extend_schema,
    get_model_arrays,
    rows_per_batch,
)
from hingeline.runtime import map_batches
from hingeline.schemas import CLASS_PAIR_COLUMNS
from hingeline.sources.slices import SlicedTable


def rank_classes(
    vectors: DataFrame,
    models: DataFrame,
    width: int,
    identity: Sequence[str],
    places: int = 1,
) -> DataFrame:
    """Return the top `places` classes for each vector, given a one-vs-rest model per class.

    A class's `score` is its model's threshold minus the margin, so it is at least 0 where the
    model itself would predict the class. Ties are broken by ascending class name. `probability`
    is the softmax of the scores, and is a true probability only if they are log-likelihoods.
    """
    model_slices = SlicedTable(
        models.select("class1", *MODEL_PARAM_COLUMNS), width, order=["class1"]
    )

    def predict(matrix: np.ndarray) -> tuple[np.ndarray, list]:
        top_scores = np.full((len(matrix), places), -np.inf)
        top_classes = np.full((len(matrix), places), None)
        log_sum_exp = np.full(len(matrix), -np.inf)
        for model_batch in model_slices:
            classes = model_batch["class1"].to_numpy(zero_copy_only=False)
            for rows, scores in _iter_score_batches(model_batch, matrix):
                log_sum_exp[rows] = np.logaddexp(
                    log_sum_exp[rows], np.logaddexp.reduce(scores, axis=1)
                )
                # Put the current top classes first so that the stable sort prefers them on ties.
                candidate_scores = np.hstack([top_scores[rows], scores])
                candidate_classes = np.hstack(
                    [top_classes[rows], np.broadcast_to(classes, scores.shape)]
                )
                top_indices = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :places
                ]
                top_scores[rows] = np.take_along_axis(
                    candidate_scores, top_indices, axis=1
                )
                top_classes[rows] = np.take_along_axis(
                    candidate_classes, top_indices, axis=1
                )
        row_indices, ranks = non_null = np.nonzero(np.not_equal(top_classes, None))
        predictions = [
            (ranks + 1).astype(np.int32),
            pa.array(top_classes[non_null], pa.string()),
            top_scores[non_null],
        ]
        return row_indices, [
            *predictions,
            np.exp(top_scores[non_null] - log_sum_exp[row_indices]),
        ]

    prediction_ddl = (
        "place int, predicted_class string, score double, probability double"
    )
    return _map_predictions(vectors, width, identity, predict, prediction_ddl)


def vote(
    vectors: DataFrame, models: DataFrame, width: int, identity: Sequence[str]
) -> DataFrame:
    """Return each vector's `predicted_class` and its `votes`, given one-vs-one models.

    Every model votes on every vector. Ties are broken by ascending class name.
    """
    model_slices = SlicedTable(
        models.select(*CLASS_PAIR_COLUMNS, *MODEL_PARAM_COLUMNS), width
    )

    def predict(matrix: np.ndarray) -> tuple[np.ndarray, list]:
        class_to_index = {}
        vote_counts = np.zeros((len(matrix), 0), np.int32)
        for model_batch in model_slices:
            class1_indices, class2_indices = (
                np.array(
                    [
                        class_to_index.setdefault(name, len(class_to_index))
                        for name in model_batch[column].to_pylist()
                    ]
                )
                for column in CLASS_PAIR_COLUMNS
            )
            vote_counts = np.pad(
                vote_counts, ((0, 0), (0, len(class_to_index) - vote_counts.shape[1]))
            )
            for rows, scores in _iter_score_batches(model_batch, matrix):
                votes = np.where(scores < 0, class2_indices, class1_indices)
                bin_indices = (
                    np.arange(len(scores))[:, None] * len(class_to_index) + votes
                ).ravel()
                batch_counts = np.bincount(
                    bin_indices, minlength=len(scores) * len(class_to_index)
                )
                vote_counts[rows] += batch_counts.reshape(len(scores), -1)
        if not class_to_index:
            return np.arange(0), [pa.array([], pa.string()), vote_counts.ravel()]
        class_names = sorted(class_to_index)
        top_indices = vote_counts[
            :, [class_to_index[name] for name in class_names]
        ].argmax(axis=1)
        return np.arange(len(matrix)), [
            pa.array(class_names).take(top_indices),
            vote_counts.max(axis=1),
        ]

    return _map_predictions(
        vectors, width, identity, predict, "predicted_class string, votes int"
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count samples per actual and predicted class, also as a fraction of the actual class."""
    counts = predictions.groupBy("class_name", "predicted_class").agg(
        count("*").alias("n_samples")
    )
    class_size = F.sum("n_samples").over(Window.partitionBy("class_name"))
    return counts.withColumn("class_share", col("n_samples") / class_size)


def _iter_score_batches(
    models: pa.RecordBatch, matrix: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of the matrix with each model's scores (threshold minus margin) for them."""
    weights, intercepts, thresholds = get_model_arrays(models)
    for start in range(0, len(matrix), rows_per_batch(weights)):
        rows = slice(start, start + rows_per_batch(weights))
        yield rows, thresholds - (dot_products(matrix[rows], weights) + intercepts)


def _map_predictions(
    vectors: DataFrame,
    width: int,
    identity: Sequence[str],
    predict: Callable,
    prediction_ddl: str,
) -> DataFrame:
    """Apply `predict(matrix)`, which returns input row indices and the `prediction_ddl` columns."""
    schema = extend_schema(vectors.select(*identity), prediction_ddl)
    column_names = schema.names

    def predict_batches(batches):
        for batch, matrix in iter_feature_matrices(batches, width):
            row_indices, predictions = predict(matrix)
            yield pa.record_batch(
                [batch[name].take(row_indices) for name in identity] + predictions,
                column_names,
            )

    return map_batches(vectors.select(*identity, "features"), predict_batches, schema)
