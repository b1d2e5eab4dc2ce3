"""Score samples with a table of linear models and compute error metrics.

A model's margin for a sample is weights . features + intercept. It predicts 1 if the margin
exceeds its threshold, and 0 (class1) otherwise.

Samples are never shuffled, regardless of the number of models: each task scores its partition
against one slice of models at a time and reduces the predictions locally before returning.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide
from pyspark.sql.types import StructType

from hingeline.functions.matrices import (
    as_matrix,
    dot_products,
    group_row_indices,
    iter_feature_matrices,
)
from hingeline.operators.splits import (
    BOTH,
    SPLIT_COLUMNS,
    TEST,
    TRAIN,
    Splits,
    build_sample_filter,
)
from hingeline.runtime import collect_if_small, map_batches
from hingeline.sources.slices import SlicedTable

MODEL_KEY = ("model_id",)
MODEL_PARAM_COLUMNS = ("weights", "intercept", "threshold")
SCORES_SCHEMA = "is_training boolean, label double, margin double, prediction double"
# Indexed by 2 * label + prediction.
CONFUSION_COLUMNS = ("class1_right", "class1_missed", "false_alarms", "other_right")
# Maximum number of margins a task computes at once, regardless of the number of models.
MARGINS_PER_BATCH = 1 << 18


class Predictions(NamedTuple):
    """Parallel arrays with one entry per (sample, model) pair.

    `rows` indexes into the sample batch and `models` indexes into the model slice.
    """

    rows: np.ndarray
    models: np.ndarray
    training: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    predictions: np.ndarray


# Each model slice paired with its predictions for one batch of samples.
ScoredSlices = Iterator[tuple[pa.RecordBatch, Iterator[Predictions]]]


def reduce_predictions(
    samples: DataFrame,
    models: DataFrame,
    width: int,
    reducer: Callable[[pa.RecordBatch, ScoredSlices], Iterator[list]],
    schema: StructType,
    model_columns: Sequence[str] = (),
    sample_columns: Sequence[str] = (),
    part: str = TEST,
    order: Sequence[str] = (),
) -> DataFrame:
    """Score each batch of samples and reduce the predictions with `reducer`.

    `reducer(batch, scored_slices)` yields lists of columns that match `schema`. Each model scores
    its own samples in `part`: `test`, `train` or `both`. Batches include `sample_columns`, slices
    include `model_columns`, and models are sorted by `order`.
    """
    split_columns = [name for name in SPLIT_COLUMNS if name in models.columns]
    models = models.select(
        *dict.fromkeys([*model_columns, *split_columns, *MODEL_PARAM_COLUMNS])
    )
    slices = SlicedTable(models, width, order)
    output_names = schema.names
    if slices.rows is not None:
        configs = slices.rows.select(split_columns).to_pylist()
    else:
        configs = collect_if_small(models.select(split_columns).distinct())
    sample_filter = (
        build_sample_filter(Splits(configs), part)
        if configs
        else _within_thresholds(models, part)
    )

    def reduce_batches(batches):
        for batch, vectors in iter_feature_matrices(batches, width):
            scored_slices = (
                (
                    model_slice,
                    _score_samples(model_slice, split_columns, batch, vectors, part),
                )
                for model_slice in slices
            )
            for columns in reducer(batch, scored_slices):
                yield pa.record_batch(columns, output_names)

    input_columns = dict.fromkeys(
        [*sample_columns, "class_name", "sample_index", "features"]
    )
    return map_batches(
        samples.where(sample_filter).select(*input_columns), reduce_batches, schema
    )


def _within_thresholds(models: DataFrame, part: str) -> Column:
    """Build a filter on `sample_index` only, used when there are too many splits to collect."""
    if part == BOTH or "fold" in models.columns:
        return lit(True)
    min_threshold, max_threshold = models.agg(
        F.min("nb_training_data"), F.max("nb_training_data")
    ).first()
    return (
        col("sample_index") <= max_threshold
        if part == TRAIN
        else col("sample_index") > min_threshold
    )


def _score_samples(
    models: pa.RecordBatch,
    split_columns: list[str],
    samples: pa.RecordBatch,
    vectors: np.ndarray,
    part: str,
) -> Iterator[Predictions]:
    """Score the samples of each class against only the models that use that class."""
    splits = Splits(models.select(split_columns).to_pylist())
    weights, intercepts, thresholds = get_model_arrays(models)
    indices = samples["sample_index"].to_numpy()
    class_names = samples["class_name"]
    groups = pc.if_else(
        pc.is_in(class_names, pa.array(list(splits.codes))), class_names, None
    )
    for class_name, rows in group_row_indices(groups, rows_per_batch(weights)):
        signed_labels = splits.sides(class_name)
        active_models = np.flatnonzero(signed_labels)
        is_training = splits.trains(indices[rows], active_models)
        in_split = (is_training == (part == TRAIN)) | (part == BOTH)
        row_idx, active_idx = np.nonzero(in_split)
        model_idx = active_models[active_idx]
        margins = (
            dot_products(vectors[rows], weights[active_models])[in_split]
            + intercepts[model_idx]
        )
        predictions = margins > thresholds[model_idx]
        yield Predictions(
            rows[row_idx],
            model_idx,
            is_training[in_split],
            signed_labels[model_idx] > 0,
            margins,
            predictions,
        )


def get_model_arrays(
    models: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weights, intercepts and thresholds of a slice, with one row per model."""
    return as_matrix(models["weights"]), *(
        models[name].to_numpy() for name in MODEL_PARAM_COLUMNS[1:]
    )


def rows_per_batch(weights: np.ndarray) -> int:
    """Return the number of vectors to multiply by this weight matrix per batch."""
    return max(1, MARGINS_PER_BATCH // max(weights.shape))


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of `df` with the fields in `extra_ddl` appended."""
    return StructType(df.schema.fields + StructType.fromDDL(extra_ddl).fields)


def score(
    samples: DataFrame,
    models: DataFrame,
    width: int,
    model_columns: Sequence[str] = MODEL_KEY,
    sample_columns: Sequence[str] = (),
    part: str = TEST,
) -> DataFrame:
    """Return one scored row per model and each of its samples in `part`: `test`, `train` or `both`.

    The output contains `model_columns` and `sample_columns`, followed by `is_training`, `label`,
    `margin` and `prediction`.
    """

    def emit_scores(
        batch: pa.RecordBatch, scored_slices: ScoredSlices
    ) -> Iterator[list]:
        for model_slice, prediction_chunks in scored_slices:
            for (
                rows,
                model_idx,
                is_training,
                labels,
                margins,
                predictions,
            ) in prediction_chunks:
                columns = [model_slice[name].take(model_idx) for name in model_columns]
                columns += [batch[name].take(rows) for name in sample_columns]
                yield [
                    *columns,
                    is_training,
                    labels.astype(float),
                    margins,
                    predictions.astype(float),
                ]

    fields = [*models.select(*model_columns).schema]
    schema = StructType(
        fields + extend_schema(samples.select(*sample_columns), SCORES_SCHEMA).fields
    )
    return reduce_predictions(
        samples, models, width, emit_scores, schema, model_columns, sample_columns, part
    )


def partial_confusion_counts(
    samples: DataFrame,
    models: DataFrame,
    width: int,
    key: Sequence[str] = MODEL_KEY,
    part: str = TEST,
    group: Column | int = 0,
) -> DataFrame:
    """Compute per-batch confusion counts and total `hinge_loss` for the caller to aggregate.

    Each batch produces one row per model, split (`is_training`) and value of `group`, a
    low-cardinality expression on the samples, such as their date.
    """

    def count_batch(
        batch: pa.RecordBatch, scored_slices: ScoredSlices
    ) -> Iterator[list]:
        groups = batch["group"].dictionary_encode(null_encoding="encode")
        group_codes = groups.indices.to_numpy()
        for model_slice, prediction_chunks in scored_slices:
            shape = (len(model_slice), len(groups.dictionary), 2)
            counts = np.zeros((*shape, len(CONFUSION_COLUMNS)), np.int64)
            losses = np.zeros(shape)
            for (
                rows,
                model_idx,
                is_training,
                labels,
                margins,
                predictions,
            ) in prediction_chunks:
                flat_idx = np.ravel_multi_index(
                    (model_idx, group_codes[rows], is_training), shape
                )
                np.add.at(counts.ravel(), 4 * flat_idx + 2 * labels + predictions, 1)
                np.add.at(
                    losses.ravel(),
                    flat_idx,
                    np.maximum(1 - (2 * labels - 1) * margins, 0),
                )
            model_idx, group_idx, is_training = nonempty_idx = np.nonzero(
                counts.any(axis=-1)
            )
            columns = [
                *(model_slice[name].take(model_idx) for name in key),
                groups.dictionary.take(group_idx),
            ]
            yield [
                *columns,
                is_training.astype(bool),
                *counts[nonempty_idx].T,
                losses[nonempty_idx],
            ]

    grouped = samples.withColumn("group", lit(group))
    counts_ddl = ", ".join(
        ["is_training boolean", *(f"{name} bigint" for name in CONFUSION_COLUMNS)]
    )
    fields = extend_schema(
        grouped.select("group"), f"{counts_ddl}, hinge_loss double"
    ).fields
    schema = StructType(models.select(*key).schema.fields + fields)
    return reduce_predictions(
        grouped, models, width, count_batch, schema, key, ["group"], part
    )


def aggregate_per_model(
    samples: DataFrame,
    models: DataFrame,
    width: int,
    metric_fn: Callable[[pa.RecordBatch, Predictions], list[np.ndarray]],
    metric_names: Sequence[str],
    model_columns: Sequence[str] = (),
    part: str = TEST,
) -> DataFrame:
    """Compute the `sum`, `mean`, `min` and `max` of each metric for every `model_id` with samples.

    `metric_fn(model_slice, predictions)` returns one array per metric name and may read the
    slice's `model_columns`.
    """

    def aggregate_batch(
        _: pa.RecordBatch, scored_slices: ScoredSlices
    ) -> Iterator[list]:
        for model_slice, prediction_chunks in scored_slices:
            counts = np.zeros(len(model_slice), np.int64)
            stats = np.tile(
                [[0.0], [np.inf], [-np.inf]], (len(metric_names), 1, len(model_slice))
            )
            for chunk in prediction_chunks:
                np.add.at(counts, chunk.models, 1)
                for metric_stats, values in zip(
                    stats, metric_fn(model_slice, chunk), strict=True
                ):
                    for acc, ufunc in zip(
                        metric_stats, (np.add, np.minimum, np.maximum)
                    ):
                        ufunc.at(acc, chunk.models, values.astype(float))
            nonempty_idx = np.flatnonzero(counts)
            yield [
                model_slice["model_id"].take(nonempty_idx),
                counts[nonempty_idx],
                *np.vstack(stats)[:, nonempty_idx],
            ]

    def build_summary(name: str) -> Column:
        total = F.sum(f"{name}_sum")
        minimum = F.min(f"{name}_min")
        maximum = F.max(f"{name}_max")
        fields = {
            "sum": total,
            "mean": total / F.sum("n"),
            "min": minimum,
            "max": maximum,
        }
        return struct(*(value.alias(field) for field, value in fields.items())).alias(
            name
        )

    stats_ddl = ", ".join(
        f"{name}_{stat} double"
        for name in metric_names
        for stat in ("sum", "min", "max")
    )
    schema = extend_schema(models.select("model_id"), f"n bigint, {stats_ddl}")
    columns = ("model_id", *model_columns)
    partial_stats = reduce_predictions(
        samples, models, width, aggregate_batch, schema, columns, part=part
    )
    return partial_stats.groupBy("model_id").agg(*map(build_summary, metric_names))


def is_misclassified() -> Column:
    """Return whether a scored row is misclassified."""
    return col("label") != col("prediction")


def n_wrong() -> Column:
    """Return the number of misclassified samples in a row of confusion counts."""
    return col("class1_missed") + col("false_alarms")


def confusion_total() -> Column:
    """Return the total number of samples in a row of confusion counts."""
    return n_wrong() + col("class1_right") + col("other_right")


def evaluate(
    samples: DataFrame, models: DataFrame, width: int, key: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Add the four confusion counts, `n_test`, `n_wrong` and `error` to each model.

    Models must be unique by `key`. `error` is null if there are no test samples. The counts are
    included because a model that never predicts a rare class still has a low error rate.
    """
    sums = (F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
    counts = (
        partial_confusion_counts(samples, models, width, key).groupBy(*key).agg(*sums)
    )
    error_rate = try_divide(n_wrong(), confusion_total())
    return (
        models.join(counts, list(key), "left")
        .fillna(0, list(CONFUSION_COLUMNS))
        .withColumns(
            {"n_test": confusion_total(), "n_wrong": n_wrong(), "error": error_rate}
        )
    )
