"""Per-model and per-sample evaluation metrics, computed from the test scores of saved models."""

from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from hingeline.operators.samples import count_splits, random_shard, filter_valid_samples
from hingeline.operators.scoring import (
    ScoredSlices,
    evaluate,
    extend_schema,
    is_misclassified,
    reduce_predictions,
)
from hingeline.runtime import checkpoint_df
from hingeline.schemas import CLASS_PAIR_COLUMNS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# An approximate quantile has a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
SAMPLING_SHARDS = 1_000_000
AGREEMENT_COLUMNS = ("both_right", "only_a_right", "only_b_right", "both_wrong")


def with_rates(evaluated: DataFrame) -> DataFrame:
    """Add recall and precision for class1, and the majority-class baseline error."""
    true_positives = col("class1_right")
    n_class1 = true_positives + col("class1_missed")
    return evaluated.withColumns(
        {
            "baseline_error": try_divide(
                least(n_class1, col("n_test") - n_class1), "n_test"
            ),
            "class1_recall": try_divide(true_positives, n_class1),
            "class1_precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
        }
    )


def with_balanced_error(evaluated: DataFrame) -> DataFrame:
    """Add the mean of the two labels' error rates, which is 0.5 for any constant prediction."""
    false_negative_rate = try_divide(
        "class1_missed", col("class1_missed") + col("class1_right")
    )
    false_positive_rate = try_divide(
        "false_alarms", col("false_alarms") + col("other_right")
    )
    return evaluated.withColumn(
        "balanced_error", (false_negative_rate + false_positive_rate) / 2
    )


def get_misclassified(scores: DataFrame) -> DataFrame:
    """Return the misclassified rows, each tagged as a `missed` class1 or a `false_alarm`."""
    error_type = when(col("label") == 0, "missed").otherwise("false_alarm")
    return scores.where(is_misclassified()).withColumn("mistake", error_type)


def find_most_misclassified(
    samples: DataFrame, models: DataFrame, width: int, places: int
) -> DataFrame:
    """Return the `places` most often misclassified samples per class, which are likely mislabelled.

    Each task counts errors and ranks its samples locally, so only its top rows are shuffled.
    """
    id_columns = ("class_name", "sample_id")

    def count_errors(batch: pa.RecordBatch, judged: ScoredSlices) -> Iterator[list]:
        n_models, n_wrong = np.zeros((2, len(batch)), np.int64)
        for _, results in judged:
            for result in results:
                np.add.at(n_models, result.rows, 1)
                np.add.at(n_wrong, result.rows[result.labels != result.predictions], 1)
        row_indices = np.flatnonzero(n_wrong)
        yield [
            *batch.select(id_columns).take(row_indices).columns,
            n_models[row_indices],
            n_wrong[row_indices],
        ]

    schema = extend_schema(
        samples.select(*id_columns), "n_models bigint, n_wrong bigint"
    )
    rank_window = Window.partitionBy("class_name").orderBy(desc("n_wrong"), "sample_id")
    return (
        reduce_predictions(
            samples, models, width, count_errors, schema, sample_columns=id_columns
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("class_name", "place", "sample_id", "n_models", "n_wrong")
    )


def compare_model_pairs(samples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Count agreement on shared test samples for each pair of models with the same class pair.

    Each task emits four counts per model pair, so the shuffle does not grow with its sample count.
    """
    left = models.select(*CLASS_PAIR_COLUMNS, col("model_id").alias("model_a"))
    right = models.select(*CLASS_PAIR_COLUMNS, col("model_id").alias("model_b"))
    model_pairs = left.join(right, list(CLASS_PAIR_COLUMNS)).where(
        col("model_a") < col("model_b")
    )
    paired_models = models.join(model_pairs, list(CLASS_PAIR_COLUMNS), "semi")
    id_pairs = model_pairs.drop(*CLASS_PAIR_COLUMNS)
    sort_columns = (*CLASS_PAIR_COLUMNS, "model_id")
    schema = extend_schema(
        id_pairs, ", ".join(f"{name} bigint" for name in AGREEMENT_COLUMNS)
    )
    partial_counts = reduce_predictions(
        samples,
        paired_models,
        width,
        _count_agreement,
        schema,
        sort_columns,
        order=sort_columns,
    )
    counts = partial_counts.groupBy(id_pairs.columns).agg(
        *(F.sum(name).alias(name) for name in AGREEMENT_COLUMNS)
    )
    return id_pairs.join(counts, id_pairs.columns, "left").fillna(
        0, list(AGREEMENT_COLUMNS)
    )


def _count_agreement(batch: pa.RecordBatch, judged: ScoredSlices) -> Iterator[list]:
    def iter_model_outcomes() -> Iterator[tuple]:
        """Yield each model's classes, id and outcomes: 1 if correct, -1 if wrong, 0 if unscored."""
        for model_batch, results in judged:
            outcomes = np.zeros((len(model_batch), len(batch)), np.int8)
            for result in results:
                outcomes[result.models, result.rows] = np.where(
                    result.labels == result.predictions, 1, -1
                )
            yield from zip(
                *(
                    model_batch[name].to_pylist()
                    for name in (*CLASS_PAIR_COLUMNS, "model_id")
                ),
                outcomes,
            )

    for _, group in groupby(iter_model_outcomes(), key=lambda record: record[:2]):
        _, _, model_ids, outcomes = map(np.array, zip(*group))
        masks = [(outcomes == outcome).astype(float) for outcome in (1, -1)]
        a, b = np.triu_indices(len(model_ids), 1)
        counts = [
            (mask_a @ mask_b.T)[a, b] for mask_a, mask_b in product(masks, repeat=2)
        ]
        yield [model_ids[a], model_ids[b], *np.array(counts, np.int64)]


def compute_margin_quantiles(scores: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of the margins per model and label.

    Both labels share a group because Spark falls back to sort-based aggregation once a task
    holds over 128 groups of sketches.
    """

    def summarise_label(label: float):
        margin = when(col("label") == label, col("margin"))
        percentiles = percentile_approx(
            margin, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantile_columns = (
            percentiles[i].alias(name) for i, name in enumerate(QUANTILES)
        )
        return struct(
            lit(label).alias("label"),
            count(margin).alias("n_samples"),
            *quantile_columns,
        )

    summaries = scores.groupBy("model_id").agg(
        array(summarise_label(0.0), summarise_label(1.0)).alias("sides")
    )
    return summaries.select("model_id", inline("sides")).where(col("n_samples") > 0)


def estimate_errors(
    samples: DataFrame, models: DataFrame, width: int, share: float, seed: int = 0
) -> DataFrame:
    """Return each model's exact test set size and its error on a random fraction (`share`) of it.

    The input is scanned once, keeping feature vectors only for the sampled rows.
    """
    is_sampled = (
        random_shard("sample_id", SAMPLING_SHARDS, seed) < share * SAMPLING_SHARDS
    )
    features = when(is_sampled, col("features")).alias("features")
    masked_samples = checkpoint_df(
        filter_valid_samples(samples, width).select(
            "class_name", "sample_index", features
        )
    )
    estimates = evaluate(
        masked_samples.where(isnotnull("features")), models, width
    ).select(
        "model_id",
        col("n_test").alias("n_scored"),
        col("error").alias("error_estimate"),
    )
    n_test = (col("test_class1") + col("test_other")).alias("n_test")
    return (
        count_splits(masked_samples, models)
        .select("model_id", n_test)
        .join(estimates, "model_id")
    )
