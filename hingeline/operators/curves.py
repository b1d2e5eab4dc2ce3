"""Exact metrics that require sorted margins per model: ROC AUC and the optimal threshold.

A window partitioned by model would sort all of its samples in one task. Instead, margins are
range-partitioned evenly in one shuffle, and each task reduces its partition to a few *segments*
of consecutive margins per model. Only the segments are then sorted per model.

A segment stores its `lowest` margin, its label counts, `in_order` (the number of concordant
pairs, where class1 has the lower margin, with ties counting half), and the `best_threshold` that
minimises `excess`, the cumulative count of other labels minus that of class1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, try_divide
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hingeline.functions.matrices import coalesce_batches, group_row_indices
from hingeline.operators.scoring import Predictions, aggregate_per_model, score
from hingeline.operators.splits import TEST, TRAIN
from hingeline.runtime import checkpoint_df

SEGMENT_SCHEMA = (
    "model_id bigint, lowest double, n_class1 bigint, n_other bigint, "
    "in_order double, excess bigint, best_threshold double"
)
MARGINS_PER_WALK = 4_000_000


def compute_roc_auc(samples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Compute each model's test ROC AUC: the fraction of opposite-label pairs ranked correctly.

    Ties count half. Pairs are counted without being materialised.
    """
    n_class1 = col("n_class1")
    n_other = col("n_other")
    cross_segment_pairs = n_other.cast("double") * _sum_preceding_segments(n_class1)
    totals = (
        _compute_margin_segments(samples, models, width, TEST)
        .withColumn("in_order", col("in_order") + cross_segment_pairs)
        .groupBy("model_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_class1", "n_other", "in_order")))
    )
    auc = try_divide("in_order", n_class1.cast("double") * n_other).alias("auc")
    auc_df = models.join(totals, "model_id", "left").select(
        "model_id", n_class1, n_other, auc
    )
    return auc_df.fillna(0, ["n_class1", "n_other"])


def find_best_thresholds(
    samples: DataFrame, models: DataFrame, width: int
) -> DataFrame:
    """Find each model's smallest training margin that minimises errors when used as a threshold.

    Errors are other-label samples at or below the threshold, and class1 samples above it.
    """
    preceding_excess = _sum_preceding_segments(col("n_other") - col("n_class1"))
    best = F.min(struct("excess", "best_threshold"))
    return (
        _compute_margin_segments(samples, models, width, TRAIN)
        .withColumn("excess", col("excess") + preceding_excess)
        .groupBy("model_id")
        .agg(
            best["best_threshold"].alias("best_threshold"),
            (best["excess"] + F.sum("n_class1")).alias("train_wrong"),
        )
    )


def tune_thresholds(samples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Tune each model's threshold on training samples and report test error before and after."""
    thresholds = find_best_thresholds(samples, models, width)
    tuned = checkpoint_df(models.join(thresholds, "model_id"))

    def compute_errors(params: pa.RecordBatch, scored: Predictions) -> list[np.ndarray]:
        tuned_predictions = (
            scored.margins > params["best_threshold"].to_numpy()[scored.models]
        )
        return [scored.predictions != scored.labels, tuned_predictions != scored.labels]

    metric_names = ("error_before", "error_after")
    errors = aggregate_per_model(
        samples, tuned, width, compute_errors, metric_names, ["best_threshold"]
    ).select("model_id", *(col(f"{name}.mean").alias(name) for name in metric_names))
    return tuned.select(thresholds.columns).join(errors, "model_id", "left")


def _compute_margin_segments(
    samples: DataFrame, models: DataFrame, width: int, part: str
) -> DataFrame:
    """Compute each model's margin segments on the split given by `part`.

    Including the sample id in the partition key spreads a heavily duplicated margin over several
    partitions. Each task therefore emits its first and last margins separately, and their
    partial counts are merged here.
    """
    scores = score(samples, models, width, sample_columns=("sample_id",), part=part)
    # Range partitioning samples its input in an extra pass, so checkpoint to avoid scoring twice.
    sorted_scores = (
        checkpoint_df(scores.select("model_id", "sample_id", "margin", "label"))
        .repartitionByRange("margin", "sample_id")
        .select("model_id", "margin", "label")
        .sortWithinPartitions("margin")
    )
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(batches):
        for batch in coalesce_batches(batches, MARGINS_PER_WALK):
            margins, labels = batch["margin"].to_numpy(), batch["label"].to_numpy()
            segments = [
                (model_id, *segment)
                for model_id, rows in group_row_indices(batch["model_id"], len(batch))
                for segment in _summarise_margins(margins[rows], labels[rows])
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*segments)], arrow_schema
            )

    n_class1 = F.sum("n_class1")
    n_other = F.sum("n_other")
    partials = sorted_scores.mapInArrow(summarise_partition, schema).groupBy(
        "model_id", "lowest"
    )
    return partials.agg(
        n_class1.alias("n_class1"),
        n_other.alias("n_other"),
        coalesce(F.max("in_order"), n_class1 / 2 * n_other).alias("in_order"),
        coalesce(F.max("excess"), n_other - n_class1).alias("excess"),
        coalesce(F.max("best_threshold"), "lowest").alias("best_threshold"),
    )


def _summarise_margins(margins: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
    """Yield label counts for the first and last sorted margins, and the segment between them."""
    starts = np.flatnonzero(np.append(True, margins[1:] != margins[:-1]))
    other = np.add.reduceat(labels.astype(np.int64), starts)
    class1 = np.diff(starts, append=len(margins)) - other
    distinct = margins[starts]
    for boundary in {0, len(distinct) - 1}:
        yield distinct[boundary], class1[boundary], other[boundary], None, None, None
    if len(distinct) > 2:
        distinct = distinct[1:-1]
        class1 = class1[1:-1]
        other = other[1:-1]
        n_concordant = other @ (np.cumsum(class1) - class1 / 2)
        excess = np.cumsum(other - class1)
        best = excess.argmin()
        yield distinct[0], class1.sum(), other.sum(), n_concordant, excess[
            best
        ], distinct[best]


def _sum_preceding_segments(count: Column) -> Column:
    window = Window.partitionBy("model_id").orderBy("lowest")
    return F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, 0)) - count
