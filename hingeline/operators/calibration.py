"""Probability calibration of each model's margins using Platt scaling (Platt, 1999).

The probability of label 1 is 1 / (1 + exp(-(slope * margin + shift))). Sigmoids are fitted by
Newton's method with step halving, and each pass over the samples updates every model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hingeline.operators.blocks import Blocks
from hingeline.operators.scoring import Predictions, aggregate_per_model
from hingeline.operators.splits import TRAIN, Splits
from hingeline.operators.svm import training_blocks
from hingeline.runtime import solve_in_batches

MAX_PASSES = 200
# Stop after a Newton step whose predicted improvement is below this fraction of the loss.
CONVERGENCE_TOLERANCE = 1e-11


def calibrate(samples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Fit a sigmoid per model and return its `slope`, `shift` and test Brier score.

    Models are skipped unless their training samples have both labels and two distinct margins.
    """

    def get_labels_and_margins(_, scored: Predictions) -> list[np.ndarray]:
        return [~scored.labels, scored.labels, scored.margins]

    def compute_squared_errors(
        params: pa.RecordBatch, scored: Predictions
    ) -> list[np.ndarray]:
        slope, shift = (
            params[name].to_numpy()[scored.models] for name in ("slope", "shift")
        )
        probability = (1 + np.tanh((slope * scored.margins + shift) / 2)) / 2
        return [(probability - scored.labels) ** 2]

    metric_names = ("class1", "other", "margin")
    train_stats = (
        aggregate_per_model(
            samples, models, width, get_labels_and_margins, metric_names, part=TRAIN
        )
        .select(
            "model_id",
            col("class1.sum").cast("bigint").alias("n_class1"),
            col("other.sum").cast("bigint").alias("n_other"),
            col("margin.mean").alias("centre"),
            (col("margin.max") - col("margin.min")).alias("spread"),
        )
        .where((col("n_class1") > 0) & (col("n_other") > 0) & (col("spread") > 0))
    )

    def fit_batch(model_batch: list[dict]) -> list[dict]:
        splits = Splits(model_batch)
        with training_blocks(samples, splits, width) as blocks:
            return _fit_sigmoids(blocks, splits, model_batch)

    fitted = solve_in_batches(
        models.join(train_stats, "model_id"),
        width,
        fit_batch,
        "slope double, shift double",
    )
    errors = aggregate_per_model(
        samples, fitted, width, compute_squared_errors, ["brier"], ("slope", "shift")
    )
    brier_scores = errors.select("model_id", col("brier.mean").alias("test_brier"))
    sigmoids = fitted.select("model_id", "n_class1", "n_other", "slope", "shift")
    return sigmoids.join(brier_scores, "model_id", "left")


def _fit_sigmoids(blocks: Blocks, splits: Splits, models: list[dict]) -> list[dict]:
    """Fit a sigmoid per model, centring and scaling the margins to avoid ill-conditioning."""
    weights, intercepts = (
        np.array([m[name] for m in models]) for name in ("weights", "intercept")
    )
    n_class1, n_other, centre, spread = (
        np.array([model[name] for model in models], float)
        for name in ("n_class1", "n_other", "centre", "spread")
    )
    scaled = (weights / spread[:, None], (intercepts - centre) / spread)
    targets = np.column_stack([1 / (n_class1 + 2), (n_other + 1) / (n_other + 2)])
    best = np.column_stack(
        [np.zeros(len(models)), np.log((n_other + 1) / (n_class1 + 1))]
    )
    best_loss = np.full(len(models), np.inf)
    step = np.zeros_like(best)
    active = np.ones(len(models), bool)
    for _ in range(MAX_PASSES):
        trial = best + step
        sums = _loss_and_derivatives(blocks, splits, *scaled, targets, trial, active)
        improved = active & (sums[:, 0] <= best_loss * (1 + CONVERGENCE_TOLERANCE))
        loss, gradient, hessian = np.split(sums[improved], [1, 3], axis=1)
        newton = -(np.linalg.pinv(hessian.reshape(-1, 2, 2)) @ gradient[:, :, None])[
            :, :, 0
        ]
        step[active & ~improved] /= 2
        best[improved], best_loss[improved], step[improved] = (
            trial[improved],
            loss[:, 0],
            newton,
        )
        active[improved] = (
            -np.vecdot(gradient, newton) > CONVERGENCE_TOLERANCE * loss[:, 0]
        )
        if not active.any():
            slope, shift = (best + step).T
            unscaled_params = zip(slope / spread, shift - slope * centre / spread)
            return [{"slope": a, "shift": b} for a, b in unscaled_params]
    raise RuntimeError(f"calibration did not converge in {MAX_PASSES} passes")


def _loss_and_derivatives(
    blocks: Blocks,
    splits: Splits,
    weights: np.ndarray,
    intercepts: np.ndarray,
    targets: np.ndarray,
    sigmoids: np.ndarray,
    active: np.ndarray,
) -> np.ndarray:
    """Compute each model's cross-entropy loss, gradient (2 values) and Hessian (4 values)."""

    def accumulate(total, class_name, indices, vectors):
        label_signs = splits.sides(class_name) * active
        model_idx = np.flatnonzero(label_signs)
        margin = vectors @ weights[model_idx].T + intercepts[model_idx]
        logit = margin * sigmoids[model_idx, 0] + sigmoids[model_idx, 1]
        target = targets[model_idx, (label_signs[model_idx] > 0).astype(int)]
        softplus = np.maximum(logit, 0) + np.log1p(np.exp(-np.abs(logit)))
        probability = np.exp(logit - softplus)
        residual = probability - target
        variance = probability * (1 - probability)
        cross_term = variance * margin
        terms = [softplus - target * logit, residual * margin, residual]
        terms += [cross_term * margin, cross_term, cross_term, variance]
        total[model_idx] += (
            (np.array(terms) * splits.trains(indices, model_idx)).sum(axis=1).T
        )

    return blocks.total(accumulate, (len(weights), 7))
