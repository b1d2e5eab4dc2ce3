"""Alternative solvers for a single classifier: cheaper mini-batch SGD and high-accuracy Newton.

Both take labelled training samples and minimise the objective of `svm.train`:
penalty / 2 * |w|^2 plus the mean of max(0, 1 - z * (w . x)).
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hingeline.functions.matrices import invert_symmetric
from hingeline.operators.blocks import Blocks, packed
from hingeline.operators.samples import random_shard
from hingeline.operators.svm import PENALTY

SHARDS = 100
MAX_NEWTON_STEPS = 500
# Line search multipliers for the Newton step, from 2 down to about 1e-6, evaluated in one pass.
STEP_SIZES = 2.0 ** np.arange(1, -20, -0.5)


class Solution(NamedTuple):
    """Trained weights, the number of training samples and the objective value, if computed."""

    weights: np.ndarray
    n_train: int
    objective: float | None = None


def train_minibatch(
    train_df: DataFrame,
    width: int,
    steps: int,
    batch_fraction: float = 0.1,
    penalty: float = PENALTY,
    seed: int = 0,
) -> Solution:
    """Train with subgradient descent, sampling a new mini-batch at each step.

    Samples are sharded by a hash of `sample_id`, and each step selects whole shards. This avoids
    unpacking the other shards and makes sampling independent of partitioning and retries.
    The returned weights are averaged over the last 20% of steps to reduce sampling noise.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(width)
    avg_weights = np.zeros(width)
    averaging_steps = math.ceil(steps / 5)
    with packed(
        train_df, width, random_shard("sample_id", SHARDS, seed), _signed_label()
    ) as blocks:
        n_train = _sum_margin_violators(blocks, weights)[0]
        for step in range(1, steps + 1 if n_train else 0):
            shards = rng.choice(
                SHARDS, max(1, round(batch_fraction * SHARDS)), replace=False
            )
            count, violator_sum = _sum_margin_violators(
                blocks.of_groups(shards), weights
            )
            learning_rate = 1 / np.sqrt(step)
            weights = weights * (
                1 - penalty * learning_rate
            ) + learning_rate * violator_sum / max(count, 1)
            if step > steps - averaging_steps:
                avg_weights += weights / averaging_steps
    return Solution(avg_weights, n_train)


def train_to_optimum(
    train_df: DataFrame, width: int, max_gap: float, penalty: float = PENALTY
) -> Solution:
    """Train until the objective is guaranteed to be within `max_gap` of the optimum.

    Runs Newton's method on a smoothed hinge loss with a shrinking smoothing width. The smoothed
    slopes are dual feasible, so their dual objective is a lower bound on the optimum and the
    duality gap can be computed exactly. Each pass returns a width x width matrix, and convergence
    usually takes a few dozen passes.
    """
    weights, smoothing = np.zeros(width), 1.0
    with packed(train_df, width, lit(0), _signed_label()) as blocks:
        for _ in range(MAX_NEWTON_STEPS):
            count, (hinge_loss, mean_slope, smoothing_gap), neg_loss_grad, hessian = (
                _compute_loss_stats(blocks, weights, smoothing)
            )
            if not count:
                return Solution(weights, 0)
            objective = penalty / 2 * weights @ weights + hinge_loss
            if (
                objective - (mean_slope - neg_loss_grad @ neg_loss_grad / (2 * penalty))
                <= max_gap
            ):
                return Solution(weights, count, float(objective))
            gradient = penalty * weights - neg_loss_grad
            if smoothing_gap > gradient @ gradient / (2 * penalty):
                smoothing /= 3
                continue
            newton_step = (
                -invert_symmetric(hessian + penalty * np.eye(width)) @ gradient
            )
            candidates = weights + STEP_SIZES[:, None] * newton_step
            losses = _smoothed_losses(blocks, candidates, smoothing) / count
            weights = candidates[
                np.argmin(losses + penalty / 2 * np.vecdot(candidates, candidates))
            ]
    raise RuntimeError(f"the gap stayed above {max_gap} for {MAX_NEWTON_STEPS} steps")


def _signed_label() -> Column:
    return 2 * col("label") - 1


def _sum_margin_violators(
    blocks: Blocks, weights: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the total vector count and the signed sum of the vectors that violate the margin."""

    def accumulate(acc, _, z, vectors):
        acc[0] += len(z)
        acc[1:] += (z * (z * (vectors @ weights) < 1)) @ vectors

    sums = blocks.total(accumulate, (blocks.width + 1,))
    return int(sums[0]), sums[1:]


def _smoothed_slopes(residuals: np.ndarray, smoothing: float) -> np.ndarray:
    return np.clip(residuals / smoothing + 0.5, 0, 1)


def _compute_loss_stats(blocks: Blocks, weights: np.ndarray, smoothing: float) -> tuple:
    """Return `(count, loss_stats, neg_loss_grad, hessian)` at the given weights.

    `loss_stats` holds the hinge loss, the smoothed slope and the duality gap due to smoothing. The
    negative gradient and Hessian are those of the smoothed loss. All but the count are means.
    """
    width = blocks.width

    def accumulate(acc, _, z, vectors):
        residuals = 1 - z * (vectors @ weights)
        hinge_loss = np.maximum(residuals, 0).sum()
        slopes = _smoothed_slopes(residuals, smoothing)
        near_margin = vectors[(slopes > 0) & (slopes < 1)]
        acc[:4] += len(z), hinge_loss, slopes.sum(), hinge_loss - slopes @ residuals
        acc[4 : 4 + width] += (slopes * z) @ vectors
        acc[4 + width :] += (near_margin.T @ near_margin).ravel()

    sums = blocks.total(accumulate, (4 + width + width * width,))
    loss_stats, neg_loss_grad, hessian = np.split(
        sums[1:] / max(sums[0], 1), [3, 3 + width]
    )
    return (
        int(sums[0]),
        loss_stats,
        neg_loss_grad,
        hessian.reshape(width, width) / smoothing,
    )


def _smoothed_losses(
    blocks: Blocks, candidates: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the total smoothed hinge loss for each row of candidate weights."""

    def accumulate(acc, _, z, vectors):
        residuals = 1 - z[:, None] * (vectors @ candidates.T)
        slopes = _smoothed_slopes(residuals, smoothing)
        acc += (slopes * (residuals + smoothing / 2 * (1 - slopes))).sum(axis=0)

    return blocks.total(accumulate, (len(candidates),))
