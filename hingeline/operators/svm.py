"""Train linear support vector classifiers for a table of configs.

Training uses full-batch subgradient descent on the hinge loss with an L2 penalty, without
intercept or scaling, and reproduces the weights of MLlib's `SVMWithSGD` at its defaults. With
z = -1 for class1 and 1 otherwise, and r = step_size / sqrt(t), the update at step t is

    w = w * (1 - penalty * r) + r * S / N

where S sums z * x over the training vectors with z * (w . x) < 1, and N is the training set size.

Each step makes one pass over the cached samples for all configs. Configs that differ only in their
step limit share one optimisation run, and each takes the weights reached at its own limit.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hingeline.operators.blocks import MIN_PARTITIONS, Blocks, LocalBlocks, packed
from hingeline.operators.splits import (
    SPLIT_COLUMNS,
    TRAIN,
    Splits,
    class_group,
    build_sample_filter,
)
from hingeline.runtime import solve_in_batches
from hingeline.schemas import LINEAR_MODEL_SCHEMA

PENALTY = 0.01
# Defaults for optional config columns, used when a column is missing or null.
DEFAULT_SETTINGS = {
    "penalty": PENALTY,
    "step_size": 1.0,
    "tolerance": 0.001,
    "balanced": False,
    "start_weights": None,
    "start_step": 0,
    "leading_features": None,
}
TRAINED_MODEL_SCHEMA = (
    f"{LINEAR_MODEL_SCHEMA}, n_train bigint, n_train_class1 bigint, "
    "steps_run int, movement double, step_seconds double"
)


def train(
    samples: DataFrame,
    configs: DataFrame,
    width: int,
    min_partitions: int = MIN_PARTITIONS,
) -> DataFrame:
    """Add a model to each config, trained for at most `iteration_model` steps.

    Also adds `n_train`, `n_train_class1`, `steps_run`, `movement` (the norm of the last update)
    and `step_seconds` (training time, with each pass split evenly among its active configs).
    A config without training samples keeps its initial weights.

    Optional config columns control training for that row:

    - `penalty`, `step_size`: see the update rule in the module docstring.
    - `tolerance`: stop early after any step but the first whose update norm is less than this
      fraction of max(|w|, 1). Zero disables early stopping.
    - `balanced`: apply class weights so that both labels contribute equally.
    - `start_weights`, `start_step`: warm-start from a model already trained for that many steps.
    - `leading_features`: use only the first n features; the other weights stay 0.
    - `n_folds`, `fold`: train on all but one fold of the indices, instead of up to a threshold.
    """

    def fit_batch(config_batch: list[dict]) -> list[dict]:
        with training_blocks(
            samples, Splits(config_batch), width, min_partitions
        ) as blocks:
            return fit(config_batch, blocks)

    return solve_in_batches(configs, width, fit_batch, TRAINED_MODEL_SCHEMA)


def fit(configs: list[dict], blocks: Blocks | LocalBlocks) -> list[dict]:
    """Fit each config on samples grouped by class and return the columns that `train` adds."""
    unique_configs, config_to_run = _deduplicate_configs(configs)
    max_steps = np.array([config["iteration_model"] for config in configs])
    return _run_gradient_descent(
        _BatchedGradientDescent(blocks, Splits(unique_configs), unique_configs),
        config_to_run,
        max_steps,
    )


def has_training_samples() -> Column:
    """Return whether a config had any training samples."""
    return col("n_train") > 0


def has_class1_samples() -> Column:
    """Return whether a config had any class1 training samples."""
    return col("n_train_class1") > 0


def has_both_labels() -> Column:
    """Return whether a config had training samples of both labels."""
    return has_class1_samples() & (col("n_train_class1") < col("n_train"))


@contextmanager
def training_blocks(
    samples: DataFrame, splits: Splits, width: int, min_partitions: int = MIN_PARTITIONS
) -> Iterator[Blocks]:
    """Yield the training samples of all configs as blocks, grouped by class and tagged by index."""
    train_df = samples.where(build_sample_filter(splits, TRAIN))
    index = col("sample_index")
    with packed(train_df, width, class_group(splits), index, min_partitions) as blocks:
        yield blocks


def _deduplicate_configs(configs: list[dict]) -> tuple[list[dict], np.ndarray]:
    """Return the distinct configs, ignoring step limits, and each input's index into that list."""
    run_by_key = {}
    unique_configs = []
    config_to_run = []
    for config in configs:
        provided_names = [
            name
            for name in (*DEFAULT_SETTINGS, *SPLIT_COLUMNS)
            if config.get(name) is not None
        ]
        settings = DEFAULT_SETTINGS | {name: config[name] for name in provided_names}
        key = tuple(tuple(v) if isinstance(v, list) else v for v in settings.values())
        if key not in run_by_key:
            run_by_key[key] = len(unique_configs)
            unique_configs.append(settings)
        config_to_run.append(run_by_key[key])
    return unique_configs, np.array(config_to_run)


class _BatchedGradientDescent:
    """Multiple gradient descent runs updated together. Each array has one row per run."""

    def __init__(self, blocks: Blocks, splits: Splits, settings: list[dict]):
        width = blocks.width
        self.blocks, self.splits = blocks, splits
        self.penalty, self.step_size, self.tolerance, self.start_step, balanced = (
            np.array([config[name] for config in settings])
            for name in ("penalty", "step_size", "tolerance", "start_step", "balanced")
        )
        self.weights = np.array(
            [config["start_weights"] or [0.0] * width for config in settings]
        )
        n_features = np.array(
            [config["leading_features"] or width for config in settings]
        )
        self.used_features = np.arange(width) < n_features[:, None]
        label_counts = _count_samples_by_label(blocks, splits, len(settings))
        self.n_train = label_counts.sum(axis=1)
        self.n_class1 = label_counts[:, 0]
        balanced_weights = self.n_train[:, None] / (2 * np.maximum(label_counts, 1))
        self.side_weights = np.where(balanced[:, None], balanced_weights, 1.0)

    def advance(
        self, step: int, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the active runs by one step and return the update norms and convergence flags."""
        neg_loss_grad = _sum_margin_violators(
            self.blocks, self.splits, self.weights, is_active, self.side_weights
        )
        neg_loss_grad = (
            neg_loss_grad * self.used_features / np.maximum(self.n_train, 1)[:, None]
        )
        learning_rate = (is_active * self.step_size / np.sqrt(self.start_step + step))[
            :, None
        ]
        prev_weights = self.weights
        self.weights = (
            prev_weights * (1 - self.penalty[:, None] * learning_rate)
            + learning_rate * neg_loss_grad
        )
        update_norms = np.linalg.norm(self.weights - prev_weights, axis=1)
        stop_thresholds = self.tolerance * np.maximum(
            np.linalg.norm(self.weights, axis=1), 1
        )
        return update_norms, (update_norms < stop_thresholds) & (step > 1)


def _run_gradient_descent(
    solver: _BatchedGradientDescent, config_to_run: np.ndarray, max_steps: np.ndarray
) -> list[dict]:
    """Iterate until each config has reached its step limit or its run has converged."""
    weights = solver.weights[config_to_run]
    steps_run, (last_update_norms, seconds) = np.zeros(len(max_steps), int), np.zeros(
        (2, len(max_steps))
    )
    unfinished = (max_steps > 0) & (solver.n_train[config_to_run] > 0)
    step = 0
    while unfinished.any():
        step += 1
        start_time = time.perf_counter()
        run_indices = config_to_run[unfinished]
        is_active = np.bincount(run_indices, minlength=len(solver.weights)) > 0
        update_norms, converged = solver.advance(step, is_active)
        weights[unfinished] = solver.weights[run_indices]
        steps_run[unfinished], last_update_norms[unfinished] = (
            step,
            update_norms[run_indices],
        )
        seconds[unfinished] += (time.perf_counter() - start_time) / len(run_indices)
        unfinished &= (max_steps > step) & ~converged[config_to_run]
    return [
        {
            "weights": weights[config_idx],
            "intercept": 0.0,
            "threshold": 0.0,
            "n_train": int(solver.n_train[run_idx]),
            "n_train_class1": int(solver.n_class1[run_idx]),
            "steps_run": int(steps_run[config_idx]),
            "movement": last_update_norms[config_idx],
            "step_seconds": seconds[config_idx],
        }
        for config_idx, run_idx in enumerate(config_to_run)
    ]


def _count_samples_by_label(blocks: Blocks, splits: Splits, n_runs: int) -> np.ndarray:
    """Count the training samples with label 0 (class1) and label 1 for each run."""

    def accumulate(acc, class_name, indices, _):
        signed_labels = splits.sides(class_name)
        run_indices = np.flatnonzero(signed_labels)
        acc[run_indices, (signed_labels[run_indices] > 0).astype(int)] += splits.trains(
            indices, run_indices
        ).sum(axis=0)

    return blocks.total(accumulate, (n_runs, 2))


def _sum_margin_violators(
    blocks: Blocks,
    splits: Splits,
    weights: np.ndarray,
    is_active: np.ndarray,
    class_weights: np.ndarray,
) -> np.ndarray:
    """Compute S per active run: the weighted, signed sum of margin-violating training vectors."""

    def accumulate(acc, class_name, indices, vectors):
        signed_labels = splits.sides(class_name) * is_active
        run_indices = np.flatnonzero(signed_labels)
        z = signed_labels[run_indices]
        violates_margin = ((vectors @ weights[run_indices].T) * z < 1) & splits.trains(
            indices, run_indices
        )
        factor = z * class_weights[run_indices, (z > 0).astype(int)]
        acc[run_indices] += (violates_margin * factor).T @ vectors

    return blocks.total(accumulate, weights.shape)
