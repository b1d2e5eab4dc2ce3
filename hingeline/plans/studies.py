"""Hyperparameter studies: iteration count, regularization penalty and number of features.

Each study is a table of configs that `train` fits in shared passes, followed by one scoring pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hingeline.functions.vectors import dot
from hingeline.operators.configs import build_config_grid, expand_configs
from hingeline.operators.moments import fit_pca, project
from hingeline.operators.samples import select_classes
from hingeline.operators.scoring import (
    evaluate,
    confusion_total,
    n_wrong,
    partial_confusion_counts,
)
from hingeline.operators.splits import BOTH
from hingeline.operators.svm import PENALTY, train, has_training_samples
from hingeline.runtime import create_local_df
from hingeline.schemas import CONFIG_COLUMNS, CONFIG_SCHEMA, DEFAULT_THRESHOLD


def cross_validate(
    samples: DataFrame,
    width: int,
    class1: str,
    class2: str,
    iterations: Sequence[int],
    n_folds: int = 5,
) -> DataFrame:
    """Return the validation error per iteration limit and fold, assigning folds by sample index."""
    base_configs = build_config_grid(
        samples.sparkSession, class1, class2, iterations=iterations
    )
    configs = expand_configs(
        base_configs.drop("nb_training_data"), n_folds=[n_folds], fold=range(n_folds)
    )
    fold_metrics = evaluate(
        samples, train(samples, configs, width), width, ("fold", "iteration_model")
    )
    return fold_metrics.withColumns(
        {c: when(has_training_samples(), col(c)) for c in ("n_wrong", "error")}
    )


def search_hyperparameters(
    samples: DataFrame, width: int, configs: DataFrame, **param_grid: Sequence
) -> DataFrame:
    """Train and evaluate configs for each combination of hyperparameters, such as `penalty`."""
    models = train(samples, expand_configs(configs, **param_grid), width).where(
        has_training_samples()
    )
    return evaluate(samples, models, width, (*CONFIG_COLUMNS, *param_grid))


def trace_convergence(
    samples: DataFrame,
    width: int,
    class1: str,
    class2: str,
    max_steps: int,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the objective, weight change, and training and test errors after each training step.

    The weights after step t equal those of the model with iteration limit t, so the trace is
    computed as a sweep over all limits, scored in a single pass at the end.
    """
    configs = build_config_grid(
        samples.sparkSession, class1, class2, threshold, range(1, max_steps + 1)
    )
    step_models = (
        train(samples, configs, width)
        .where(col("steps_run") == col("iteration_model"))
        .withColumnRenamed("steps_run", "step")
    )
    is_training = col("is_training")

    def mean_per_sample(metric: Column, in_split: Column) -> Column:
        return F.sum(when(in_split, metric)) / F.sum(when(in_split, confusion_total()))

    losses = (
        partial_confusion_counts(samples, step_models, width, ("step",), BOTH)
        .groupBy("step")
        .agg(
            mean_per_sample(col("hinge_loss"), is_training).alias("hinge"),
            mean_per_sample(n_wrong(), is_training).alias("train_error"),
            mean_per_sample(n_wrong(), ~is_training).alias("test_error"),
        )
    )
    objective = PENALTY / 2 * dot("weights", "weights") + col("hinge")
    return step_models.join(losses, "step").select(
        "step", objective.alias("objective"), "movement", "train_error", "test_error"
    )


def compare_pca_widths(
    samples: DataFrame,
    width: int,
    class1: str,
    class2: str,
    reduced_widths: Sequence[int],
    iterations: int,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit PCA on the training samples of all classes, and run the experiment at each reduced width.

    The samples are projected once, to the largest width, and each config uses its
    `leading_features`. A width is skipped unless it is less than the number of training samples.
    """
    pca = fit_pca(samples.where(col("sample_index") <= threshold), width)
    components = pca.directions[: max(reduced_widths)]
    projected_samples = project(
        select_classes(samples, class1, class2), components, pca.mean
    )
    config = dict(zip(CONFIG_COLUMNS, (class1, class2, threshold, iterations)))
    configs = create_local_df(
        samples.sparkSession,
        [
            config
            | {
                "leading_features": n_components,
                "variance_kept": pca.variance_kept(n_components),
            }
            for n_components in reduced_widths
            if pca.count > n_components
        ],
        f"{CONFIG_SCHEMA}, leading_features int, variance_kept double",
    )
    models = train(projected_samples, configs, len(components)).where(
        has_training_samples()
    )
    return evaluate(projected_samples, models, len(components), ("leading_features",))
