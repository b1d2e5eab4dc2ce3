"""Holdout experiments: select, split, train or load, evaluate, and record.

Single experiments, sweeps and request queues are all represented as a DataFrame of configs and
run through `train_and_evaluate_configs`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, isnull, lit, row_number

from hingeline.functions.names import result_file_name
from hingeline.operators.blocks import MIN_PARTITIONS
from hingeline.operators.configs import (
    build_config_grid,
    to_distinct_list,
    one_vs_all_configs,
    one_vs_one_configs,
    normalize_class_pairs,
    requested_configs,
)
from hingeline.operators.outcomes import Stopwatch, build_outcomes, trained_model_source
from hingeline.operators.runs import current_errors
from hingeline.operators.scoring import evaluate
from hingeline.operators.svm import has_both_labels, has_class1_samples, train
from hingeline.plans.features import loaded_samples
from hingeline.plans.models import saved_models
from hingeline.runtime import broadcast_if_small, checkpoint_df
from hingeline.schemas import (
    ALL,
    CONFIG_COLUMNS,
    DEFAULT_ITERATIONS,
    DEFAULT_THRESHOLD,
    DURATION_COLUMNS,
    REPORT_KEY,
)
from hingeline.sources.feature_lines import DEFAULT_PATTERN
from hingeline.sources.files import write_named_files
from hingeline.sources.result_files import to_result_files
from hingeline.sources.workspace import Workspace


def train_and_evaluate_configs(
    samples: DataFrame,
    configs: DataFrame,
    width: int,
    loaded_models: DataFrame | None = None,
    min_partitions: int = MIN_PARTITIONS,
) -> DataFrame:
    """Train a model per config, evaluate them along with any `loaded_models`, and time both phases.

    Returns one *outcome* per config: its model, `model_source` (`trained`, `loaded`, or `none` if
    there was no training data), test counts, `error` and the columns added by `build_outcomes`.
    """
    stopwatch = Stopwatch()
    models = train(samples, configs, width, min_partitions).select(
        "*", trained_model_source()
    )
    if loaded_models is not None:
        loaded_models = loaded_models.withColumn("model_source", lit("loaded"))
        models = models.unionByName(loaded_models, allowMissingColumns=True).select(
            models.columns
        )
    stopwatch.end_training()
    return build_outcomes(evaluate(samples, models, width, CONFIG_COLUMNS), stopwatch)


def reuse_or_train(
    workspace: Workspace,
    samples: DataFrame,
    configs: DataFrame,
    width: int,
    min_partitions: int = MIN_PARTITIONS,
) -> DataFrame:
    """Evaluate each config's saved model, or train a new one if it has none or is `forced`.

    A model is saved, and its outcome marked `newly_saved`, only if the config had no saved model.
    """
    existing_models = saved_models(workspace, configs, width)
    saved_configs = existing_models.select(
        *CONFIG_COLUMNS, lit(True).alias("was_saved")
    )
    flagged_configs = checkpoint_df(
        configs.join(saved_configs, list(CONFIG_COLUMNS), "left")
    )
    is_reusable = isnotnull("was_saved") & ~col("forced")
    loaded_models = existing_models.join(
        flagged_configs.where(is_reusable), list(CONFIG_COLUMNS)
    )
    outcomes = train_and_evaluate_configs(
        samples,
        flagged_configs.where(~is_reusable),
        width,
        loaded_models,
        min_partitions,
    )
    newly_saved = (col("model_source") == "trained") & isnull("was_saved")
    workspace.models.add(outcomes.where(newly_saved))
    return outcomes.withColumn("newly_saved", newly_saved).drop("was_saved")


def record_runs(
    workspace: Workspace, outcomes: DataFrame, label: str | None = None
) -> None:
    """Append a record per outcome to the run table. `pos` distinguishes runs sharing a file name."""
    with_source_file = outcomes.withColumn(
        "source_file", result_file_name(lit(False), "run_ts")
    )
    pos = (
        row_number().over(Window.partitionBy("source_file").orderBy(*CONFIG_COLUMNS))
        - 1
    )
    records = with_source_file.select(
        "source_file", pos.alias("pos"), "run_ts", *REPORT_KEY, *DURATION_COLUMNS
    )
    workspace.runs.append(records, label)


def run_experiment(
    spark: SparkSession,
    folder: str,
    class1: str,
    class2: str = ALL,
    threshold: int = DEFAULT_THRESHOLD,
    iterations: int = DEFAULT_ITERATIONS,
    min_partitions: int = MIN_PARTITIONS,
    force: bool = False,
    *,
    width: int,
    files: DataFrame | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Run one experiment on `files`, or on the files in `<folder>/features` matching `pattern`.

    `files` is a feature file listing or an ingested table. The config's model is loaded from
    `<folder>/models` if this library or MLlib saved it there and `force` is not set. Otherwise it
    is trained, and saved if none existed. The run record is written to
    `<folder>/results/<class1>_<class2>_<start time>.json`. Returns the outcome.
    """
    workspace = Workspace(spark, folder)
    config = build_config_grid(spark, class1, class2, threshold, iterations).withColumn(
        "forced", lit(force)
    )
    classes = (class1, class2)
    with loaded_samples(
        workspace, files, width, classes, min_partitions, pattern
    ) as samples:
        outcome = reuse_or_train(workspace, samples, config, width, min_partitions)
    write_named_files(to_result_files(outcome, single=lit(True)), workspace.results)
    return outcome


def run_sweep(
    spark: SparkSession,
    folder: str,
    class1: str,
    class2: str | Iterable[str] = ALL,
    thresholds: int | Iterable[int] = DEFAULT_THRESHOLD,
    iterations: int | Iterable[int] = DEFAULT_ITERATIONS,
    *,
    width: int,
    files: DataFrame | None = None,
    pattern: str = DEFAULT_PATTERN,
    reuse_models: bool = False,
) -> DataFrame:
    """Run the experiment for every combination of class2, threshold and iteration limit.

    The whole grid takes as many passes over the data as its largest iteration limit. Each config's
    record, with its share of the run time, is written to a separate file in `<folder>/results`.
    Models are loaded and saved only if `reuse_models` is set. Returns the outcomes.
    """
    workspace = Workspace(spark, folder)
    class2_values = to_distinct_list(class2)
    configs = build_config_grid(spark, class1, class2_values, thresholds, iterations)
    with loaded_samples(
        workspace, files, width, (class1, *class2_values), pattern=pattern
    ) as samples:
        if reuse_models:
            unforced_configs = configs.withColumn("forced", lit(False))
            outcomes = reuse_or_train(workspace, samples, unforced_configs, width)
        else:
            outcomes = train_and_evaluate_configs(samples, configs, width)
    write_named_files(to_result_files(outcomes, single=lit(False)), workspace.results)
    return outcomes


def resume_sweep(
    spark: SparkSession,
    folder: str,
    class1: str,
    class2: str = ALL,
    thresholds: int | Iterable[int] = DEFAULT_THRESHOLD,
    iterations: int | Iterable[int] = DEFAULT_ITERATIONS,
    *,
    width: int,
    files: DataFrame | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Run only the grid points that have no complete record in `<folder>/runs`, and record them.

    New records are committed atomically, so an interrupted sweep never leaves duplicate records.
    Returns every config with its `error` and its `origin`: `recorded` or `computed`.
    """
    workspace = Workspace(spark, folder)
    configs = build_config_grid(spark, class1, class2, thresholds, iterations)
    matching_records = workspace.run_records().join(
        broadcast_if_small(configs), list(CONFIG_COLUMNS), "semi"
    )
    recorded_errors = checkpoint_df(current_errors(matching_records)).withColumn(
        "origin", lit("recorded")
    )
    pending_configs = configs.join(recorded_errors, list(CONFIG_COLUMNS), "anti")
    if pending_configs.isEmpty():
        return recorded_errors
    with loaded_samples(
        workspace, files, width, (class1, class2), pattern=pattern
    ) as samples:
        outcomes = train_and_evaluate_configs(samples, pending_configs, width)
    record_runs(workspace, outcomes.dropna(subset="error"))
    return recorded_errors.unionByName(
        outcomes.select(*REPORT_KEY, lit("computed").alias("origin"))
    )


def run_requests(
    requests: DataFrame, folder: str, *, width: int, files: DataFrame | None = None
) -> DataFrame:
    """Run every requested config against the model store in `folder`, and record the runs.

    Requests without class1 are quarantined. Returns the outcomes.
    """
    workspace = Workspace(requests.sparkSession, folder)
    workspace.quarantine("requests").replace(requests.where(isnull("class1")))
    with loaded_samples(workspace, files, width) as samples:
        outcomes = reuse_or_train(
            workspace, samples, requested_configs(requests), width
        )
    record_runs(workspace, outcomes.dropna(subset="error"))
    return outcomes


def retrain_forced(
    requests: DataFrame, folder: str, *, width: int, files: DataFrame | None = None
) -> DataFrame:
    """Retrain the forced configs and compare each with its saved model, without overwriting it.

    Returns the outcomes with `saved_model_id` and `saved_error`.
    """
    workspace = Workspace(requests.sparkSession, folder)
    forced_configs = requested_configs(requests).where("forced")
    existing_models = saved_models(workspace, forced_configs, width)
    with loaded_samples(workspace, files, width) as samples:
        outcomes = reuse_or_train(workspace, samples, forced_configs, width)
        baseline_models = existing_models.join(outcomes, list(CONFIG_COLUMNS), "semi")
        baseline_errors = checkpoint_df(
            evaluate(samples, baseline_models, width, CONFIG_COLUMNS).select(
                *CONFIG_COLUMNS,
                col("model_id").alias("saved_model_id"),
                col("error").alias("saved_error"),
            )
        )
    record_runs(workspace, outcomes.dropna(subset="error"))
    return outcomes.join(baseline_errors, list(CONFIG_COLUMNS), "left")


def run_one_vs_rest(
    samples: DataFrame,
    folder: str,
    width: int,
    threshold: int = DEFAULT_THRESHOLD,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run a one-vs-rest experiment for each class, save the models and record the runs."""
    workspace = Workspace(samples.sparkSession, folder)
    configs = one_vs_all_configs(samples, threshold, iterations)
    outcomes = train_and_evaluate_configs(samples, configs, width).where(
        has_class1_samples()
    )
    workspace.models.add(outcomes)
    record_runs(workspace, outcomes)
    return outcomes


def run_one_vs_one(
    samples: DataFrame,
    folder: str,
    width: int,
    threshold: int = DEFAULT_THRESHOLD,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run a one-vs-one experiment for each class pair and record the runs."""
    configs = normalize_class_pairs(one_vs_one_configs(samples, threshold, iterations))
    outcomes = train_and_evaluate_configs(samples, configs, width).where(
        has_both_labels()
    )
    record_runs(Workspace(samples.sparkSession, folder), outcomes)
    return outcomes
