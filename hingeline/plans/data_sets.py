"""Jobs over a directory tree of data sets, each with its own feature files and model folders.

The source tree is never modified. Output is written to the project folder, keyed by `data_set`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, try_divide, when

from hingeline.operators.configs import build_config_grid
from hingeline.operators.data_sets import (
    DATA_SET_CONFIG_KEY,
    count_misclassified,
    count_samples,
    train_per_data_set,
)
from hingeline.operators.models import with_parsed_configs
from hingeline.operators.outcomes import Stopwatch, build_outcomes, trained_model_source
from hingeline.operators.scoring import MODEL_PARAM_COLUMNS
from hingeline.plans.features import parsed_samples
from hingeline.plans.models import load_models_from_folders
from hingeline.runtime import checkpoint_df
from hingeline.schemas import (
    ALL,
    CONFIG_COLUMNS,
    DEFAULT_ITERATIONS,
    DEFAULT_THRESHOLD,
    DURATION_COLUMNS,
)
from hingeline.sources.data_sets import (
    DEFAULT_DEPTH,
    read_data_set_lines,
    read_model_folders,
)
from hingeline.sources.feature_lines import DEFAULT_PATTERN
from hingeline.sources.workspace import Workspace


def run_data_sets(
    spark: SparkSession,
    features: str | DataFrame,
    models: str | DataFrame,
    folder: str,
    class1: str,
    class2: str | Iterable[str] = ALL,
    thresholds: int | Iterable[int] = DEFAULT_THRESHOLD,
    iterations: int | Iterable[int] = DEFAULT_ITERATIONS,
    force: bool = False,
    *,
    width: int,
    pattern: str = DEFAULT_PATTERN,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Run the experiments on every data set that has samples and return the outcomes.

    `features` and `models` each accept a root directory or a file listing. Unless `force` is set,
    each config reuses the model in its data set's matching model folder, falling back to one that
    an earlier run saved to `<folder>/data_set_models`. Run records are appended to
    `<folder>/data_set_runs`. Malformed lines and invalid model folders are quarantined.
    """
    workspace = Workspace(spark, folder)
    stopwatch = Stopwatch()
    model_store = workspace.data_set_models
    configs = build_config_grid(spark, class1, class2, thresholds, iterations)
    folder_models = load_models_from_folders(workspace, models, configs, width, depth)
    stored_models = (
        model_store.read(width)
        .select(folder_models.columns)
        .join(folder_models, list(DATA_SET_CONFIG_KEY), "anti")
    )
    reusable_models = folder_models.unionByName(stored_models).where(lit(not force))

    lines = read_data_set_lines(spark, features, pattern, depth)
    with parsed_samples(workspace, lines, width) as parsed:
        samples = parsed.select("data_set", "class_name", "sample_index", "features")
        sample_counts = checkpoint_df(count_samples(samples, configs))
        trained = train_per_data_set(
            samples,
            checkpoint_df(
                sample_counts.join(reusable_models, list(DATA_SET_CONFIG_KEY), "anti")
            ),
            width,
        )
        new_models = trained.select(
            *DATA_SET_CONFIG_KEY,
            *MODEL_PARAM_COLUMNS,
            "step_seconds",
            trained_model_source(),
        )
        loaded_models = reusable_models.withColumn("model_source", lit("loaded"))
        candidates = new_models.unionByName(loaded_models, allowMissingColumns=True)
        selected_models = checkpoint_df(
            sample_counts.join(candidates, list(DATA_SET_CONFIG_KEY))
        )
        stopwatch.end_training()
        error_rate = try_divide("n_wrong", "n_test")
        outcomes = build_outcomes(
            count_misclassified(samples, selected_models).withColumn(
                "error", error_rate
            ),
            stopwatch,
        )

    model_store.add(outcomes.where(col("model_source") == "trained"))
    run_records = outcomes.dropna(subset="error").select(
        *DATA_SET_CONFIG_KEY, "run_ts", "error", *DURATION_COLUMNS
    )
    workspace.table("data_set_runs").append(run_records)
    return outcomes


def import_model_folders(
    source: str | DataFrame, classes: DataFrame, folder: str, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Import valid model folders into `<folder>/data_set_models` and quarantine the rest.

    A folder's config is only recorded in its name. Class names may contain `_`, so folder names
    are parsed against the known `class_name` values. The import is idempotent. Returns every
    folder with its `status`, along with the imported models as read back from the store.
    """
    workspace = Workspace(classes.sparkSession, folder)
    model_folders = checkpoint_df(read_model_folders(workspace.spark, source, depth))
    parsed = with_parsed_configs(model_folders, classes)
    n_parses = col("n_readings")
    name_error = when(n_parses == 0, "unknown_name").when(
        n_parses > 1, "ambiguous_name"
    )
    status = coalesce("fault", name_error, lit("imported"))
    validated = checkpoint_df(parsed.withColumn("status", status))
    is_valid = col("status") == "imported"

    metadata = validated.select("data_set", "model_name", "status", *CONFIG_COLUMNS)
    rejected = metadata.where(~is_valid).drop(*CONFIG_COLUMNS)
    workspace.quarantine("model_folders").append_missing(
        rejected, tuple(rejected.columns)
    )
    workspace.data_set_models.add(validated.where(is_valid))
    stored_models = workspace.data_set_models.read().select(
        *DATA_SET_CONFIG_KEY, "width", *MODEL_PARAM_COLUMNS
    )
    with_width = validated.select(
        *metadata.columns, when(is_valid, size("weights")).alias("width")
    )
    return with_width.join(
        stored_models, [*DATA_SET_CONFIG_KEY, "width"], "left"
    ).select(*metadata.columns, *MODEL_PARAM_COLUMNS)
