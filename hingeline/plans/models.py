"""Jobs that store models and their predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    size,
    when,
)

from hingeline.functions.names import model_name
from hingeline.operators.models import (
    validate_models,
    get_earliest_models,
    filter_valid_models,
)
from hingeline.operators.moments import fit_linear_discriminants
from hingeline.operators.scoring import MODEL_PARAM_COLUMNS, evaluate, score
from hingeline.operators.svm import train, has_training_samples
from hingeline.runtime import checkpoint_df
from hingeline.schemas import CONFIG_COLUMNS
from hingeline.sources.data_sets import read_model_folders
from hingeline.sources.files import HadoopPath
from hingeline.sources.workspace import Workspace

MODEL_COLUMNS = ("model_id", *CONFIG_COLUMNS, *MODEL_PARAM_COLUMNS)


def init_model_store(models: DataFrame, folder: str, width: int) -> None:
    """Add each config's earliest valid model to `<folder>/models`, without checking its metadata."""
    Workspace(models.sparkSession, folder).models.add(
        get_earliest_models(filter_valid_models(models, width))
    )


def import_models(models: DataFrame, folder: str) -> DataFrame:
    """Add the models that match their metadata to the store, and quarantine the rest.

    The import is idempotent. Returns every model with its `status`.
    """
    workspace = Workspace(models.sparkSession, folder)
    validated_models = checkpoint_df(validate_models(models))
    is_valid = col("status") == "imported"
    workspace.quarantine("models").append_missing(
        validated_models.where(~is_valid), ("model_id",)
    )
    workspace.models.add(validated_models.where(is_valid))
    return validated_models


def saved_models(workspace: Workspace, configs: DataFrame, width: int) -> DataFrame:
    """Read the stored models, falling back to MLlib model folders for configs without one."""
    stored_models = workspace.models.read(width)
    if not HadoopPath(workspace.spark, workspace.path("models/model_*")).matches():
        return stored_models
    mllib_models = load_models_from_folders(
        workspace, workspace.folder, configs, width, depth=0
    )
    fallback_models = mllib_models.drop("data_set").join(
        stored_models, list(CONFIG_COLUMNS), "anti"
    )
    return stored_models.unionByName(fallback_models, allowMissingColumns=True)


def load_models_from_folders(
    workspace: Workspace,
    source: str | DataFrame,
    configs: DataFrame,
    width: int,
    depth: int,
) -> DataFrame:
    """Load valid models from the `<data set>/models/<name>` folders whose names match `configs`.

    Matching folders that are corrupt or have a different width are quarantined.
    """
    named_configs = configs.select(*CONFIG_COLUMNS, model_name().alias("model_name"))
    loaded_models = checkpoint_df(
        read_model_folders(workspace.spark, source, depth, named_configs)
    )
    status = coalesce("fault", when(size("weights") != width, "other_width"))
    rejected = loaded_models.select(
        "data_set", "model_name", status.alias("status")
    ).dropna()
    workspace.quarantine("model_folders").append_missing(
        rejected, tuple(rejected.columns)
    )
    valid_models = loaded_models.where(status.isNull()).join(
        named_configs, "model_name"
    )
    return valid_models.select("data_set", *CONFIG_COLUMNS, *MODEL_PARAM_COLUMNS)


def refresh_models(
    samples: DataFrame, configs: DataFrame, folder: str, width: int
) -> DataFrame:
    """Train a model for each config that has training samples, and upsert it into the store.

    Returns the updated store with each model's `action`: `replaced`, `added` or `kept`.
    """
    store = Workspace(samples.sparkSession, folder).models
    existing_configs = store.read(width).select(
        *CONFIG_COLUMNS, lit("replaced").alias("if_trained")
    )
    trained_models = train(samples, configs, width).where(has_training_samples())
    store.overwrite(trained_models)
    changes = trained_models.join(
        existing_configs, list(CONFIG_COLUMNS), "left"
    ).select(*CONFIG_COLUMNS, coalesce("if_trained", lit("added")).alias("action"))
    return (
        store.read(width)
        .join(changes, list(CONFIG_COLUMNS), "left")
        .fillna("kept", ["action"])
    )


def continue_training(
    samples: DataFrame, models: DataFrame, folder: str, width: int, steps: int
) -> DataFrame:
    """Warm-start each model for `steps` more steps, and append it to `<folder>/continued_models`.

    Only models that this training algorithm could have produced are eligible: those with zero
    intercept, zero threshold and at least one iteration. The originals are unchanged. Returns the
    continued models, under their original ids, with `error_before` and `error_after`.
    """
    eligible_models = models.select(*MODEL_COLUMNS).where(
        (col("intercept") == 0)
        & (col("threshold") == 0)
        & (col("iteration_model") >= 1)
    )
    warm_start_configs = eligible_models.withColumnsRenamed(
        {"weights": "start_weights", "iteration_model": "start_step"}
    ).withColumns({"iteration_model": lit(steps), "tolerance": lit(0.0)})
    continued_models = train(samples, warm_start_configs, width).where(
        has_training_samples()
    )
    table = Workspace(samples.sparkSession, folder).table("continued_models")
    total_steps = (col("start_step").cast("bigint") + col("steps_run")).alias(
        "steps_in_all"
    )
    with_original_config = continued_models.withColumn(
        "iteration_model", col("start_step")
    )
    table.append(with_original_config.select(*MODEL_COLUMNS, total_steps, "n_train"))

    is_continued = col("is_continued")
    model_versions = continued_models.withColumn(
        "is_continued", explode(lit([False, True]))
    ).withColumn(
        "weights", when(is_continued, col("weights")).otherwise(col("start_weights"))
    )
    errors = (
        evaluate(samples, model_versions, width, ("model_id", "is_continued"))
        .groupBy("model_id")
        .agg(
            min_by("error", is_continued).alias("error_before"),
            max_by("error", is_continued).alias("error_after"),
        )
    )
    return continued_models.join(errors, "model_id")


def train_and_save_classifier(
    training_samples: DataFrame, folder: str, width: int
) -> DataFrame:
    """Fit a multiclass classifier and save it to `<folder>/classifier`, one row per class name."""
    table = Workspace(training_samples.sparkSession, folder).table("classifier")
    table.replace(fit_linear_discriminants(training_samples, width))
    return table.read()


def write_predictions(
    samples: DataFrame, models: DataFrame, folder: str, width: int
) -> DataFrame:
    """Overwrite `<folder>/predictions` with each model's predictions on its test samples."""
    table = Workspace(samples.sparkSession, folder).table("predictions")
    table.replace(
        score(samples, models, width, sample_columns=("sample_id",)).drop("is_training")
    )
    return table.read()
