"""End-to-end image classification: train on labelled images, then classify new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from hingeline.operators.configs import one_vs_all_configs
from hingeline.operators.images import embed_images
from hingeline.operators.multiclass import rank_classes
from hingeline.operators.networks import Network
from hingeline.operators.svm import train
from hingeline.plans.extraction import extract_and_quarantine, load_images
from hingeline.runtime import checkpoint_df, spread
from hingeline.schemas import ALL, DEFAULT_ITERATIONS
from hingeline.sources.workspace import Workspace

# Index threshold that puts every sample in the training set.
MAX_SAMPLE_INDEX = 2**31 - 1


def classify_photos(
    spark: SparkSession,
    labelled_images: str | DataFrame,
    new_images: str | DataFrame,
    network: Network,
    folder: str,
    iterations: int = DEFAULT_ITERATIONS,
    photo_id: str = "image_path",
    retrain: bool = False,
) -> DataFrame:
    """Return each new image's `predicted_class`, `margin` and whether the top model `accepted` it.

    Each image set is a folder or a table. The first call trains one model per class on the labelled
    images and saves them to `<folder>/models`; later calls reuse them unless `retrain` is set.
    Predictions are stored in `<folder>/photo_predictions`, one per `photo_id`, and retraining
    overwrites that table. Unreadable images are quarantined and get null predictions.
    """
    workspace = Workspace(spark, folder)
    width = network.width

    def read_class_models() -> DataFrame:
        return workspace.models.read(width).where(
            (col("class2") == ALL)
            & (col("nb_training_data") == MAX_SAMPLE_INDEX)
            & (col("iteration_model") == iterations)
        )

    models = read_class_models()
    needs_training = retrain or models.isEmpty()
    if needs_training:
        samples = extract_and_quarantine(workspace, labelled_images, network).where(
            col("status") == "ok"
        )
        trained_models = train(
            samples, one_vs_all_configs(samples, MAX_SAMPLE_INDEX, iterations), width
        )
        workspace.models.overwrite(trained_models, retired=models)
        models = read_class_models()

    embedded = embed_images(spread(load_images(spark, new_images)), network)
    image_features = checkpoint_df(embedded.select(photo_id, "features"))
    unreadable = image_features.where(isnull("features")).select(photo_id)
    workspace.quarantine("new_photos").append_missing(unreadable, (photo_id,))
    top_predictions = rank_classes(image_features, models, width, [photo_id]).select(
        photo_id,
        "predicted_class",
        (0 - col("score")).alias("margin"),
        (col("score") >= 0).alias("accepted"),
    )
    predictions = checkpoint_df(
        image_features.select(photo_id).join(top_predictions, photo_id, "left")
    )
    predictions_table = workspace.table("photo_predictions")
    if needs_training:
        predictions_table.replace(predictions)
    else:
        predictions_table.append_missing(predictions, (photo_id,))
    return predictions
