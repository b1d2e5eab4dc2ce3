"""Full and incremental jobs that extract feature lines from images."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from hingeline.functions.names import FEATURE_FILE_SUFFIX, to_feature_file_path
from hingeline.functions.vectors import vector_sum
from hingeline.operators.images import decode_images, extract
from hingeline.operators.merging import get_latest_per_key
from hingeline.operators.networks import Network
from hingeline.runtime import broadcast_if_small, checkpoint_df, create_local_df, spread
from hingeline.schemas import FEATURE_FILES_SCHEMA
from hingeline.sources.feature_lines import format_feature_line, parse_feature_lines
from hingeline.sources.files import read_file_content
from hingeline.sources.images import read_image_files, read_image_frames
from hingeline.sources.tables import KeyedTable
from hingeline.sources.workspace import Workspace

# Deduplication order: for each file, keep the line with the highest values in these columns.
LINE_ORDER = ("written_at", "file_id")


def run_extraction(
    spark: SparkSession, images: str | DataFrame, network: Network, folder: str
) -> DataFrame:
    """Write one feature line per image to `<folder>/features`, overwriting existing lines.

    `images` is a folder or glob of images, or a table with `image_path` and either `body` or a
    decoded `image`. Unreadable images and those without an index in their name are quarantined.
    The lines are also stored keyed by image, for `update_features`. Returns every image with its
    status and features; inference runs only once per image.
    """
    workspace = Workspace(spark, folder)
    store = get_line_store(spark, folder)
    workspace.features.check_replaceable()
    started_at = lit(datetime.now().astimezone()).cast("timestamp_ntz")
    extracted = extract_and_quarantine(workspace, images, network)
    store.table.replace(_to_feature_lines(extracted, lit(0), started_at))
    export_line_store(spark, folder)
    return extracted


def update_features(
    spark: SparkSession,
    images: str | DataFrame,
    network: Network,
    folder: str,
    existing_files: DataFrame | None = None,
) -> DataFrame:
    """Embed only the images whose line in `<folder>/feature_lines` is missing, stale or malformed.

    `images` is a folder of images or its listing. If the store does not exist, it is initialized
    from `existing_files`, a feature file listing. New lines are upserted atomically and all others
    are unchanged; an image that fails is quarantined and keeps its previous line. Returns each line
    read back from the store, with its `action`: `added`, `replaced`, `failed` or `kept`.
    """
    workspace = Workspace(spark, folder)
    store = get_line_store(spark, folder)
    width = network.width
    if not store.table.exists():
        empty_df = create_local_df(spark, [], FEATURE_FILES_SCHEMA)
        store.upsert(
            empty_df
            if existing_files is None
            else existing_files.select(empty_df.columns)
        )
    if isinstance(images, DataFrame):
        backlog = checkpoint_df(find_backlog(images, store.table.read(), width))
        pending_images = spread(
            images.join(broadcast_if_small(backlog.select("image_path")), "image_path")
        )
    else:
        files = read_image_files(spark, images)
        image_files = files.where(~col("image_path").endswith(FEATURE_FILE_SUFFIX))
        backlog = checkpoint_df(find_backlog(image_files, store.table.read(), width))
        paths = backlog.repartition(spark.sparkContext.defaultParallelism)
        pending_images = paths.select(
            "image_path", read_file_content(col("image_path")).alias("body")
        )

    extracted = checkpoint_df(
        extract(pending_images, network).join(backlog, "image_path")
    )
    workspace.quarantine("images").replace(_select_failed_extractions(extracted))
    # Use the image's mtime so the line is fresh until the image changes; it must also supersede the old line.
    store.upsert(
        _to_feature_lines(
            extracted, zeroifnull("file_id") + 1, greatest("modified_at", "written_at")
        )
    )

    action = (
        when(col("status") != "ok", "failed")
        .when(col("reason") == "missing", "added")
        .otherwise("replaced")
    )
    actions = extracted.select(
        to_feature_file_path("image_path").alias("file_path"), action.alias("action")
    )
    lines = store.read(lambda df: _with_sample_summary(df, width))
    lines_with_actions = lines.join(actions, "file_path", "full").fillna(
        "kept", ["action"]
    )
    return lines_with_actions.select("file_path", "action", "sample.*")


def get_line_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the `<folder>/feature_lines` table, a listing with the latest line per image."""
    table = Workspace(spark, folder).table("feature_lines")
    return KeyedTable(
        table, lambda df: get_latest_per_key(df, ["file_path"], LINE_ORDER)
    )


def export_line_store(spark: SparkSession, folder: str) -> None:
    """Write the stored lines as plain text to `<folder>/features`."""
    Workspace(spark, folder).features.replace(
        get_line_store(spark, folder).read().select("body")
    )


def load_images(spark: SparkSession, images: str | DataFrame) -> DataFrame:
    """Read images from a folder or glob, or return `images` unchanged if it is a DataFrame."""
    return images if isinstance(images, DataFrame) else read_image_frames(spark, images)


def extract_and_quarantine(
    workspace: Workspace, images: str | DataFrame, network: Network
) -> DataFrame:
    """Eagerly compute each image's status and features, and quarantine the failures."""
    extracted = checkpoint_df(
        extract(spread(load_images(workspace.spark, images)), network)
    )
    workspace.quarantine("images").replace(_select_failed_extractions(extracted))
    return extracted


def write_decoded_images(images: DataFrame, folder: str) -> DataFrame:
    """Decode an image listing into `<folder>/pixels`; unreadable files get a null `image`."""
    table = Workspace(images.sparkSession, folder).table("pixels")
    table.replace(decode_images(spread(images)))
    return table.read()


def find_backlog(images: DataFrame, feature_files: DataFrame, width: int) -> DataFrame:
    """Return the images whose latest feature file is `missing`, `stale` or `broken`.

    Only paths, timestamps and a flag are shuffled, and the image bytes are not read.
    """
    file_versions = parse_feature_lines(feature_files, width).select(
        "file_path", *LINE_ORDER, isnotnull("reason").alias("broken")
    )
    latest_versions = get_latest_per_key(file_versions, ["file_path"], LINE_ORDER)
    reason = (
        when(isnull("file_path"), "missing")
        .when(col("written_at") < col("modified_at"), "stale")
        .when(col("broken"), "broken")
    )
    return (
        images.join(
            latest_versions,
            to_feature_file_path("image_path") == col("file_path"),
            "left",
        )
        .select("image_path", "modified_at", reason.alias("reason"), *LINE_ORDER)
        .where(isnotnull("reason"))
    )


def _select_failed_extractions(extracted: DataFrame) -> DataFrame:
    failed = extracted.where(col("status") != "ok")
    return failed.select("image_path", "class_name", "sample_index", "status")


def _to_feature_lines(
    extracted: DataFrame, file_id: Column, written_at: Column
) -> DataFrame:
    return extracted.where(col("status") == "ok").select(
        file_id.cast("bigint").alias("file_id"),
        to_feature_file_path("image_path").alias("file_path"),
        written_at.alias("written_at"),
        format_feature_line().alias("body"),
    )


def _with_sample_summary(lines: DataFrame, width: int) -> DataFrame:
    """Parse each line into a `sample` struct of class, index and `feature_sum`; null if malformed."""
    sample = struct(
        "class_name", "sample_index", vector_sum("features").alias("feature_sum")
    )
    return parse_feature_lines(lines, width).select(
        "file_path", *LINE_ORDER, when(isnull("reason"), sample).alias("sample")
    )
