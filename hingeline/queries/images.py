"""Queries for image labelling, decoding, preprocessing and feature extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, isnotnull, md5, posexplode

from hingeline.functions.vectors import position_weighted_sum, vector_sum
from hingeline.operators.images import (
    digest_resized,
    embed_images,
    label_by_path,
    summarise_tensors,
)
from hingeline.plans.extraction import (
    find_backlog,
    run_extraction,
    write_decoded_images,
    update_features,
)
from hingeline.plans.photos import classify_photos
from hingeline.queries.inputs import WIDTH, read_network
from hingeline.runtime import new_scratch_path, spread
from hingeline.sources.catalog import read_table

LABEL_COLUMNS = ("image_path", "class_name", "sample_index")


def feature_checksums() -> list[Column]:
    """Return two checksum columns for `features`: the sum and the position-weighted sum."""
    return [
        vector_sum("features").alias("feature_sum"),
        position_weighted_sum("features").alias("weighted_sum"),
    ]


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "image_frames"))


def image_path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the class and sample index from each image's file name."""
    return label_by_path(read_table(spark, data_dir, "image_files")).select(
        *LABEL_COLUMNS
    )


def image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the images into a table and return their decode status, dimensions and pixel hash."""
    images = read_table(spark, data_dir, "image_files")
    return write_decoded_images(images, new_scratch_path(spark, "scan")).select(
        "image_path",
        isnotnull("image").alias("decoded"),
        "image.height",
        "image.width",
        md5("image.data").alias("pixels_md5"),
    )


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each valid frame to the network's 224 x 224 x 3 input shape and return its digest."""
    digests = digest_resized(_read_frames(spark, data_dir))
    return digests.where(isnotnull("digest")).select("frame_id", "digest.*")


def image_mean_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-channel statistics for each valid frame's mean-centred input tensor."""
    return summarise_tensors(_read_frames(spark, data_dir)).select(
        "frame_id", inline("channels")
    )


def image_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's penultimate-layer activations for each valid frame."""
    embeddings = embed_images(
        _read_frames(spark, data_dir), read_network(spark, data_dir)
    )
    return embeddings.select(
        "frame_id", posexplode("features").alias("unit_index", "activation")
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract feature lines from the images and return each image's status and checksums."""
    images = read_table(spark, data_dir, "image_files")
    network = read_network(spark, data_dir)
    extracted = run_extraction(
        spark, images, network, new_scratch_path(spark, "extraction")
    )
    return extracted.select(*LABEL_COLUMNS, "status", *feature_checksums())


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that still need feature extraction, with the reason for each."""
    images = read_table(spark, data_dir, "image_files")
    backlog = find_backlog(images, read_table(spark, data_dir, "feature_files"), WIDTH)
    return backlog.select("image_path", "reason", "file_id")


def extract_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature files incrementally, embedding only the images in the backlog."""
    images = read_table(spark, data_dir, "image_files")
    network = read_network(spark, data_dir)
    existing_files = read_table(spark, data_dir, "feature_files")
    return update_features(
        spark, images, network, new_scratch_path(spark, "extraction"), existing_files
    )


def classify_new_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass classifier on the labelled images and predict each new frame's class."""
    labelled_images, new_frames = (
        read_table(spark, data_dir, name) for name in ("image_files", "image_frames")
    )
    network = read_network(spark, data_dir)
    output_dir = new_scratch_path(spark, "photos")
    return classify_photos(
        spark, labelled_images, new_frames, network, output_dir, photo_id="frame_id"
    )
