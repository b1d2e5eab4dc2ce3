"""Read image directories and decode images stored in tables that require Spark's codecs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, contains, lit, sha2, substring

from hingeline.functions.names import base_name, normalize_file_uri
from hingeline.runtime import new_scratch_path
from hingeline.schemas import IMAGE_STRUCT
from hingeline.sources.files import (
    file_reader,
    find_skipped_files,
    read_files,
    write_named_files,
)

LISTING_COLUMNS = ("image_path", "modified_at", "body")
# Spark's image data source requires the exact field name `nChannels`.
SOURCE_SCHEMA = f"image {IMAGE_STRUCT.replace('nchannels', 'nChannels')}"


def read_image_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read the files under `folder` as `image_path`, `modified_at` and undecoded `body`."""
    return read_files(spark, folder, streaming).toDF(*LISTING_COLUMNS)


def read_image_frames(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read files under a directory or matching a glob as `image_path` and decoded `image`.

    Spark decodes JPEG, PNG, GIF and BMP natively. For any other file, `image` is null or has
    height -1.
    """
    frames_df = _scan_images(spark, folder, streaming)
    if streaming:
        return frames_df
    skipped_df = (
        find_skipped_files(spark, folder).toDF(*LISTING_COLUMNS).drop("modified_at")
    )
    return (
        frames_df
        if skipped_df.isEmpty()
        else frames_df.unionByName(decode_with_spark(skipped_df))
    )


def needs_spark_codec(body: Column) -> Column:
    """Check whether `body` looks like a complete JPEG, a GIF, a BMP or a PNG other than plain 8-bit."""
    header_hex = F.hex(substring(body, 1, 29))
    is_jpeg = header_hex.startswith("FFD8FF") & contains(body, lit(b"\xff\xd9"))
    is_other_format = header_hex.rlike(
        r"\A(47494638|424D.{8}0{8}|89504E47.{40}(01|02|04|10|08.{6}01))"
    )
    return (is_jpeg | is_other_format).eqNullSafe(True)


def decode_with_spark(
    files_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    flag_col: str = "flag",
) -> DataFrame:
    """Replace `body` with the decoded `image`, or with the result of applying `transform` to it.

    Spark's codecs only read files, so tasks write each distinct body to a shared scratch directory.
    `transform` runs on the scan of those files, and only its result is joined back to `files_df`.
    The only input column it receives is the boolean `flag_col`, which is encoded in the file name.
    """
    folder = new_scratch_path(files_df.sparkSession, "photos")
    flag_value = col(flag_col) if flag_col in files_df.columns else lit(False)
    named_df = files_df.withColumn(
        "file_name", concat_ws("-", sha2("body", 256), flag_value)
    )
    write_named_files(named_df, folder)
    file_name = base_name("image_path")
    frames_df = _scan_images(files_df.sparkSession, folder).select(
        file_name.alias("file_name"),
        file_name.endswith("true").alias(flag_col),
        "image",
    )
    return (
        named_df.drop("body")
        .join(transform(frames_df).drop(flag_col), "file_name", "left")
        .drop("file_name")
    )


def _scan_images(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    reader = file_reader(spark, streaming)
    frames_df = reader.load(
        str(folder), "image", SOURCE_SCHEMA, recursiveFileLookup=True
    )
    return frames_df.select(
        normalize_file_uri("image.origin").alias("image_path"),
        col("image").cast(IMAGE_STRUCT).alias("image"),
    )
