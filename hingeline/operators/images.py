"""Image transformations on DataFrames.

The input has either an `image` column of Spark's image type or a `body` column of file bytes.
Each transformation replaces that column with its result, which is null for an unreadable image,
and preserves the other columns. Decoding and pixel processing run in the same task, so a tensor
is never serialised between processes unless it is the result.
"""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hingeline.functions.decoding import file_picture
from hingeline.functions.matrices import split_batches
from hingeline.functions.names import class_from_path, index_from_path
from hingeline.functions.pixels import (
    CHANNEL_MEANS,
    CHANNELS,
    INPUT_SIZE,
    frame_picture,
    subtract_channel_means,
    resize,
)
from hingeline.functions.vectors import position_weighted_sum
from hingeline.operators.networks import Network
from hingeline.runtime import create_local_df, map_batches
from hingeline.schemas import IMAGE_STRUCT
from hingeline.sources.images import decode_with_spark, needs_spark_codec

# Inference batch size. Only one image at a time is held in memory at its original size.
IMAGE_BATCH_SIZE = 32
# Spark's image type uses OpenCV's code for three 8-bit channels.
THREE_CHANNEL_MODE = 16
# Optional flag column. If true, a readable image skips inference and gets an empty feature list.
SKIP_NETWORK_COLUMN = "skip_network"


def decode_images(images: DataFrame, side: int | None = None) -> DataFrame:
    """Decode images into a BGR `image` column, resized to a square if `side` is given."""

    def to_image_struct(image):
        image = image if side is None else resize(image, side)
        height, width, channels = image.shape
        return None, height, width, channels, THREE_CHANNEL_MODE, image.tobytes()

    return _map_images(images, f"image {IMAGE_STRUCT}", to_image_struct)


def to_tensors(
    images: DataFrame, side: int = INPUT_SIZE, means=CHANNEL_MEANS
) -> DataFrame:
    """Convert each image to a flat, mean-centred `tensor`, e.g. for `predict_batch_udf`."""

    def to_flat_tensor(image):
        return subtract_channel_means(resize(image, side), means).ravel()

    return _map_images(images, "tensor array<float>", to_flat_tensor)


def digest_resized(images: DataFrame, side: int = INPUT_SIZE) -> DataFrame:
    """Compute each image's `digest`: its original size, and the MD5 and sum of its resized bytes."""

    def compute_digest(image):
        resized = resize(image, side)
        return *image.shape[:2], hashlib.md5(resized).hexdigest(), int(resized.sum())

    fields = "source_height int, source_width int, resized_md5 string, byte_sum bigint"
    return _map_images(images, f"digest struct<{fields}>", compute_digest)


def summarise_tensors(
    images: DataFrame, side: int = INPUT_SIZE, means=CHANNEL_MEANS
) -> DataFrame:
    """Compute `channels`: the per-channel mean, min, max and top-right value of each tensor."""

    def summarise_channels(image):
        planes = resize(image, side).reshape(-1, 3).T.copy()
        stats = [
            planes.mean(axis=1),
            planes.min(axis=1),
            planes.max(axis=1),
            planes[:, side - 1],
        ]
        return list(zip(CHANNELS, *(np.array(stats) - means)))

    fields = "mean_value double, min_value double, max_value double, top_right double"
    return _map_images(
        images, f"channels array<struct<channel string, {fields}>>", summarise_channels
    )


def embed_images(images: DataFrame, network: Network) -> DataFrame:
    """Run the network on each image to compute its `features`."""

    def load():
        embed = network.load()
        return lambda image_batch: np.asarray(embed(np.stack(image_batch)), np.float64)

    return _map_images(
        images, "features array<double>", partial(resize, side=network.side), load
    )


def label_by_path(images: DataFrame) -> DataFrame:
    """Add `class_name` and `sample_index`, parsed from `image_path`."""
    return images.withColumns(
        {
            "class_name": class_from_path("image_path"),
            "sample_index": index_from_path("image_path"),
        }
    )


def extract(images: DataFrame, network: Network) -> DataFrame:
    """Return each image's class, index, `status` (`ok`, `bad_image`, `bad_name`) and features.

    Features are null unless the status is `ok`. An image without an index in its name skips
    inference, but is still decoded to distinguish `bad_image` from `bad_name`.
    """
    labelled = label_by_path(images.select("image_path", _get_image_column(images)))
    embedded = embed_images(
        labelled.withColumn(SKIP_NETWORK_COLUMN, isnull("sample_index")), network
    )
    status = (
        when(isnull("features"), "bad_image")
        .when(isnull("sample_index"), "bad_name")
        .otherwise("ok")
    )
    features = when(isnotnull("sample_index"), col("features")).alias("features")
    return embedded.select(
        "image_path", "class_name", "sample_index", status.alias("status"), features
    )


def network_signature(spark: SparkSession, network: Network) -> str:
    """Fingerprint a network of any type with a checksum of its features for a fixed image."""
    image = {"height": 8, "width": 8, "nchannels": 3, "data": bytes(range(192))}
    embedded = embed_images(
        create_local_df(spark, [{"image": image}], f"image {IMAGE_STRUCT}"), network
    )
    return f"{embedded.select(position_weighted_sum('features')).first()[0]:.4e}"


def _get_image_column(images: DataFrame) -> str:
    return "image" if "image" in images.columns else "body"


def _map_images(
    images: DataFrame, result: str, describe: Callable, load: Callable | None = None
) -> DataFrame:
    """Apply `describe` to each decoded image to produce the column defined by the `result` DDL.

    If `load` is given, each task calls it to get a function that then transforms those
    results in batches.
    """
    transform = partial(_map_in_tasks, result=result, describe=describe, load=load)
    needs_spark = needs_spark_codec(col("body"))
    if (
        _get_image_column(images) == "image"
        or images.isStreaming
        or images.where(needs_spark).isEmpty()
    ):
        return transform(images)
    spark_decoded = decode_with_spark(
        images.where(needs_spark), transform, SKIP_NETWORK_COLUMN
    )
    return transform(images.where(~needs_spark)).unionByName(spark_decoded)


def _map_in_tasks(
    images: DataFrame, result: str, describe: Callable, load: Callable | None
) -> DataFrame:
    image_column = _get_image_column(images)
    decode = frame_picture if image_column == "image" else file_picture
    if image_column == "image":
        images = images.withColumn(image_column, col(image_column).cast(IMAGE_STRUCT))
    schema = StructType(
        images.drop(image_column).schema.fields + StructType.fromDDL(result).fields
    )
    column_names = schema.names
    result_type = to_arrow_type(schema[-1].dataType)

    def process_batches(batches):
        transform = load() if load else iter
        for batch in split_batches(batches, IMAGE_BATCH_SIZE):
            decoded = map(decode, batch[image_column].to_pylist())
            processed = [
                None if image is None else describe(image) for image in decoded
            ]
            skip_flags = (
                batch[SKIP_NETWORK_COLUMN].to_pylist()
                if SKIP_NETWORK_COLUMN in column_names
                else [False] * len(batch)
            )
            values = [None if item is None else [] for item in processed]
            pending = [
                i
                for i, item in enumerate(values)
                if item is not None and not skip_flags[i]
            ]
            for i, value in zip(
                pending, transform([processed[i] for i in pending]) if pending else ()
            ):
                values[i] = value
            passthrough_columns = [batch[name] for name in column_names[:-1]]
            yield pa.record_batch(
                [*passthrough_columns, pa.array(values, result_type)], column_names
            )

    return map_batches(images, process_batches, schema)
