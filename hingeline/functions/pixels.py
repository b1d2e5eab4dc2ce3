"""Image preprocessing that converts decoded pixels to a network's input tensor.

A *picture* is a height x width x 3 uint8 array in BGR channel order.
"""

import numpy as np

INPUT_SIZE = 224
CHANNELS = ("blue", "green", "red")
# ImageNet BGR channel means, which networks trained on ImageNet expect to be subtracted.
CHANNEL_MEANS = (103.939, 116.779, 123.68)


def to_three_channels(pixels: np.ndarray) -> np.ndarray:
    """Expand greyscale to three channels and drop any alpha channel without blending."""
    return (
        pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, :1].repeat(3, axis=2)
    )


def frame_picture(frame: dict | None) -> np.ndarray | None:
    """Convert a Spark image struct to a BGR array, or None if its dimensions or data are invalid."""
    if frame is None or frame["data"] is None or frame["nchannels"] not in (1, 3, 4):
        return None
    height = frame["height"] or 0
    width = frame["width"] or 0
    if (
        min(height, width) <= 0
        or len(frame["data"]) != height * width * frame["nchannels"]
    ):
        return None
    return to_three_channels(
        np.frombuffer(frame["data"], np.uint8).reshape(height, width, -1)
    )


def nearest_source_indices(source_size: int, side: int) -> np.ndarray:
    """Return the source index nearest to the centre of each of `side` output pixels."""
    return (2 * np.arange(side) + 1) * source_size // (2 * side)


def resize(picture: np.ndarray, side: int = INPUT_SIZE) -> np.ndarray:
    """Resize to a square with nearest-neighbour interpolation, ignoring the aspect ratio."""
    columns = picture.take(nearest_source_indices(picture.shape[1], side), axis=1)
    return columns.take(nearest_source_indices(picture.shape[0], side), axis=0)


def subtract_channel_means(pictures: np.ndarray, means=CHANNEL_MEANS) -> np.ndarray:
    """Subtract channel means from a resized picture or batch, returning a float32 input tensor."""
    return pictures - np.tile(np.float32(means), (pictures.shape[-2], 1))


def block_means(pictures: np.ndarray, block_size: int) -> np.ndarray:
    """Average-pool and mean-centre each resized picture, flattened by row, column and channel.

    Summing the raw bytes is exact and avoids materializing the much larger input tensor.
    """
    n_pictures = len(pictures)
    grid_size = pictures.shape[1] // block_size
    band_sums = pictures.reshape(n_pictures, grid_size, block_size, -1).sum(
        axis=2, dtype=np.uint32
    )
    block_sums = band_sums.reshape(n_pictures, grid_size, grid_size, block_size, 3).sum(
        axis=3
    )
    return (block_sums / block_size**2 - CHANNEL_MEANS).reshape(n_pictures, -1)
