"""Decode image bytes stored in a column, which Spark's image data source cannot read.

Non-interlaced 8-bit PNG requires only NumPy. Batch jobs decode other formats upstream with
Spark's codecs; any that reach this module require Pillow.
"""

import io
import re
import struct
import zlib

import numpy as np

from hingeline.functions.pixels import to_three_channels

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bytes per pixel by PNG colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
BYTES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PALETTE_COLOR_TYPE = 3
SUB, UP, AVERAGE, PAETH = 1, 2, 3, 4
# Matches the start and end markers of a complete JPEG, or the GIF, BMP or PNG magic bytes.
IMAGE_FORMAT_PATTERN = re.compile(
    rb"(?s)\xff\xd8\xff.*\xff\xd9|GIF8|BM.{4}\0{4}|\x89PNG\r\n\x1a\n"
)


class MissingCodecError(RuntimeError):
    """Raised when a file may be a valid image but no codec is available for its format."""


def file_picture(body: bytes | None) -> np.ndarray | None:
    """Decode file bytes to a BGR array regardless of extension; None if corrupt or truncated."""
    if not body:
        return None
    try:
        rgb = (
            _decode_png(body)
            if body.startswith(PNG_SIGNATURE)
            else _decode_with_pillow(body)
        )
    except (LookupError, OverflowError, ValueError, struct.error, zlib.error):
        return None
    return to_three_channels(rgb)[:, :, ::-1]


def _decode_with_pillow(body: bytes) -> np.ndarray:
    try:
        from PIL import Image
    except ImportError as error:
        if IMAGE_FORMAT_PATTERN.match(body):
            raise MissingCodecError(
                "install Pillow, or read the photos from a folder"
            ) from error
        raise ValueError("not an image") from error

    try:
        with Image.open(io.BytesIO(body)) as image:
            return np.asarray(image.convert("RGB"))
    except (OSError, SyntaxError, Image.DecompressionBombError) as error:
        raise ValueError("not a complete image") from error


def _decode_png(body: bytes) -> np.ndarray:
    chunks = _read_png_chunks(body)
    width, height, bit_depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or interlaced:
        return _decode_with_pillow(body)
    expected_size = height * (1 + width * BYTES_PER_PIXEL[color_type])
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(chunks[b"IDAT"], expected_size + 1)
    if not (width and height and decompressor.eof and len(data) == expected_size):
        raise ValueError("the pixel data does not match the header")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    pixels = _unfilter_scanlines(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, -1).copy()
    )
    if color_type == PALETTE_COLOR_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[:, :, 0]]
    return pixels


def _read_png_chunks(body: bytes) -> dict[bytes, bytearray]:
    """Return chunk payloads keyed by chunk type. Raises if the file is corrupt or truncated."""
    chunks, start = {}, len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", body, start)
        end = start + 8 + length
        if struct.unpack_from(">I", body, end)[0] != zlib.crc32(body[start + 4 : end]):
            raise ValueError("wrong chunk checksum")
        chunks.setdefault(chunk_type, bytearray()).extend(body[start + 8 : end])
        start = end + 4
    return chunks


def _unfilter_scanlines(filters: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Reverse the PNG prediction filter applied to each scanline."""
    if filters.max() > PAETH:
        raise ValueError("unknown row filter")
    if filters.max() >= AVERAGE:
        return _unfilter_by_diagonals(filters, pixels)
    pixels[filters == SUB] = pixels[filters == SUB].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filters[1:] == UP):
        pixels[row + 1] += pixels[row]
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Unfilter one anti-diagonal per step, since a pixel depends only on those left and above."""
    height, width, channels = pixels.shape
    filter_types = filters[:, None].repeat(channels, axis=1)
    # The two previous diagonals, indexed by row and zero-padded with one row at the top.
    prev2, prev1 = np.zeros((2, height + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(diagonal + 1, height)
        left = prev1[top + 1 : bottom + 1]
        up = prev1[top:bottom]
        up_left = prev2[top:bottom]
        dy, dx = left - up_left, up - up_left
        dist_left = np.abs(dx)
        dist_up = np.abs(dy)
        dist_up_left = np.abs(dy + dx)
        nearest_above = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left), left, nearest_above
        )
        predictor = filter_types[top:bottom].choose(
            (0, left, up, (left + up) >> 1, paeth)
        )
        rows = np.arange(top, bottom)
        current = np.zeros_like(prev1)
        decoded = (pixels[rows, diagonal - rows] + predictor) & 255
        pixels[rows, diagonal - rows] = current[top + 1 : bottom + 1] = decoded
        prev2, prev1 = prev1, current
    return pixels
