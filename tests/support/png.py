"""A reference PNG encoder and decoder that follow the specification byte by byte."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def encode_chunk(chunk_type: bytes, payload: bytes) -> bytes:
    checksum = struct.pack(">I", zlib.crc32(chunk_type + payload))
    return struct.pack(">I", len(payload)) + chunk_type + payload + checksum


def _predict_byte(
    filter_type: int, row: list[int], prev_row: list[int], i: int, bytes_per_pixel: int
) -> int:
    left, upper_left = (
        (row[i - bytes_per_pixel], prev_row[i - bytes_per_pixel])
        if i >= bytes_per_pixel
        else (0, 0)
    )
    up = prev_row[i]
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def encode(pixels, filters=(0,), palette=None) -> bytes:
    """Encode a height x width x channels array as a PNG, cycling through the filters by row."""
    pixels = np.asarray(pixels, np.uint8)
    height, width, bytes_per_pixel = pixels.shape
    data, prev_row = bytearray(), [0] * (width * bytes_per_pixel)
    for row_index, row in enumerate(pixels.reshape(height, -1).tolist()):
        filter_type = filters[row_index % len(filters)]
        data.append(filter_type)
        data.extend(
            (row[i] - _predict_byte(filter_type, row, prev_row, i, bytes_per_pixel))
            % 256
            for i in range(len(row))
        )
        prev_row = row
    colour_type = COLOUR_TYPES[bytes_per_pixel] if palette is None else 3
    compressed = zlib.compress(data)
    return b"".join(
        [
            SIGNATURE,
            encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            (
                b""
                if palette is None
                else encode_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
            ),
            encode_chunk(b"IDAT", compressed[:7]),
            encode_chunk(b"IDAT", compressed[7:]),
            encode_chunk(b"IEND", b""),
        ]
    )


def decode(body: bytes | None) -> np.ndarray | None:
    """Decode a valid PNG to BGR pixels. Return None for missing, non-PNG or truncated input."""
    if (
        not body
        or not body.startswith(SIGNATURE)
        or not body.endswith(encode_chunk(b"IEND", b""))
    ):
        return None
    chunks, remaining = {}, body[8:]
    while remaining:
        length = int.from_bytes(remaining[:4], "big")
        chunks[remaining[4:8]] = (
            chunks.get(remaining[4:8], b"") + remaining[8 : 8 + length]
        )
        remaining = remaining[12 + length :]
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    bytes_per_pixel = (scanlines.shape[1] - 1) // width
    rows = [[0] * (width * bytes_per_pixel)]
    for filter_type, *row in scanlines.tolist():
        for i in range(len(row)):
            row[i] = (
                row[i] + _predict_byte(filter_type, row, rows[-1], i, bytes_per_pixel)
            ) % 256
        rows.append(row)
    pixels = np.array(rows[1:], np.uint8).reshape(height, width, bytes_per_pixel)
    if colour_type == 3:
        pixels = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            pixels[:, :, 0]
        ]
    return pixels[:, :, [0, 0, 0] if colour_type in (0, 4) else [2, 1, 0]]
