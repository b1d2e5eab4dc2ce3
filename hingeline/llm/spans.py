"""Split Arrow batches by byte size to bound task memory when texts are long."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split the array into contiguous slices, each under `max_bytes` excluding its first text."""
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]
