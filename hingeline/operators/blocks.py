"""Distributed sums over feature vectors, used in each iteration of every training algorithm.

Each task accumulates its rows into one array, and the arrays are combined by tree aggregation.
Executor output therefore scales with the model size, not the number of samples.
"""

import gc
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from hingeline.functions.matrices import group_row_indices, iter_feature_matrices
from hingeline.runtime import cached, checkpoint_df, map_batches, get_num_partitions

MIN_PARTITIONS = 4
# Large enough for fast matrix products, small enough for an unpacked block to fit in CPU cache.
BLOCK_ROWS = 256
SCAN_PARTITIONS_PER_TASK = 8
# Partial sums are merged on the executors until the driver would collect at most this much.
FETCH_BYTES = 128 * 1024 * 1024
FAN_IN = 32
# Fewer objects than importing NumPy creates, but more than Python freezes by default.
LIBRARY_OBJECTS = 10_000

PARTIAL_SUM_SCHEMA = StructType([StructField("total", BinaryType())])
PACKED_FIELDS = [
    StructField(name, BinaryType()) for name in ("tags", "positions", "values")
]


def tasks_per_pass(df: DataFrame, n_partitions: int) -> int:
    """Return the number of tasks to use for aggregating `n_partitions` scan partitions.

    Every task returns a full array, so use as few task waves as possible without making tasks
    too large to cache or retry.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_partitions / (n_cores * SCAN_PARTITIONS_PER_TASK))
    return max(1, min(n_partitions, n_waves * n_cores))


def sum_batches(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    n_partitions: int,
) -> np.ndarray:
    """Sum all batches into an array of `shape`, updated in place by `accumulate(total, batch)`."""
    partials = df.mapInArrow(
        _make_partition_summer(accumulate, shape), PARTIAL_SUM_SCHEMA
    )
    while n_partitions > 1 and n_partitions * 8 * math.prod(shape) > FETCH_BYTES:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials = partials.repartition(n_partitions).mapInArrow(
            _make_partition_summer(_add_partials, shape), PARTIAL_SUM_SCHEMA
        )
    collected = (np.frombuffer(row.total).reshape(shape) for row in partials.collect())
    return sum(collected, np.zeros(shape))


def _make_partition_summer(accumulate: Callable, shape: tuple[int, ...]) -> Callable:
    def sum_partition(batches):
        # PySpark runs a full garbage collection between tasks, which can take longer than a pass.
        # Freezing the imported libraries' objects once per worker makes that cost negligible.
        if gc.get_freeze_count() < LIBRARY_OBJECTS:
            gc.freeze()
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    return sum_partition


def _add_partials(total: np.ndarray, batch: pa.RecordBatch) -> None:
    for partial in batch["total"]:
        total += np.frombuffer(partial.as_buffer()).reshape(total.shape)


class Blocks:
    """Cached vectors, packed into blocks so that NumPy processes matrices instead of rows.

    A block holds vectors from one *group*, such as a class, each with an integer *tag*, such as
    its index. Blocks are built within partitions, so a large group is spread over many blocks
    and executors. Only non-zero values are stored: network activations are mostly zero, and take
    about a sixth of the memory in sparse form.
    """

    def __init__(self, rows: DataFrame, width: int, partitions: int):
        self.rows = rows
        self.width = width
        self.partitions = partitions

    def of_groups(self, groups: list) -> "Blocks":
        """Filter to the given groups, so that other blocks are not sent to Python workers."""
        in_groups = array_contains(lit(np.array(groups, np.int32)), col("group"))
        return Blocks(self.rows.where(in_groups), self.width, self.partitions)

    def total(self, accumulate: Callable, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the blocks in one pass, calling `accumulate(total, group, tags, vectors)` on each."""
        width = self.width

        def accumulate_blocks(total, batch):
            for group, tags, positions, values in zip(*batch.columns):
                tags = np.frombuffer(tags.as_buffer(), np.int32)
                positions = np.frombuffer(positions.as_buffer(), np.uint32)
                values = values.as_buffer()
                dtype = np.float32 if values.size == positions.nbytes else np.float64
                vectors = np.zeros(len(tags) * width)
                vectors[positions] = np.frombuffer(values, dtype)
                accumulate(total, group.as_py(), tags, vectors.reshape(-1, width))

        return sum_batches(self.rows, accumulate_blocks, shape, self.partitions)


class LocalBlocks:
    """In-memory counterpart of `Blocks` for a single task, grouped by class and tagged by index."""

    def __init__(self, samples: pa.Table, width: int):
        self.width = width
        self._blocks = [
            (
                class_name,
                batch["sample_index"].to_numpy()[rows],
                vectors[rows].astype(np.float64),
            )
            for batch, vectors in iter_feature_matrices(samples.to_batches(), width)
            for class_name, rows in group_row_indices(batch["class_name"], BLOCK_ROWS)
        ]

    def total(self, accumulate: Callable, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the blocks locally in one pass. See `Blocks.total`."""
        total = np.zeros(shape)
        for block in self._blocks:
            accumulate(total, *block)
        return total


@contextmanager
def packed(
    samples: DataFrame,
    width: int,
    group: Column,
    tag: Column,
    min_partitions: int = MIN_PARTITIONS,
) -> Iterator[Blocks]:
    """Pack the samples' `features` into blocks that stay cached until the context exits.

    The blocks are checkpointed first, so losing an executor during training only requires
    re-reading its blocks instead of scanning and parsing the source again.
    """
    df = samples.select(group.alias("group"), tag.cast("int").alias("tag"), "features")

    def pack(batches):
        for batch, vectors in iter_feature_matrices(batches, width):
            tags = batch["tag"].to_numpy()
            blocks = [
                (
                    group_key,
                    tags[row_indices].tobytes(),
                    *_pack_sparse(vectors[row_indices]),
                )
                for group_key, row_indices in group_row_indices(
                    batch["group"], BLOCK_ROWS
                )
            ]
            fields = [batch.schema.field("group")] + [
                (f.name, pa.binary()) for f in PACKED_FIELDS
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*blocks)], pa.schema(fields)
            )

    blocks = checkpoint_df(
        map_batches(df, pack, StructType([df.schema["group"], *PACKED_FIELDS]))
    )
    current_partitions = get_num_partitions(blocks)
    target_partitions = max(min_partitions, tasks_per_pass(blocks, current_partitions))
    if current_partitions < target_partitions:
        blocks = checkpoint_df(blocks.repartition(target_partitions))
    elif current_partitions > target_partitions:
        blocks = blocks.coalesce(target_partitions)
    with cached(blocks):
        yield Blocks(blocks, width, target_partitions)


def _pack_sparse(vectors: np.ndarray) -> tuple[bytes, bytes]:
    """Serialise the positions and values of non-zero entries, using float32 when lossless."""
    positions = np.flatnonzero(vectors != 0)
    values = vectors.ravel()[positions]
    with np.errstate(over="ignore"):
        values_float32 = values.astype(np.float32)
    stored = values_float32 if np.array_equal(values_float32, values) else values
    return positions.astype(np.uint32).tobytes(), stored.tobytes()
