"""Bloom filter cascade for exact membership tests over a known universe (Larisch et al., 2017).

The first level stores the listed keys. The second stores the first level's false positives from
the rest of the universe, the third stores the listed keys that match the second, and so on until
a level has no false positives. A key is listed if and only if it passes an odd number of levels.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_or
from xxhash import xxh3_128_digest

from hingeline.llm.frames import materialize

# Upper bound on the target false positive rate used to size each level.
FALSE_POSITIVE_RATE = 1 / 64
MAX_LEVELS = 64

# (number of hash functions, bit array as 64-bit words). A level's depth is its hash seed.
BloomFilter = tuple[int, np.ndarray]


def compute_filter_size(n_keys: int, n_excluded: int) -> tuple[int, int]:
    """Return (n_hashes, n_words) for a level with fewer expected false positives than keys.

    This makes the cascade grow with the number of listed keys, but only logarithmically with
    the size of the universe.
    """
    fp_rate = min(FALSE_POSITIVE_RATE, max(n_keys, 1) / (2 * max(n_excluded, 1)))
    n_hashes = math.ceil(-math.log2(fp_rate))
    return n_hashes, max(1, math.ceil(n_keys * n_hashes / math.log(2) / 64))


def build_cascade(
    listed_keys: DataFrame, universe: DataFrame, n_universe: int
) -> list[BloomFilter]:
    """Build a cascade that separates the distinct `listed_keys` from the rest of `universe`.

    Both DataFrames have a string `key` column. `universe` may contain duplicates, and `n_universe`
    is its approximate distinct count. It is scanned once, and only keys that pass the first level
    are shuffled.
    """
    spark, levels = listed_keys.sparkSession, []
    included = listed_keys
    excluded = universe
    n_excluded = n_universe
    while n_included := included.count():
        depth = len(levels)
        if depth == MAX_LEVELS:
            raise RuntimeError(
                f"the cascade still makes mistakes after {MAX_LEVELS} levels"
            )
        levels.append(
            _build_level(included, depth, *compute_filter_size(n_included, n_excluded))
        )
        false_positives = excluded.where(
            _might_contain_column(spark, levels[-1], depth)
        )
        if depth == 0:
            false_positives = false_positives.distinct().join(
                listed_keys, "key", "anti"
            )
        included, excluded, n_excluded = (
            materialize(false_positives),
            included,
            n_included,
        )
    return levels


def filter_listed_keys(
    spark: SparkSession, levels: Sequence[BloomFilter], keys: Column
) -> Column:
    """Filter an array column to its listed keys. All keys must be in the cascade's universe."""
    broadcast_levels = spark.sparkContext.broadcast(levels)

    @arrow_udf("array<string>")
    def filter_keys(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        encoded = flat_keys.dictionary_encode()
        depths = np.zeros(len(encoded.dictionary), int)
        for depth, level in enumerate(broadcast_levels.value):
            candidates = np.flatnonzero(depths == depth)
            depths[candidates] += _might_contain(
                level, depth, encoded.dictionary.take(candidates)
            )
        is_listed = (depths % 2 == 1)[encoded.indices.to_numpy()]
        input_offsets = key_lists.offsets.to_numpy()
        offsets = np.append(0, is_listed.cumsum())[input_offsets - input_offsets[0]]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_keys.filter(is_listed)
        )

    return filter_keys(keys)


def _hash_to_bits(
    keys: pa.Array, seed: int, n_hashes: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key and hash function."""
    digests = b"".join(
        map(xxh3_128_digest, keys.cast(pa.binary()).to_pylist(), repeat(seed))
    )
    halves = np.frombuffer(digests, "<u8").reshape(-1, 2)
    hashes = halves[:, :1] + halves[:, 1:] * np.arange(n_hashes, dtype=np.uint64)
    return (hashes % n_words).astype(np.int64), 1 << (hashes >> 58).astype(np.int64)


def _might_contain(level: BloomFilter, seed: int, keys: pa.Array) -> np.ndarray:
    n_hashes, words = level
    word_indices, masks = _hash_to_bits(keys, seed, n_hashes, len(words))
    return (words[word_indices] & masks != 0).all(axis=1)


def _might_contain_column(spark: SparkSession, level: BloomFilter, seed: int) -> Column:
    broadcast_level = spark.sparkContext.broadcast(level)

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        return pa.array(
            _might_contain(broadcast_level.value, seed, encoded.dictionary)
        ).take(encoded.indices)

    return might_contain("key")


def _build_level(
    keys: DataFrame, seed: int, n_hashes: int, n_words: int
) -> BloomFilter:
    """Build per-partition filters and merge them by bitwise OR; only the result is collected."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.int64)
        for batch in batches:
            np.bitwise_or.at(
                words, *_hash_to_bits(batch["key"], seed, n_hashes, n_words)
            )
        yield pa.record_batch(
            {"number": np.flatnonzero(words), "bits": words[words != 0]}
        )

    partial_filters = keys.mapInArrow(set_bits, "number long, bits long")
    merged = (
        partial_filters.groupBy("number").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged["number"].to_numpy()] = merged["bits"].to_numpy()
    return n_hashes, words
