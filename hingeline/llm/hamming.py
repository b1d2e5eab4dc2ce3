"""Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into partitions and assign each a threshold of at least -1, such that
sum(threshold + 1) = max_distance + 1. Two fingerprints within that distance are then within the
threshold in at least one partition (Qin et al., ICDE 2018). Each fingerprint is indexed by its
value in every partition and probes with the thresholds that minimize its own cost, skipping
partitions where its value is a hot key. Estimates affect only the cost, never the result.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, collect_list, struct

from hingeline.functions.matrices import split_batches
from hingeline.llm.components import find_local_roots
from hingeline.llm.frames import materialize, tile_buckets
from hingeline.runtime import map_batches

BITS = 64
# Maximum width of a piece (sub-partition). Exact per-piece histograms estimate candidate counts.
PIECE_BITS = 11
# Assumed cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 64
SLICE_ROWS = 1024
POSTINGS_SCHEMA = (
    "bucket long, node long, fingerprint long, filed boolean, probing boolean"
)


def find_hamming_links(points: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `other`) with the same components as all pairs within `max_distance`.

    `points` must be a materialized table of distinct `fingerprint`s, each with a unique `node`.
    Each task returns a spanning forest of its verified pairs instead of the full edge list.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    n_points = points.count()
    widths = partition_widths(n_points, max_distance)
    cooccurrences = _sum_bit_counts(
        points, _count_bit_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS)
    partitions = group_correlated_bits(cooccurrences / max(n_points, 1), widths)
    pieces = [piece for bits in partitions for piece in _pieces(bits)]
    histograms = _sum_bit_counts(
        points, partial(_histograms, pieces), len(pieces) << PIECE_BITS
    )
    planner = ProbePlanner(
        partitions, histograms.reshape(len(pieces), -1), max_distance
    )

    postings = materialize(map_batches(points, planner.postings, POSTINGS_SCHEMA))
    tiles = (
        tile_buckets(postings, ["bucket"], "node", SLICE_ROWS)
        .groupBy("bucket", "low_slice", "high_slice")
        .agg(
            collect_list(struct("node", "fingerprint", "filed", "probing")).alias(
                "members"
            )
        )
        .where((F.size("members") > 1) & array_contains("members.filed", True))
    )
    verify = partial(_verify_candidates, max_distance)
    return map_batches(tiles.select("members"), verify, "node long, other long")


def partition_widths(n_points: int, max_distance: int) -> list[int]:
    """Return the cheapest even split of the bits. Larger tables get fewer, wider partitions."""

    def estimate_cost(widths: list[int]) -> float:
        n_probes = np.array([_count_probes(width, max_distance) for width in widths])
        costs = n_probes * (PROBE_COST + n_points / np.exp2(widths)[:, None])
        thresholds = allocate_thresholds(costs[None])[0]
        return costs[np.arange(len(widths)), thresholds + 1].sum()

    counts = range(2, max(2, max_distance + 1) + 1)
    return min(
        ([len(part) for part in np.array_split(range(BITS), n)] for n in counts),
        key=estimate_cost,
    )


def group_correlated_bits(
    joint_probs: np.ndarray, widths: list[int]
) -> list[np.ndarray]:
    """Build partitions of the given widths by greedily adding the most correlated remaining bit.

    `joint_probs[i, j]` is the fraction of fingerprints with both bits set. Concentrating the skew
    in a few partitions keeps the others selective for the fingerprints that cause it.
    """
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    abs_corr = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    unused, partitions = list(range(BITS)), []
    for width in widths:
        bits = []
        while len(bits) < width:
            bits.append(
                unused.pop(
                    abs_corr[np.ix_(unused, bits or unused)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's cheapest thresholds that miss no match, by dynamic programming.

    `costs[f, p, t + 1]` is the cost of threshold t in partition p for fingerprint f.
    """
    n_rows, n_partitions, n_levels = costs.shape
    # best[f, b] is the minimum cost of allocating b levels across the partitions processed so far.
    best = np.full((n_rows, n_levels), np.inf)
    best[:, 0] = 0
    choices = np.zeros(costs.shape, int)
    for part in range(n_partitions):
        for budget in reversed(range(n_levels)):
            options = best[:, budget::-1] + costs[:, part, : budget + 1]
            choices[:, part, budget], best[:, budget] = options.argmin(
                axis=1
            ), options.min(axis=1)
    levels = np.zeros((n_rows, n_partitions), int)
    remaining = np.full(n_rows, n_levels - 1)
    for part in reversed(range(n_partitions)):
        levels[:, part] = choices[np.arange(n_rows), part, remaining]
        remaining -= levels[:, part]
    return levels - 1


class ProbePlanner:
    """Plans each fingerprint's probes. Its size is independent of the number of fingerprints."""

    def __init__(
        self, partitions: list[np.ndarray], histograms: np.ndarray, max_distance: int
    ):
        self._partitions = partitions
        self._max_distance = max_distance
        self._n_points = max(histograms[0].sum(), 1)
        probs = iter(histograms / self._n_points)
        self._pieces = [
            [
                (piece, self._shares_by_distance(next(probs), len(piece)))
                for piece in _pieces(bits)
            ]
            for bits in partitions
        ]

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return a threshold per partition for each row of a bit matrix."""
        costs = []
        for partition, pieces in zip(self._partitions, self._pieces, strict=True):
            candidates = np.pad(self._candidates(bits, pieces), ((0, 0), (1, 0)))
            costs.append(
                candidates
                + PROBE_COST * _count_probes(len(partition), self._max_distance)
            )
        return allocate_thresholds(np.stack(costs, axis=1))

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a row per bucket a fingerprint is indexed in (`filed`), is `probing`, or both."""
        for batch in split_batches(batches, 4096):
            nodes = batch["node"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            bits = to_bit_matrix(fingerprints)
            for part, thresholds in enumerate(self.thresholds(bits).T):
                partition = self._partitions[part]
                buckets = _pack_bits(bits, partition) | part << BITS // 2
                for radius in range(max(thresholds.max(), 0) + 1):
                    masks = _flip_masks(len(partition), radius)
                    selected = np.flatnonzero((thresholds >= radius) | (radius == 0))
                    rows = selected.repeat(len(masks))
                    yield pa.record_batch(
                        {
                            "bucket": (buckets[selected, None] ^ masks).ravel(),
                            "node": nodes[rows],
                            "fingerprint": fingerprints[rows],
                            "filed": np.full(len(rows), radius == 0),
                            "probing": thresholds[rows] >= 0,
                        }
                    )

    def _shares_by_distance(self, probs: np.ndarray, width: int) -> np.ndarray:
        """Return the fraction of fingerprints at each distance from each value of a piece."""
        values = np.arange(1 << width)[:, None]
        distances = range(self._max_distance + 1)
        return np.column_stack(
            [probs[values ^ _flip_masks(width, d)].sum(axis=1) for d in distances]
        )

    def _candidates(self, bits: np.ndarray, pieces: list) -> np.ndarray:
        """Estimate a partition's candidate count at each threshold, assuming independent pieces."""
        n_distances = self._max_distance + 1
        probs = np.tile(np.eye(n_distances)[0], (len(bits), 1))
        for piece, by_distance in pieces:
            piece_probs = by_distance[_pack_bits(bits, piece)]
            sums = [
                (probs[:, d::-1] * piece_probs[:, : d + 1]).sum(axis=1)
                for d in range(n_distances)
            ]
            probs = np.column_stack(sums)
        return self._n_points * probs.cumsum(axis=1)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _pack_bits(bits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return bits[:, chosen] @ (1 << np.arange(len(chosen)))


def _pieces(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / PIECE_BITS))


def _flip_masks(width: int, n_bits: int) -> np.ndarray:
    """Return all masks of `width` bits with exactly `n_bits` set."""
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), n_bits)
    ]
    return np.array(masks, np.int64)


def _count_probes(width: int, max_distance: int) -> np.ndarray:
    """Count the values within each threshold from -1 to `max_distance`."""
    return np.cumsum([0.0, *(math.comb(width, d) for d in range(max_distance + 1))])


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    matrix = bits.astype(float)
    return (matrix.T @ matrix).ravel()


def _histograms(pieces: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    counts = [
        np.bincount(_pack_bits(bits, piece), minlength=1 << PIECE_BITS)
        for piece in pieces
    ]
    return np.concatenate(counts)


def _sum_bit_counts(
    points: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to each batch's bit matrix and sum the resulting arrays of `size` counts."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            count_fn(to_bit_matrix(batch["fingerprint"].to_numpy()))
            for batch in batches
        )
        yield pa.record_batch({"at": np.arange(size), "n": sum(counts, np.zeros(size))})

    partial_sums = points.select("fingerprint").mapInArrow(
        sum_partition, "at long, n double"
    )
    aggregated = partial_sums.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size)
    totals[aggregated["at"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its indexed fingerprints by full 64-bit Hamming distance."""
    for batch in batches:
        tiles = batch["members"]
        nodes, fingerprints, is_indexed, is_probe = (
            field.to_numpy(zero_copy_only=False) for field in tiles.values.flatten()
        )
        fingerprints = fingerprints.view(np.uint64)
        forests = []
        for start, end in pairwise(tiles.offsets.to_pylist()):
            rows = np.arange(start, end)
            probes = rows[is_probe[start:end]]
            indexed = rows[is_indexed[start:end]]
            distances = np.bitwise_count(
                fingerprints[probes, None] ^ fingerprints[indexed]
            )
            src, dst = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(src):
                forests.append(
                    find_local_roots(nodes[probes[src]], nodes[indexed[dst]])
                )
        if forests:
            yield pa.record_batch(
                list(find_local_roots(*np.hstack(forests))), ["node", "other"]
            )
