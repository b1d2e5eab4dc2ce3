"""Find near-duplicate embeddings by counting collisions on sorted one-dimensional projections.

Exact duplicates are collapsed before the search. Distinct vectors are routed to overlapping cells
of bounded size, where pairs with enough collisions are verified by exact cosine similarity. Each
task returns neighbour counts and a spanning forest instead of the full edge list. Vectors close
enough that every pair must match form a clique, and are only compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    first,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hingeline.functions.matrices import split_batches
from hingeline.functions.vectors import all_finite, dot, norm
from hingeline.llm.components import find_local_roots, with_component_ids
from hingeline.llm.frames import lookup_join, salted_join, materialize, tile_buckets
from hingeline.llm.projections import CollisionCounter, Router
from hingeline.runtime import map_batches

CELL_ROWS = 512
SLICE_ROWS = 1024
# Approximate number of array elements per chunk when verifying candidate pairs.
CHUNK_VALUES = 1 << 20
CELL_KEY = ("width", "cell")
TILE_KEY = (*CELL_KEY, "low_slice", "high_slice")
TILE_LINKS_SCHEMA = "node long, other long, near long"


def embedding_components(
    embeddings: DataFrame, min_cosine: float = 0.9, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Cluster rows by `embedding`, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Pairs below `min_cosine` are never linked. A pair at the threshold is found with probability
    `recall`, and closer pairs are far less likely to be missed. `n_links` counts the other directly
    linked rows, including duplicates. `component_id` is the smallest id in the component, and rows
    with that id are marked `kept`.

    Vectors of different dimensions are never linked, and a shared id does not link two rows. A row
    has no links if its id is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite element.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    vector = col("embedding")
    is_valid = (
        isnotnull("vec_id") & all_finite("embedding") & exists(vector, lambda x: x != 0)
    )
    # Use a 128-bit digest, since 64-bit hashes of distinct vectors would collide in a large table.
    digest = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    hashed = embeddings.select("vec_id", vector, when(is_valid, digest).alias("digest"))
    members = materialize(hashed.drop("embedding"))
    distinct = (
        hashed.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first(vector).alias("embedding"),
        )
    )
    # These surrogate keys only need to be unique, and are materialized before they are read.
    distinct = distinct.withColumn("node", monotonically_increasing_id())

    # Relaxing the collision threshold is cheap, so routing gets most of the false-negative budget.
    n_distinct = members.select(count_distinct("digest")).first()[0]
    router = Router.calibrated(
        n_distinct, CELL_ROWS, min_cosine, 0.9 * (1 - recall), seed
    )
    counter = CollisionCounter.calibrated(min_cosine, 0.1 * (1 - recall), seed)
    routed_schema = distinct.withColumn("cells", lit(None).cast("array<long>")).schema
    points = materialize(
        map_batches(distinct, partial(_with_cells, router), routed_schema)
    )
    cliques = materialize(_find_cliques(_build_postings(points), min_cosine))
    with_cliques = lookup_join(points, cliques.drop("copies"), ["node"], "node")
    tiles = tile_buckets(
        _build_postings(with_cliques), CELL_KEY, "node", SLICE_ROWS, "clique"
    ).groupBy(*TILE_KEY)
    tile_links = materialize(
        tiles.applyInArrow(
            lambda tile: _link_tile(counter, min_cosine, tile), TILE_LINKS_SCHEMA
        )
    )

    clique_links = cliques.select("node", col("clique").alias("other"))
    clique_sizes = materialize(
        cliques.groupBy("clique").agg(F.sum("copies").alias("in_clique"))
    )
    n_links = coalesce("in_clique", "copies") - 1 + zeroifnull("near")
    link_counts = (
        lookup_join(with_cliques, clique_sizes, ["clique"], "node")
        .join(
            tile_links.groupBy("node").agg(F.sum("near").alias("near")), "node", "left"
        )
        .select("digest", "node", "first_id", n_links.alias("n_links"))
    )
    components = with_component_ids(
        link_counts, tile_links.drop("near").unionByName(clique_links)
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return salted_join(members, components, ["digest"], "vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_postings(points: DataFrame) -> DataFrame:
    """Explode points to one row per cell. Vectors of different dimensions never share a cell."""
    with_width = points.drop("digest", "first_id").withColumn(
        "width", size("embedding")
    )
    return with_width.withColumn("cell", explode("cells"))


def _find_cliques(postings: DataFrame, min_cosine: float) -> DataFrame:
    """Return `node`, `copies` and `clique` for points near a random pivot of an oversized cell.

    Points within half the threshold angle of a pivot are within the full angle of each other.
    """
    hot_cells = postings.groupBy(*CELL_KEY).count().where(col("count") > SLICE_ROWS)
    hot_rows = lookup_join(postings, materialize(hot_cells), CELL_KEY, "node", "semi")
    pivot = min_by(struct("node", "embedding"), xxhash64("embedding")).alias("pivot")
    norms = norm("embedding"), norm("pivot.embedding")
    cosine = try_divide(dot("embedding", "pivot.embedding"), norms[0] * norms[1])
    # Guard against false positives from rounding error and from squares that overflow or underflow.
    norms_in_range = norms[0].between(1e-100, 1e100) & norms[1].between(1e-100, 1e100)
    return (
        salted_join(
            hot_rows, hot_rows.groupBy(*CELL_KEY).agg(pivot), CELL_KEY, "node", "inner"
        )
        .where((cosine >= math.sqrt((1 + min_cosine) / 2) + 1e-9) & norms_in_range)
        .groupBy("node", "copies")
        .agg(min_by("pivot.node", xxhash64("pivot.embedding")).alias("clique"))
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled by powers of two to keep squares in range."""
    vectors = _to_matrix(list_array).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_cells(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SLICE_ROWS):
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            sub_batch = batch.filter(dims == dim)
            cells = router.cells(
                _l2_normalize(_rescale_vectors(sub_batch["embedding"]))
            )
            yield sub_batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int64()))
            )


def _link_tile(
    counter: CollisionCounter, min_cosine: float, table: pa.Table
) -> pa.Table:
    """Return each linked node with its root and matching row count (`near`) within one tile."""
    tile = table.combine_chunks().to_batches()[0]
    _, cell, low, high = (tile[name][0].as_py() for name in TILE_KEY)
    nodes, copies, slice_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "slice")
    )
    vectors = _rescale_vectors(tile["embedding"])
    cells = _to_matrix(tile["cells"])
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)

    queries = np.flatnonzero(slice_ids == low)
    targets = np.flatnonzero(slice_ids == high)
    is_candidate = counter.candidates(
        _l2_normalize(vectors[queries]), _l2_normalize(vectors[targets])
    )
    cliques = tile["clique"].fill_null(tile["node"]).to_numpy()
    is_candidate &= cliques[queries, None] != cliques[targets]
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    pairs = np.stack([queries[rows], targets[columns]])

    def verify_pairs(chunk: np.ndarray) -> np.ndarray:
        # A pair can share several cells. Keep it only in the lowest one to avoid double counting.
        cells_a = cells[chunk[0], :, None]
        cells_b = cells[chunk[1], None]
        a, b = chunk = chunk[
            :, ~((cells_a == cells_b) & (cells_a < cell)).any(axis=(1, 2))
        ]
        cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
            sq_norms[a] * sq_norms[b]
        )
        return chunk[:, cosines >= min_cosine]

    n_chunks = (
        1 + len(rows) * max(vectors.shape[1], cells.shape[1] ** 2) // CHUNK_VALUES
    )
    links = np.hstack(
        [verify_pairs(chunk) for chunk in np.array_split(pairs, n_chunks, axis=1)]
    )
    edges = nodes[links].astype(np.int64)
    linked_nodes, roots = find_local_roots(*edges)
    n_matches = np.bincount(
        linked_nodes.searchsorted(edges.ravel()), copies[links[::-1].ravel()]
    )
    return pa.table(
        {"node": linked_nodes, "other": roots, "near": n_matches.astype(np.int64)}
    )
