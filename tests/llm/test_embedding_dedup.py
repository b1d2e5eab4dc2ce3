import math

import numpy as np
import pytest

from hingeline.llm import embedding_dedup, queries
from hingeline.llm.embedding_dedup import embedding_components
from hingeline.llm.projections import CollisionCounter, Router
from tests.llm.support import frame, reference_connected_components, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = np.random.default_rng([seed, 9]).standard_normal((2, count, 64))
    base = units(base)
    orthogonal = units(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def to_embedding_rows(vectors: np.ndarray) -> list[dict]:
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def brute_force_dedup(rows: list[dict]) -> list[tuple]:
    ids = np.array([row["vec_id"] for row in rows])
    vectors = units(np.array([row["embedding"] for row in rows]))
    adjacency = vectors @ vectors.T >= 0.9
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    link_counts = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    return sorted(
        (
            (vec_id, n, roots[vec_id], vec_id == roots[vec_id])
            for vec_id, n in link_counts
        ),
        key=repr,
    )


def test_query_matches_brute_force(spark, data_dir, given):
    actual = queries.embedding_duplicates(spark, data_dir)
    assert to_sorted_tuples(actual, *COLUMNS) == brute_force_dedup(given("embeddings"))


@pytest.mark.parametrize("noise", [0.12, 0.2], ids=["tight", "loose"])
def test_skewed_clusters_and_chain_match_brute_force(
    spark, monkeypatch, no_broadcasts, noise
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 64)
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", 100)
    background = np.random.default_rng(1).standard_normal((700, 64))
    near_duplicates = background[0] + noise * background[100:500]
    exact_duplicates = np.repeat([near_duplicates[0], background[1]], 150, axis=0)
    angles = 0.27 * np.arange(12)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 62)))
    below_threshold = make_pairs_with_cosine(0.8999, 50)
    rows = to_embedding_rows(
        np.vstack(
            [near_duplicates, background, exact_duplicates, chain, *below_threshold]
        )
    )
    actual = embedding_components(frame(spark, rows, EMBEDDINGS_SCHEMA))
    assert to_sorted_tuples(actual, *COLUMNS) == brute_force_dedup(rows)


def test_recall_just_above_cosine_threshold(spark):
    rows = to_embedding_rows(np.vstack(make_pairs_with_cosine(0.9001, 4000)))
    actual = embedding_components(frame(spark, rows, EMBEDDINGS_SCHEMA))
    assert actual.where("n_links = 1").count() / len(rows) >= 0.995


def test_collision_counter_has_high_recall_and_few_false_positives():
    is_candidate = CollisionCounter.calibrated(0.9, 1e-4, seed=0).candidates(
        *make_pairs_with_cosine(0.9, 1000)
    )
    assert np.trace(is_candidate) >= 995
    assert is_candidate.sum() - np.trace(is_candidate) < 1000


def test_two_level_routing_colocates_similar_pairs_with_low_fanout():
    router = Router.calibrated(200_000, 512, min_cosine=0.9, miss_rate=0.01, seed=0)
    left_cells, right_cells = map(router.cells, make_pairs_with_cosine(0.9, 2000))
    assert router.n_levels == 2 and router.n_cells_each < 30
    assert (left_cells[:, :, None] == right_cells[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.98


def test_edge_case_vectors(spark):
    cases = [
        (1, [3.0, 1.0, 0.0], 3, 1),
        (2, [3.0, 0.0, 1.0], 3, 1),
        (2, [3.0, 0.0, 1.0], 3, 1),
        (3, [3 * 2.0**700, 0.0, 2.0**700], 3, 1),
        (4, [-3.0, -1.0, 0.0], 0, 4),
        (5, [3.0, 1.0], 1, 5),
        (6, [3e-310, 1e-310], 1, 5),
        (None, [3.0, 1.0, 0.0], 0, None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        *([3.0, 1.0, x] for x in (None, math.nan, math.inf)),
    ]
    cases += [
        (10 + i, vector, 0, 10 + i) for i, vector in enumerate(invalid_vectors * 2)
    ]
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector, *_ in cases]
    actual = embedding_components(frame(spark, rows, EMBEDDINGS_SCHEMA))
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in cases
    ]
    assert to_sorted_tuples(actual, *COLUMNS) == sorted(expected, key=repr)


def test_duplicate_ids_do_not_add_or_drop_links(spark):
    cases = [
        (1, [1.0, 0.0], 1, 1),
        (5, [1.0, 0.1], 1, 1),
        (5, [0.0, 1.0], 1, 5),
        (9, [0.1, 1.0], 1, 5),
        (7, [-1.0, 0.0], 1, 7),
        (7, [-1.0, 0.1], 1, 7),
    ]
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector, *_ in cases]
    actual = embedding_components(frame(spark, rows, EMBEDDINGS_SCHEMA))
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in cases
    ]
    assert to_sorted_tuples(actual, *COLUMNS) == sorted(expected, key=repr)


def test_empty_input_and_invalid_recall(spark):
    empty_df = frame(spark, [], EMBEDDINGS_SCHEMA)
    assert embedding_components(empty_df).collect() == []
    with pytest.raises(ValueError, match="recall"):
        embedding_components(empty_df, recall=1.0)
