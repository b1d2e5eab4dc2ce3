import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hingeline.llm import hamming, queries
from hingeline.llm.frames import materialize
from hingeline.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    partition_widths,
)
from hingeline.llm.simhash import drop_near_duplicates, simhash_components
from hingeline.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_REGEX,
    document,
    frame,
    generate_text,
    reference_connected_components,
    to_sorted_tuples,
)


def fingerprint(text: str | None) -> int:
    words = WORD_REGEX.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    links = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, links)


def test_query_matches_brute_force(spark, data_dir, given):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"]) for row in given("documents")
    }
    roots = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    actual = queries.simhash_duplicates(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_edge_case_documents_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"]) for row in EDGE_CASE_DOCUMENTS
    }
    roots = brute_force_components(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    actual = simhash_components(frame(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert to_sorted_tuples(actual, "doc_id") == to_sorted_tuples(
        EDGE_CASE_DOCUMENTS, "doc_id"
    )
    for row in actual:
        assert row.fingerprint % 2**64 == fingerprints[row.doc_id]
        assert row.component_id == roots.get(row.doc_id)


def test_keeps_one_document_per_component(spark, no_broadcasts):
    near_duplicate = document(
        300, EDGE_CASE_DOCUMENTS[12]["text"].upper() + " and a footer"
    )
    exact_duplicates = [
        document(i, EDGE_CASE_DOCUMENTS[10]["text"]) for i in range(100, 300)
    ]
    documents = frame(spark, [*EDGE_CASE_DOCUMENTS, near_duplicate, *exact_duplicates])
    deduplicated = drop_near_duplicates(documents)
    expected_ids = {row["doc_id"] for row in EDGE_CASE_DOCUMENTS} - {1, 2, 11}
    assert deduplicated.columns == documents.columns
    assert to_sorted_tuples(deduplicated, "doc_id") == sorted(
        zip(expected_ids), key=repr
    )


@pytest.mark.parametrize(
    "max_distance, widths",
    [(0, None), (3, None), (3, [22, 21, 21]), (3, [32, 32]), (6, None)],
)
def test_skewed_buckets_preserve_connectivity(spark, monkeypatch, max_distance, widths):
    monkeypatch.setattr(hamming, "SLICE_ROWS", 40)
    monkeypatch.setattr(hamming, "PROBE_COST", 0.5)
    if widths:
        monkeypatch.setattr(hamming, "partition_widths", lambda *_: widths)
    rng = random.Random(max_distance)
    # Half of the seeds share their top 40 bits. Every seed has a variant at max_distance or one bit beyond.
    seeds = [rng.getrandbits(24 if i % 2 else 64) for i in range(500)]
    bit_flips = [rng.sample(range(64), max_distance + rng.randint(0, 1)) for _ in seeds]
    variants = [
        seed ^ sum(1 << bit for bit in bits) for seed, bits in zip(seeds, bit_flips)
    ]
    fingerprints = dict(enumerate(set(seeds + variants)))
    rows = [
        {"node": node, "fingerprint": v - (v >> 63 << 64)}
        for node, v in fingerprints.items()
    ]
    fingerprints_df = materialize(
        create_local_df(spark, rows, "node long, fingerprint long")
    )
    links = hamming.find_hamming_links(fingerprints_df, max_distance).collect()
    assert reference_connected_components(
        fingerprints, links
    ) == brute_force_components(fingerprints, max_distance)


def test_allocates_sufficient_thresholds_at_minimum_cost():
    costs = np.random.default_rng(0).exponential(size=(50, 3, 5)).cumsum(axis=2)
    feasible_levels = [
        levels for levels in product(range(5), repeat=3) if sum(levels) == 4
    ]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            feasible_levels, key=lambda levels: row_costs[range(3), levels].sum()
        )


def test_planner_skips_partition_where_fingerprint_is_in_hot_bucket():
    histograms = np.zeros((8, 1 << hamming.PIECE_BITS))
    histograms[:, :256] = 1000
    histograms[:2, :256], histograms[:2, 0] = 500, 128_500
    planner = hamming.ProbePlanner(
        np.split(np.arange(64), 4), histograms, max_distance=3
    )
    hot_thresholds, normal_thresholds = planner.thresholds(
        hamming.to_bit_matrix(np.array([0, -1]))
    )
    assert hot_thresholds[0] == -1 and sorted(hot_thresholds) == [-1, 0, 0, 1]
    assert list(normal_thresholds) == [0, 0, 0, 0]


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(2, size=(500, 4)), 16)
    partitions = group_correlated_bits(bits.T @ bits / 500, [16] * 4)
    assert sorted(sorted(set(bits % 4)) for bits in partitions) == [[0], [1], [2], [3]]


def test_partition_width_increases_with_row_count():
    assert [len(partition_widths(10**power, 3)) for power in (5, 8, 11)] == [4, 3, 2]


def test_supports_int32_doc_ids(spark):
    documents = frame(spark, EDGE_CASE_DOCUMENTS[9:12], "doc_id int, text string")
    assert to_sorted_tuples(simhash_components(documents), "component_id") == [
        (10,),
        (10,),
        (9,),
    ]


def test_duplicate_id_does_not_link_different_texts(spark):
    short_text = generate_text(1, 60)
    long_text = generate_text(2, 3000)
    near_duplicate = f"{long_text} and a footer"
    assert 0 < (fingerprint(long_text) ^ fingerprint(near_duplicate)).bit_count() <= 3
    rows = [
        document(5, short_text),
        document(9, short_text),
        document(1, long_text),
        document(5, near_duplicate),
    ]
    deduplicated = drop_near_duplicates(frame(spark, rows))
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (1, long_text),
        (5, short_text),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(frame(spark, [])).collect() == []
