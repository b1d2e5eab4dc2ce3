import random
from collections import Counter, defaultdict

import pytest

from hingeline.llm import queries
from hingeline.llm.mixing import mix_documents, named_weights, plan_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_REGEX,
    document,
    frame,
    to_sorted_tuples,
)


def compute_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Iteratively cap targets at 3x the source size and redistribute the excess by weight."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= newly_capped


def assert_valid_plan(
    plan, documents: list[dict], weights: dict | None = None, share: float = 1.0
):
    rows = plan.collect()
    expected = [
        row | {"size": len(WORD_REGEX.findall(row["text"] or ""))} for row in documents
    ]
    assert to_sorted_tuples(rows, "doc_id", "source", "size") == to_sorted_tuples(
        expected, "doc_id", "source", "size"
    )
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = weights or {name: i % 3 + 1 for i, name in enumerate(sources)}
    targets = compute_capped_targets(sizes, weights, share * sum(sizes.values()))
    for name, source_rows in by_source.items():
        target = targets.get(name, 0)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert row.taken == row.copies * row.size and row.copies <= 3
            assert not row.size or abs(row.copies - target / sizes[name]) < 1


def test_query_meets_source_targets(spark, data_dir, given):
    assert_valid_plan(queries.source_mix(spark, data_dir), given("documents"))


def test_edge_case_documents_and_cascading_caps(spark, no_broadcasts):
    rows = EDGE_CASE_DOCUMENTS + [
        document(500, None, "empty"),
        document(501, "a b", "🙂"),
    ]
    rows += [document(600 + i, "word " * 200, f"～{i % 3}") for i in range(30)]
    assert_valid_plan(plan_mix(frame(spark, rows), queries.MIX_RECIPE), rows)


@pytest.mark.parametrize("share", [0.3, 1.0, 5.0])
def test_named_weights_and_budgets(spark, share):
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "small", "unwanted", None]
    rows = [
        document(i, "w " * rng.randint(0, 90), rng.choice(sources)) for i in range(300)
    ]
    weights = {"hot": 0.1, "small": 0.7, None: 0.2}
    plan = plan_mix(frame(spark, rows), named_weights(weights), budget_share=share)
    assert_valid_plan(plan, rows, weights, share)


@pytest.mark.parametrize("length_bias, odds_ratio", [(0.0, 1), (0.5, 4)])
def test_inclusion_odds_follow_length_bias(spark, length_bias, odds_ratio):
    documents = frame(
        spark, [document(i, "w " * (16 if i % 2 else 1)) for i in range(8000)]
    )
    plan = plan_mix(
        documents, queries.MIX_RECIPE, budget_share=0.5, length_bias=length_bias
    )
    odds = {
        size: p / (1 - p) for size, p in plan.groupBy("size").avg("copies").collect()
    }
    assert odds[16] / odds[1] == pytest.approx(odds_ratio, rel=0.15)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    documents = frame(spark, EDGE_CASE_DOCUMENTS)
    planned_copies = Counter()
    for row in plan_mix(documents, queries.MIX_RECIPE).collect():
        planned_copies[row.doc_id] += row.copies
    mixed = mix_documents(documents.repartition(7), queries.MIX_RECIPE)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +planned_copies


def test_document_in_multiple_sources_is_sampled_per_source(spark):
    rows = [
        document(1, "the same four words", source) for source in ("a", None, "unwanted")
    ]
    mixed = mix_documents(frame(spark, rows), named_weights({"a": 2, None: 1}))
    assert Counter(row.source for row in mixed.collect()) == {"a": 2, None: 1}


def test_source_weights_are_assigned_round_robin_across_partitions(spark):
    rng = random.Random(0)
    sources = [None, "\uffff", "🙂", *(f"host{rng.random()}" for _ in range(600))]
    rows = [
        document(i, "w " * 2 ** rng.randrange(10), source)
        for i, source in enumerate(sources)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_valid_plan(plan_mix(frame(spark, rows), queries.MIX_RECIPE), rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_input(spark):
    assert mix_documents(frame(spark, []), queries.MIX_RECIPE).collect() == []
