"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from hingeline.queries import evaluation, features, images, multiclass, runs


@pytest.fixture
def plan(spark, awkward, capsys):
    def explain_query(query) -> str:
        result_df = query(spark, awkward.dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query", [evaluation.misclassified_samples, multiclass.top_classes_per_vector]
)
def test_scoring_does_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


def test_vectors_are_not_shuffled_when_models_exceed_broadcast_limit(plan, tiny_budget):
    plan_text = plan(evaluation.misclassified_samples)
    assert "Exchange" not in plan_text + plan(multiclass.top_classes_per_vector)
    assert "GreaterThan(sample_index," in plan_text and "extracted_at" not in plan_text


@pytest.mark.parametrize(
    "query", [evaluation.hardest_samples, evaluation.model_disagreement]
)
def test_predictions_are_not_repartitioned_by_sample(plan, query):
    assert not re.search(r"partitioning\(.*sample_id", plan(query))


def test_split_filter_is_pushed_down_and_unused_columns_are_pruned(plan):
    plan_text = plan(multiclass.multiclass_confusion)
    assert (
        "GreaterThan(sample_index,100)" in plan_text and "image_path" not in plan_text
    )


@pytest.mark.parametrize("query", [images.image_path_labels, images.extraction_backlog])
def test_metadata_queries_do_not_read_image_bytes(plan, query):
    assert "body:binary" not in plan(query)


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (features.feature_rejects, r"\bsplit\(body"),
        (runs.result_file_audit, r"from_json\("),
    ],
)
def test_text_is_parsed_once_without_python_udfs(plan, query, parser):
    plan_text = plan(query)
    assert len(re.findall(parser, plan_text)) == 1
    assert "Arrow" not in plan_text and "Python" not in plan_text


def test_per_class_top_k_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan(evaluation.hardest_samples))


@pytest.mark.parametrize(
    "query",
    [
        features.split_sizes,
        evaluation.confusion_counts,
        evaluation.roc_auc_per_model,
        evaluation.model_disagreement,
        multiclass.top_classes_per_vector,
    ],
)
def test_joins_with_many_models_avoid_nested_loop_and_single_partition(
    plan, tiny_budget, query
):
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan(query))
