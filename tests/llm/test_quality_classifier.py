import pytest
from pyspark.sql.functions import avg, col

from hingeline.llm import queries
from hingeline.llm.quality_classifier import (
    classify_quality,
    filter_by_quality,
    with_site_priors,
)
from hingeline.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    frame,
    generate_text,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"
SCORED_SCHEMA = "doc_id long, host string, path string, text_score double"


def compute_site_priors(spark, site_scores: dict[tuple[str, str], list[float]]) -> dict:
    """Return the path prior of each site's first document, given all text scores per site."""
    rows = [
        {"doc_id": doc_id, "host": host, "path": path, "text_score": score}
        for (host, path), scores in site_scores.items()
        for doc_id, score in enumerate(scores)
    ]
    first_documents = with_site_priors(
        create_local_df(spark, rows, SCORED_SCHEMA)
    ).where("doc_id = 0")
    return {(row.host, row.path): row.path_prior for row in first_documents.collect()}


def test_held_out_accuracy_with_small_training_set(spark, data_dir):
    documents = queries.read_corpus_table(spark, data_dir)
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    is_train = col("doc_id") % 2 == 0
    scores = classify_quality(
        documents, labels.where(is_train), **queries.SITE_COLUMNS, max_labelled=150
    )
    is_correct = col("kept") == (col("quality") == 1)
    by_class = scores.join(labels.where(~is_train), "doc_id").groupBy("quality")
    assert (
        min(row[1] for row in by_class.agg(avg(is_correct.cast("int"))).collect())
        >= 0.9
    )


def test_query_scores_every_document_deterministically(spark, data_dir, given):
    first_run, second_run = (
        queries.quality_scores(spark, data_dir).collect() for _ in range(2)
    )
    assert to_sorted_tuples(first_run, "doc_id") == to_sorted_tuples(
        given("documents"), "doc_id"
    )
    assert sorted(first_run) == sorted(second_run)


def test_priors_track_large_site_means_and_shrink_for_sparse_sites(
    spark, no_broadcasts
):
    high_scores = [0.5] + [0.9] * 60
    low_scores = [0.5] + [0.1] * 60
    site_scores = {(f"good{n}", path): high_scores for n in range(4) for path in "ab"}
    site_scores |= {(f"bad{n}", path): low_scores for n in range(4) for path in "ab"}
    site_scores |= {("good0", "ads"): low_scores, ("good1", "new"): [0.5]}
    priors = compute_site_priors(
        spark, site_scores | {("sparse", "a"): [0.5, 0.1], ("unseen", "a"): [0.5]}
    )
    assert priors["good2", "a"] > 0.85 and priors["bad2", "a"] < 0.15
    assert priors["good0", "ads"] < 0.25 and priors["good1", "new"] > 0.85
    assert priors["unseen", "a"] == pytest.approx(0.48, abs=0.02)
    assert priors["bad2", "a"] + 0.05 < priors["sparse", "a"] < priors["unseen", "a"]


def test_sites_differing_only_by_sampling_noise_share_global_prior(spark):
    site_scores = {
        (f"host{n}", "a"): [1.0] * (7 + n % 3) + [0.0] * (3 - n % 3) for n in range(12)
    }
    assert list(compute_site_priors(spark, site_scores).values()) == pytest.approx(
        [97 / 122] * 12
    )


def test_ambiguous_text_is_classified_by_site_prior(spark):
    # Synthetic keyword spam.
    spam = [
        " ".join(f"{word}$$$" for word in generate_text(i, 60).split())
        for i in range(30)
    ]
    rows = [document(i, generate_text(i, 60), "library") for i in range(30)]
    rows += [document(100 + i, text, "farm") for i, text in enumerate(spam)]
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row["source"] != "farm")}
        for row in rows
    ]
    # Give the same text an equal number of positive and negative labels.
    ambiguous_text = generate_text(99, 60).upper()
    rows += [document(200 + i, ambiguous_text, "mixed") for i in range(20)]
    labels += [{"doc_id": 200 + i, "quality": i % 2} for i in range(20)]
    rows += [
        document(300, ambiguous_text, "library"),
        document(301, ambiguous_text, "farm"),
    ]
    rows += [document(300, ambiguous_text, "farm")]

    documents = frame(spark, rows)
    filtered = filter_by_quality(
        documents, frame(spark, labels, LABELS_SCHEMA), **queries.SITE_COLUMNS
    )
    assert filtered.columns == documents.columns
    assert {row.doc_id for row in filtered.where("source != 'mixed'").collect()} == {
        *range(30),
        300,
    }
    assert filtered.where("source = 'farm'").isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(10, 1)], [(10, 1), (7, 0), (0, 0), (3, None), (None, 1), (4, 0), (4, 1)]],
)
def test_edge_case_documents_are_scored_regardless_of_labels(spark, labels):
    labels_df = frame(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in labels],
        LABELS_SCHEMA,
    )
    actual = classify_quality(
        frame(spark, EDGE_CASE_DOCUMENTS), labels_df, **queries.SITE_COLUMNS
    ).collect()
    assert to_sorted_tuples(actual, "doc_id") == to_sorted_tuples(
        EDGE_CASE_DOCUMENTS, "doc_id"
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert len(labels) > 1 or all(row.kept for row in actual)


def test_empty_input(spark):
    assert (
        classify_quality(frame(spark, []), frame(spark, [], LABELS_SCHEMA)).collect()
        == []
    )
