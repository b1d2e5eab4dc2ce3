"""Check that scoring results are independent of the broadcast limit and aggregated within tasks."""

import pytest
from pyspark.sql.functions import col, when

from hingeline import runtime
from hingeline.operators.curves import compute_roc_auc
from hingeline.operators.multiclass import rank_classes, vote
from hingeline.operators.samples import index_within_class
from hingeline.operators.scoring import (
    CONFUSION_COLUMNS,
    partial_confusion_counts,
    score,
)
from hingeline.schemas import LINEAR_MODEL_SCHEMA
from tests.support import otters
from tests.support.data import collect_sorted_tuples

MODEL_SCHEMA = f"model_id bigint, class1 string, class2 string, nb_training_data int, {LINEAR_MODEL_SCHEMA}"
OTTER_FOX_MODEL = (1, "otter", "red_fox", 2, [-1.0, 1.0], 0.0, 0.0)


@pytest.fixture(params=[1, 2, 1000], ids="{} models at once".format)
def budget(request, monkeypatch):
    monkeypatch.setattr(
        runtime, "BROADCAST_BYTES", request.param * (16 + runtime.ROW_BYTES)
    )


@pytest.fixture
def namesakes(spark):
    """Samples with identical non-feature columns, two of which are exact duplicates."""
    vectors = ([2.0, 0.0], [2.0, 0.0], [0.0, 3.0], [0.0, 0.0])
    return otters.frame(spark, [("upload", 1, vector) for vector in vectors])


def test_ranks_classes_for_every_vector_at_any_broadcast_limit(
    spark, namesakes, budget
):
    weights_by_class = {
        "red_fox": [0.0, -1.0],
        "otter": [-1.0, 0.0],
        "heron": [1.0, 1.0],
    }
    models = [
        (0, name, "All", 2, weights, 0.0, 0.0)
        for name, weights in weights_by_class.items()
    ]
    ranked_df = rank_classes(
        namesakes, otters.frame(spark, models, MODEL_SCHEMA), 2, ["class_name"], 2
    )
    assert collect_sorted_tuples(ranked_df, "place", "predicted_class", "score") == [
        *[(1, "heron", 0.0), (1, "otter", 2.0), (1, "otter", 2.0), (1, "red_fox", 3.0)],
        *[
            (2, "otter", 0.0),
            (2, "otter", 0.0),
            (2, "red_fox", 0.0),
            (2, "red_fox", 0.0),
        ],
    ]
    assert ranked_df.where(
        "predicted_class = 'heron'"
    ).first().probability == pytest.approx(1 / 3)


def test_counts_votes_for_every_vector_at_any_broadcast_limit(spark, namesakes, budget):
    heron_models = [
        (2, "heron", class2, 2, [1.0, 1.0], 0.0, 0.0) for class2 in ("otter", "red_fox")
    ]
    votes_df = vote(
        namesakes,
        otters.frame(spark, [OTTER_FOX_MODEL, *heron_models], MODEL_SCHEMA),
        2,
        ["class_name"],
    )
    expected = [(name, 2) for name in ("heron", "otter", "otter", "red_fox")]
    assert collect_sorted_tuples(votes_df, "predicted_class", "votes") == expected


def test_returns_no_predictions_without_models(spark, namesakes):
    empty_models_df = otters.frame(spark, [], MODEL_SCHEMA)
    for predict in (rank_classes, vote):
        assert predict(namesakes, empty_models_df, 2, ["class_name"]).collect() == []
    assert score(namesakes, empty_models_df, 2).collect() == []


def test_partial_confusion_counts_returns_one_row_per_model_per_task(spark, budget):
    samples_df = otters.frame(spark, otters.SAMPLES * 100).coalesce(1)
    models_df = otters.frame(
        spark,
        [OTTER_FOX_MODEL, (2, "otter", "All", *OTTER_FOX_MODEL[3:])],
        MODEL_SCHEMA,
    )
    assert collect_sorted_tuples(
        partial_confusion_counts(samples_df, models_df, 2),
        "model_id",
        *CONFUSION_COLUMNS,
    ) == [
        (1, 100, 100, 100, 100),
        (2, 100, 100, 100, 200),
    ]


def test_roc_auc_scans_samples_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    samples_df = otters.frame(spark, otters.SAMPLES).withColumn(
        "sample_id", col("sample_index")
    )
    models_df = otters.frame(spark, [OTTER_FOX_MODEL], MODEL_SCHEMA)
    auc_df = compute_roc_auc(
        samples_df.mapInArrow(count_rows, samples_df.schema), models_df, 2
    )
    assert collect_sorted_tuples(auc_df, "auc") == [(0.75,)]
    assert n_read.value == len(otters.SAMPLES)


def test_index_within_class_is_correct_across_partitions(spark):
    class_col = when(col("id") % 10 == 0, "rare").otherwise("hot").alias("class_name")
    indexed_df = index_within_class(spark.range(3000).select("id", class_col), "id")
    assert {row.id: row.sample_index for row in indexed_df.collect()} == {
        row_id: row_id - row_id // 10 if row_id % 10 else row_id // 10 + 1
        for row_id in range(3000)
    }
