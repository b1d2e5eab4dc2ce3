"""Check the SVM update rule and that results do not depend on how training is distributed."""

import numpy as np
import pytest
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, spark_partition_id, when

from hingeline import runtime
from hingeline.operators import blocks
from hingeline.operators.configs import build_config_grid
from hingeline.operators.samples import filter_labelled_rows, training_set
from hingeline.operators.scoring import evaluate
from hingeline.operators.solvers import train_minibatch
from hingeline.operators.svm import train
from hingeline.schemas import CONFIG_COLUMNS
from tests.support import brute_force as plain
from tests.support import otters
from tests.support.brute_force import MOSS
from tests.support.data import collect_sorted_tuples


@pytest.fixture
def samples(spark):
    return otters.frame(spark, otters.SAMPLES)


@pytest.mark.parametrize(
    ("config", "weights", "n_train", "n_test", "error"),
    [
        (("otter", "red_fox", 2), [-0.75, 0.75], 4, 4, 0.5),
        (("red_fox", "otter", 2), [0.75, -0.75], 4, 4, 0.25),
        (("otter", "All", 2), [-0.75, 0.75], 4, 5, 0.4),
        (("otter", "red_fox", 1), [-1.0, 1.0], 2, 6, 1 / 3),
        (("otter", "red_fox", 5), [-0.875, 0.375], 8, 0, None),
        (("otter", "red_fox", 0), [0.0, 0.0], 0, 8, 0.5),
    ],
)
def test_single_step_matches_hand_calculation(
    spark, samples, config, weights, n_train, n_test, error
):
    evaluation_df = evaluate(
        samples,
        train(samples, build_config_grid(spark, *config, 1), 2),
        2,
        CONFIG_COLUMNS,
    )
    actual = collect_sorted_tuples(
        evaluation_df, "weights", "n_train", "n_test", "error"
    )
    assert actual == [(weights, n_train, n_test, error)]


def test_iteration_limits_share_one_training_run_with_early_stopping(
    spark, samples, monkeypatch
):
    calls, original_total = [], blocks.Blocks.total
    monkeypatch.setattr(
        blocks.Blocks, "total", lambda *args: calls.append(1) or original_total(*args)
    )
    models_df = train(
        samples, build_config_grid(spark, "otter", "red_fox", 2, [2, 3, 100, 1000]), 2
    )
    actual = {
        row.iteration_model: (row.steps_run, row.weights[1])
        for row in models_df.collect()
    }
    assert actual == {
        2: (2, pytest.approx(0.9214733944377377, abs=1e-12)),
        3: (3, pytest.approx(1.0604908326118472, abs=1e-12)),
        100: (100, pytest.approx(1.0062488596834025, abs=1e-12)),
        1000: (101, pytest.approx(1.005247604645411, abs=1e-12)),
    }
    assert len(calls) == 1 + 101


def test_weights_match_mllib(spark, awkward):
    train_samples, _ = plain.stored_samples(awkward).split()
    points = [
        LabeledPoint(z > 0, x) for z, x in zip(train_samples.z(MOSS), train_samples.x)
    ]
    expected = SVMWithSGD.train(
        spark.sparkContext.parallelize(points), iterations=20
    ).weights
    vectors_df = filter_labelled_rows(awkward.frame(spark, "feature_vectors"))
    model = train(
        vectors_df, build_config_grid(spark, MOSS, iterations=20), 256
    ).first()
    assert model.weights == pytest.approx(expected.toArray(), abs=1e-12)


def test_tree_aggregation_over_many_partitions_matches_reference(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(blocks, "FETCH_BYTES", 0)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 2)
    vectors_df = filter_labelled_rows(
        awkward.frame(spark, "feature_vectors")
    ).repartition(23)
    model = train(vectors_df, build_config_grid(spark, MOSS, iterations=3), 256).first()
    expected = plain.fit(plain.stored_samples(awkward).split()[0], MOSS, 3)
    assert model.weights == pytest.approx(expected, abs=1e-12)


def test_configs_exceeding_broadcast_limit_are_trained_in_batches(
    spark, samples, monkeypatch
):
    configs_df = build_config_grid(spark, "otter", ["red_fox", "All"], [0, 2], [1, 2])
    expected = collect_sorted_tuples(train(samples, configs_df, 2).drop("step_seconds"))
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 3 * (16 + runtime.ROW_BYTES))
    assert (
        collect_sorted_tuples(train(samples, configs_df, 2).drop("step_seconds"))
        == expected
    )


def test_evicted_blocks_recover_from_checkpoint_without_source(
    spark, samples, tmp_path
):
    samples.coalesce(1).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))

    def accumulate(acc, _group, _tags, vectors):
        acc += vectors.sum(axis=0)

    with blocks.packed(source_df, 2, col("class_name"), col("sample_index")) as packed:
        assert packed.total(accumulate, (2,)).tolist() == [8, 13]
        next((tmp_path / "source").glob("*.parquet")).write_bytes(b"")
        spark.catalog.clearCache()
        assert packed.total(accumulate, (2,)).tolist() == [8, 13]


@pytest.mark.parametrize(
    "vector", [[0.1, 1e300], [0.5, 0.0], [0.0, 0.0], [1e-300, -2.0]]
)
def test_packing_preserves_precision(spark, vector):
    df = otters.frame(spark, [("otter", 1, vector)])

    def accumulate(acc, _group, _tags, vectors):
        acc += vectors[0]

    with blocks.packed(df, 2, col("class_name"), col("sample_index")) as packed:
        assert packed.total(accumulate, (2,)).tolist() == vector


def test_skewed_class_is_balanced_across_partitions(spark):
    skewed_df = spark.range(20_000, numPartitions=1).select(
        when(col("id") < 19_000, "hot").otherwise("rare").alias("class_name"),
        array(lit(1.0)).alias("features"),
    )
    with blocks.packed(skewed_df, 1, col("class_name"), lit(0)) as packed:
        sizes_df = packed.rows.groupBy(spark_partition_id()).agg(
            F.sum(length("tags") / 4)
        )
        assert max(size for _, size in sizes_df.collect()) < 0.3 * 20_000


def test_minibatches_do_not_depend_on_partitioning(spark, awkward):
    train_df = training_set(
        filter_labelled_rows(awkward.frame(spark, "feature_vectors")), MOSS
    )
    first, second = (
        train_minibatch(train_df.repartition(n), 256, steps=5) for n in (1, 7)
    )
    assert np.any(first.weights) and first.weights == pytest.approx(
        second.weights, abs=1e-12
    )
