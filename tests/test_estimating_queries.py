"""Test approximate and model-fitting queries against error bounds and held-out accuracy."""

import math
from collections import defaultdict

import numpy as np
import pytest

from hingeline.queries import evaluation, multiclass, runs, streams, training
from hingeline.queries.evaluation_sql import CONFUSION_COUNTS, SCORE_SAVED_MODELS
from hingeline.queries.runs_sql import HISTORY_CTE
from tests.support import brute_force as plain
from tests.support.brute_force import FEN, MOSS
from tests.support.data import assert_same_rows, collect_as_dicts


def assert_near_quantile(actual: float, values: list[float], quantile: float) -> None:
    values, n = sorted(values), len(values)
    low = max(math.floor((quantile - 0.01) * n), 1)
    high = min(math.ceil((quantile + 0.01) * n) + 1, n)
    assert values[low - 1] - 1e-9 <= actual <= values[high - 1] + 1e-9


def extract_weights(rows: list[dict], train: plain.Samples) -> np.ndarray:
    assert sorted(row["dim"] for row in rows) == list(range(256 if len(train) else 0))
    assert all(
        row["n_train"] == len(train) and math.isfinite(row["weight"]) for row in rows
    )
    return np.array([row["weight"] for row in sorted(rows, key=lambda row: row["dim"])])


def test_margin_quantiles(spark, data):
    margins = defaultdict(list)
    for row in data.sql(SCORE_SAVED_MODELS):
        margins[row["model_id"], row["label"]].append(row["margin"])
    rows = collect_as_dicts(evaluation.margin_quantiles(spark, data.dir))
    assert sorted((row["model_id"], row["label"]) for row in rows) == sorted(margins)
    for row in rows:
        values = margins[row["model_id"], row["label"]]
        assert row["n_samples"] == len(values)
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_quantile(row[name], values, quantile)


def test_sampled_error_estimate(spark, data):
    exact = {row["model_id"]: row for row in data.sql(CONFUSION_COUNTS)}
    rows = collect_as_dicts(evaluation.sampled_error_estimate(spark, data.dir))
    assert sorted(row["model_id"] for row in rows) == sorted(exact)
    for row in rows:
        _, *counts, error = list(exact[row["model_id"]].values())[:6]
        assert row["n_test"] == sum(counts)
        assert (
            abs(row["n_scored"] - row["n_test"] / 10)
            <= 2 * math.sqrt(row["n_test"]) + 2
        )
        if row["n_scored"]:
            assert abs(row["error_estimate"] - error) <= 3 / math.sqrt(row["n_scored"])
        else:
            assert row["error_estimate"] is None
    assert_same_rows(evaluation.sampled_error_estimate(spark, data.dir), rows)


def test_run_history_sketch(spark, data):
    exact = data.sql(f"""WITH {HISTORY_CTE}
        SELECT class1, count(*) AS n_rows,
            count(DISTINCT (class2, nb_training_data, iteration_model, error)) AS n_keys,
            (SELECT list(total_duration) FROM runs
                WHERE runs.class1 = history.class1 AND isfinite(total_duration)) AS seconds
        FROM history GROUP BY class1""")
    sketches = {
        row["class1"]: row
        for row in collect_as_dicts(runs.run_history_sketch(spark, data.dir))
    }
    assert len(sketches) == len(exact)
    for expected in exact:
        sketch = sketches[expected["class1"]]
        assert sketch["n_rows"] == expected["n_rows"]
        assert sketch["approx_report_keys"] == pytest.approx(
            expected["n_keys"], rel=0.05, abs=2
        )
        for name, quantile in (("median_seconds", 0.5), ("p95_seconds", 0.95)):
            if expected["seconds"]:
                assert_near_quantile(sketch[name], expected["seconds"], quantile)
            else:
                assert sketch[name] is None


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def test_margin_calibration_converges_to_zero_gradient(spark, data):
    fits = {
        row["model_id"]: row
        for row in collect_as_dicts(evaluation.margin_calibration(spark, data.dir))
    }
    for model in plain.load_valid_models(data):
        class1, weights, intercept, _ = plain.get_model_params(model)
        train, test = plain.stored_samples(data).split(*plain.get_config_key(model)[:3])
        margins = train.x @ weights + intercept
        is_other = train.z(class1) > 0
        if len(set(is_other)) < 2 or len(set(margins)) < 2:
            continue
        fit = fits.pop(model["model_id"])
        n_class1, n_other = np.bincount(is_other)
        assert (fit["n_class1"], fit["n_other"]) == (n_class1, n_other)
        targets = np.where(is_other, (n_other + 1) / (n_other + 2), 1 / (n_class1 + 2))
        residuals = sigmoid(fit["slope"] * margins + fit["shift"]) - targets
        gradient = [
            residuals.mean(),
            np.mean(residuals * (margins - margins.mean())) / margins.std(),
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-10)
        probabilities = sigmoid(
            fit["slope"] * (test.x @ weights + intercept) + fit["shift"]
        )
        squared_errors = (probabilities - (test.z(class1) > 0)) ** 2
        assert fit["test_brier"] == (
            pytest.approx(squared_errors.mean()) if len(test) else None
        )
    assert not fits


def test_svm_minibatch_is_nearly_as_accurate_as_full_batches(spark, data):
    train, test = plain.stored_samples(data).split()
    weights = extract_weights(
        collect_as_dicts(training.svm_minibatch(spark, data.dir)), train
    )
    if min(len(train), len(test)) >= 1000:
        assert (
            test.error(MOSS, weights)
            <= test.error(MOSS, plain.fit(train, MOSS, 100)) + 0.03
        )


def test_stream_online_training_is_nearly_as_accurate_as_batch_training(spark, data):
    train, test = plain.stored_samples(data).split(MOSS, FEN)
    weights = extract_weights(
        collect_as_dicts(streams.stream_online_training(spark, data.dir)), train
    )
    if min(len(train), len(test)) >= 150:
        assert (
            test.error(MOSS, weights)
            <= test.error(MOSS, plain.fit(train, MOSS, 100)) + 0.1
        )


def lower_bound_on_objective(train: plain.Samples, target_bound: float) -> float:
    """Return a lower bound on the optimal SVM objective using dual coordinate ascent."""
    signed_x = train.x * train.z(MOSS)[:, None]
    scale = 1 / (0.01 * len(signed_x))
    sq_norms = np.sum(signed_x**2, axis=1) + 1e-12
    alphas, w = np.zeros(len(signed_x)), np.zeros(256)
    rng = np.random.default_rng(0)
    for _ in range(500):
        for i in rng.permutation(len(signed_x)):
            new_alpha = min(
                1, max(0, alphas[i] + (1 - signed_x[i] @ w) / (scale * sq_norms[i]))
            )
            w += (new_alpha - alphas[i]) * scale * signed_x[i]
            alphas[i] = new_alpha
        if alphas.mean() - 0.005 * w @ w >= target_bound:
            break
    return alphas.mean() - 0.005 * w @ w


def test_svm_to_optimum(spark, data):
    train, _ = plain.stored_samples(data).split()
    rows = collect_as_dicts(training.svm_to_optimum(spark, data.dir))
    weights = extract_weights(rows, train)
    if rows:
        objective = train.objective(MOSS, weights)
        assert [row["objective"] for row in rows] == pytest.approx(
            [objective] * 256, rel=1e-9
        )
        assert lower_bound_on_objective(train, objective - 0.005) >= objective - 0.005


def test_multiclass_probabilities_meet_nearest_centroid_baseline(spark, data):
    train, test = plain.stored_samples(data).split()
    rows = collect_as_dicts(multiclass.multiclass_probabilities(spark, data.dir))
    assert sorted(row["sample_id"] for row in rows) == sorted(test.ids)
    rows_by_id = {row["sample_id"]: row for row in rows}
    classes = sorted(set(train.classes))
    predictions = {}
    for sample_id, name, x in zip(test.ids, test.classes, test.x):
        _, class_name, *prediction = rows_by_id[sample_id].values()
        assert (
            class_name == name
            and prediction[0] in classes
            and 1 / len(classes) <= prediction[1] <= 1
        )
        assert predictions.setdefault(x.tobytes(), prediction) == prediction
    if min(len(train), len(test)) >= 1000:
        centroids = np.array(
            [train.x[train.classes == name].mean(axis=0) for name in classes]
        )
        nearest_classes = [
            classes[np.linalg.norm(centroids - x, axis=1).argmin()] for x in test.x
        ]
        is_correct = np.array(
            [row["predicted_class"] == row["class_name"] for row in rows]
        )
        probabilities = np.array([row["probability"] for row in rows])
        assert is_correct.mean() >= np.mean(test.classes == nearest_classes) - 0.05
        assert probabilities[is_correct].mean() > probabilities[~is_correct].mean()
