"""Test standard gradient descent queries against a reference that trains each model separately."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from hingeline.queries import experiments, models, multiclass, training
from hingeline.queries.runs_sql import HISTORY_CTE
from tests.support import brute_force as plain
from tests.support.brute_force import CONFIG_COLUMNS, FEN, MOSS, only
from tests.support.data import assert_same_rows, collect_as_dicts

METRIC_COLUMNS = ("n_train", "n_test", "n_wrong", "error")


@pytest.mark.parametrize(
    ("query", "class2", "width"),
    [
        (experiments.experiment_one_vs_all, "All", 256),
        (experiments.experiment_one_vs_one, FEN, 256),
        (experiments.experiment_from_ingested, FEN, 256),
        (experiments.experiment_full_width, FEN, 4096),
    ],
)
def test_single_experiments(spark, data, query, class2, width):
    expected = plain.experiment(plain.line_samples(data, width), MOSS, class2, 100, 100)
    assert_same_rows(query(spark, data.dir), [expected])


@pytest.mark.parametrize(
    ("query", "class2", "limits"),
    [
        (experiments.sweep_one_vs_one, FEN, (10, 25, 50)),
        (experiments.sweep_one_vs_all, "All", (10, 20, 30)),
    ],
)
def test_sweeps(spark, data, query, class2, limits):
    expected = [
        only(
            plain.experiment(plain.line_samples(data), *config),
            *CONFIG_COLUMNS,
            *METRIC_COLUMNS,
        )
        for config in product([MOSS], [class2], range(10, 200, 10), limits)
    ]
    assert_same_rows(query(spark, data.dir), expected)


def test_sweep_point_durations(spark, data):
    points = collect_as_dicts(experiments.sweep_point_durations(spark, data.dir))
    assert len(points) == 57
    for point in points:
        train, test = plain.line_samples(data).split(*plain.get_config_key(point)[:3])
        weight_history = (
            list(plain.iter_gradient_descent(train, MOSS, point["iteration_model"]))
            if len(train)
            else [None]
        )
        assert point["steps_run"] == len(weight_history) - 1
        assert point["error"] == (
            test.error(MOSS, weight_history[-1]) if len(train) else None
        )
        durations = point["training_duration"], point["prediction_duration"]
        assert (
            point["total_duration"] == pytest.approx(sum(durations))
            and min(durations) > 0
        )
    columns = ("steps_run", "training_duration", "total_duration", "sweep_seconds")
    steps, training_seconds, totals, elapsed = (
        [point[col] for point in points] for col in columns
    )
    assert elapsed == pytest.approx([sum(totals)] * 57)
    assert len(set(steps)) == 1 or np.cov(steps, training_seconds)[0, 1] > 0


def test_sweep_restart(spark, data):
    history = data.sql(f"WITH {HISTORY_CTE} FROM current_errors")
    recorded = {plain.get_config_key(row): row for row in history}
    expected = []
    for config in product([MOSS], [FEN], range(25, 200, 25), (10, 25)):
        run = recorded.get(config) or plain.experiment(
            plain.line_samples(data), *config
        )
        origin = "recorded" if config in recorded else "computed"
        expected.append(
            only(run, *CONFIG_COLUMNS) | {"origin": origin, "error": run["error"]}
        )
    assert_same_rows(experiments.sweep_restart(spark, data.dir), expected)


def test_experiment_reuse_or_train(spark, data):
    samples = plain.line_samples(data)
    saved = plain.saved_models(data)
    expected = []
    for config, forced in plain.get_requested_configs(data).items():
        run = plain.experiment(samples, *config)
        run["model_source"] = "trained" if run["n_train"] else "none"
        run["newly_saved"] = run["n_train"] > 0 and config not in saved
        if config in saved and not forced:
            test = samples.split(*config[:3])[1]
            params = plain.get_model_params(saved[config])
            run.update(
                model_source="loaded",
                n_wrong=test.n_wrong(*params),
                error=test.error(*params),
            )
        expected.append(
            only(
                run, *CONFIG_COLUMNS, "model_source", "newly_saved", *METRIC_COLUMNS[1:]
            )
        )
    assert_same_rows(experiments.experiment_reuse_or_train(spark, data.dir), expected)


def test_experiment_forced_retrain(spark, data):
    samples = plain.line_samples(data)
    saved = plain.saved_models(data)
    expected = []
    for config in (
        config for config, forced in plain.get_requested_configs(data).items() if forced
    ):
        run = plain.experiment(samples, *config)
        model = saved.get(config)
        test = samples.split(*config[:3])[1]
        expected.append(
            only(run, *CONFIG_COLUMNS, "n_test")
            | {
                "fresh_error": run["error"],
                "saved_model_id": model and model["model_id"],
            }
            | {"saved_error": model and test.error(*plain.get_model_params(model))}
        )
    assert_same_rows(experiments.experiment_forced_retrain(spark, data.dir), expected)


def test_model_store_overwrite(spark, data):
    store = {
        config: (
            "kept",
            np.linalg.norm(model["weights"]),
            model["intercept"],
            model["threshold"],
        )
        for config, model in plain.saved_models(data).items()
    }
    for config in (
        config for config, forced in plain.get_requested_configs(data).items() if forced
    ):
        run = plain.experiment(plain.stored_samples(data), *config)
        if run["n_train"]:
            store[config] = (
                "replaced" if config in store else "added",
                run["weight_norm"],
                0,
                0,
            )
    columns = (*CONFIG_COLUMNS, "action", "weight_norm", "intercept", "threshold")
    expected = [dict(zip(columns, config + model)) for config, model in store.items()]
    assert_same_rows(models.model_store_overwrite(spark, data.dir), expected)


def test_experiment_shared_embeddings(spark, data):
    label_counts, rows = Counter(), []
    for vec_id, vector, label in sorted(
        tuple(row.values()) for row in data.rows("embeddings")
    ):
        if label is not None and plain.is_valid_vector(vector, 64):
            label_counts[label] += 1
            rows.append((vec_id, str(label), label_counts[label], vector))
    runs = [
        plain.experiment(plain.to_samples(rows, 64), "0", c, 25, 10)
        for c in ("1", "All")
    ]
    expected = [only(run, "class1", "class2", *METRIC_COLUMNS) for run in runs]
    assert_same_rows(
        experiments.experiment_shared_embeddings(spark, data.dir), expected
    )


def test_svm_weights(spark, data):
    train, _ = plain.stored_samples(data).split(MOSS, FEN)
    weight_history = (
        list(plain.iter_gradient_descent(train, MOSS, 100)) if len(train) else [[]]
    )
    expected = [
        {"dim": dim, "weight": weight, "steps_run": len(weight_history) - 1}
        for dim, weight in enumerate(weight_history[-1])
    ]
    assert_same_rows(training.svm_weights(spark, data.dir), expected)


def test_svm_convergence_trace(spark, data):
    train, test = plain.stored_samples(data).split(MOSS, FEN)
    weight_history = (
        list(plain.iter_gradient_descent(train, MOSS, 150)) if len(train) else []
    )
    expected = [
        {
            "step": step,
            "objective": train.objective(MOSS, w),
            "movement": np.linalg.norm(w - prev_w),
            "train_error": train.error(MOSS, w),
            "test_error": test.error(MOSS, w),
        }
        for step, (prev_w, w) in enumerate(zip(weight_history, weight_history[1:]), 1)
    ]
    assert_same_rows(training.svm_convergence_trace(spark, data.dir), expected)


def test_cross_validation(spark, data):
    samples = plain.stored_samples(data).of(MOSS, FEN)
    expected = []
    for fold, max_iter in product(range(5), (10, 25, 50)):
        held_out = samples.indices % 5 == fold
        run = plain.evaluate_holdout(
            samples.where(~held_out), samples.where(held_out), MOSS, max_iter
        )
        expected.append(
            {"fold": fold, "iteration_model": max_iter} | only(run, *METRIC_COLUMNS)
        )
    assert_same_rows(training.cross_validation(spark, data.dir), expected)


def test_svm_continue_training(spark, data):
    expected = []
    for model in plain.load_valid_models(data):
        class1, initial_w, intercept, threshold = plain.get_model_params(model)
        train, test = plain.stored_samples(data).split(*plain.get_config_key(model)[:3])
        completed_steps = model["iteration_model"]
        if intercept == threshold == 0 and completed_steps >= 1 and len(train):
            w = plain.fit(
                train,
                class1,
                10,
                stop_early=False,
                start=initial_w,
                steps_before=completed_steps,
            )
            expected.append(
                {
                    "model_id": model["model_id"],
                    "n_train": len(train),
                    "error_before": test.error(class1, initial_w),
                    "error_after": test.error(class1, w),
                    "weight_norm": np.linalg.norm(w),
                }
            )
    assert_same_rows(training.svm_continue_training(spark, data.dir), expected)


def test_svm_penalty_step_search(spark, data):
    train, test = plain.stored_samples(data).split()
    expected = []
    for penalty, step_size in (
        product((0.001, 0.01, 0.1), (0.01, 0.1, 1.0)) if len(train) else ()
    ):
        *prev_weights, w = plain.iter_gradient_descent(
            train, MOSS, 25, penalty, step_size
        )
        expected.append(
            {
                "penalty": penalty,
                "step_size": step_size,
                "steps_run": len(prev_weights),
                "weight_norm": np.linalg.norm(w),
                "n_wrong": test.n_wrong(MOSS, w),
                "error": test.error(MOSS, w),
            }
        )
    assert_same_rows(training.svm_penalty_step_search(spark, data.dir), expected)


def test_svm_balanced_one_vs_all(spark, data):
    train, test = plain.stored_samples(data).split()
    expected = []
    for name, size in Counter(train.classes).items():
        sample_weights = np.where(
            train.classes == name, 0.5 / size, 0.5 / (len(train) - size)
        )
        w = plain.fit(train, name, 25, stop_early=False, sample_weights=sample_weights)
        y_true = test.classes == name
        y_pred = test.x @ w <= 0
        has_both_labels = 0 < y_true.sum() < len(y_true)
        expected.append(
            {
                "class1": name,
                "class1_right": np.sum(y_true & y_pred),
                "class1_missed": np.sum(y_true & ~y_pred),
                "false_alarms": np.sum(~y_true & y_pred),
                "other_right": np.sum(~y_true & ~y_pred),
                "balanced_error": (
                    (np.mean(~y_pred[y_true]) + np.mean(y_pred[~y_true])) / 2
                    if has_both_labels
                    else None
                ),
            }
        )
    assert_same_rows(training.svm_balanced_one_vs_all(spark, data.dir), expected)


def test_reduced_width_experiment(spark, data):
    samples = plain.stored_samples(data)
    train_x = samples.split()[0].x
    expected = []
    for width in (width for width in (16, 32, 64) if len(train_x) > width):
        _, singular_values, components = np.linalg.svd(
            train_x - train_x.mean(axis=0), False
        )
        projected = (samples.x - train_x.mean(axis=0)) @ components[:width].T
        reduced = plain.Samples(
            samples.ids, samples.classes, samples.indices, projected
        )
        explained_variance = np.sum(singular_values[:width] ** 2) / np.sum(
            singular_values**2
        )
        run = only(plain.experiment(reduced, MOSS, FEN, 100, 25), *METRIC_COLUMNS[1:])
        expected.append({"width": width, "variance_kept": explained_variance} | run)
    assert_same_rows(training.reduced_width_experiment(spark, data.dir), expected)


def fit_one_vs_rest_weights(train: plain.Samples) -> dict[str, np.ndarray]:
    return {name: plain.fit(train, name, 100) for name in set(train.classes)}


def test_every_class_vs_all(spark, data):
    train, test = plain.stored_samples(data).split()
    expected = [
        {
            "class1": name,
            "n_class1": np.sum(test.classes == name),
            "n_predicted": np.sum(test.x @ w <= 0),
            "n_wrong": test.n_wrong(name, w),
            "error": test.error(name, w),
        }
        for name, w in fit_one_vs_rest_weights(train).items()
    ]
    assert_same_rows(multiclass.every_class_vs_all(spark, data.dir), expected)


def test_multiclass_one_vs_rest(spark, data):
    train, test = plain.stored_samples(data).split()
    weights = fit_one_vs_rest_weights(train)
    expected = []
    for sample_id, name, x in zip(test.ids, test.classes, test.x):
        margin, predicted = min((w @ x, candidate) for candidate, w in weights.items())
        expected.append(
            {
                "sample_id": sample_id,
                "class_name": name,
                "predicted_class": predicted,
                "margin": margin,
            }
        )
    assert_same_rows(multiclass.multiclass_one_vs_rest(spark, data.dir), expected)


def test_all_class_pairs(spark, data):
    samples = plain.stored_samples(data)
    classes = sorted(
        set(samples.split()[0].classes), key=lambda name: (name != "All", name)
    )
    expected = [
        {"class1": a, "class2": b}
        | only(
            plain.evaluate_holdout(*samples.of(a, b).split(), a, 10), *METRIC_COLUMNS
        )
        for a, b in combinations(classes, 2)
    ]
    assert_same_rows(multiclass.all_class_pairs(spark, data.dir), expected)


def test_multiclass_pairwise_vote(spark, data):
    train, test = plain.stored_samples(data).split()
    pairwise_predictions = [
        [
            a if margin <= 0 else b
            for margin in test.x @ plain.fit(train.of(a, b), a, 10)
        ]
        for a, b in combinations(sorted(set(train.classes)), 2)
    ]
    expected = []
    for sample_id, name, predictions in zip(
        test.ids, test.classes, zip(*pairwise_predictions)
    ):
        predicted, votes = min(
            Counter(predictions).items(), key=lambda item: (-item[1], item[0])
        )
        expected.append(
            {
                "sample_id": sample_id,
                "class_name": name,
                "predicted_class": predicted,
                "votes": votes,
            }
        )
    assert_same_rows(multiclass.multiclass_pairwise_vote(spark, data.dir), expected)
