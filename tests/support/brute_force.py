"""Single-machine reference for experiments and image stages, run one model or image at a time."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np

from tests.support import png
from tests.support.data import DataSet

MOSS, FEN = "moss_terrier", "fen_spaniel"
CONFIG_COLUMNS = ("class1", "class2", "nb_training_data", "iteration_model")
CHANNEL_MEANS = (103.939, 116.779, 123.68)
DECIMAL_REGEX = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@dataclass
class Samples:
    ids: np.ndarray
    classes: np.ndarray
    indices: np.ndarray
    x: np.ndarray

    def __len__(self):
        return len(self.ids)

    def where(self, mask) -> "Samples":
        return Samples(
            self.ids[mask], self.classes[mask], self.indices[mask], self.x[mask]
        )

    def of(self, class1: str, class2: str) -> "Samples":
        return self.where((self.classes == class1) | (self.classes == class2))

    def split(
        self, class1=None, class2="All", threshold=100
    ) -> tuple["Samples", "Samples"]:
        subset = self if class2 == "All" else self.of(class1, class2)
        return subset.where(subset.indices <= threshold), subset.where(
            subset.indices > threshold
        )

    def z(self, class1: str) -> np.ndarray:
        return np.where(self.classes == class1, -1.0, 1.0)

    def n_wrong(self, class1: str, weights, intercept=0.0, threshold=0.0) -> int:
        return int(
            np.sum((self.x @ weights + intercept > threshold) != (self.z(class1) > 0))
        )

    def error(self, *model_params) -> float | None:
        return self.n_wrong(*model_params) / len(self) if len(self) else None

    def objective(self, class1: str, w: np.ndarray) -> float:
        return 0.005 * w @ w + np.maximum(0, 1 - self.z(class1) * (self.x @ w)).mean()


def to_samples(rows, width: int) -> Samples:
    """Build Samples from (id, class, index, vector) rows, dropping invalid rows."""
    rows = [
        row for row in rows if None not in row[1:3] and is_valid_vector(row[3], width)
    ]
    ids, classes, indices, vectors = zip(*rows) if rows else [()] * 4
    matrix = np.array(vectors, float).reshape(-1, width)
    return Samples(
        np.array(ids), np.array(classes, object), np.array(indices, int), matrix
    )


def is_valid_vector(values, width: int) -> bool:
    if values is None or len(values) != width:
        return False
    return all(value is not None and math.isfinite(value) for value in values)


def try_parse_int(text: str) -> int | None:
    is_int32 = re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


@cache
def stored_samples(data: DataSet) -> Samples:
    columns = ("sample_id", "class_name", "sample_index", "features")
    return to_samples(
        [[row[c] for c in columns] for row in data.rows("feature_vectors")], 256
    )


@cache
def line_samples(data: DataSet, width: int = 256) -> Samples:
    rows = []
    for file in data.rows("feature_files"):
        fields = (file["body"] or "").split(", ")
        if len(fields) == width + 2 and all(map(DECIMAL_REGEX.fullmatch, fields[2:])):
            rows.append(
                (
                    file["file_id"],
                    fields[0],
                    try_parse_int(fields[1]),
                    [*map(float, fields[2:])],
                )
            )
    return to_samples(rows, width)


def load_valid_models(data: DataSet) -> list[dict]:
    return [
        model
        for model in sorted(
            data.rows("saved_models"), key=lambda model: model["model_id"]
        )
        if is_valid_vector(model["weights"], 256)
        and is_valid_vector([model["intercept"], model["threshold"]], 2)
    ]


def get_config_key(row: dict) -> tuple:
    return tuple(row[name] for name in CONFIG_COLUMNS)


def get_model_params(model: dict) -> tuple:
    return (
        model["class1"],
        np.array(model["weights"]),
        model["intercept"],
        model["threshold"],
    )


def saved_models(data: DataSet) -> dict[tuple, dict]:
    return {get_config_key(model): model for model in reversed(load_valid_models(data))}


def get_requested_configs(data: DataSet) -> dict[tuple, bool]:
    """Map each requested config to whether any request forces training for it."""
    force_by_config = {}
    for request in data.rows("experiment_requests"):
        _, class1, class2, thresholds, iteration_limits, force_training = (
            request.values()
        )
        grid_axes = (
            [100] if values is None else values
            for values in (thresholds, iteration_limits)
        )
        for config in product(
            [class1], ["All" if class2 is None else class2], *grid_axes
        ):
            if None not in config:
                force_by_config[config] = force_by_config.get(config, False) or bool(
                    force_training
                )
    return force_by_config


def iter_gradient_descent(
    training: Samples,
    class1: str,
    max_iter: int,
    penalty=0.01,
    step_size=1.0,
    stop_early=True,
    start=None,
    steps_before=0,
    sample_weights=None,
) -> Iterator[np.ndarray]:
    """Yield the initial weights, then the weights after each gradient descent step."""
    x, z = training.x, training.z(class1)
    w = np.zeros(x.shape[1]) if start is None else start
    loss_weights = 1 / len(x) if sample_weights is None else sample_weights
    yield w
    for t in range(steps_before + 1, steps_before + max_iter + 1):
        learning_rate = step_size / math.sqrt(t)
        prev_w = w
        w = (
            w * (1 - penalty * learning_rate)
            + learning_rate * (loss_weights * z * (z * (x @ w) < 1)) @ x
        )
        yield w
        if (
            stop_early
            and t >= 2
            and np.linalg.norm(w - prev_w) < 0.001 * max(np.linalg.norm(w), 1)
        ):
            return


def fit(*args, **kwargs) -> np.ndarray:
    return list(iter_gradient_descent(*args, **kwargs))[-1]


def evaluate_holdout(
    training: Samples, test: Samples, class1: str, max_iter: int
) -> dict:
    split_sizes = {"n_train": len(training), "n_test": len(test)}
    if not len(training):
        return split_sizes | {"n_wrong": None, "error": None, "weight_norm": None}
    w = fit(training, class1, max_iter)
    metrics = {"n_wrong": test.n_wrong(class1, w), "error": test.error(class1, w)}
    return split_sizes | metrics | {"weight_norm": np.linalg.norm(w)}


def experiment(samples: Samples, *config) -> dict:
    return dict(zip(CONFIG_COLUMNS, config)) | evaluate_holdout(
        *samples.split(*config[:3]), config[0], config[3]
    )


def only(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def parse_path_labels(path: str) -> tuple[str, int | None]:
    name = path.rpartition("/")[2]
    without_digits = "".join(char for char in name if char not in "0123456789")
    return without_digits[:-5].strip("_"), try_parse_int(
        name.partition(".")[0].rpartition("_")[2]
    )


def resize_image(image: np.ndarray) -> np.ndarray:
    source_indices = (
        [math.floor((i + 0.5) * size / 224) for i in range(224)]
        for size in image.shape[:2]
    )
    return image[np.ix_(*source_indices)]


def iter_valid_frames(data: DataSet) -> Iterator[tuple[int, np.ndarray]]:
    for row in data.rows("image_frames"):
        image = row["image"] or {}
        shape = [image.get(name) or 0 for name in ("height", "width", "nchannels")]
        n_bytes = len(image.get("data") or b"")
        if min(shape) > 0 and shape[2] in (1, 3, 4) and n_bytes == math.prod(shape):
            pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
            yield row["frame_id"], pixels[
                :, :, [0, 0, 0] if shape[2] == 1 else [0, 1, 2]
            ]


@cache
def photos(data: DataSet) -> dict[str, np.ndarray | None]:
    return {
        row["image_path"]: png.decode(row["body"]) for row in data.rows("image_files")
    }


@cache
def layer(data: DataSet, name: str) -> tuple[np.ndarray, np.ndarray]:
    units = {
        u["unit_index"]: u
        for u in data.rows("network_units")
        if u["layer_name"] == name
    }
    sorted_units = [units[i] for i in sorted(units)]
    return np.array([u["weights"] for u in sorted_units]), np.array(
        [u["bias"] for u in sorted_units]
    )


def embedding(data: DataSet, image: np.ndarray, layers=("fc1", "fc2")) -> np.ndarray:
    activations = (
        (resize_image(image) - CHANNEL_MEANS)
        .reshape(7, 32, 7, 32, 3)
        .mean(axis=(1, 3))
        .ravel()
    )
    for name in layers:
        weights, biases = layer(data, name)
        activations = np.maximum(0, weights @ activations + biases)
    return activations


@cache
def extracted(data: DataSet) -> list[tuple]:
    """Return (path, class, index, embedding) per image, with a None embedding if unreadable."""
    return [
        (
            path,
            *parse_path_labels(path),
            None if image is None else embedding(data, image),
        )
        for path, image in photos(data).items()
    ]
