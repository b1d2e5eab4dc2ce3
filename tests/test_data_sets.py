"""Test model imports and experiments across data sets against a per-folder reference."""

import json
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hingeline.operators import data_sets
from hingeline.plans.data_sets import import_model_folders, run_data_sets
from hingeline.queries import experiments, models
from hingeline.sources.workspace import Workspace
from tests.support import brute_force as plain
from tests.support import otters
from tests.support.awkward import (
    MODEL_METADATA,
    serialize_model_data,
    serialize_model_metadata,
)
from tests.support.brute_force import CONFIG_COLUMNS, FEN, MOSS
from tests.support.data import assert_same_rows, collect_sorted_tuples

MODEL_PARAM_COLUMNS = ("weights", "intercept", "threshold")


def parse_declared_width(bodies: list[bytes]) -> int:
    (line,) = (
        line for body in bodies for line in body.decode().splitlines() if line.strip()
    )
    meta = json.loads(line)
    width = meta["numFeatures"]
    if repr([meta[name] for name in MODEL_METADATA]) != repr(
        list(MODEL_METADATA.values())
    ):
        raise ValueError("another kind of model")
    return width.__index__()


def parse_saved_model_params(bodies: list[bytes]) -> dict:
    tables = (
        pq.ParquetFile(pa.BufferReader(body)).read(use_threads=False) for body in bodies
    )
    (row,) = (row for table in tables for row in table.to_pylist())
    vector_type, size, indices, weights = row["weights"].values()
    if vector_type == 0 and indices == sorted(set(indices) & set(range(size))):
        weights = [
            dict(zip(indices, weights, strict=True)).get(i, 0.0) for i in range(size)
        ]
    elif vector_type != 1:
        raise ValueError("no vector")
    params = [*weights, row["intercept"], row["threshold"]]
    if not weights or not plain.is_valid_vector(params, len(params)):
        raise ValueError("no finite numbers")
    return row | {"weights": weights}


def model_folders(data) -> dict[tuple, str | dict]:
    """Map each (data set, model name) to its parsed model parameters or an error status."""
    files = sorted(
        data.rows("model_files"), key=lambda row: (row["written_at"], row["file_id"])
    )
    folders = defaultdict(lambda: defaultdict(list))
    results = {}
    for path, body in {row["file_path"]: row["body"] or b"" for row in files}.items():
        parts = path.split("/")
        if len(parts) >= 5 and parts[2] == "models":
            is_part_file = len(parts) == 6 and parts[5].startswith("part-")
            folders["/".join(parts[:2]), parts[3]][is_part_file and parts[4]].append(
                body
            )
    for key, bodies in folders.items():
        try:
            results[key] = "bad_metadata"
            width = parse_declared_width(bodies["metadata"])
            results[key] = "bad_data"
            params = parse_saved_model_params(bodies["data"])
            results[key] = (
                params if len(params["weights"]) == width else "width_mismatch"
            )
        except (AttributeError, KeyError, OSError, TypeError, ValueError):
            pass
    return results


def test_model_import_from_folders(spark, data):
    known_classes = {row["class_name"] for row in data.rows("feature_vectors")} - {None}
    pairs, expected = defaultdict(list), []
    for pair in product(known_classes, known_classes | {"All"}):
        pairs["_".join(["model", *pair])].append(pair)
    for (data_set, name), result in model_folders(data).items():
        stem, *suffixes = name.rsplit("_", 2)
        numbers = [
            plain.try_parse_int(s) for s in suffixes if str(plain.try_parse_int(s)) == s
        ]
        candidates = [(*pair, *numbers) for pair in pairs[stem] if len(numbers) == 2]
        status = {0: "unknown_name", 1: "imported"}.get(
            len(candidates), "ambiguous_name"
        )
        status = result if isinstance(result, str) else status
        expected.append(
            {"data_set": data_set, "model_name": name, "status": status}
            | dict(
                zip(
                    CONFIG_COLUMNS,
                    candidates[0] if len(candidates) == 1 else [None] * 4,
                )
            )
            | (result if status == "imported" else dict.fromkeys(MODEL_PARAM_COLUMNS))
        )
    assert_same_rows(models.model_import_from_folders(spark, data.dir), expected)


def test_experiment_per_data_set(spark, data):
    paths = {row["file_id"]: row["file_path"] for row in data.rows("feature_files")}
    samples = plain.line_samples(data)
    folders = model_folders(data)
    indices_by_data_set = defaultdict(list)
    expected = []
    for i, path in enumerate(map(paths.get, samples.ids)):
        if path.count("/") >= 2 and path.endswith(".json"):
            indices_by_data_set["/".join(path.split("/")[:2])].append(i)
    for (data_set, indices), class2 in product(
        indices_by_data_set.items(), (FEN, "All")
    ):
        train, test = samples.where(indices).split(MOSS, class2)
        run = plain.evaluate_holdout(train, test, MOSS, 100)
        source = "trained" if len(train) else "none"
        saved = folders.get((data_set, f"model_{MOSS}_{class2}_100_100"))
        if isinstance(saved, dict) and len(saved["weights"]) == 256:
            params = plain.get_model_params(saved | {"class1": MOSS})
            source = "loaded"
            run.update(n_wrong=test.n_wrong(*params), error=test.error(*params))
            run.update(weight_norm=np.linalg.norm(saved["weights"]))
        key = {"data_set": data_set, "class1": MOSS, "class2": class2}
        expected.append(key | {"model_source": source} | run)
    assert_same_rows(experiments.experiment_per_data_set(spark, data.dir), expected)


@pytest.fixture
def tree(tmp_path) -> Path:
    """Create three identical data sets with a valid, a corrupt and a missing model."""
    root = tmp_path / "sea tree"
    for name in ("sound", "damaged", "new"):
        otters.write_feature_files(root / "sets" / name)
        (root / "sets" / name / "notes.txt").write_text("otter, 1, 50.0, 0.0")
    for name, body in (
        ("sound", serialize_model_data([-9.0, 1.0], intercept=0.5)),
        ("damaged", b""),
    ):
        for part, content in (
            ("metadata", serialize_model_metadata(2)),
            ("data", body),
        ):
            part_dir = (
                root / "sets" / name / "models" / "model_otter_red_fox_2_1" / part
            )
            part_dir.mkdir(parents=True)
            (part_dir / "part-00000").write_bytes(content)
    return root


@pytest.mark.parametrize("task_bytes", [0, data_sets.TASK_BYTES])
def test_rerun_loads_models_and_force_retrains_without_modifying_source_files(
    spark, tree, folder, monkeypatch, task_bytes
):
    def run(force: bool = False) -> list[tuple]:
        config = ("otter", "red_fox", 2, 1)
        results_df = run_data_sets(spark, tree, tree, folder, *config, force, width=2)
        return collect_sorted_tuples(results_df, "data_set", "model_source", "error")

    monkeypatch.setattr(data_sets, "TASK_BYTES", task_bytes)
    files = {path: path.read_bytes() for path in tree.rglob("*") if path.is_file()}
    sets_to_train = ("sets/damaged", "sets/new")
    loaded_row = ("sets/sound", "loaded", 0.0)
    assert run() == [*((name, "trained", 0.5) for name in sets_to_train), loaded_row]
    assert run(force=True) == [
        (name, "trained", 0.5) for name in (*sets_to_train, loaded_row[0])
    ]
    assert run() == [*((name, "loaded", 0.5) for name in sets_to_train), loaded_row]

    workspace = Workspace(spark, folder)
    quarantined = collect_sorted_tuples(
        workspace.quarantine("model_folders").read(), "data_set", "status"
    )
    assert quarantined == [("sets/damaged", "bad_data")]
    assert workspace.table("data_set_runs").read().count() == 9
    assert files == {
        path: path.read_bytes() for path in tree.rglob("*") if path.is_file()
    }


def test_import_model_folders_is_idempotent(spark, tree, folder):
    for _ in range(2):
        imported_df = import_model_folders(
            tree, otters.frame(spark, otters.SAMPLES), folder
        )
    assert collect_sorted_tuples(
        imported_df, "data_set", "status", "class2", "weights"
    ) == [
        ("sets/damaged", "bad_data", "red_fox", None),
        ("sets/sound", "imported", "red_fox", [-9.0, 1.0]),
    ]
    workspace = Workspace(spark, folder)
    assert workspace.data_set_models.table.read().count() == 1
    assert workspace.quarantine("model_folders").read().count() == 1
