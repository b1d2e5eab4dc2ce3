"""Check summary queries against hand-computed results on a small dataset."""

from datetime import datetime

import pytest

from hingeline.queries import features, images, models, runs
from tests.support.awkward import write_table
from tests.support.data import assert_same_rows

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)
ONES = [1.0] * 256
FEATURE_LINE = ", ".join(["otter", "1", *map(str, ONES)])
OTTER_ALL = ("otter", "All")
OTTER_FOX = ("otter", "fox")

TABLES = {
    # The last four values are the error rate and the total, training and prediction seconds.
    "run_history": [
        ("a", 0, EARLY, *OTTER_ALL, 100, 10, 0.5, 60.0, 50.0, 10.0),
        ("a", 0, EARLY, *OTTER_ALL, 100, 10, 0.5, 60.0, 50.0, 10.0),
        ("b", 0, EARLY, *OTTER_ALL, 100, 10, 0.5, 60.0, 50.0, 10.0),
        ("c", 0, LATE, *OTTER_ALL, 100, 10, 0.25, 90.0, 70.0, 20.0),
        ("c", 1, LATE, *OTTER_ALL, 100, 30, 0.125, 110.0, 100.0, 10.0),
        ("d", 0, None, *OTTER_ALL, 100, 30, 0.125, 31.0, 1.0, 30.0),
        ("e", 0, LATE, *OTTER_FOX, 50, 20, 0.0, 45.0, 40.0, 5.0),
        ("e", 1, LATE, *OTTER_FOX, 500, 10, 0.0, None, 2.0, 5.0),
        ("z", 0, LATE, *OTTER_ALL, 100, 10, None, 999.0, 998.0, 1.0),
    ],
    "feature_vectors": [
        (1, "otter_7", "otter", 7, EARLY, ONES),
        (2, "otter_7", "otter", 7, LATE, ONES),
        (3, "otter_101", "otter", 101, EARLY, ONES),
        (4, "otter_300", "otter", 300, EARLY, [1.0]),
        (5, "fox_100", "fox", 100, EARLY, ONES),
        (6, "fox_150", "fox", 150, EARLY, ONES),
        (7, "other/fox_150", "fox", 150, EARLY, ONES),
        (8, "heron_120", "heron", 120, EARLY, ONES),
        (9, "upload", None, 130, EARLY, ONES),
    ],
    "experiment_requests": [
        (1, "otter", None, None, [10, 20], None),
        (2, "fox", None, None, [10], True),
        (3, "red_fox", "cub", None, [10], False),
    ],
    "saved_models": [
        (1, *OTTER_ALL, 100, 10, EARLY, None, [1.0], 0.0, 0.0),
        (2, *OTTER_ALL, 100, 10, EARLY, None, ONES, 0.0, 0.0),
        (3, *OTTER_ALL, 100, 10, EARLY, None, ONES, 0.0, 0.0),
        (4, "fox", "All", 100, 10, EARLY, None, ONES, 0.0, 0.0),
        (5, "red", "fox_cub", 100, 10, EARLY, None, ONES, 0.0, 0.0),
    ],
    "image_files": [
        (path, LATE, None) for path in ("fresh", "stale", "broken", "mended", "new")
    ],
    "feature_files": [
        (1, "fresh.json", LATE, FEATURE_LINE),
        (2, "stale.json", EARLY, FEATURE_LINE),
        (3, "broken.json", LATE, FEATURE_LINE),
        (4, "broken.json", LATE, FEATURE_LINE[:50]),
        (5, "mended.json", LATE, FEATURE_LINE),
        (6, "mended.json", EARLY, None),
        (7, "orphan.json", EARLY, None),
    ],
}

EXPECTED = {
    runs.learning_curve_table: [
        (*OTTER_ALL, 100, 2, 0.25, None, None, 0.125, None, None),
        (*OTTER_FOX, 50, 1, None, 0.0, None, None, None, None),
        (*OTTER_FOX, 500, 1, 0.0, None, None, None, None, None),
    ],
    runs.best_config_per_pair: [
        (*OTTER_ALL, 100, 30, 0.125, 2, 0.25),
        (*OTTER_FOX, 500, 10, 0.0, 2, 0.0),
    ],
    runs.recorded_error_baselines: [
        (*OTTER_ALL, 100, 10, 0.25, 4, 1 / 4, False),
        (*OTTER_ALL, 100, 30, 0.125, 4, 1 / 4, True),
        (*OTTER_FOX, 50, 20, 0.0, 4, 1 / 4, True),
        (*OTTER_FOX, 500, 10, 0.0, 0, None, None),
    ],
    runs.run_repeatability: [
        (*OTTER_ALL, 100, 10, 2, 2, 0.25, 0.5, False),
        (*OTTER_ALL, 100, 30, 2, 1, 0.125, 0.125, True),
    ],
    runs.run_cost_summary: [
        (*OTTER_ALL, 10, 2, 0, 60.0, 15.0, 150.0),
        (*OTTER_ALL, 30, 2, 1, 100.0, 20.0, 141.0),
        (*OTTER_FOX, 20, 1, 0, 40.0, 5.0, 45.0),
    ],
    runs.training_time_fit: [(*OTTER_ALL, 3, 2.0, 40.0)],
    models.model_lookup: [
        (*OTTER_ALL, 100, 10, 2, False, False),
        (*OTTER_ALL, 100, 20, None, True, False),
        ("fox", "All", 100, 10, 4, True, False),
        ("red_fox", "cub", 100, 10, None, True, True),
    ],
    features.class_inventory: [
        ("otter", 4, 3, 2, 2, 7, 101, 2, 1),
        ("fox", 3, 3, 3, 2, 100, 150, 1, 2),
        ("heron", 1, 1, 1, 1, 120, 120, 0, 1),
    ],
    images.extraction_backlog: [
        ("stale", "stale", 2),
        ("broken", "broken", 4),
        ("new", "missing", None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_summary_matches_expected_rows(spark, data_dir, query):
    actual_df = query(spark, data_dir)
    assert_same_rows(
        actual_df,
        [dict(zip(actual_df.columns, row, strict=True)) for row in EXPECTED[query]],
    )
