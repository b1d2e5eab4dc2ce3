"""Test the output and idempotency of the feature jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hingeline.plans.features import (
    MalformedLineError,
    export_lines,
    feature_store,
    ingest_features,
    read_ingested,
    init_feature_store,
    write_train_test_split,
    summed,
    upsert_features,
)
from hingeline.sources.feature_lines import read_feature_files
from hingeline.sources.workspace import Workspace
from tests.support import otters
from tests.support.data import collect_sorted_tuples


def test_every_input_line_is_either_accepted_or_quarantined(spark, awkward, folder):
    files_df = awkward.frame(spark, "feature_files")
    for _ in range(2):
        accepted_df = ingest_features(files_df, folder, 256)
    quarantined_df = Workspace(spark, folder).quarantine("feature_lines").read()
    assert accepted_df.count() + quarantined_df.count() == files_df.count()
    unmatched_df = files_df.join(accepted_df, "file_id", "anti")
    assert collect_sorted_tuples(
        quarantined_df, *files_df.columns
    ) == collect_sorted_tuples(unmatched_df)


def test_reading_one_class_prunes_other_partitions(spark, awkward, folder, tmp_path):
    typed_df = ingest_features(awkward.frame(spark, "feature_files"), folder, 256)
    expected = collect_sorted_tuples(
        typed_df.where(col("class_name") == "fen_spaniel ")
    )
    for path in tmp_path.glob(
        "project/typed_features/_versions/*/class_folder=*/*.parquet"
    ):
        if "=fen_spaniel--" not in path.parent.name:
            path.write_bytes(b"unreadable")
    assert (
        expected
        and collect_sorted_tuples(read_ingested(spark, folder, ["fen_spaniel "]))
        == expected
    )


def test_strict_ingest_fails_before_writing(spark, awkward, folder):
    with pytest.raises(MalformedLineError, match="odd_"):
        ingest_features(awkward.frame(spark, "feature_files"), folder, 256, strict=True)
    assert not Path(folder).exists()


def test_exported_doubles_round_trip_exactly(spark, folder):
    values = [5e-324, 1.7976931348623157e308, 0.1, 2e23, -1 / 3, 2.0**-44]
    rows = [
        (' "quoted" ', -7, values),
        ("", 1, values),
        (None, 1, values),
        ("a,b", 1, values),
    ]
    lines_df = export_lines(
        otters.frame(spark, [*rows, ("short", 1, [1.0])]), folder, len(values)
    )
    assert collect_sorted_tuples(
        lines_df, "class_name", "sample_index", "features"
    ) == [rows[1], rows[0]]
    reasons = collect_sorted_tuples(
        Workspace(spark, folder).quarantine("feature_vectors").read(), "reason"
    )
    assert reasons == [("bad_class",), ("bad_vector",), ("unlabelled",)]


def test_read_feature_files_filters_by_glob(spark, tmp_path):
    (tmp_path / "otter_1.jpg").write_bytes(b"photo")
    (tmp_path / "otter_1.jpg.json").write_text("otter, 1, 2.0")
    assert collect_sorted_tuples(
        read_feature_files(spark, tmp_path, "*.json"), "body"
    ) == [("otter, 1, 2.0",)]


def test_train_and_test_partitions_can_be_read_independently(spark, folder):
    write_train_test_split(
        otters.frame(spark, otters.SAMPLES), folder, 2, "otter", "red_fox", threshold=1
    )
    (version_dir,) = Workspace(spark, folder).table("split").folders()
    train_df = spark.read.parquet(f"{version_dir}/split_name=train")
    assert collect_sorted_tuples(train_df, "class_name", "label") == [
        ("otter", 0.0),
        ("red_fox", 1.0),
    ]
    assert spark.read.parquet(f"{version_dir}/split_name=test").count() == 6


def test_upsert_features_is_idempotent(spark, awkward, folder):
    store = feature_store(spark, folder)
    snapshots = []
    for _ in range(2):
        init_feature_store(awkward.frame(spark, "feature_vectors"), folder, 256)
        actions_df = upsert_features(awkward.frame(spark, "feature_files"), folder, 256)
        quarantined_df = Workspace(spark, folder).quarantine("feature_store").read()
        snapshots.append((collect_sorted_tuples(store.read()), quarantined_df.count()))
    assert snapshots[0] == snapshots[1]
    assert collect_sorted_tuples(actions_df.select("action").distinct()) == [("kept",)]
    assert collect_sorted_tuples(actions_df.drop("action")) == collect_sorted_tuples(
        store.read(summed)
    )
    store.compact()
    assert collect_sorted_tuples(store.table.read()) == snapshots[0][0]


def test_upsert_into_empty_store_inserts_all_rows(spark, awkward, folder):
    actions_df = upsert_features(awkward.frame(spark, "feature_files"), folder, 256)
    assert collect_sorted_tuples(actions_df.select("action").distinct()) == [
        ("inserted",)
    ]
