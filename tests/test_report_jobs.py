"""Tests for result file formats and the tables and reports built from them."""

import json
from pathlib import Path

from pyspark.sql.functions import col

from hingeline.operators.runs import latest_with_fingerprints
from hingeline.plans.reports import (
    assemble_run_records,
    ingest_runs,
    run_report,
    init_run_table,
    upsert_runs,
)
from hingeline.schemas import DURATION_COLUMNS, REPORT_KEY
from hingeline.sources.result_files import (
    parse_result_files,
    read_result_files,
    explode_records,
)
from hingeline.sources.workspace import Workspace
from tests.support.data import collect_sorted_tuples


def write_results(folder: Path) -> str:
    def make_record(
        error, training, prediction, keys=("training_duration", "prediction_duration")
    ):
        config = {"class1": "otter", "class2": "red_fox", "nb_training_data": 2}
        durations = dict(zip(keys, (training, prediction)))
        return config | {"iteration_model": 10, "error": error} | durations

    short_keys = ("train_duration", "predict_duration")
    file_contents = {
        "z_20240101000000.json": json.dumps([make_record(0.25, 9.0, 2.0)]),
        "a_20240102000000.json": json.dumps(
            [make_record(0.25, 9, 2), make_record(0.25, 1, 3)], indent=2
        ),
        "_b_20240103000000.json": json.dumps(make_record(0.5, 8.0, 2.0, short_keys)),
        "c_20240104000000.json": json.dumps([make_record(None, 1.0, 1.0)]),
        # Simulate a truncated file.
        "d_20240105000000.json": '[{"class1": "ott',
        "empty_20240106000000.json": "",
    }
    folder.mkdir()
    for name, body in file_contents.items():
        (folder / name).write_text(body)
    return str(folder)


def test_rerun_overwrites_report(spark, tmp_path, folder):
    results_dir = write_results(tmp_path / "results")
    workspace = Workspace(spark, folder)
    for _ in range(2):
        run_report(spark, results_dir, folder)
    lines_df = spark.read.text(f"{folder}/report", recursiveFileLookup=True)
    assert [line for (line,) in collect_sorted_tuples(lines_df)] == [
        "otter;red_fox;1.0;2;3.0;0.25;10",
        "otter;red_fox;8.0;2;2.0;0.5;10",
    ]
    quarantined_rows = collect_sorted_tuples(
        workspace.quarantine("report").read(), "reason", "pos"
    )
    assert quarantined_rows == [
        ("incomplete", 0),
        ("unreadable", None),
        ("unreadable", None),
    ]


def test_report_preserves_special_characters_in_class_names(spark, awkward, folder):
    report_df = run_report(spark, awkward.frame(spark, "result_files"), folder)
    assert collect_sorted_tuples(
        Workspace(spark, folder).report_rows()
    ) == collect_sorted_tuples(report_df)


def test_run_fingerprint_matches_known_value(spark, tmp_path):
    files_df = read_result_files(spark, write_results(tmp_path / "results"))
    run = (
        latest_with_fingerprints(explode_records(parse_result_files(files_df)))
        .where("error = 0.25")
        .first()
    )
    assert (run.fingerprint, run.n_records) == ("64a96f4dd70b7e40d4afccdcfc8cada7", 3)


def test_reingesting_files_adds_no_duplicates(spark, awkward, folder):
    files_df = awkward.frame(spark, "result_files")
    ingest_runs(files_df.where(col("file_path") < "r3"), folder)
    for _ in range(2):
        runs_df = ingest_runs(files_df, folder)
    assert collect_sorted_tuples(runs_df) == collect_sorted_tuples(
        explode_records(parse_result_files(files_df))
    )
    quarantined_df = Workspace(spark, folder).quarantine("result_files").read()
    assert quarantined_df.count() == quarantined_df.distinct().count() == 20


def test_upsert_runs_is_idempotent(spark, awkward, folder):
    snapshots = []
    for _ in range(2):
        init_run_table(awkward.frame(spark, "run_history"), folder)
        merged_df = upsert_runs(awkward.frame(spark, "result_files"), folder)
        snapshots.append(
            repr(collect_sorted_tuples(Workspace(spark, folder).runs.read()))
        )
    assert snapshots[0] == snapshots[1]
    assert collect_sorted_tuples(merged_df.select("action").distinct()) == [("kept",)]


def test_both_result_formats_round_trip(spark, awkward, folder):
    files_df = assemble_run_records(awkward.frame(spark, "run_marks"), folder)
    parsed_df = explode_records(
        parse_result_files(files_df.select("file_path", "body"))
    )
    columns = (*REPORT_KEY, *DURATION_COLUMNS)
    assert collect_sorted_tuples(
        parsed_df, "source_file", *columns
    ) == collect_sorted_tuples(files_df, "file_path", *columns)
    for run in files_df.collect():
        document = json.loads(run.body)
        if run.run_kind == "single":
            assert len(document) == 1 and {"train_duration", "predict_duration"} < set(
                document[0]
            )
        else:
            assert {"training_duration", "prediction_duration"} < set(document)
