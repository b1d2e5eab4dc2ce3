"""Check that restarted streaming jobs produce the same tables as uninterrupted runs."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from hingeline.operators.samples import filter_labelled_rows
from hingeline.plans.experiments import run_sweep
from hingeline.queries.inputs import read_class_models, read_models, read_network
from hingeline.sources.catalog import TABLES
from hingeline.sources.feature_lines import read_feature_files
from hingeline.sources.files import HadoopPath
from hingeline.sources.images import read_image_files
from hingeline.sources.result_files import read_result_files
from hingeline.sources.tables import AtomicTable
from hingeline.streaming import features, models, runs
from hingeline.streaming.batches import stream_folder, stream_table
from tests.support import otters, png
from tests.support.awkward import FEN, MOSS, write_table
from tests.support.data import assert_same_rows, collect_sorted_tuples


def extraction(stream, folder, data):
    return features.start_extraction(
        stream, read_network(stream.sparkSession, data.dir), folder
    )


def feature_upsert(stream, folder, _):
    return features.start_feature_upsert(stream, folder, 256)


def classification(stream, folder, data):
    class_models_df = read_class_models(stream.sparkSession, data.dir)
    return models.start_classification(stream, class_models_df, folder, 256)


def daily_errors(stream, folder, data):
    models_df = read_models(stream.sparkSession, data.dir)
    return models.start_daily_errors(
        filter_labelled_rows(stream), models_df, folder, 256
    )


def online_training(stream, folder, _):
    return models.start_online_training(
        filter_labelled_rows(stream), folder, 256, MOSS, FEN
    )


def report(stream, folder, _):
    return runs.start_report(stream, folder)


def run_status(stream, folder, _):
    return runs.start_run_status(stream, folder)


JOBS = [
    (extraction, "image_files", features.extracted_features),
    (feature_upsert, "feature_files", features.delivered_features),
    (classification, "feature_files", models.classified_files),
    (daily_errors, "feature_vectors", models.daily_errors),
    (online_training, "feature_vectors", models.online_model),
    (report, "result_files", runs.live_report),
    (run_status, "run_marks", runs.run_status),
]


@pytest.mark.parametrize(("start", "source", "output"), JOBS)
def test_output_is_unaffected_by_restart_and_arrival_order(
    spark, awkward, tmp_path, monkeypatch, start, source, output
):
    rows = [tuple(row.values()) for row in reversed(awkward.rows(source))]
    input_dir, baseline_dir, restart_dir = (
        tmp_path / name for name in ("inbox", "calm", "stormy")
    )
    input_dir.mkdir()

    def run_job(folder, files_per_batch):
        stream = stream_folder(spark, input_dir, TABLES[source], files_per_batch)
        start(stream, str(folder), awkward).awaitTermination()

    def publish_then_fail(marker_path, *args):
        original_publish(marker_path, *args)
        if "quarantine" not in marker_path.uri() and list(
            restart_dir.glob("progress/*/offsets/1")
        ):
            raise InterruptedError(
                "stopped after the write, before Spark noted the batch"
            )

    for part in (0, 1):
        write_table(input_dir / f"{part}.parquet", source, rows[part::3])
    original_publish = HadoopPath.publish
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(HadoopPath, "publish", publish_then_fail)
        run_job(restart_dir, 1)
    write_table(input_dir / "2.parquet", source, rows[2::3])
    run_job(restart_dir, 1)
    # Gradient descent depends on micro-batch boundaries; the other jobs' results do not.
    run_job(baseline_dir, 1 if start is online_training else None)

    output_dfs = [
        output(spark, str(folder)).read() for folder in (restart_dir, baseline_dir)
    ]
    assert not output_dfs[0].isEmpty()
    assert_same_rows(*output_dfs)
    for quarantine_dir in baseline_dir.glob("quarantine/*"):
        assert_same_rows(
            AtomicTable(spark, restart_dir / "quarantine" / quarantine_dir.name).read(),
            AtomicTable(spark, quarantine_dir).read(),
        )


def test_restart_fails_when_checkpoint_is_missing(spark, awkward, tmp_path, folder):
    marks_stream = stream_table(spark, awkward.dir, "run_marks", batches=1)
    runs.start_run_status(marks_stream, folder).awaitTermination()
    os.rename(f"{folder}/progress", tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="progress"):
        runs.start_run_status(marks_stream, folder).awaitTermination()


@pytest.mark.parametrize("n_files", [1, 7])
def test_stream_table_emits_all_rows_across_micro_batches(
    spark, awkward, tmp_path, n_files
):
    marks_df = awkward.frame(spark, "run_marks")
    marks_df.repartition(n_files).write.parquet(str(tmp_path / "run_marks.parquet"))
    batch_sizes = []
    writer = stream_table(spark, str(tmp_path), "run_marks", batches=3).writeStream
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    counting_writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == marks_df.count()


def test_streaming_jobs_read_batch_job_folders(spark, folder):
    otters.write_feature_files(folder)
    feature_stream = read_feature_files(spark, f"{folder}/features", streaming=True)
    features.start_feature_upsert(feature_stream, folder, 2).awaitTermination()
    features_df = features.delivered_features(spark, folder).read()
    assert collect_sorted_tuples(
        features_df, "class_name", "sample_index", "features"
    ) == sorted(otters.SAMPLES)
    for threshold in (1, 2):
        run_sweep(spark, folder, "otter", "red_fox", threshold, 1, width=2)
        result_stream = read_result_files(spark, f"{folder}/results", streaming=True)
        runs.start_report(result_stream, folder).awaitTermination()
    report_rows = collect_sorted_tuples(
        runs.live_report(spark, folder).read(), "nb_training_data", "error"
    )
    assert report_rows == [(1, 1 / 3), (2, 0.5)]


def test_photo_with_old_modification_time_is_not_dropped(
    spark, awkward, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, modified_at in ((1, 1.7e9), (2, 1e9)):
        (input_dir / f"otter_{index}.png").write_bytes(png.encode([[[index]]]))
        os.utime(input_dir / f"otter_{index}.png", (modified_at, modified_at))
        image_stream = read_image_files(spark, input_dir, streaming=True)
        extraction(image_stream, folder, awkward).awaitTermination()
    extracted_df = features.extracted_features(spark, folder).read()
    assert collect_sorted_tuples(extracted_df, "sample_index") == [(1,), (2,)]
