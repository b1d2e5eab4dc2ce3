"""Test image queries against a reference that decodes and embeds one image at a time."""

import hashlib

import numpy as np

from hingeline.queries import experiments, images, streams
from tests.support import brute_force as plain
from tests.support.brute_force import CONFIG_COLUMNS, FEN, MOSS, only
from tests.support.data import assert_same_rows, collect_as_dicts


def build_extraction_rows(data) -> list[dict]:
    rows = []
    for path, name, index, features in plain.extracted(data):
        status = (
            "bad_image" if features is None else "bad_name" if index is None else "ok"
        )
        ok = status == "ok"
        rows.append(
            {
                "image_path": path,
                "class_name": name,
                "sample_index": index,
                "status": status,
                "feature_sum": features.sum() if ok else None,
                "weighted_sum": features @ np.arange(1, 257) if ok else None,
            }
        )
    return rows


def test_extract_features(spark, data):
    assert_same_rows(
        images.extract_features(spark, data.dir), build_extraction_rows(data)
    )


def test_stream_extract_features(spark, data):
    expected = [row for row in build_extraction_rows(data) if row.pop("status") == "ok"]
    assert_same_rows(streams.stream_extract_features(spark, data.dir), expected)


def test_extract_features_incremental(spark, data):
    samples = plain.line_samples(data)
    parsed = dict(
        zip(samples.ids, zip(samples.classes, samples.indices, samples.x.sum(axis=1)))
    )
    files = sorted(
        data.rows("feature_files"), key=lambda row: (row["written_at"], row["file_id"])
    )
    store = {row["file_path"]: row for row in files}
    nulls = (None, None, None)
    lines = {
        path: ("kept", *parsed.get(row["file_id"], nulls))
        for path, row in store.items()
    }
    for image_file, (path, name, index, vector) in zip(
        data.rows("image_files"), plain.extracted(data)
    ):
        path, existing = f"{path}.json", store.get(f"{path}.json")
        if (
            existing
            and existing["file_id"] in parsed
            and existing["written_at"] >= image_file["modified_at"]
        ):
            continue
        if vector is None or index is None:
            lines[path] = ("failed", *(lines[path][1:] if existing else nulls))
        else:
            lines[path] = (
                "replaced" if existing else "added",
                name,
                index,
                vector.sum(),
            )
    columns = ("file_path", "action", "class_name", "sample_index", "feature_sum")
    expected = [dict(zip(columns, (path, *line))) for path, line in lines.items()]
    assert_same_rows(images.extract_features_incremental(spark, data.dir), expected)


def test_classify_new_photos(spark, data):
    samples = plain.to_samples(plain.extracted(data), 256)
    images_by_id = dict(plain.iter_valid_frames(data))
    weights = {name: plain.fit(samples, name, 100) for name in set(samples.classes)}
    expected = []
    for frame_id in (row["frame_id"] for row in data.rows("image_frames")):
        prediction = dict.fromkeys(("predicted_class", "margin", "accepted"))
        if frame_id in images_by_id and weights:
            x = plain.embedding(data, images_by_id[frame_id])
            margin, predicted_class = min((w @ x, name) for name, w in weights.items())
            prediction = dict(zip(prediction, (predicted_class, margin, margin <= 0)))
        expected.append({"frame_id": frame_id} | prediction)
    assert_same_rows(images.classify_new_photos(spark, data.dir), expected)


def test_image_scan(spark, data):
    expected = [
        {
            "image_path": path,
            "decoded": image is not None,
            "height": None if image is None else image.shape[0],
            "width": None if image is None else image.shape[1],
            "pixels_md5": (
                None if image is None else hashlib.md5(image.tobytes()).hexdigest()
            ),
        }
        for path, image in plain.photos(data).items()
    ]
    assert_same_rows(images.image_scan(spark, data.dir), expected)


def test_image_resize(spark, data):
    expected = [
        {
            "frame_id": frame_id,
            "source_height": image.shape[0],
            "source_width": image.shape[1],
            "resized_md5": hashlib.md5(plain.resize_image(image).tobytes()).hexdigest(),
            "byte_sum": sum(plain.resize_image(image).tobytes()),
        }
        for frame_id, image in plain.iter_valid_frames(data)
    ]
    assert_same_rows(images.image_resize(spark, data.dir), expected)


def test_image_mean_centre(spark, data):
    expected = [
        {
            "frame_id": frame_id,
            "channel": channel,
            "mean_value": plane.mean(),
            "min_value": plane.min(),
            "max_value": plane.max(),
            "top_right": plane[0, 223],
        }
        for frame_id, image in plain.iter_valid_frames(data)
        for channel, plane in zip(
            ("blue", "green", "red"),
            (plain.resize_image(image) - plain.CHANNEL_MEANS).transpose(2, 0, 1),
        )
    ]
    assert_same_rows(images.image_mean_centre(spark, data.dir), expected)


def test_image_embeddings(spark, data):
    expected = [
        {"frame_id": frame_id, "unit_index": unit, "activation": activation}
        for frame_id, image in plain.iter_valid_frames(data)
        for unit, activation in enumerate(plain.embedding(data, image))
    ]
    assert_same_rows(images.image_embeddings(spark, data.dir), expected)


def test_images_to_report(spark, data):
    samples = plain.to_samples(plain.extracted(data), 256)
    runs = [
        plain.experiment(samples, MOSS, c, n, 25)
        for c in (FEN, "All")
        for n in (50, 100, 150)
    ]
    report = collect_as_dicts(experiments.images_to_report(spark, data.dir))
    assert_same_rows(
        [only(row, *CONFIG_COLUMNS, "error") for row in report],
        [
            only(run, *CONFIG_COLUMNS, "error")
            for run in runs
            if run["error"] is not None
        ],
    )
    assert all(
        row["training_duration"] > 0 and row["prediction_duration"] > 0
        for row in report
    )
