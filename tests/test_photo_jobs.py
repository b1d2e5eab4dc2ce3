"""End-to-end job tests on JPEG and PNG folders, covering completeness and incremental processing."""

import os
import time
from importlib.util import find_spec
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from hingeline.cli import main
from hingeline.functions.decoding import MissingCodecError, file_picture
from hingeline.functions.names import base_name
from hingeline.operators.images import embed_images
from hingeline.operators.networks import dense_network
from hingeline.plans.chain import run_pipeline
from hingeline.plans.experiments import run_experiment
from hingeline.plans.extraction import get_line_store, run_extraction, update_features
from hingeline.plans.photos import classify_photos
from hingeline.schemas import NETWORK_UNITS_SCHEMA
from hingeline.sources.images import read_image_files, read_image_frames
from hingeline.sources.workspace import Workspace
from hingeline.streaming.features import extracted_features, start_extraction
from tests.support import brute_force as plain
from tests.support import otters, png
from tests.support.data import collect_sorted_tuples

RED, BLUE = (250, 10, 10), (10, 10, 250)
SAMPLE_COLUMNS = ("image_path", "class_name", "sample_index", "features")


@pytest.fixture
def network(spark):
    """Stub network that embeds each image as its first pixel and counts images in `n_embedded`."""
    n_embedded = spark.sparkContext.accumulator(0)

    def embed(images):
        n_embedded.add(len(images))
        return images[:, 0, 0] / 255

    return SimpleNamespace(side=4, width=3, load=lambda: embed, n_embedded=n_embedded)


@pytest.fixture
def photos(tmp_path) -> Path:
    return tmp_path / "my photos"


@pytest.fixture
def add_photo(spark, photos):
    """Return a helper that writes a solid-colour PNG, or a JPEG using Java's encoder."""

    def write_photo(name: str, colour: tuple, folder: Path = photos) -> Path:
        path, jvm = folder / name, spark._jvm
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(png.encode(np.full((16, 16, 3), colour)))
        if path.suffix == ".jpg":
            file = jvm.java.io.File(str(path))
            jvm.javax.imageio.ImageIO.write(
                jvm.javax.imageio.ImageIO.read(file), "jpg", file
            )
        return path

    return write_photo


def test_every_file_in_folder_or_listing_is_extracted_or_quarantined(
    spark, photos, add_photo, network, folder
):
    for name in ("otter_1.jpg", "deep/er/otter_2.png", "_3.jpg", "nameless.jpg"):
        add_photo(name, RED)
    add_photo("_temporary/otter_9.png", RED)
    # Deliberately corrupt files: one empty, one truncated.
    (photos / "otter_4.jpg").touch()
    (photos / "otter_5.jpg").write_bytes((photos / "otter_1.jpg").read_bytes()[:100])

    outputs = []
    for images in (str(photos), read_image_files(spark, photos)):
        extracted_df = run_extraction(spark, images, network, folder)
        outputs.append(collect_sorted_tuples(extracted_df))
        quarantined_df = Workspace(spark, folder).quarantine("images").read()
        assert collect_sorted_tuples(
            quarantined_df, base_name("image_path"), "status"
        ) == [
            ("nameless.jpg", "bad_name"),
            ("otter_4.jpg", "bad_image"),
            ("otter_5.jpg", "bad_image"),
        ]
        lines_df = spark.read.text(f"{folder}/features", recursiveFileLookup=True)
        assert sorted(line.split(", ")[1] for (line,) in lines_df.collect()) == [
            "1",
            "2",
            "3",
        ]
    assert outputs[0] == outputs[1]


def test_streaming_jpeg_extraction_matches_batch(
    spark, photos, add_photo, network, folder
):
    for index, colour in enumerate((RED, BLUE)):
        add_photo(f"otter_{index}.jpg", colour)
        image_stream = read_image_frames(spark, photos, streaming=True)
        start_extraction(image_stream, network, folder).awaitTermination()
    streamed_rows = collect_sorted_tuples(
        extracted_features(spark, folder).read(), *SAMPLE_COLUMNS
    )
    assert len(streamed_rows) == 2
    assert streamed_rows == collect_sorted_tuples(
        run_extraction(spark, str(photos), network, folder), *SAMPLE_COLUMNS
    )


@pytest.mark.skipif(find_spec("PIL") is not None, reason="Pillow decodes JPEG")
def test_missing_codec_raises_instead_of_flagging_bad_image(add_photo):
    with pytest.raises(MissingCodecError):
        file_picture(add_photo("otter_1.jpg", RED).read_bytes())


def test_update_embeds_only_new_and_changed_photos(
    spark, photos, add_photo, network, folder
):
    def run_update() -> list[tuple]:
        lines_df = update_features(spark, str(photos), network, folder)
        return collect_sorted_tuples(lines_df, base_name("file_path"), "action")

    def read_stored_rows() -> list[tuple]:
        return collect_sorted_tuples(
            get_line_store(spark, folder).read(), "file_path", "written_at", "body"
        )

    add_photo("kept_1.jpg", RED)
    add_photo("changed_2.png", RED)
    run_extraction(spark, str(photos), network, folder)
    _, unchanged_row = read_stored_rows()
    os.utime(add_photo("changed_2.png", BLUE), (time.time() + 60,) * 2)
    add_photo("new_3.jpg", BLUE)
    add_photo("nameless.jpg", BLUE)

    assert run_update() == [
        ("changed_2.png.json", "replaced"),
        ("kept_1.jpg.json", "kept"),
        ("nameless.jpg.json", "failed"),
        ("new_3.jpg.json", "added"),
    ]
    stored_rows = read_stored_rows()
    assert unchanged_row in stored_rows
    assert network.n_embedded.value == 2 + 2
    assert [action for _, action in run_update()] == ["kept", "kept", "failed", "kept"]
    assert read_stored_rows() == stored_rows
    assert network.n_embedded.value == 2 + 2


def test_experiment_finds_escaped_classes_by_original_name(spark, network, folder):
    class_names = ["a, b", "a␛cb", "a,b", "two\nlines"]
    rows = [
        (f"{name}_{i}.png", png.encode([[RED]])) for name in class_names for i in (1, 2)
    ]
    images_df = otters.frame(spark, rows, "image_path string, body binary")
    run_extraction(spark, images_df, network, folder)
    for pair in (class_names[::3], class_names[1:3]):
        result_df = run_experiment(spark, folder, *pair, 1, 1, width=3)
        assert collect_sorted_tuples(
            result_df, "n_train", "n_train_class1", "n_test"
        ) == [(2, 1, 2)]


def test_classifies_new_photos_without_retraining(
    spark, tmp_path, photos, add_photo, network, folder
):
    add_photo("fox_1.jpg", RED)
    add_photo("heron_900.png", BLUE)
    input_dir = tmp_path / "inbox"
    for name, colour in (("a.jpg", RED), ("b.png", BLUE)):
        add_photo(name, colour, input_dir)
        (input_dir / "junk.png").write_bytes(b"junk")
        classify_photos(
            spark, str(photos), str(input_dir), network, folder, iterations=3
        )
    workspace = Workspace(spark, folder)
    predictions_df = workspace.table("photo_predictions").read()
    assert collect_sorted_tuples(
        predictions_df, base_name("image_path"), "predicted_class", "accepted"
    ) == [
        ("a.jpg", "fox", True),
        ("b.png", "heron", True),
        ("junk.png", None, None),
    ]
    assert workspace.quarantine("new_photos").read().count() == 1
    assert network.n_embedded.value == 2 + 1 + 2


def test_pipeline_sweeps_new_grid_but_rejects_changed_photos_or_network(
    spark, photos, add_photo, network, folder
):
    for index in (1, 2):
        add_photo(f"fox_{index}.png", RED)
        add_photo(f"heron_{index}.png", BLUE)
    for class1 in ("fox", "heron"):
        report_df = run_pipeline(
            spark, str(photos), network, folder, class1, "All", 1, 1
        )
    assert collect_sorted_tuples(report_df, "class1", "error") == [
        ("fox", 0.0),
        ("heron", 0.0),
    ]

    other_network = SimpleNamespace(
        side=4, width=3, load=lambda: lambda images: images[:, 1, 1]
    )
    with pytest.raises(ValueError, match="another network"):
        run_pipeline(spark, str(photos), other_network, folder, "fox")
    add_photo("fox_3.png", RED)
    with pytest.raises(ValueError, match="other photos"):
        run_pipeline(spark, str(photos), network, folder, "fox")


def test_dense_network_handles_layer_exceeding_broadcast_limit(spark):
    sizes = (147, 4096, 1100)
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(0, 0.02, shape).astype(np.float32) for shape in zip(sizes[1:], sizes)
    ]
    named_layers = zip(("fc1", "fc2"), layers)
    units = [
        (name, i, 0.5, row)
        for name, layer in named_layers
        for i, row in enumerate(layer)
    ]
    wide_network = dense_network(otters.frame(spark, units[::-1], NETWORK_UNITS_SCHEMA))
    expected = np.tile(np.subtract(RED[::-1], plain.CHANNEL_MEANS), 49)
    for layer in layers:
        expected = np.maximum(layer @ expected + 0.5, 0)
    image_df = otters.frame(spark, [(png.encode([[RED]]),)], "body binary")
    assert embed_images(image_df, wide_network).first().features == pytest.approx(
        expected
    )


def test_cli_runs_update_ingest_and_experiment(
    spark, awkward, photos, add_photo, folder, capsys
):
    for name in ("fox_1.png", "fox_2.png", "heron_1.png"):
        add_photo(name, BLUE if "heron" in name else RED)
    input_args = [
        "--images",
        str(photos),
        "--units",
        f"{awkward.dir}/network_units.parquet",
    ]
    main(["update", folder, *input_args], spark)
    main(["ingest", folder, "--width", "256"], spark)
    config_args = [
        "--class1",
        "fox",
        "--class2",
        "heron",
        "--threshold",
        "1",
        "--iterations",
        "1",
    ]
    main(["experiment", folder, "--width", "256", "--ingested", *config_args], spark)
    stdout = capsys.readouterr().out
    assert "added;3\n" in stdout and "fox;2\n" in stdout
    assert "fox;heron;1;1;trained;2;1;" in stdout
