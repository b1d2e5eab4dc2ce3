"""Test image decoding, tensor conversion, networks, and feature extraction from disk."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, isnotnull

from hingeline.cli import main
from hingeline.functions.decoding import file_picture
from hingeline.operators.images import (
    decode_images,
    embed_images,
    label_by_path,
    to_tensors,
)
from hingeline.operators.networks import dense_network, onnx_network
from hingeline.plans import chain
from hingeline.plans.extraction import run_extraction
from hingeline.sources.feature_lines import parse_feature_lines, read_feature_files
from hingeline.sources.images import read_image_files, read_image_frames
from hingeline.sources.workspace import Workspace
from tests.support import brute_force as plain
from tests.support import otters, png
from tests.support.data import collect_sorted_tuples

FOUR_COLOURS = [[(255, 0, 0), (0, 255, 0)], [(0, 0, 255), (10, 20, 30)]]
SHAPES = st.tuples(st.integers(1, 6), st.integers(1, 6), st.integers(1, 4))


@pytest.fixture
def network(spark, awkward):
    return dense_network(awkward.frame(spark, "network_units"))


@pytest.fixture
def four_colours(spark):
    return otters.frame(
        spark, [(1, png.encode(FOUR_COLOURS)), (2, b"")], "id int, body binary"
    )


@settings(deadline=None)
@given(arrays(np.uint8, SHAPES), st.lists(st.integers(0, 4), min_size=1, max_size=6))
def test_png_round_trip(pixels, filters):
    channels = [2, 1, 0] if pixels.shape[2] >= 3 else [0, 0, 0]
    assert np.array_equal(
        file_picture(png.encode(pixels, filters)), pixels[:, :, channels]
    )


def test_truncated_or_corrupt_png_decodes_to_none():
    body = png.encode(FOUR_COLOURS)
    for offset in range(len(body)):
        assert file_picture(body[:offset]) is None
        assert (
            file_picture(body[:offset] + bytes([body[offset] ^ 1]) + body[offset + 1 :])
            is None
        )


def test_label_by_path_parses_class_and_index(spark):
    expected = [
        ("Otter_7.jpeg", "Otter", 7),
        ("a/otter.jpg", "otte", None),
        ("a/r2d2_003.jpg", "rd", 3),
        ("a/st.kitts_4.jpg", "st.kitts", None),
        ("img/red_fox_12.jpg", "red_fox", 12),
    ]
    paths_df = otters.frame(spark, [row[:1] for row in expected], "image_path string")
    assert collect_sorted_tuples(label_by_path(paths_df)) == expected


def test_tensor_is_mean_centred_bgr(four_colours):
    (_, tensor), invalid_row = collect_sorted_tuples(to_tensors(four_colours))
    assert len(tensor) == 224 * 224 * 3 and invalid_row == (2, None)
    corners = [-103.939, -116.779, 131.32, -73.939, -96.779, -113.68]
    assert tensor[:3] + tensor[-3:] == pytest.approx(corners)


def test_decoded_frames_can_be_resized_in_a_later_stage(four_colours):
    image = (
        decode_images(decode_images(four_colours), side=1).where("id = 1").first().image
    )
    assert (image.height, image.width, list(image.data)) == (1, 1, [30, 20, 10])


def test_output_layer_is_configurable(spark, awkward, four_colours):
    first_layer = dense_network(awkward.frame(spark, "network_units"), "fc1")
    expected = plain.embedding(awkward, np.array(FOUR_COLOURS)[:, :, ::-1], ["fc1"])
    assert collect_sorted_tuples(embed_images(four_colours, first_layer))[0][
        1
    ] == pytest.approx(expected)


def build_channel_mean_model(shape: list) -> bytes:
    """Serialise an ONNX model that averages each channel. Field numbers follow onnx.proto."""

    def field(number: int, *parts) -> bytes:
        if isinstance(parts[0], int):
            return bytes(
                [number << 3, 1, parts[0]] if number > 15 else [number << 3, parts[0]]
            )
        content = b"".join(parts)
        return bytes([number << 3 | 2, len(content)]) + content

    dims = (field(1, field(1 if isinstance(size, int) else 2, size)) for size in shape)
    axes = (field(8, shape.index(axis)) for axis in (b"h", b"w"))
    axes_attr = field(5, field(1, b"axes"), *axes, field(20, 7))
    node = field(1, field(1, b"x"), field(2, b"y"), field(4, b"ReduceMean"), axes_attr)
    graph_input = field(
        11, field(1, b"x"), field(2, field(1, field(1, 1), field(2, *dims)))
    )
    graph_output = field(12, field(1, b"y"), field(2, field(1, field(1, 1))))
    return (
        field(1, 8)
        + field(7, node, field(2, b"g"), graph_input, graph_output)
        + field(8, field(2, 13))
    )


@pytest.mark.parametrize("shape", [[b"n", b"h", b"w", 3], [1, 3, b"h", b"w"]])
def test_onnx_network_supports_nhwc_and_nchw_layouts(
    spark, tmp_path, four_colours, shape
):
    path = tmp_path / "network.onnx"
    path.write_bytes(build_channel_mean_model(shape))
    duplicated_df = four_colours.union(four_colours).coalesce(1)
    rows = collect_sorted_tuples(
        embed_images(duplicated_df, onnx_network(spark, str(path), width=3))
    )
    expected = np.mean(FOUR_COLOURS, axis=(0, 1))[::-1] - plain.CHANNEL_MEANS
    assert rows == [(1, pytest.approx(expected, abs=0.05))] * 2 + [(2, None)] * 2


def test_spark_and_python_decoders_match(spark, tmp_path):
    rng = np.random.default_rng(0)
    for channels in (1, 2, 3, 4):
        body = png.encode(rng.integers(0, 256, (5, 3, channels)), range(5))
        (tmp_path / f"sea otter+%41_{channels}.png").write_bytes(body)
    (tmp_path / "junk_1.png").write_bytes(b"junk")
    spark_decoded_df, python_decoded_df = (
        label_by_path(decode_images(read(spark, tmp_path))).drop(
            "image_path", "modified_at"
        )
        for read in (read_image_frames, read_image_files)
    )
    assert collect_sorted_tuples(spark_decoded_df) == collect_sorted_tuples(
        python_decoded_df
    )
    assert (
        spark_decoded_df.where(isnotnull("image")).first().class_name == "sea otter+%"
    )


def test_extraction_from_jpeg_directory(spark, awkward, tmp_path, folder):
    image_dir = tmp_path / "photos"
    image_dir.mkdir()
    (image_dir / "flat.png").write_bytes(png.encode(np.full((16, 16, 3), 128)))
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.File(str(image_dir / "flat.png"))
    )
    jvm.javax.imageio.ImageIO.write(
        image, "jpg", jvm.java.io.File(str(image_dir / "otter_7.jpg"))
    )
    units_path = f"{awkward.dir}/network_units.parquet"
    main(
        ["extract", folder, "--images", f"{image_dir}/*.jpg", "--units", units_path],
        spark,
    )
    (line,) = parse_feature_lines(
        read_feature_files(spark, f"{folder}/features"), 256
    ).collect()
    assert (line.class_name, line.sample_index) == ("otter", 7)
    assert line.features == pytest.approx(
        plain.embedding(awkward, np.full((1, 1, 3), 128))
    )


def test_extraction_rerun_keeps_one_exact_line_per_valid_image(
    spark, awkward, network, folder
):
    for _ in range(2):
        images_df = run_extraction(
            spark, awkward.frame(spark, "image_files"), network, folder
        )
    lines_df = parse_feature_lines(read_feature_files(spark, f"{folder}/features"), 256)
    valid_df = images_df.where("status = 'ok'")
    columns = ("sample_index", "features")
    assert collect_sorted_tuples(lines_df, *columns) == collect_sorted_tuples(
        valid_df, *columns
    )
    quarantined_df = Workspace(spark, folder).quarantine("images").read()
    assert collect_sorted_tuples(quarantined_df) == collect_sorted_tuples(
        images_df.where("status <> 'ok'").drop("features")
    )
    duplicates_df = valid_df.where(col("image_path").startswith("p/odd_"))
    assert duplicates_df.select("features").distinct().count() == 1


def test_restarted_pipeline_skips_completed_stages(
    spark, awkward, network, folder, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    args = (spark, awkward.frame(spark, "image_files"), network, folder, plain.MOSS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "run_report", raise_interrupted)
        chain.run_pipeline(*args, thresholds=[50, 100], iterations=2)
    monkeypatch.setattr(chain, "run_extraction", raise_interrupted)
    monkeypatch.setattr(chain, "run_sweep", raise_interrupted)
    report_df = chain.run_pipeline(*args, thresholds=[50, 100], iterations=2)
    assert report_df.count() == len(list(Path(folder, "results").iterdir())) == 2
