"""A small data set of edge cases. All rows, including the corrupt ones, are synthetic test data."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import png

WIDTH = 256
NAN, INF = float("nan"), float("inf")
MAX_INT = 2**31 - 1
MOSS, FEN = "moss_terrier", "fen_spaniel"
# The last two names sort differently by code point than by UTF-16 code unit.
CLASSES = [
    MOSS,
    FEN,
    "All",
    "",
    "MOSS_TERRIER",
    f"{FEN} ",
    "a_b",
    "x/y;z",
    "007",
    "ｚ",
    "🐕",
]
BASE_TIMESTAMP = datetime(2024, 1, 1)
# This local time does not exist in Europe/Paris because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 0, 999999)

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
FLOATS = pa.list_(pa.float32())
CONFIG_FIELDS = {
    "class1": TEXT,
    "class2": TEXT,
    "nb_training_data": INT,
    "iteration_model": INT,
}
METRIC_COLUMNS = ("error", "total_duration", "training_duration", "prediction_duration")
IMAGE_INT_FIELDS = dict.fromkeys(("height", "width", "nchannels", "mode"), INT)
MODEL_METADATA = {
    "class": "org.apache.spark.mllib.classification.SVMModel",
    "version": "1.0",
    "numClasses": 2,
}
VECTOR_FIELDS = {
    "type": pa.int8(),
    "size": INT,
    "indices": pa.list_(INT),
    "values": pa.list_(DOUBLE),
}
TABLE_SCHEMAS = {
    "feature_vectors": {"sample_id": LONG, "image_path": TEXT, "class_name": TEXT}
    | {"sample_index": INT, "extracted_at": TIME, "features": FLOATS},
    "feature_files": {
        "file_id": LONG,
        "file_path": TEXT,
        "written_at": TIME,
        "body": TEXT,
    },
    "image_files": {"image_path": TEXT, "modified_at": TIME, "body": pa.binary()},
    "image_frames": {
        "frame_id": LONG,
        "image": pa.struct({"origin": TEXT, **IMAGE_INT_FIELDS, "data": pa.binary()}),
    },
    "network_units": {"layer_name": TEXT, "unit_index": INT, "bias": pa.float32()}
    | {"weights": FLOATS},
    "experiment_requests": {"request_id": LONG, "class1": TEXT, "class2": TEXT}
    | dict.fromkeys(("index_thresholds", "iteration_limits"), pa.list_(INT))
    | {"force_training": pa.bool_()},
    "saved_models": {
        "model_id": LONG,
        **CONFIG_FIELDS,
        "saved_at": TIME,
        "meta_json": TEXT,
    }
    | {"weights": pa.list_(DOUBLE), "intercept": DOUBLE, "threshold": DOUBLE},
    "model_files": {
        "file_id": LONG,
        "file_path": TEXT,
        "written_at": TIME,
        "body": pa.binary(),
    },
    "result_files": {"file_path": TEXT, "written_at": TIME, "body": TEXT},
    "run_history": {"source_file": TEXT, "pos": INT, "run_ts": TIME, **CONFIG_FIELDS}
    | dict.fromkeys(METRIC_COLUMNS, DOUBLE),
    "run_marks": {
        "run_id": LONG,
        "phase": TEXT,
        "marked_at": TIME,
        "run_kind": TEXT,
        **CONFIG_FIELDS,
    }
    | {"n_test": LONG, "n_wrong": LONG},
    "embeddings": {"vec_id": LONG, "embedding": FLOATS, "label": INT},
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def write_edge_case_data_set(output_dir: Path) -> Path:
    for name, build_rows in BUILDERS.items():
        write_table(
            output_dir / f"{name}.parquet", name, build_rows(np.random.default_rng(7))
        )
    return output_dir


def write_empty_data_set(output_dir: Path) -> Path:
    """Write the network, request and saved model tables, leaving all other tables empty."""
    populated_tables = ("network_units", "experiment_requests", "saved_models")
    for name, build_rows in BUILDERS.items():
        rows = build_rows(np.random.default_rng(7)) if name in populated_tables else []
        write_table(output_dir / f"{name}.parquet", name, rows)
    return output_dir


def _make_vector(random, class_name: str, width: int = WIDTH) -> list[float]:
    values = random.gamma(1.0, 1.5, width) * (random.random(width) < 0.15)
    values[CLASSES.index(class_name) * 4 :][:4] += 1.5
    return values.astype(np.float32).tolist()


def _make_labels(random, count: int) -> list[tuple[str, int]]:
    pool = CLASSES + [MOSS] * 7 + [FEN] * 4
    return [
        (pool[random.integers(len(pool))], int(random.integers(1, 201)))
        for _ in range(count)
    ]


def _make_feature_vectors(random) -> list[tuple]:
    rows = [
        (
            f"p/{name}_{index}.png",
            name,
            index,
            BASE_TIMESTAMP + timedelta(hours=index),
            _make_vector(random, name),
        )
        for name, index in _make_labels(random, 300)
    ]
    valid_vector = _make_vector(random, MOSS)
    zeros = [0.0] * WIDTH
    invalid_vectors = [None, [], valid_vector[:-1], valid_vector * 16] + [
        [x, *valid_vector[1:]] for x in (None, NAN, INF, -INF)
    ]
    rows += [
        ("p/broken.png", name, 5, BASE_TIMESTAMP, vector)
        for vector in invalid_vectors
        for name in (MOSS, "unusable")
    ]
    rows += [
        ("p/upload.png", None, 5, BASE_TIMESTAMP, valid_vector),
        ("p/upload.png", MOSS, None, BASE_TIMESTAMP, valid_vector),
    ]
    rows += [
        ("p/copy.png", name, index, None, vector)
        for name in (MOSS, FEN)
        for index in (-MAX_INT - 1, -3, 0, 100, 101, MAX_INT)
        for vector in (valid_vector, zeros)
    ]
    rows += [
        ("p/odd.png", name, 150, DST_GAP_TIMESTAMP, valid_vector)
        for name in ("a,b", "two\nlines", "test_only")
    ]
    rows += [
        ("p/upload.png", name, None, BASE_TIMESTAMP, None)
        for name in ("test", "only_a_b")
    ]
    rows += [
        ("p/tie.png", MOSS, 7, BASE_TIMESTAMP, valid_vector),
        ("p/tie.png", FEN, 8, BASE_TIMESTAMP, zeros),
    ]
    rows += [
        (
            "p/tiny.png",
            "a_b",
            190,
            BASE_TIMESTAMP,
            [1e-45, 1e-5, 123456792.0, *zeros[3:]],
        )
    ]
    return [(i - 3, *row) for i, row in enumerate(rows)]


def _make_feature_files(random) -> list[tuple]:
    def format_line(name, index, values) -> str:
        return ", ".join([name, str(index), *map(str, values)])

    rows = [
        (
            f"p/{name}_{index}.png.json",
            BASE_TIMESTAMP + timedelta(hours=int(random.integers(200))),
            body,
        )
        for name, index in _make_labels(random, 200)
        for body in [format_line(name, index, _make_vector(random, name))]
    ]
    padding = _make_vector(random, MOSS)[1:]
    raw_values = [
        "+1",
        "-0.0",
        "1.",
        ".5",
        "1E-3",
        "0.1",
        "007",
        "1e-400",
        "1e999",
        "NaN",
        "Infinity",
    ]
    raw_values += [
        "inf",
        "",
        " 1",
        "1 ",
        "1f",
        "1d",
        "0x1p3",
        "1e",
        "-",
        ".",
        "1,5",
        "1\n",
        "١",
        "1]",
    ]
    raw_indices = [
        "+5",
        "-5",
        "0000000000012",
        "2147483648",
        "5.0",
        " 5",
        "5\n",
        "",
        "five",
        "٥",
    ]
    bodies = [format_line(MOSS, 150, [*padding, value]) for value in raw_values]
    bodies += [format_line(FEN, index, [1.0, *padding]) for index in raw_indices]
    bodies += [
        format_line(name, 3, [1.0, *padding])
        for name in ("a,b", "comma,", "two\nlines")
    ]
    bodies += [
        None,
        "",
        " ",
        MOSS,
        f"{MOSS}, 1",
        ", ",
        format_line(MOSS, 1, [1.0, *padding, ""]),
    ]
    bodies += [
        format_line(MOSS, 1, [1.0, *padding]).replace(", ", ","),
        format_line(MOSS, 1, padding),
    ]
    bodies += [
        format_line(name, index, _make_vector(random, name, 4096))
        for name in (MOSS, FEN)
        for index in range(20, 200, 40)
    ]
    rows += [
        (f"p/odd_{i % 40}.png.json", BASE_TIMESTAMP, body)
        for i, body in enumerate(bodies)
    ]
    paths = ["p/tie.png.json", "p/tie.png", "p/tie.png.json.json", "p/copy.png.json"]
    rows += [
        (path, BASE_TIMESTAMP, format_line("a_b", 9, [2.0, *padding])) for path in paths
    ]
    rows += [
        (f"sets/{i % 3}/{path}", *fields)
        for i, (path, *fields) in enumerate(rows[:230:4])
    ]
    rows += [
        (f"sets/{path}", BASE_TIMESTAMP, bodies[0])
        for path in ("tests only/a.json", "no json/a.txt")
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _make_image_files(random) -> list[tuple]:
    def make_png(name: str, channels: int, size=None) -> bytes:
        shape = (*(size or random.integers(1, 12, 2)), channels)
        pixels = random.integers(0, 150, shape) + (100 if name == MOSS else 0)
        return png.encode(pixels, random.permutation(5).tolist())

    files = {
        f"p/{name}_{index}.png": make_png(name, 1 + index % 4)
        for name, index in _make_labels(random, 60)
    }
    valid_png = make_png(FEN, 3)
    names = [
        "r2d2_003.jpg",
        "Otter_7.jpeg",
        "st.kitts_4.jpg",
        "otter.jpg",
        "12.png",
        "x",
        "p/",
    ]
    names += [
        "a_-4.png",
        "a_+4.png",
        "a_99999999999.png",
        "a_4\n.png",
        "a, b_120.png",
        "🐕_1.png",
    ]
    files |= {name: valid_png for name in names}
    files |= {f"p/odd_{i}.png": valid_png for i in range(12)}
    corrupt_bodies = [
        None,
        b"",
        b"not an image",
        valid_png[:20],
        valid_png[:-12],
        valid_png[:-1],
    ]
    files |= {f"bad/{FEN}_{i}.png": body for i, body in enumerate(corrupt_bodies)}
    files["bad/nameless.png"] = None
    files["big/tall_1.png"] = make_png(FEN, 3, (301, 5))
    palette = random.integers(0, 256, (3, 3))
    files["big/palette_2.jpg"] = png.encode([[[0], [1]], [[2], [1]]], [4], palette)
    return [
        (path, BASE_TIMESTAMP + timedelta(hours=i % 3), body)
        for i, (path, body) in enumerate(files.items())
    ]


def _make_image_frames(random) -> list[tuple]:
    shapes = [(1, 1, 1), (2, 3, 3), (5, 4, 4), (224, 224, 3), (448, 3, 1), (7, 300, 3)]
    frames = [("f", h, w, c, 0, random.bytes(h * w * c)) for h, w, c in shapes]
    frames += [(None, 1, 1, 3, None, b"abc"), None, ("f", -1, -1, -1, -1, b"")]
    frames += [
        ("f", -1, -1, 3, 16, b"abc"),
        ("f", 0, 0, 3, 16, b""),
        ("f", 1, 1, 2, 8, b"ab"),
    ]
    frames += [("f", 1, 1, 3, 16, data) for data in (None, b"ab", b"abcd")]
    frames += [("f", None, 1, 3, 16, b"abc"), ("f", 1, 1, None, 16, b"abc")]
    frames += [("f", MAX_INT, MAX_INT, 4, 24, b"abcd")]
    return list(enumerate(frames))


def _make_network_units(random) -> list[tuple]:
    layer_shapes = {"fc1": (96, 147), "fc2": (256, 96), "logits": (10, 256)}
    units = [
        (name, unit_index, random.normal(), random.normal(0, 0.02, n_inputs).tolist())
        for name, (n_units, n_inputs) in layer_shapes.items()
        for unit_index in range(n_units)
    ]
    return [units[i] for i in random.permutation(len(units))]


def _make_experiment_requests(_) -> list[tuple]:
    requests = [
        (MOSS, None, None, None, None),
        (MOSS, FEN, [50, 50, None, 100], [3, 6, 3], False),
        (MOSS, FEN, [100], [6], True),
        (FEN, MOSS, [100], [0, -1, 1], True),
        (MOSS, MOSS, [100], [3], True),
        (MOSS, "all", [100], [3], False),
        ("All", None, [100], [3], True),
        ("All", "", [100], [3], False),
        ("a", "b_c", [100], [3], True),
        ("a_b", "c", [100], [3], False),
        ("🐕", "x/y;z", [-MAX_INT - 1, MAX_INT], [3], True),
        (FEN, None, [], [3], True),
        (FEN, None, [100], [None], True),
        (None, FEN, [100], [3], True),
    ]
    return [(i, *request) for i, request in enumerate(requests)]


def _make_saved_models(random) -> list[tuple]:
    def make_model(
        config, meta='{"numFeatures": 256, "numClasses": 2}', intercept=0.0, **overrides
    ):
        weights = random.normal(0.02, 0.05, WIDTH)
        weights[CLASSES.index(config[0]) * 4 :][:4] -= 0.4
        weights = overrides.get("weights", weights.tolist())
        return (
            *config,
            BASE_TIMESTAMP,
            meta,
            weights,
            intercept,
            overrides.get("threshold", 0.0),
        )

    pair_config = (MOSS, FEN, 100, 6)
    shared_weights = random.normal(0, 0.05, WIDTH).tolist()
    models = [
        make_model(pair_config, weights=invalid)
        for invalid in (None, [], [NAN] * WIDTH, [None] * WIDTH)
    ]
    models += [
        make_model(pair_config, intercept=INF),
        make_model(pair_config, threshold=None),
    ]
    models += [
        make_model(pair_config, meta=None),
        make_model(pair_config),
        make_model(pair_config, intercept=0.3, threshold=-0.2),
    ]
    models += [
        make_model((name, "All", 100, 100)) for name in (MOSS, MOSS, FEN, "All", "")
    ]
    models += [
        make_model((name, "All", 100, 100), weights=shared_weights)
        for name in ("🐕", "ｚ")
    ]
    models += [
        make_model(
            (MOSS, FEN, 50, 3), '{"numFeatures":2,"numClasses":2}', weights=[1.0, 2.0]
        )
    ]
    models += [
        make_model((MOSS, FEN, MAX_INT, MAX_INT)),
        make_model(("a_b", "c", 100, 3)),
    ]
    models += [
        make_model((FEN, MOSS, 100, 0), weights=[0.0] * WIDTH),
        make_model((MOSS, MOSS, 100, 3)),
    ]
    models += [
        make_model(("🐕", "007", -9, 2)),
        make_model((FEN, "All", 60, 5), intercept=1e4, threshold=1e4),
    ]
    invalid_metadata = [
        '{"numFeatures": 256, "numClasses": 3}',
        '{"numFeatures": "256", "numClasses": 2}',
    ]
    invalid_metadata += [
        '{"numFeatures": 255, "numClasses": 2}',
        '{"numFeatures": 256, "numClasses": 2} x',
    ]
    invalid_metadata += [
        '[{"numFeatures": 256, "numClasses": 2}]',
        '{"numFeatures": 256, "numCl',
        "",
    ]
    models += [make_model((FEN, "a_b", 80, 4), meta) for meta in invalid_metadata]
    return [(i - 5, *row) for i, row in enumerate(models)]


def serialize_model_metadata(width: int = WIDTH, **overrides) -> bytes:
    return (
        json.dumps(MODEL_METADATA | {"numFeatures": width} | overrides).encode() + b"\n"
    )


def serialize_model_data(
    values, n_rows=1, intercept=0.0, threshold=0.0, **vector_overrides
) -> bytes:
    weights = {"type": 1, "values": values} | vector_overrides
    rows = [
        {"weights": weights, "intercept": intercept, "threshold": threshold}
    ] * n_rows
    schema = pa.schema(
        {"weights": pa.struct(VECTOR_FIELDS), "intercept": DOUBLE, "threshold": DOUBLE}
    )
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(rows, schema), buffer)
    return buffer.getvalue().to_pybytes()


def _make_model_files(random) -> list[tuple]:
    weights = random.normal(0, 0.05, WIDTH).tolist()
    meta = serialize_model_metadata()
    data = serialize_model_data(weights, intercept=0.3, threshold=-0.2)
    overrides = [
        {"version": 1.0},
        {"numClasses": 2.0},
        {"numClasses": 3},
        {"class": "other"},
    ]
    overrides += [{"numFeatures": width} for width in ("256", 256.0, None, 255)]
    meta_cases = [[serialize_model_metadata(**override)] for override in overrides]
    meta_cases += [
        [],
        [None],
        [meta[:30]],
        [meta * 2],
        [meta, meta],
        [b"\xff\n" + meta],
        [b"[]"],
    ]
    meta_cases += [[meta, b"\xff"], [b" \r\n" + meta, b"", None]]
    sparse_indices = [[3, 255], [3, 3], [255, 3], [3, 256], [-1, 3], [3], None]
    data_cases = [
        [serialize_model_data([1.0, -2.0], type=0, size=WIDTH, indices=indices)]
        for indices in sparse_indices
    ]
    data_cases += [
        [serialize_model_data(values)]
        for values in ([], None, [NAN] * WIDTH, [None] * WIDTH)
    ]
    data_cases += [
        [serialize_model_data(weights, **override)]
        for override in ({"type": 2}, {"threshold": None})
    ]
    data_cases += [
        [],
        [None],
        [data[:-5]],
        [data, b""],
        [data, data],
        [data, serialize_model_data(weights, 0)],
    ]

    contents = [(parts, [data]) for parts in meta_cases] + [
        ([meta], parts) for parts in data_cases
    ]
    model_dirs = {
        f"0/models/model_{FEN}_All_{i}_1": content for i, content in enumerate(contents)
    }
    names = [
        f"{MOSS}_All_100_100",
        f"{MOSS}_{FEN}_100_1000",
        "_🐕_-5_0",
        "a_b_All_01_1",
        "x_y_1_1",
    ]
    names += [
        "All_All_1_2147483648",
        "All_All_1_1\n",
        "All_All_-0_1",
        "copy",
        "test_only_a_b_1_1",
    ]
    model_dirs |= {
        f"{i}/models/model_{name}": ([meta], [data]) for i in (0, 9) for name in names
    }
    model_dirs[f"1/models/model_{MOSS}_All_100_100"] = (
        [serialize_model_metadata(2)],
        [serialize_model_data([1.0, 2.0])],
    )
    model_dirs[f"1/models/model_{MOSS}_{FEN}_100_100"] = ([meta], [])
    model_dirs[f"tests only/models/model_{MOSS}_All_100_100"] = ([meta], [data])
    rows = [
        (f"sets/{model_dir}/{subdir}/part-{i}", BASE_TIMESTAMP, body)
        for model_dir, content in model_dirs.items()
        for subdir, bodies in zip(("metadata", "data"), content)
        for i, body in enumerate(bodies)
    ]
    rows += [
        (rows[0][0], BASE_TIMESTAMP, meta),
        (rows[2][0], BASE_TIMESTAMP - timedelta(days=1), meta),
    ]
    unrelated_paths = [
        "0/models/note",
        "0/models/stopped/_SUCCESS",
        "0/other/model_a/data/part-0",
    ]
    unrelated_paths += [
        f"0/models/model_{names[0]}/data/{name}" for name in ("_temporary/part-0", "x")
    ]
    rows += [(f"sets/{path}", BASE_TIMESTAMP, data) for path in unrelated_paths]
    return [(i, *row) for i, row in enumerate(rows)]


def _make_run_records(random, count: int) -> list[dict]:
    def pick(*options):
        return options[random.integers(len(options))]

    return [
        {
            "class1": pick(MOSS, MOSS, MOSS, f"{FEN} ", "🐕", "", 'x;"y"', None),
            "class2": pick("All", "All", MOSS),
            "nb_training_data": pick(50, 100, 100, -1),
            "iteration_model": pick(10, 20, 25, 7, 100, None),
            "error": pick(0.0, 0.25, 0.25, 5e-05, 0.0001, 1e16, 1 / 3, 2e23, None),
            "total_duration": pick(30.5, 99.0, float(random.integers(500)), None),
            "training_duration": pick(
                1.5, 26.0, 80.25, float(random.integers(400)), None
            ),
            "prediction_duration": pick(4.0, 4.0, 9.5, None),
        }
        for _ in range(count)
    ]


def _make_result_files(random) -> list[tuple]:
    record = {
        "class1": MOSS,
        "class2": "All",
        "nb_training_data": 100,
        "iteration_model": 10,
    }
    record |= {"error": 0.25, "training_duration": 7.0}
    text = json.dumps(record)
    bodies = [
        json.dumps(_make_run_records(random, size), indent=size % 3 or None)
        for size in range(12)
    ]
    bodies += [json.dumps(run_record) for run_record in _make_run_records(random, 20)]
    overrides = [
        {"nb_training_data": value}
        for value in ("100", 100.0, 2**31, True, [1], {"a": 1})
    ]
    overrides += [{"error": value} for value in ("0.25", "NaN", "", 1, False, [0.25])]
    overrides += [
        {"class1": 7},
        {"class2": True},
        {"note": '"}], [{'},
        {"Error": 1, "pos": 9},
    ]
    overrides += [
        {"train_duration": 2.0, "predict_duration": 3},
        {"train_duration": "slow"},
    ]
    overrides += [{"training_duration": "slow", "train_duration": 2.0}]
    bodies += [json.dumps(record | override) for override in overrides]
    bodies += [json.dumps([record | override for override in overrides])]
    bodies += [f"\n\t {text}\r\n", "{}", "[{}]"]
    bodies += [
        None,
        "",
        " ",
        "null",
        "3",
        '"text"',
        "stopped",
        text[:-1],
        f"[{text}",
        f"{text}]",
    ]
    bodies += [
        f"{text} x",
        text + text,
        f"{text},{text}",
        f"[{text}][]",
        f"[{text}],[{text}]",
    ]
    bodies += [
        f"[{text},null]",
        f"[{text},3]",
        f"[[{text}]]",
        f"[{text}]]",
        text.replace('"', "'"),
    ]
    timestamps = [
        "20240102030405",
        "20240102030405",
        "20240331023000",
        "20240229235959",
    ]
    timestamps += [
        "20240230000000",
        "20240101000060",
        "20240101240000",
        "2024010100000",
        "copy",
    ]
    rows = [
        (
            f"r{i % 7}/{CLASSES[-1 - i % 2]}{i}_{timestamps[i % 9]}.json",
            BASE_TIMESTAMP,
            body,
        )
        for i, body in enumerate(bodies)
    ]
    return rows + [
        (f"h/0_20250101000000.json{suffix}", BASE_TIMESTAMP, text)
        for suffix in ("", "\n", ".bak")
    ]


def _make_run_history(random) -> list[tuple]:
    timestamps = [
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
        datetime(2024, 1, 2, 3, 4, 5),
        datetime(2024, 3, 1),
        None,
    ]
    rows = [
        (
            f"h/{CLASSES[-1 - i // 4 % 2]}{i // 4}",
            i % 4,
            timestamps[i // 4 % 5],
            *record.values(),
        )
        for i, record in enumerate(_make_run_records(random, 400))
    ]
    config = (MOSS, "All", 100, 10)
    edge_case_metrics = [
        (NAN, 1.0, 30.0, 1.0),
        (INF, 1.0, 30.0, 1.0),
        (-0.0, 1.0, 30.0, 1.0),
    ]
    edge_case_metrics += [(0.5, NAN, INF, 1.0), (0.5, INF, 40.0, NAN)]
    rows += [
        ("h/odd", pos, BASE_TIMESTAMP, *config, *metrics)
        for pos, metrics in enumerate(edge_case_metrics)
    ]
    rows += [
        (
            "h/0_20250101000000.json",
            0,
            datetime(2025, 1, 1),
            *config,
            0.25,
            9.0,
            8.0,
            1.0,
        )
    ]
    return rows + rows[::7]


def _make_run_marks(random) -> list[tuple]:
    rows = []
    for run_id in range(80):
        started_at = (
            DST_GAP_TIMESTAMP
            if run_id % 5 == 0
            else BASE_TIMESTAMP + timedelta(microseconds=run_id)
        )
        trained_at, ended_at = (
            started_at + timedelta(seconds=random.uniform(-9, 9000)) for _ in range(2)
        )
        run_kind = ("single", "sweep", None)[run_id % 3]
        config = (CLASSES[run_id % 11], "All", 100, None if run_id % 13 == 0 else 10)
        counts = ((8, 1), (0, 0), (None, 1), (3, None), (30000, 1))[run_id % 7 % 5]
        events = [
            (run_id, "start", started_at, run_kind, *config, None, None),
            (run_id, "trained", trained_at, "single", "stray", *[None] * 3, 99, 98),
            (run_id, "end", ended_at, *[None] * 5, *counts),
            (run_id, "paused", ended_at + timedelta(days=1), *[None] * 7),
        ]
        rows += [
            event for event in events for _ in range(random.choice([0, 1, 1, 1, 2]))
        ]
    rows.append((1000, "START", BASE_TIMESTAMP, *[None] * 7))
    return [rows[i] for i in random.permutation(len(rows))]


def _make_embeddings(random) -> list[tuple]:
    rows = [
        (random.normal(0, 0.2, 64).tolist(), int(random.integers(3)))
        for _ in range(130)
    ]
    rows += [
        (None, 0),
        ([0.1] * 63, 0),
        ([NAN] * 64, 1),
        ([0.1] * 64, None),
        ([0.1] * 64, -1),
    ]
    return [
        (int(vec_id), *row) for vec_id, row in zip(random.permutation(len(rows)), rows)
    ]


BUILDERS = {
    "feature_vectors": _make_feature_vectors,
    "feature_files": _make_feature_files,
    "image_files": _make_image_files,
    "image_frames": _make_image_frames,
    "network_units": _make_network_units,
    "experiment_requests": _make_experiment_requests,
    "saved_models": _make_saved_models,
    "model_files": _make_model_files,
    "result_files": _make_result_files,
    "run_history": _make_run_history,
    "run_marks": _make_run_marks,
    "embeddings": _make_embeddings,
}
