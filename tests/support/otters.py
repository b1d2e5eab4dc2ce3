"""A toy data set of nine two-dimensional samples, small enough to verify training by hand."""

from pathlib import Path

from hingeline.runtime import create_local_df

SAMPLES = [
    ("otter", 1, [2.0, 0.0]),
    ("otter", 2, [1.0, 0.0]),
    ("otter", 3, [3.0, 1.0]),
    ("otter", 5, [1.0, 2.0]),
    ("red_fox", 1, [0.0, 2.0]),
    ("red_fox", 2, [0.0, 1.0]),
    ("red_fox", 3, [0.0, 3.0]),
    ("red_fox", 4, [0.0, 0.0]),
    ("Heron", 7, [1.0, 4.0]),
]
SCHEMA = "class_name string, sample_index int, features array<double>"


def frame(spark, rows, schema: str = SCHEMA):
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_feature_files(output_dir: str) -> None:
    """Write one file per sample with no trailing newline, as single-machine extractors do."""
    features_dir = Path(output_dir, "features")
    features_dir.mkdir(parents=True)
    for name, index, (x, y) in SAMPLES:
        (features_dir / f"{name}_{index}.jpg.json").write_text(
            f"{name}, {index}, {x}, {y}"
        )
