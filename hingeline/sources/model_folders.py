"""Parse model folders written by MLlib's `SVMModel.save`: `<data set>/models/<model name>`.

Each folder has one JSON line in `metadata/part-*` and one Parquet row in `data/part-*`. Files are
read as bytes and validated individually, so a corrupt folder gets a `fault` without failing the job.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    bool_and,
    col,
    count,
    count_if,
    get,
    is_valid_utf8,
    lit,
    max_by,
    regexp_extract,
    split,
    split_part,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from hingeline.functions.numbers import is_finite
from hingeline.functions.parsing import parse_strict_json
from hingeline.functions.vectors import all_finite

MODEL_CLASS = "org.apache.spark.mllib.classification.SVMModel"
METADATA_SCHEMA = (
    "struct<class string, version variant, numFeatures int, numClasses int>"
)
PART_FILE_REGEX = r"(?s)\Amodels/[^/]*/(metadata|data)/part-[^/]*\z"
SPARSE, DENSE = 0, 1
# A sparse vector whose declared size exceeds this limit is treated as corrupt.
MAX_WIDTH = 1 << 26

DOUBLE_LIST_TYPE = pa.list_(pa.float64())
VECTOR_FIELDS = {
    "type": pa.int8(),
    "size": pa.int32(),
    "indices": pa.list_(pa.int32()),
    "values": DOUBLE_LIST_TYPE,
}
SCALAR_FIELDS = {"intercept": pa.float64(), "threshold": pa.float64()}
DATA_FILE_TYPE = pa.struct(
    {"n_rows": pa.int64(), "weights": DOUBLE_LIST_TYPE, **SCALAR_FIELDS}
)


def parse_model_folders(files_df: DataFrame) -> DataFrame:
    """Return one row per folder: `data_set`, `model_name`, `weights`, `intercept`, `threshold`, `fault`.

    `files_df` has one row per file, with its `data_set`, its relative `inner_path` and its `body`.
    `fault` is the first of `bad_metadata`, `bad_data` and `width_mismatch` that applies, or null.
    """
    file_type = regexp_extract("inner_path", PART_FILE_REGEX, 1)
    metadata_text = when(file_type == "metadata", col("body")).cast("string")
    lines = F.filter(
        split(try_validate_utf8(metadata_text), r"[\r\n]"),
        lambda line: line.rlike(r"\S"),
    )
    parsed_df = files_df.where(col("inner_path").rlike(r"\Amodels/[^/]*/")).select(
        "data_set",
        model_folder_name().alias("model_name"),
        file_type.alias("kind"),
        is_valid_utf8(metadata_text).alias("is_text"),
        lines.alias("lines"),
        _parse_data_file(when(file_type == "data", col("body"))).alias("data"),
    )
    n_rows = col("data.n_rows")
    has_one_line = (F.sum(array_size("lines")) == 1) & bool_and("is_text")
    has_one_row = (F.sum(n_rows) == 1) & (
        count(n_rows) == count_if(col("kind") == "data")
    )
    folders_df = parsed_df.groupBy("data_set", "model_name").agg(
        when(has_one_line, F.max(get("lines", 0))).alias("line"),
        when(has_one_row, max_by("data", n_rows)).alias("data"),
    )

    metadata = col("meta")
    is_valid_metadata = (
        (metadata["class"] == MODEL_CLASS)
        & (to_json(metadata["version"]) == '"1.0"')
        & metadata["numFeatures"].isNotNull()
        & (metadata["numClasses"] == 2)
    )
    is_valid_data = (
        all_finite("weights") & is_finite("intercept") & is_finite("threshold")
    )
    fault = (
        when(~is_valid_metadata.eqNullSafe(True), "bad_metadata")
        .when(~is_valid_data, "bad_data")
        .when(metadata["numFeatures"] != array_size("weights"), "width_mismatch")
    )
    return (
        folders_df.select("data_set", "model_name", "data.*", "line")
        .withColumn("meta", parse_strict_json(col("line"), METADATA_SCHEMA))
        .withColumn("fault", fault)
        .drop("n_rows", "line", "meta")
    )


def model_folder_name() -> Column:
    """Extract the model folder name from `inner_path`."""
    return split_part("inner_path", lit("/"), lit(2))


def _parse_data_file(body: Column) -> Column:
    """Return a data file's row count and the model in its first row, or null if it is corrupt."""

    def deserialize_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_deserialize_model(body) if body else None for body in bodies.to_pylist()],
            DATA_FILE_TYPE,
        )

    return arrow_udf(deserialize_batch, from_arrow_type(DATA_FILE_TYPE))(body)


def _deserialize_model(body: bytes) -> dict | None:
    schema = pa.schema({"weights": pa.struct(VECTOR_FIELDS), **SCALAR_FIELDS})
    try:
        table = pq.ParquetFile(pa.BufferReader(body)).read(use_threads=False)
        head = table.select(schema.names).cast(schema)[:1].to_pylist()
    except (pa.ArrowException, KeyError, OSError, ValueError):
        return None
    model = head[0] | {"weights": _to_dense_array(head[0]["weights"])} if head else {}
    return model | {"n_rows": len(table)}


def _to_dense_array(vector: dict | None) -> np.ndarray | None:
    """Convert an MLlib vector to a dense array with nulls as NaN. Return None if it is malformed."""
    if vector is None or vector["values"] is None:
        return None
    values = np.array(vector["values"], float)
    size = vector["size"]
    indices = vector["indices"]
    if vector["type"] == DENSE:
        return values
    if vector["type"] != SPARSE or size is None or indices is None or size > MAX_WIDTH:
        return None
    has_valid_indices = (np.diff(np.array([-1, *indices, size], float)) > 0).all()
    if not has_valid_indices or len(indices) != len(values):
        return None
    weights = np.zeros(size)
    weights[indices] = values
    return weights
