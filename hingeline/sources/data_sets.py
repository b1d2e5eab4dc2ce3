"""Readers for directory trees of data sets, each with its own feature files and `models/`.

The source is either a root directory or a file listing with paths relative to that root. Data
sets are the directories `depth` levels below it; at depth 0 the root is the only data set.
"""

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, lit, size, split, substr, when

from hingeline.functions.names import base_name
from hingeline.operators.merging import get_latest_per_key
from hingeline.sources.feature_lines import DEFAULT_PATTERN, read_feature_files
from hingeline.sources.files import HadoopPath, read_file_content, list_files
from hingeline.sources.model_folders import (
    PART_FILE_REGEX,
    model_folder_name,
    parse_model_folders,
)

# Matches layouts such as `sets/s000012`.
DEFAULT_DEPTH = 2


def read_data_set_lines(
    spark: SparkSession,
    source: str | DataFrame,
    pattern: str = DEFAULT_PATTERN,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Read lines from feature files whose names match `pattern`, adding a `data_set` column."""
    if not isinstance(source, DataFrame):
        source = _with_relative_paths(
            read_feature_files(spark, source, pattern), source
        )
    matched_df = source.where(
        base_name("file_path").rlike(rf"\A{fnmatch.translate(pattern)}\z")
    )
    return _with_data_set(matched_df, depth).drop("inner_path")


def read_model_folders(
    spark: SparkSession,
    source: str | DataFrame,
    depth: int = DEFAULT_DEPTH,
    names_df: DataFrame | None = None,
) -> DataFrame:
    """Read and validate all data sets' model folders, or those with a `model_name` in `names_df`.

    If a file is listed more than once, the most recently written version is used.
    """
    if isinstance(source, DataFrame):
        files_df = _with_data_set(source, depth)
    else:
        listing_df = list_files(
            spark, "/".join([str(source), *"*" * depth, "models", "[^_]*"])
        )
        files_df = _with_data_set(
            _with_relative_paths(
                listing_df.withColumn("file_path", col("path")), source
            ),
            depth,
        )
    if names_df is not None:
        files_df = files_df.join(
            names_df, model_folder_name() == names_df["model_name"], "semi"
        )
    if isinstance(source, DataFrame):
        return parse_model_folders(
            get_latest_per_key(files_df, ["file_path"], ["written_at", "file_id"])
        )
    body = read_file_content(
        when(col("inner_path").rlike(PART_FILE_REGEX), col("path"))
    )
    return parse_model_folders(files_df.withColumn("body", body))


def _with_relative_paths(files_df: DataFrame, root: str) -> DataFrame:
    prefix = f"{HadoopPath(files_df.sparkSession, root).qualified().rstrip('/')}/"
    return files_df.withColumn("file_path", substr("file_path", lit(len(prefix) + 1)))


def _with_data_set(files_df: DataFrame, depth: int) -> DataFrame:
    """Split `file_path` into `data_set` and `inner_path`, dropping files outside any data set."""
    parts = split("file_path", "/", depth + 1)
    return files_df.where(size(parts) > depth).withColumns(
        {
            "data_set": array_join(F.slice(parts, 1, depth), "/"),
            "inner_path": get(parts, depth),
        }
    )
