"""Naming conventions for images, models and result files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from hingeline.functions.numbers import format_shortest_decimal, parse_strict_int
from hingeline.functions.times import format_timestamp
from hingeline.schemas import CONFIG_COLUMNS, CLASS_PAIR_COLUMNS

FEATURE_FILE_SUFFIX = ".json"


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def normalize_file_uri(uri: Column | str) -> Column:
    """Normalize a file source URI to the format used in file listings, preserving plus signs."""
    unescaped = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(unescaped, r"\A(\w+):///", "$1:/")


def class_from_path(path: Column | str) -> Column:
    """Extract the class from `<class>_<index>.jpg` by removing digits and the last 5 characters."""
    without_digits = regexp_replace(base_name(path), "[0-9]", "")
    return btrim(left(without_digits, length(without_digits) - len("_.jpg")), lit("_"))


def index_from_path(path: Column | str) -> Column:
    """Extract the index from `<class>_<index>.jpg`, or null if there is none."""
    stem = substring_index(base_name(path), ".", 1)
    return parse_strict_int(substring_index(stem, "_", -1))


def to_feature_file_path(image_path: Column | str) -> Column:
    """Return the feature file path for an image."""
    return concat(image_path, lit(FEATURE_FILE_SUFFIX))


def to_image_path(file_path: Column | str) -> Column:
    """Return the source image path for a feature file."""
    return regexp_replace(file_path, rf"\Q{FEATURE_FILE_SUFFIX}\E\z", "")


def model_name() -> Column:
    """Build the model name for a config. Names can collide because classes may contain `_`."""
    return concat_ws("_", lit("model"), *CONFIG_COLUMNS)


def result_file_name(is_single_run: Column, started_at: str) -> Column:
    """Build the result file name for a single run or a sweep grid point."""
    stem = when(is_single_run, concat_ws("_", *CLASS_PAIR_COLUMNS)).otherwise(
        concat_ws("_", lit("result"), *CONFIG_COLUMNS)
    )
    return concat(stem, lit("_"), format_timestamp(started_at), lit(".json"))


def run_fingerprint() -> Column:
    """Return the MD5 of a run's report key, stable across tools using Python number formatting."""
    error = format_shortest_decimal("error")
    return md5(
        concat_ws(
            ";", *CLASS_PAIR_COLUMNS, "nb_training_data", error, "iteration_model"
        )
    )


def class_folder(class_name: Column | str) -> Column:
    """Build a directory name for a class that is safe on any file system.

    Raw class names are unsafe: an empty name reads back as null, and some file systems are
    case-insensitive or reject accented characters.
    """
    slug = regexp_replace(left(class_name, lit(60)), "[^A-Za-z0-9_]", "-")
    return concat_ws("-", slug, left(md5(class_name), lit(8)))
