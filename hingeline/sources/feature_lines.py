"""The feature text format: one line per image, `class, index, value, value, ...`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    split,
    split_part,
    substring_index,
    when,
)

from hingeline.functions.names import normalize_file_uri
from hingeline.functions.numbers import parse_strict_int
from hingeline.functions.parsing import with_pushdown_barrier
from hingeline.functions.vectors import all_finite, to_double_vector
from hingeline.sources.files import file_reader

SEPARATOR = ", "
# Matches a class, an index and a given number of fields of decimal number characters. The cast
# to double validates their syntax, but alone would also accept padding, hexadecimal and `1f`.
LINE_STRUCTURE_REGEX = r"(?s)\A(?>.*?, )[^,]*(?:, [0123456789eE+.-]+){%d}+\z"
# Matches lines that are guaranteed valid: digit limits keep the index and values from overflowing.
VALID_LINE_REGEX = (
    r"(?s)\A(?>.*?, )-?[0-9]{1,9}"
    r"(?:, -?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+){%d}+\z"
)
DEFAULT_PATTERN = "*.json"
# The format has no quoting, so separators and newlines are escaped with U+241B (symbol for escape).
ESCAPES = {"␛": "␛e", SEPARATOR: "␛c", "\n": "␛n", "\r": "␛r"}


def read_feature_files(
    spark: SparkSession,
    input_dir: str,
    pattern: str = DEFAULT_PATTERN,
    streaming: bool = False,
) -> DataFrame:
    """Read text files recursively, in batch or streaming mode, returning one row per line.

    A file may contain one or more lines. `pattern` filters by file name, so feature files can
    share a directory with images. Spark text part files, which this library writes, are always read.
    """
    glob_filter = f"{{{pattern},part-*.txt}}"
    reader = file_reader(spark, streaming)
    lines_df = reader.text(
        str(input_dir), pathGlobFilter=glob_filter, recursiveFileLookup=True
    )
    return lines_df.select(
        lit(None).cast("bigint").alias("file_id"),
        normalize_file_uri("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        col("value").alias("body"),
    )


def parse_feature_lines(files_df: DataFrame, width: int) -> DataFrame:
    """Parse `body`, adding `class_name`, `sample_index`, `features`, `n_fields` and `reason`.

    `reason` is null for a valid `body`; otherwise it is the first of `empty`, `bad_index`,
    `wrong_width` and `bad_value` that applies. Class names are unchanged except to undo `ESCAPES`.
    """
    body = col("body")
    # With the structure validated, splitting on a single character is safe and twice as fast.
    values = F.slice(split(body, ","), -width, width).try_cast("array<double>")
    parsed_df = files_df.withColumns(
        {
            "class_name": _line_class_name(),
            "sample_index": parse_strict_int(
                split_part(substring_index(body, SEPARATOR, 2), lit(SEPARATOR), lit(2))
            ),
            "features": when(body.rlike(LINE_STRUCTURE_REGEX % width), values),
        }
    )
    n_separators = octet_length(body) - octet_length(
        replace(body, lit(SEPARATOR), lit(","))
    )
    n_fields = (
        when(isnotnull("features"), width + 2)
        .when(body != "", n_separators + 1)
        .otherwise(0)
    )
    reason = (
        when(col("n_fields") == 0, "empty")
        .when(isnull("sample_index"), "bad_index")
        .when(col("n_fields") != width + 2, "wrong_width")
        .when(~all_finite("features"), "bad_value")
    )
    return parsed_df.withColumn("n_fields", n_fields).withColumn(
        "reason", with_pushdown_barrier(reason)
    )


def parse_lines_for_classes(
    files_df: DataFrame, width: int, classes: Sequence[str]
) -> DataFrame:
    """Apply `parse_feature_lines`, keeping lines in `classes` and malformed lines of any class.

    Lines of other classes are validated with a regex and only parsed if they do not match.
    """
    is_known_valid = col("body").rlike(VALID_LINE_REGEX % width).eqNullSafe(True)
    parsed_df = parse_feature_lines(
        files_df.where(_line_class_name().isin(*classes) | ~is_known_valid), width
    )
    return parsed_df.where(isnotnull("reason") | col("class_name").isin(*classes))


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines without the raw text and validation columns."""
    return parsed_df.where(isnull("reason")).drop("body", "n_fields", "reason")


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text and rejection reason."""
    return parsed_df.where(isnotnull("reason")).drop(
        "class_name", "sample_index", "features"
    )


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Null out `body` on valid lines to save cache space; malformed lines keep it for quarantine."""
    return parsed_df.withColumn("body", when(isnotnull("reason"), col("body")))


def format_feature_line() -> Column:
    """Serialize a sample to a line whose class name and numbers round-trip exactly."""
    class_name = col("class_name")
    for text, escape in ESCAPES.items():
        class_name = replace(class_name, lit(text), lit(escape))
    values = to_double_vector("features").cast("array<string>")
    return concat_ws(SEPARATOR, class_name, "sample_index", values).alias("value")


def _line_class_name() -> Column:
    class_name = substring_index("body", SEPARATOR, 1)
    for text, escape in reversed(ESCAPES.items()):
        class_name = replace(class_name, lit(escape), lit(text))
    return class_name
