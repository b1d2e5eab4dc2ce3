"""Parse and serialize result files, which store run records as JSON objects or arrays.

A single run is a one-record array with the keys `train_duration` and `predict_duration`. A sweep
grid point is a top-level object with `training_duration` and `prediction_duration`. Legacy
sweeps wrote cumulative arrays that repeat all earlier runs, so parameters are always read from
the record and never from the file name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from hingeline.functions.names import result_file_name
from hingeline.functions.numbers import is_finite
from hingeline.functions.parsing import with_pushdown_barrier, parse_strict_json
from hingeline.functions.times import parse_path_timestamp
from hingeline.schemas import (
    CONFIG_COLUMNS,
    CONFIG_SCHEMA,
    DURATION_COLUMNS,
    METRICS_SCHEMA,
    REPORT_KEY,
)
from hingeline.sources.files import read_files

SHORT_KEYS = {
    "training_duration": "train_duration",
    "prediction_duration": "predict_duration",
}
RECORD_SCHEMA = f"struct<{CONFIG_SCHEMA}, {METRICS_SCHEMA}, train_duration double, predict_duration double>"


def read_result_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read the files under a folder as rows of `file_path`, `written_at` and `body`."""
    files_df = read_files(spark, folder, streaming).toDF(
        "file_path", "written_at", "body"
    )
    return files_df.withColumn("body", col("body").cast("string"))


def parse_result_files(files_df: DataFrame) -> DataFrame:
    """Parse each file, adding `records` and `shape` (`object`, `array` or `unreadable`).

    Only unreadable files keep their `body`, so the result is small enough to cache.
    """
    body = col("body")
    is_object = body.rlike(r"\A[ \t\r\n]*+\{")
    json_array = when(is_object, concat(lit("["), body, lit("]"))).otherwise(body)
    df = files_df.withColumn(
        "records",
        with_pushdown_barrier(parse_strict_json(json_array, f"array<{RECORD_SCHEMA}>")),
    )
    shape = (
        when(is_object & (array_size("records") == 1), "object")
        .when(~is_object & forall("records", isnotnull), "array")
        .otherwise("unreadable")
    )
    is_unreadable = col("shape") == "unreadable"
    return df.withColumn("shape", shape).withColumns(
        {
            "records": when(is_unreadable, array()).otherwise(col("records")),
            "body": when(is_unreadable, body),
        }
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one run table row per record, including incomplete records."""
    records_df = parsed_df.withColumn(
        "run_ts", parse_path_timestamp("file_path")
    ).select(
        col("file_path").alias("source_file"),
        "run_ts",
        posexplode("records").alias("pos", "record"),
    )
    return (
        records_df.select("source_file", "pos", "run_ts", "record.*")
        .withColumns(
            {
                name: coalesce(name, short_name)
                for name, short_name in SHORT_KEYS.items()
            }
        )
        .drop(*SHORT_KEYS.values())
    )


def is_complete(record: Column | None = None) -> Column:
    """Check that `record` (by default, the current row) has all config fields and a finite error."""
    get_field = col if record is None else record.getField
    condition = is_finite(get_field("error"))
    for name in CONFIG_COLUMNS:
        condition &= get_field(name).isNotNull()
    return condition


def filter_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that are neither a single JSON object nor an array of objects."""
    return parsed_df.where(col("shape") == "unreadable").drop("records", "shape")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return rows excluded from reports: unreadable files, and incomplete records with positions."""

    def build_rejection(pos: Column, reason: str, body: Column) -> Column:
        return struct(pos.alias("pos"), lit(reason).alias("reason"), body.alias("body"))

    def reject_if_incomplete(record: Column, pos: Column) -> Column:
        return when(
            ~is_complete(record), build_rejection(pos, "incomplete", to_json(record))
        )

    file_rejection = array(
        build_rejection(lit(None).cast("int"), "unreadable", col("body"))
    )
    rejections = when(col("shape") == "unreadable", file_rejection).otherwise(
        array_compact(transform("records", reject_if_incomplete))
    )
    return parsed_df.select("file_path", inline(rejections))


def audit_result_files(parsed_df: DataFrame) -> DataFrame:
    """Report each file's shape and how many of its records are incomplete or use the short keys."""

    def has_short_key(record: Column) -> Column:
        return coalesce(*(record[key] for key in SHORT_KEYS.values())).isNotNull()

    incomplete_records = F.filter("records", lambda record: ~is_complete(record))
    return parsed_df.select(
        "file_path",
        "shape",
        array_size("records").alias("n_records"),
        array_size(incomplete_records).alias("n_incomplete"),
        array_size(F.filter("records", has_short_key)).alias("n_short_keys"),
        parse_path_timestamp("file_path").isNotNull().alias("has_stamp"),
    )


def to_result_files(runs_df: DataFrame, single: Column) -> DataFrame:
    """Add `file_name` and `body` in single-run or sweep format, using `run_ts` as the start time."""
    single_record = struct(
        *REPORT_KEY, *(col(c).alias(SHORT_KEYS.get(c, c)) for c in DURATION_COLUMNS)
    )
    json_options = {"ignoreNullFields": "false"}
    body = when(
        single, to_json(array(single_record), json_options | {"pretty": "true"})
    ).otherwise(to_json(struct(*REPORT_KEY, *DURATION_COLUMNS), json_options))
    return runs_df.withColumns(
        {"file_name": result_file_name(single, "run_ts"), "body": body}
    )
