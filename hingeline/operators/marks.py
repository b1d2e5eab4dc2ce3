"""Reconstruct runs from their `start`, `trained` and `end` phase events (marks).

Events may be duplicated, missing or out of order. Duplicates are exact copies, so any can be used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, try_divide, when

from hingeline.functions.times import seconds_between
from hingeline.schemas import CONFIG_COLUMNS

PHASE_TIME_COLUMNS = {"start": "run_ts", "trained": "trained_at", "end": "ended_at"}


def _value_for_phase(phase: str, value: Column | str) -> Column:
    return when(col("phase") == phase, col(value) if isinstance(value, str) else value)


def get_finished_runs(marks: DataFrame) -> DataFrame:
    """Return a record, with `run_id` and `run_kind`, for each run with a config and all its marks."""
    runs = marks.groupBy("run_id").agg(
        *(
            F.max(_value_for_phase(phase, "marked_at")).alias(name)
            for phase, name in PHASE_TIME_COLUMNS.items()
        ),
        *(
            F.max(_value_for_phase("start", name)).alias(name)
            for name in ("run_kind", *CONFIG_COLUMNS)
        ),
        F.max(_value_for_phase("end", try_divide("n_wrong", "n_test"))).alias("error"),
    )
    return runs.dropna(
        subset=[*PHASE_TIME_COLUMNS.values(), *CONFIG_COLUMNS]
    ).withColumns(
        {
            "total_duration": seconds_between("run_ts", "ended_at"),
            "training_duration": seconds_between("run_ts", "trained_at"),
            "prediction_duration": seconds_between("trained_at", "ended_at"),
        }
    )


def pivot_phase_times(marks: DataFrame) -> DataFrame:
    """Return one row per mark of a known phase, with its timestamp in that phase's column."""
    time_columns = (
        _value_for_phase(phase, "marked_at").alias(name)
        for phase, name in PHASE_TIME_COLUMNS.items()
    )
    return marks.where(col("phase").isin(*PHASE_TIME_COLUMNS)).select(
        "run_id", *time_columns
    )


def statuses(times: DataFrame) -> DataFrame:
    """Return one status per run from any mix of `pivot_phase_times` rows and earlier statuses."""
    time_columns = list(PHASE_TIME_COLUMNS.values())
    started, trained, ended = (isnotnull(name) for name in time_columns)
    status = (
        when(started & trained & ended, "finished")
        .when(started & trained, "in_prediction")
        .when(started & ~ended, "in_training")
        .otherwise("marks_lost")
    )
    runs = times.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in time_columns)
    )
    return runs.withColumns(
        {
            "status": status,
            "n_marks": started.cast("int") + trained.cast("int") + ended.cast("int"),
            "last_mark_at": greatest(*time_columns),
            "total_duration": seconds_between("run_ts", "ended_at"),
        }
    )
