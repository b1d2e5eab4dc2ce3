"""Results of a batch of experiments: error rates and the run time attributed to each config."""

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from hingeline.functions.vectors import norm
from hingeline.operators.svm import has_training_samples
from hingeline.runtime import checkpoint_df


class Stopwatch:
    """Times a batch's training (including reads) and prediction phases. Starts on creation."""

    def __init__(self):
        self.run_ts = datetime.now().isoformat(timespec="seconds")
        self.training_seconds = 0.0
        self._started = time.perf_counter()

    def seconds(self) -> float:
        return time.perf_counter() - self._started

    def end_training(self) -> None:
        self.training_seconds = self.seconds()


def trained_model_source() -> Column:
    """Build the `model_source` column for rows returned by `train`."""
    return (
        when(has_training_samples(), "trained").otherwise("none").alias("model_source")
    )


def build_outcomes(evaluated: DataFrame, stopwatch: Stopwatch) -> DataFrame:
    """Materialise evaluated models and add `weight_norm`, `run_ts`, durations and `batch_seconds`.

    Time shared by several configs is split equally among them. Each config is allocated its share
    of its training steps and of reading and scoring, so the total durations sum to
    `batch_seconds`. Where `model_source` is `none`, `n_wrong`, `error` and `weight_norm` are null.
    """
    outcomes = checkpoint_df(evaluated)
    elapsed_seconds = stopwatch.seconds()
    step_seconds = zeroifnull("step_seconds")
    n_configs, total_step_seconds = outcomes.agg(
        count("*"), zeroifnull(F.sum(step_seconds))
    ).first()
    # Steps that ran in parallel tasks can sum to more than the wall-clock time.
    capped_step_seconds = min(total_step_seconds, stopwatch.training_seconds)
    config_share = 1 / max(n_configs, 1)
    overhead = (stopwatch.training_seconds - capped_step_seconds) * config_share
    training_duration = (
        step_seconds * (capped_step_seconds / (total_step_seconds or 1)) + overhead
    )
    prediction_duration = lit(
        (elapsed_seconds - stopwatch.training_seconds) * config_share
    )
    has_model = col("model_source") != "none"
    return outcomes.withColumns(
        {
            "n_wrong": when(has_model, col("n_wrong")),
            "error": when(has_model, col("error")),
            "weight_norm": when(has_model, norm("weights")),
            "run_ts": lit(stopwatch.run_ts).cast("timestamp_ntz"),
            "total_duration": training_duration + prediction_duration,
            "training_duration": training_duration,
            "prediction_duration": prediction_duration,
            "batch_seconds": lit(elapsed_seconds),
        }
    )
