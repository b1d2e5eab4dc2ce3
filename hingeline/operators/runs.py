"""Summaries of run records.

Result files repeat earlier records and are sometimes loaded twice, so every summary first
deduplicates the records, keeping either the latest per key or the distinct runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hingeline.functions.names import run_fingerprint
from hingeline.functions.numbers import is_finite
from hingeline.operators.merging import get_latest_per_key
from hingeline.operators.metrics import QUANTILE_ACCURACY
from hingeline.operators.samples import count_splits
from hingeline.schemas import (
    CONFIG_COLUMNS,
    DURATION_COLUMNS,
    CLASS_PAIR_COLUMNS,
    RECORD_ORDER,
    REPORT_COLUMNS,
    REPORT_KEY,
)
from hingeline.sources.result_files import is_complete

# A run whose training took fewer seconds than this is assumed to have loaded a saved model.
REUSE_SECONDS = 26
CURVE_ITERATION_LIMITS = (10, 20, 25, 30, 50, 100)
# With 2^14 registers, a HyperLogLog sketch has a standard error below 1%.
SKETCH_BITS = 14


def latest_per_report_key(records: DataFrame) -> DataFrame:
    """Return the latest complete record per config and error."""
    return get_latest_per_key(records.where(is_complete()), REPORT_KEY, RECORD_ORDER)


def report(records: DataFrame) -> DataFrame:
    """Build the deduplicated report: one row per config and error, with its latest durations."""
    return latest_per_report_key(records.drop("total_duration")).select(*REPORT_COLUMNS)


def latest_with_fingerprints(records: DataFrame) -> DataFrame:
    """Return the latest record per config and error, with `fingerprint` and `n_records`."""
    distinct_records = records.where(is_complete()).distinct()
    latest_records = get_latest_per_key(
        distinct_records, REPORT_KEY, RECORD_ORDER, n_records=count("*")
    )
    return latest_records.withColumn("fingerprint", run_fingerprint())


def current_errors(records: DataFrame) -> DataFrame:
    """Return each config with the error from its latest complete record."""
    complete_records = records.where(is_complete()).select(*REPORT_KEY, *RECORD_ORDER)
    return get_latest_per_key(complete_records, CONFIG_COLUMNS, RECORD_ORDER).select(
        *REPORT_KEY
    )


def deduplicate_runs(records: DataFrame) -> DataFrame:
    """Deduplicate complete records by config, error and durations, counting them in `n_rows`."""
    grouped = records.where(is_complete()).groupBy(*REPORT_KEY, *DURATION_COLUMNS)
    return grouped.agg(count("*").alias("n_rows"))


def learning_curves(
    records: DataFrame, iteration_limits: tuple[int, ...] = CURVE_ITERATION_LIMITS
) -> DataFrame:
    """Pivot current errors by iteration limit for each class pair and threshold."""
    error_columns = (
        F.max(when(col("iteration_model") == limit, col("error"))).alias(
            f"error_{limit}"
        )
        for limit in iteration_limits
    )
    grouped = current_errors(records).groupBy(*CLASS_PAIR_COLUMNS, "nb_training_data")
    return grouped.agg(count("*").cast("int").alias("n_limits"), *error_columns)


def select_best_configs(records: DataFrame) -> DataFrame:
    """Select the config with the lowest current error per class pair, breaking ties by cost."""
    best_config = F.min(struct("error", "iteration_model", "nb_training_data"))
    grouped = current_errors(records).groupBy(*CLASS_PAIR_COLUMNS)
    return grouped.agg(
        *(
            best_config[name].alias(name)
            for name in ("nb_training_data", "iteration_model", "error")
        ),
        count("*").alias("n_configs"),
        F.max("error").alias("worst_error"),
    )


def compare_to_majority_baseline(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each config's current error with that of always predicting the majority class.

    One-vs-rest data is imbalanced, so a low error may mean that the class was never predicted.
    """
    n_test = col("test_class1") + col("test_other")
    baseline_error = try_divide(least("test_class1", "test_other"), n_test)
    return count_splits(samples, current_errors(records)).select(
        *REPORT_KEY,
        n_test.alias("n_test"),
        baseline_error.alias("baseline_error"),
        (col("error") < baseline_error).alias("beats_baseline"),
    )


def check_repeatability(records: DataFrame) -> DataFrame:
    """Check whether each config that was run more than once always gave the same error."""
    return (
        deduplicate_runs(records)
        .groupBy(*CONFIG_COLUMNS)
        .agg(
            count("*").alias("n_runs"),
            count_distinct("error").alias("n_errors"),
            F.min("error").alias("min_error"),
            F.max("error").alias("max_error"),
        )
        .where(col("n_runs") > 1)
        .withColumn("agrees", col("n_errors") == 1)
    )


def summarise_run_times(
    records: DataFrame, reuse_seconds: float = REUSE_SECONDS
) -> DataFrame:
    """Summarise the durations of fully timed runs per class pair and iteration limit."""
    total_duration, training_duration, prediction_duration = (
        col(name) for name in DURATION_COLUMNS
    )
    is_reused = training_duration < reuse_seconds
    timed_records = records.where(
        is_finite(total_duration)
        & is_finite(training_duration)
        & is_finite(prediction_duration)
    )
    return (
        deduplicate_runs(timed_records)
        .groupBy(*CLASS_PAIR_COLUMNS, "iteration_model")
        .agg(
            count("*").alias("n_runs"),
            count_if(is_reused).alias("n_reused"),
            avg(when(~is_reused, training_duration)).alias("mean_training"),
            avg(prediction_duration).alias("mean_prediction"),
            F.sum(total_duration).alias("total_seconds"),
        )
    )


def fit_training_time_trends(
    records: DataFrame, reuse_seconds: float = REUSE_SECONDS
) -> DataFrame:
    """Fit a linear regression of training time on the iteration limit for each class pair."""
    duration = col("training_duration")
    iteration_limit = col("iteration_model")
    return (
        deduplicate_runs(
            records.where(is_finite(duration) & (duration >= reuse_seconds))
        )
        .groupBy(*CLASS_PAIR_COLUMNS)
        .agg(
            count("*").alias("n_runs"),
            regr_slope(duration, iteration_limit).alias("seconds_per_iteration"),
            regr_intercept(duration, iteration_limit).alias("fixed_seconds"),
            (F.min(iteration_limit) < F.max(iteration_limit)).alias("limits_differ"),
        )
        .where("limits_differ")
        .drop("limits_differ")
    )


def build_run_sketches(records: DataFrame) -> DataFrame:
    """Estimate the distinct report key count and run duration quantiles per class1."""
    key_sketch = hll_sketch_agg(xxhash64(*REPORT_KEY), SKETCH_BITS)
    duration = when(is_finite("total_duration"), col("total_duration"))
    quantiles = percentile_approx(duration, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        deduplicate_runs(records)
        .groupBy("class1")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(key_sketch).alias("approx_report_keys"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p95_seconds"),
        )
    )
