"""Queries on result files, the run history and run phase events."""

from pyspark.sql import DataFrame, SparkSession

from hingeline.operators import runs
from hingeline.operators.samples import filter_valid_samples
from hingeline.plans.reports import (
    assemble_run_records,
    ingest_runs,
    run_report,
    init_run_table,
    upsert_runs,
)
from hingeline.queries.inputs import WIDTH
from hingeline.runtime import new_scratch_path
from hingeline.schemas import DURATION_COLUMNS, REPORT_KEY
from hingeline.sources.catalog import read_table
from hingeline.sources.result_files import audit_result_files, parse_result_files


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the result files into one deduplicated, semicolon-delimited report."""
    files = read_table(spark, data_dir, "result_files")
    return run_report(spark, files, new_scratch_path(spark, "report"))


def result_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit JSON structure and record counts to find result files that would distort the report."""
    return audit_result_files(
        parse_result_files(read_table(spark, data_dir, "result_files"))
    )


def run_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the result files into a typed run table with source lineage for each record."""
    return ingest_runs(
        read_table(spark, data_dir, "result_files"), new_scratch_path(spark, "runs")
    )


def run_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the result files into the run history, keeping the latest record per report key."""
    output_dir = new_scratch_path(spark, "runs")
    init_run_table(read_table(spark, data_dir, "run_history"), output_dir)
    merged = upsert_runs(read_table(spark, data_dir, "result_files"), output_dir)
    return merged.select(
        *REPORT_KEY, "action", "source_file", "pos", "run_ts", *DURATION_COLUMNS
    )


def run_record_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build records and file names from completed runs' phase events, in both result formats."""
    phase_events = read_table(spark, data_dir, "run_marks")
    records = assemble_run_records(phase_events, new_scratch_path(spark, "records"))
    return records.select("run_id", "file_name", *REPORT_KEY, *DURATION_COLUMNS)


def run_dedup_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the run history by report key and add a fingerprint to each retained run."""
    return runs.latest_with_fingerprints(
        read_table(spark, data_dir, "run_history")
    ).select(
        *REPORT_KEY,
        "fingerprint",
        "n_records",
        "training_duration",
        "prediction_duration"
    )


def learning_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot recorded error rates by iteration limit, with one row per class pair and threshold."""
    return runs.learning_curves(read_table(spark, data_dir, "run_history"))


def best_config_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold and iteration limit with the lowest recorded error per class pair."""
    return runs.select_best_configs(read_table(spark, data_dir, "run_history"))


def recorded_error_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each config's recorded error to a majority-class baseline on its current test set."""
    samples = filter_valid_samples(
        read_table(spark, data_dir, "feature_vectors"), WIDTH
    )
    return runs.compare_to_majority_baseline(
        read_table(spark, data_dir, "run_history"), samples
    )


def run_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether repeated runs have equal errors. A mismatch means the data or model changed."""
    return runs.check_repeatability(read_table(spark, data_dir, "run_history"))


def run_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cluster time, separating runs that reused a model from runs that trained one."""
    return runs.summarise_run_times(read_table(spark, data_dir, "run_history"))


def training_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training time per iteration for each class pair, to help plan sweeps."""
    return runs.fit_training_time_trends(read_table(spark, data_dir, "run_history"))


def run_history_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct result counts and run duration statistics per class."""
    return runs.build_run_sketches(read_table(spark, data_dir, "run_history"))
