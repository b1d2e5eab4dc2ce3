"""Jobs that build run tables and reports from result files and phase marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from hingeline.operators.marks import get_finished_runs
from hingeline.operators.merging import upsert_latest
from hingeline.operators.runs import report
from hingeline.runtime import cached, checkpoint_df
from hingeline.schemas import RECORD_ORDER, REPORT_KEY
from hingeline.sources.result_files import (
    to_result_files,
    is_complete,
    parse_result_files,
    read_result_files,
    explode_records,
    get_rejected_rows,
    filter_unreadable_files,
)
from hingeline.sources.workspace import Workspace


def run_report(
    spark: SparkSession, results: str | DataFrame | None, folder: str
) -> DataFrame:
    """Merge a folder of result files, or its listing, into `<folder>/report` and return the report.

    The report has one `;`-separated line per config and error, and overwrites any existing report.
    Unreadable files and incomplete records are quarantined. If `results` is None, the files are
    read from `<folder>/results`.
    """
    workspace = Workspace(spark, folder)
    if not isinstance(results, DataFrame):
        results = read_result_files(spark, results or workspace.results)
    with cached(parse_result_files(results)) as parsed:
        workspace.quarantine("report").replace(get_rejected_rows(parsed))
        lines = checkpoint_df(report(explode_records(parsed)))
    workspace.report.replace(lines)
    return lines


def init_run_table(records: DataFrame, folder: str) -> None:
    """Backfill historical records into `<folder>/runs`, unless already initialized."""
    Workspace(records.sparkSession, folder).runs.append(records, "initial")


def ingest_runs(files: DataFrame, folder: str) -> DataFrame:
    """Append the result file records that are not yet in `<folder>/runs`, and return the table.

    Incomplete and duplicate records are retained. Unreadable files are quarantined.
    """
    workspace = Workspace(files.sparkSession, folder)
    with cached(parse_result_files(files)) as parsed:
        quarantine = workspace.quarantine("result_files")
        quarantine.append_missing(filter_unreadable_files(parsed), ("file_path",))
        workspace.runs.append_missing(explode_records(parsed), ("source_file", "pos"))
    return workspace.runs.read()


def upsert_runs(files: DataFrame, folder: str) -> DataFrame:
    """Upsert result files into `<folder>/runs`, keeping the latest record per config and error.

    Unreadable files and incomplete records are quarantined. Returns the merged records, each
    with its `action`.
    """
    workspace = Workspace(files.sparkSession, folder)
    existing_records = workspace.run_records().where(is_complete())
    with cached(parse_result_files(files)) as parsed:
        workspace.quarantine("runs").append_missing(
            get_rejected_rows(parsed), ("file_path", "pos")
        )
        incoming_records = explode_records(parsed).where(is_complete())
        merged = checkpoint_df(
            upsert_latest(existing_records, incoming_records, REPORT_KEY, RECORD_ORDER)
        )
    workspace.runs.replace(merged.drop("action"))
    return merged


def assemble_run_records(marks: DataFrame, folder: str) -> DataFrame:
    """Write the result file of each finished run to the table `<folder>/result_files`.

    The table is a listing that `run_report` accepts, which avoids writing one small file per run;
    `write_named_files` exports it as individual files. Runs may share a name, so each `file_path`
    is prefixed with the run id. Returns the table, which also includes the typed values.
    """
    files = to_result_files(
        get_finished_runs(marks), single=col("run_kind").eqNullSafe("single")
    )
    listing = files.withColumns(
        {
            "file_path": concat_ws("/", "run_id", "file_name"),
            "written_at": col("ended_at"),
        }
    )
    table = Workspace(marks.sparkSession, folder).table("result_files")
    table.replace(listing.drop("trained_at", "ended_at"))
    return table.read()
