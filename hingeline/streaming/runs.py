"""Streaming reports and status tracking for running experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hingeline.operators.marks import pivot_phase_times, statuses
from hingeline.operators.merging import get_latest_per_key
from hingeline.runtime import cached
from hingeline.schemas import RECORD_ORDER, REPORT_KEY
from hingeline.sources.result_files import (
    is_complete,
    parse_result_files,
    explode_records,
    get_rejected_rows,
)
from hingeline.sources.tables import KeyedTable
from hingeline.sources.workspace import Workspace
from hingeline.streaming.batches import start_foreach_batch

LIVE_REPORT = "live_report"
RUN_STATUS = "run_status"


def _merge_report(records: DataFrame) -> DataFrame:
    return get_latest_per_key(
        records, REPORT_KEY, RECORD_ORDER, n_records=F.sum("n_records")
    )


def live_report(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_report`: the latest record and a count per config and error."""
    return KeyedTable(Workspace(spark, folder).table(LIVE_REPORT), _merge_report)


def start_report(
    files_df: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert incoming results into the report; quarantine unreadable files and incomplete records."""
    workspace = Workspace(files_df.sparkSession, folder)
    table = live_report(workspace.spark, folder)

    def write_batch(parsed_df: DataFrame, label: str) -> None:
        with cached(parsed_df):
            records_df = (
                explode_records(parsed_df)
                .where(is_complete())
                .withColumn("n_records", lit(1))
            )
            workspace.quarantine(LIVE_REPORT).append(
                get_rejected_rows(parsed_df), label
            )
            table.upsert(_merge_report(records_df), label)

    return start_foreach_batch(
        parse_result_files(files_df), workspace, LIVE_REPORT, write_batch, trigger
    )


def run_status(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_run_status`: one status per run."""
    return KeyedTable(Workspace(spark, folder).table(RUN_STATUS), statuses)


def start_run_status(
    events_df: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Track run status from phase events, which may be duplicated, late or out of order."""
    workspace = Workspace(events_df.sparkSession, folder)
    table = run_status(workspace.spark, folder)

    def write_batch(phase_times_df: DataFrame, label: str) -> None:
        table.upsert(statuses(phase_times_df), label)

    return start_foreach_batch(
        pivot_phase_times(events_df), workspace, RUN_STATUS, write_batch, trigger
    )
