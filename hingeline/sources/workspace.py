"""The project folder layout that jobs use to pass their output to downstream jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hingeline.runtime import create_local_df
from hingeline.schemas import CLASS_PAIR_COLUMNS, REPORT_SCHEMA, RUN_HISTORY_SCHEMA
from hingeline.sources.exports import VersionedExport
from hingeline.sources.models import ModelStore
from hingeline.sources.tables import AtomicTable

# Class names are matched exactly, so the report must preserve their whitespace.
REPORT_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Workspace:
    """A project folder on any file system that the executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> AtomicTable:
        """Return the Parquet table with the given name."""
        return AtomicTable(self.spark, self.path(name), partition_by=partition_by)

    def quarantine(self, name: str) -> AtomicTable:
        """Return the quarantine table for a job's rejected input rows."""
        return self.table(f"quarantine/{name}")

    @cached_property
    def features(self) -> VersionedExport:
        """The text export of feature lines."""
        return VersionedExport(
            self.spark, self.path("features"), "text", "value string"
        )

    @cached_property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    @cached_property
    def data_set_models(self) -> ModelStore:
        """The model store for a directory tree of data sets."""
        return ModelStore(self.spark, self.path("data_set_models"), by_data_set=True)

    @property
    def results(self) -> str:
        """The path of the result files folder."""
        return self.path("results")

    @cached_property
    def runs(self) -> AtomicTable:
        """The table of typed run records."""
        return self.table("runs")

    def run_records(self) -> DataFrame:
        """Read the run table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.runs.read()
            if self.runs.exists()
            else create_local_df(self.spark, [], RUN_HISTORY_SCHEMA)
        )

    @cached_property
    def report(self) -> VersionedExport:
        """The semicolon-delimited CSV export of the report."""
        return VersionedExport(
            self.spark, self.path("report"), "csv", REPORT_SCHEMA, **REPORT_CSV_OPTIONS
        )

    def report_rows(self) -> DataFrame:
        """Read the report as typed rows, restoring empty class names that CSV reads as null."""
        return self.report.read().fillna("", list(CLASS_PAIR_COLUMNS))
