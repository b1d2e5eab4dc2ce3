"""Streaming ingestion of images and feature files into feature tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hingeline.operators.images import extract
from hingeline.operators.merging import get_latest_per_key
from hingeline.operators.networks import Network
from hingeline.runtime import cached, spread
from hingeline.sources.feature_lines import (
    filter_malformed_lines,
    parse_feature_lines,
    filter_valid_lines,
    clear_valid_line_text,
)
from hingeline.sources.tables import KeyedTable, AtomicTable
from hingeline.sources.workspace import Workspace
from hingeline.streaming.batches import start_foreach_batch

EXTRACTED = "extracted_features"
DELIVERED = "delivered_features"


def extracted_features(spark: SparkSession, folder: str) -> AtomicTable:
    """Return the table that `start_extraction` appends to."""
    return Workspace(spark, folder).table(EXTRACTED)


def start_extraction(
    images_df: DataFrame, network: Network, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each incoming image's features exactly once; quarantine invalid images and names."""
    workspace = Workspace(images_df.sparkSession, folder)
    table = extracted_features(workspace.spark, folder)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        is_valid = col("status") == "ok"
        with cached(extract(spread(batch_df), network)) as extracted_df:
            workspace.quarantine(EXTRACTED).append(
                extracted_df.where(~is_valid).drop("features"), label
            )
            table.append(extracted_df.where(is_valid).drop("status"), label)

    return start_foreach_batch(images_df, workspace, EXTRACTED, write_batch, trigger)


def delivered_features(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_feature_upsert`: the latest valid line per file."""
    table = Workspace(spark, folder).table(DELIVERED)
    return KeyedTable(
        table,
        lambda df: get_latest_per_key(df, ["file_path"], ["written_at", "file_id"]),
    )


def start_feature_upsert(
    files_df: DataFrame, folder: str, width: int, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert incoming feature lines by path. Stale or malformed lines never overwrite a row."""
    table = delivered_features(files_df.sparkSession, folder)
    return start_feature_line_stream(
        files_df, folder, width, DELIVERED, table.upsert, trigger
    )


def start_feature_line_stream(
    files_df: DataFrame,
    folder: str,
    width: int,
    table_name: str,
    write_samples: Callable[[DataFrame, str], None],
    trigger: dict | None,
) -> StreamingQuery:
    """Parse each batch once, quarantine malformed lines and pass valid ones to `write_samples`."""
    workspace = Workspace(files_df.sparkSession, folder)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            workspace.quarantine(table_name).append(
                filter_malformed_lines(batch_df), label
            )
            write_samples(filter_valid_lines(batch_df), label)

    parsed_df = clear_valid_line_text(parse_feature_lines(files_df, width))
    return start_foreach_batch(parsed_df, workspace, table_name, write_batch, trigger)
