"""Shared streaming helpers: file sources and exactly-once writes.

If a job stops partway through a micro-batch, Spark replays it with the same batch ID. Every
write is labelled with that ID, and an `AtomicTable` commits each label only once.

Late rows must never be dropped, so no job uses a watermark and a state store would grow without
bound. Running aggregates are stored in the output table instead: each batch is reduced to one
row per key and upserted.
"""

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hingeline.runtime import new_scratch_path, get_num_partitions
from hingeline.sources.catalog import TABLES, read_table, table_path
from hingeline.sources.files import HadoopPath, file_reader
from hingeline.sources.workspace import Workspace

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def stream_folder(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a folder."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        file_reader(spark, streaming=True)
        .schema(schema)
        .options(**options)
        .parquet(str(folder))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int
) -> DataFrame:
    """Replay a stored table as a stream of at least `batches` micro-batches, as in a backfill.

    Micro-batches consist of whole files. A table with enough files is streamed in place;
    otherwise it is first split into smaller files in shared storage, without a shuffle.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_scratch_path(spark, table_name)
        rows_per_file = df.count() // (batches * max(1, get_num_partitions(df)))
        df.write.option("maxRecordsPerFile", max(1, rows_per_file)).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    n_files = len(df.inputFiles())
    files_per_batch = math.ceil(n_files / batches)
    if files_per_batch * (batches - 1) >= n_files:
        files_per_batch -= 1
    return stream_folder(spark, path, TABLES[table_name], max(1, files_per_batch))


def start_foreach_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Call `write_batch(batch_df, label)` for each micro-batch, resuming from the checkpoint.

    If the checkpoint were lost, batch IDs would restart at 0 and be skipped as already committed.
    To prevent this, the target table records its writer's query ID and other queries are rejected.
    """
    checkpoint_path = workspace.path(f"progress/{table_name}")
    query_id_dir = HadoopPath(workspace.spark, workspace.path(f"{table_name}/_query"))

    def check_query_and_write(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            HadoopPath(workspace.spark, checkpoint_path).read_text("metadata")
        )["id"]
        if not query_id_dir.names():
            query_id_dir.publish(query_id, "")
        elif query_id not in query_id_dir.names():
            raise RuntimeError(
                f"{table_name} was fed by a query whose progress is not in {checkpoint_path}"
            )
        write_batch(batch_df, f"batch_{batch_id}")

    return (
        stream_df.writeStream.foreachBatch(check_query_and_write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW_TRIGGER))
        .start()
    )
