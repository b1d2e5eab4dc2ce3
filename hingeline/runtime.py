"""Spark runtime utilities: session setup, checkpointing, caching and broadcast size checks."""

import atexit
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from itertools import islice
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum size of the model data that a single job broadcasts.
BROADCAST_BYTES = 32 * 1024 * 1024
# Estimated row size excluding the vector: two class names and a few numbers.
ROW_BYTES = 256
# Maximum split factor. A small scan's partitions are only a few MB, so more splits gain little.
MAX_SPLIT = 8
STALL_SECONDS = 2
MAX_BATCHES_AHEAD = 8


def build_session(
    master: str | None = None, config_overrides: dict | None = None
) -> SparkSession:
    """Build a session tuned for wide vectors and many short jobs. Any other session also works."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Limit the rows buffered per scan, since a row can hold a 32 KB vector or an image.
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        # Image and feature files are small; the default open cost limits a task to 32 files.
        "spark.sql.files.openCostInBytes": "1m",
        # Recording the Python call site of every column expression triples the time to build it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("hingeline").config(
        map=defaults | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hingeline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_num_partitions(rows: DataFrame) -> int:
    """Return the number of partitions in a DataFrame."""
    return rows.rdd.getNumPartitions()


def spread(rows: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition a small scan to increase parallelism. Larger scans are not shuffled."""
    num_partitions = get_num_partitions(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        min_partitions, min(parallelism, MAX_SPLIT * num_partitions)
    )
    return (
        rows.repartition(target_partitions)
        if num_partitions < target_partitions
        else rows
    )


def map_batches(rows: DataFrame, transform: Callable, schema: StructType) -> DataFrame:
    """Apply `mapInArrow`, avoiding deadlock when large outputs are sent as input still arrives."""
    return rows.mapInArrow(partial(read_on_when_stalled, transform), schema)


def read_on_when_stalled(transform: Callable, batches: Iterator) -> Iterator:
    """Yield the outputs of `transform(batches)`, prefetching input while a write is blocked.

    A Python worker does not read while it writes. If its receive buffer overflows during a
    write, some Linux kernels drop the ACKs that the write is waiting for, and the task hangs
    indefinitely. Prefetching drains the buffer so that the connection can recover.
    """
    prefetched = deque()

    def iter_inputs() -> Iterator:
        for batch in batches:
            yield batch
            while prefetched:
                yield prefetched.popleft()

    def prefetch_until_sent(output_sent: Event) -> None:
        while len(prefetched) < MAX_BATCHES_AHEAD and not output_sent.wait(
            STALL_SECONDS
        ):
            prefetched.extend(islice(batches, 1))

    with ThreadPoolExecutor(max_workers=1) as pool:
        for output in transform(iter_inputs()):
            output_sent = Event()
            prefetch_future = pool.submit(prefetch_until_sent, output_sent)
            try:
                yield output
            finally:
                output_sent.set()
            prefetch_future.result()


def to_arrow_batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    """Convert a small list of rows to an Arrow record batch with the columns in `schema`."""
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has optimizer size statistics and needs no Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    # PySpark cannot convert an empty Arrow table that has an array column.
    df = spark.createDataFrame(pa.table(to_arrow_batch(rows or [{}], schema)), schema)
    return df if rows else df.where(lit(False))


def max_broadcast_rows(width: int) -> int:
    """Return how many rows with a vector of `width` doubles fit within the broadcast limit."""
    return max(1, BROADCAST_BYTES // (8 * width + ROW_BYTES))


def collect_if_small(rows: DataFrame, width: int = 0) -> list[dict] | None:
    """Collect all rows if they fit within the broadcast limit; otherwise return None."""
    max_rows = max_broadcast_rows(width)
    head = rows.take(max_rows + 1)
    return [row.asDict() for row in head] if len(head) <= max_rows else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast narrow rows for a join if they fit the limit; otherwise return them unchanged."""
    collected_rows = collect_if_small(rows)
    if collected_rows is None:
        return rows
    return broadcast(create_local_df(rows.sparkSession, collected_rows, rows.schema))


def solve_in_batches(
    problems_df: DataFrame,
    width: int,
    solve: Callable[[list[dict]], list[dict]],
    result_ddl: str,
) -> DataFrame:
    """Add the `result_ddl` columns by solving rows in batches that fit the broadcast limit.

    `solve` runs Spark jobs for a whole batch and returns one dict of new values per row. When
    there are multiple batches, each is checkpointed before the next is fetched, so memory use
    does not grow with the number of batches.
    """
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(
        [f for f in problems_df.schema if f.name not in result_schema.names]
        + result_schema.fields
    )

    def solve_batch(batch: list[dict]) -> DataFrame:
        results = solve(batch) if batch else []
        rows = [
            problem | result for problem, result in zip(batch, results, strict=True)
        ]
        return create_local_df(problems_df.sparkSession, rows, schema)

    collected_rows = collect_if_small(problems_df, width)
    if collected_rows is not None:
        return solve_batch(collected_rows)
    row_iter = (row.asDict() for row in problems_df.toLocalIterator())
    batch_dfs = []
    while batch := list(islice(row_iter, max_broadcast_rows(width))):
        batch_dfs.append(checkpoint_df(solve_batch(batch)))
    return reduce(DataFrame.unionByName, batch_dfs)
