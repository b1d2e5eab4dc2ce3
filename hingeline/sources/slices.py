"""Side-input tables that every task scans in full, such as models or neural network units."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from hingeline.runtime import (
    to_arrow_batch,
    max_broadcast_rows,
    collect_if_small,
    new_scratch_path,
)
from hingeline.sources.files import HadoopPath


class SlicedTable:
    """A table with vectors of length `width` that tasks read in Arrow batches, sorted by `order`.

    No batch exceeds the broadcast size limit. A single-batch table is stored in `rows` and
    serialized with the job. A larger one is written to shared storage for each task to read.
    """

    def __init__(self, df: DataFrame, width: int, order: Sequence[str] = ()):
        self._slice_rows = max_broadcast_rows(width)
        self.rows: pa.RecordBatch | None = None
        collected_rows = collect_if_small(df, width)
        if collected_rows is not None:
            collected_rows.sort(key=lambda row: [row[name] for name in order])
            self.rows = to_arrow_batch(collected_rows, df.schema)
        else:
            path = new_scratch_path(df.sparkSession, "slices")
            (df.orderBy(*order) if order else df).write.parquet(path)
            folder = HadoopPath(df.sparkSession, path)
            self._uri = folder.uri()
            self._files = [name for name in folder.names() if name.startswith("part-")]

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self.rows is not None:
            yield from filter(len, [self.rows])
            return
        fs, folder = FileSystem.from_uri(self._uri)
        for name in self._files:
            with pq.ParquetFile(f"{folder}/{name}", filesystem=fs) as file:
                yield from file.iter_batches(self._slice_rows, use_threads=False)
