"""File system utilities for listing and reading files as rows and writing rows as named files."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnotnull
from pyspark.sql.streaming import DataStreamReader

from hingeline.functions.names import base_name
from hingeline.runtime import checkpoint_df, create_local_df, map_batches

BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_ENTRY_SCHEMA = "path string, below string, modified_at timestamp, length bigint"
# Characters that allow path traversal, break Hadoop paths or hide a file from Spark.
UNSAFE_FILENAME_REGEX = re.compile(r"[/\\:%\x00-\x1f]|\A[._]")


class HadoopPath:
    """A path on any Hadoop file system, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding dotfiles; empty if the directory does not exist."""
        paths = (
            self._paths(self._system.listStatus(self._path)) if self.exists() else []
        )
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith("."))

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the fully qualified matches."""
        return self._paths(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, path: str) -> None:
        """Move the file or directory to a path that does not exist yet."""
        target = self._path_type(path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path, target):
            raise OSError(f"could not move {self._path} to {target}")

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory by renaming a temporary file."""
        temp_path, final_path = (
            self._path_type(self._path, child) for child in (f".{name}", name)
        )
        with closing(self._system.create(temp_path, False)) as out:
            out.write(text.encode())
        if not self._system.rename(temp_path, final_path):
            raise OSError(f"could not create {final_path}")

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        with closing(self._system.open(self._path_type(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as it appears in file listings."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the URI that tasks use to access this path through PyArrow."""
        return _arrow_uri(
            self._system.makeQualified(self._path).toUri().toASCIIString()
        )

    def _paths(self, statuses) -> list[str]:
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch the whole listing in one JVM call to avoid several round trips per entry.
        return self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def file_reader(
    spark: SparkSession, streaming: bool
) -> DataFrameReader | DataStreamReader:
    """Return a batch reader, or a stream reader without the default one-week file age limit."""
    return spark.readStream.option("maxFileAge", "36500d") if streaming else spark.read


def read_files(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read files recursively as `path`, `modified_at` and `content`, in batch or streaming mode.

    Streaming reads omit the files returned by `find_skipped_files`.
    """
    reader = file_reader(spark, streaming)
    files_df = reader.load(
        str(input_dir), "binaryFile", BINARY_FILES_SCHEMA, recursiveFileLookup=True
    )
    modified_at = col("modificationTime").cast("timestamp_ntz")
    scanned_df = files_df.select("path", modified_at.alias("modified_at"), "content")
    return (
        scanned_df
        if streaming
        else scanned_df.unionByName(find_skipped_files(spark, input_dir))
    )


def find_skipped_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the data files that Spark scans skip: empty files and names starting with `_`.

    Dotfiles, `_SUCCESS` and the contents of directories such as `_temporary` are
    intentionally hidden and remain excluded.
    """
    name = base_name("path")
    is_hidden = (
        name.startswith(".") | (name == "_SUCCESS") | col("below").rlike("/[_.][^/]*/")
    )
    is_skipped = ~is_hidden & ((col("length") == 0) | name.startswith("_"))
    skipped_df = checkpoint_df(list_files(spark, input_dir).where(is_skipped))
    return skipped_df.select(
        "path", "modified_at", read_file_content(col("path")).alias("content")
    )


def list_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """List all files under directories matching a glob, distributing subdirectories across tasks.

    Each row has `path`, `below` (relative to the matched directory), `modified_at` and `length`.
    """
    roots = [
        {"path": path, "below": ""} for path in HadoopPath(spark, path_glob).matches()
    ]
    top_level_df = map_batches(
        create_local_df(spark, roots, FILE_ENTRY_SCHEMA),
        partial(_expand_directories, False),
        FILE_ENTRY_SCHEMA,
    )
    repartitioned_df = top_level_df.repartition(spark.sparkContext.defaultParallelism)
    entries_df = map_batches(
        repartitioned_df, partial(_expand_directories, True), FILE_ENTRY_SCHEMA
    )
    files_df = entries_df.where(isnotnull("length"))
    return files_df.withColumn("modified_at", col("modified_at").cast("timestamp_ntz"))


def read_file_content(path: Column) -> Column:
    """Read the bytes at each fully qualified path on the executors; a null path yields null."""

    def read_batch(paths: pa.Array) -> pa.Array:
        fs_cache = {}

        def read_bytes(path: str) -> bytes:
            fs, fs_path = _resolve_filesystem(path, fs_cache)
            with fs.open_input_file(fs_path) as file:
                return file.read()

        return pa.array(
            [path and read_bytes(path) for path in paths.to_pylist()], pa.binary()
        )

    return arrow_udf(read_batch, "binary")(path)


def write_named_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `body` to its `file_name` under `output_dir`, from the executors.

    Spark's writers generate their own file names, so tasks write through PyArrow instead.
    Each file is written to a temporary path and then renamed, so readers never see partial
    files and task retries are idempotent.
    """
    target = HadoopPath(files_df.sparkSession, output_dir)
    target.create()
    uri = target.uri()

    def write_batches(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(*batch.to_pydict().values()):
                safe_name = UNSAFE_FILENAME_REGEX.sub(
                    lambda match: f"%{ord(match[0]):02X}", name
                )
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as out:
                    out.write(body)
                fs.move(temp_path, f"{root}/{safe_name}")
            yield batch.select(["file_name"])

    contents_df = files_df.select("file_name", col("body").cast("binary"))
    map_batches(contents_df, write_batches, files_df.select("file_name").schema).count()


def _arrow_uri(uri: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", uri)


def _resolve_filesystem(path: str, fs_cache: dict) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system, cached in `fs_cache`, and a path in it."""
    base_uri, fs_path = re.fullmatch(r"(?s)([^/]*(?://[^/]*)?)(.*)", path).groups()
    if base_uri not in fs_cache:
        fs_cache[base_uri] = FileSystem.from_uri(_arrow_uri(f"{base_uri}/"))
    fs, root = fs_cache[base_uri]
    return fs, root.rstrip("/") + fs_path


def _expand_directories(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each entry whose `length` is null with its file metadata or directory listing."""
    fs_cache = {}
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        for entry in batch.filter(batch["length"].is_null()).to_pylist():
            fs, root = _resolve_filesystem(entry["path"], fs_cache)
            file_infos = [fs.get_file_info(root)]
            if not file_infos[0].is_file:
                file_infos = fs.get_file_info(FileSelector(root, True, recursive))
            rows = [
                {
                    name: entry[name] + info.path[len(root) :]
                    for name in ("path", "below")
                }
                | {"modified_at": info.mtime, "length": info.size}
                for info in file_infos
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)
