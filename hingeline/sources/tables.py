"""Output tables with atomic commits, so that an interrupted write never affects readers."""

import json
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hingeline.sources.files import HadoopPath

REPLACE, APPEND = "replace", "append"
# Older commit markers are archived by label, so a write only has to list this many.
RECENT_COMMITS = 64
# Estimated cost of opening one more commit folder, expressed as bytes read.
FOLDER_BYTES = 4 * 1024 * 1024


class Commit(NamedTuple):
    """A completed write to a table."""

    number: str
    kind: str
    attempt: str
    label: str

    @classmethod
    def named(cls, name: str) -> "Commit":
        return cls(*name.split("-", 3))

    @property
    def name(self) -> str:
        """The name of both the data folder and the commit marker, which stores the schema."""
        return "-".join(self)


class AtomicTable:
    """A Parquet table where each write goes to a hidden folder and is committed by a marker file.

    Spark's overwrite mode deletes the old data first, and its append mode exposes partial output
    and duplicates rows on a rerun. Here writes are atomic and data is never moved or deleted, so
    a job can read a table while overwriting it. Writes with a `label` are idempotent, which
    makes restarts safe. Appends may run concurrently, but `replace` requires exclusive access
    to the table.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._partition_by = partition_by
        self._markers = HadoopPath(spark, f"{self.path}/_commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        recent = self._recent()
        archived_paths = HadoopPath(self.spark, f"{self.path}/_labels/*/*").matches()
        archived = (Commit.named(path.rpartition("/")[2]) for path in archived_paths)
        return sorted({*archived, *recent})

    def live_commits(self) -> list[Commit]:
        """Return the latest replace commit, if any, and all subsequent appends."""
        commits = self._recent()
        if len(commits) >= RECENT_COMMITS and all(
            commit.kind == APPEND for commit in commits
        ):
            commits = self.commits()
        replace_indices = [
            i for i, commit in enumerate(commits) if commit.kind == REPLACE
        ]
        return commits[max(replace_indices, default=0) :]

    def n_writes(self) -> int:
        """Return the latest commit number (1-based), or 0 if there are no commits."""
        return max((int(commit.number) for commit in self._recent()), default=0)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.n_writes() > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        is_recent = any(commit.label == label for commit in self._recent())
        return (
            is_recent or HadoopPath(self.spark, f"{self.path}/_labels/{label}").exists()
        )

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot."""
        return [self._folder(commit) for commit in self.live_commits()]

    def superseded_folders(self) -> list[str]:
        """Return the data folders of earlier versions, which a storage retention job may delete."""
        live = self.live_commits()
        return [
            self._folder(commit)
            for commit in self.commits()
            if live and commit < live[0]
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commits = self.live_commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._load(commits)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`."""
        self._write(df, REPLACE, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` to the table."""
        self._write(df, APPEND, label)

    def append_missing(self, df: DataFrame, key: tuple[str, ...]) -> None:
        """Append rows whose key is not yet in the table, using null-safe equality."""
        if self.exists():
            existing_df = self.read()
            df = df.join(
                existing_df,
                [df[name].eqNullSafe(existing_df[name]) for name in key],
                "anti",
            )
        self.append(df)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._load(self._recent()[-1:])

    def _recent(self) -> list[Commit]:
        return [Commit.named(name) for name in self._markers.names()]

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label and self.has(label):
            return
        commit_number = f"{self.n_writes() + 1:010d}"
        commit = Commit(
            commit_number, kind, uuid.uuid4().hex[:12], label or "unlabelled"
        )
        df.write.parquet(self._folder(commit), partitionBy=self._partition_by)
        self._markers.publish(commit.name, df.schema.json())
        for old_commit in self._recent()[:-RECENT_COMMITS]:
            # A concurrent writer may have already archived this marker.
            with suppress(OSError, Py4JJavaError):
                marker = HadoopPath(
                    self.spark, f"{self.path}/_commits/{old_commit.name}"
                )
                marker.move_to(
                    f"{self.path}/_labels/{old_commit.label}/{old_commit.name}"
                )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/_versions/{commit.name}"

    def _load(self, commits: list[Commit]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self._markers.read_text(commits[-1].name))
        )
        reader = self.spark.read.schema(schema)
        folders = [self._folder(commit) for commit in commits]
        if self._partition_by:
            return reduce(DataFrame.unionByName, map(reader.parquet, folders))
        return reader.parquet(*folders)


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the size of the change.

    `merge` reduces rows to one per key and must be associative and commutative. Upserts are
    appended as deltas and merged on read. Their total size is checked after every `max_pending`
    deltas, and the table is compacted once they are at least as large as the base data.
    """

    def __init__(
        self,
        table: AtomicTable,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 32,
    ):
        self.table = table
        self._merge = merge
        self._max_pending = max_pending

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df` into the table. Passing a label makes the write idempotent."""
        n_writes = self.table.n_writes()
        if n_writes and n_writes % (self._max_pending + 1) == 0:
            folders = (
                HadoopPath(self.table.spark, folder) for folder in self.table.folders()
            )
            base_size, *delta_sizes = (
                folder.size() + FOLDER_BYTES for folder in folders
            )
            if sum(delta_sizes) >= base_size:
                self.compact()
        self.table.append(df, label)

    def read(
        self, project: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row per key. `project` is applied first to prune wide columns before merging."""
        df = project(self.table.read())
        return df if self.table.live_commits()[-1].kind == REPLACE else self._merge(df)

    def compact(self) -> None:
        """Rewrite the table with all deltas merged to speed up later reads."""
        self.table.replace(self.read())
