"""Check that table writes are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from hingeline.sources import tables
from hingeline.sources.feature_lines import read_feature_files
from hingeline.sources.tables import KeyedTable, AtomicTable
from hingeline.sources.workspace import Workspace
from tests.support import otters
from tests.support.data import collect_sorted_tuples


def make_failing_df(spark):
    failing_col = when(col("id") < 3, col("id")).otherwise(raise_error("stopped"))
    return spark.range(4, numPartitions=4).select(failing_col.alias("id"))


def test_failed_write_preserves_existing_data(spark, folder):
    table = AtomicTable(spark, folder)
    table.replace(spark.range(10, 12))
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException, match="stopped"):
            write(make_failing_df(spark), "second")
    assert collect_sorted_tuples(AtomicTable(spark, folder).read()) == [(10,), (11,)]
    table.append(spark.range(12, 13), "second")
    assert collect_sorted_tuples(table.read()) == [(10,), (11,), (12,)]


def test_failed_export_is_not_visible_to_readers(spark, folder):
    export = Workspace(spark, folder).features
    failing_df = make_failing_df(spark)
    with pytest.raises(PySparkException, match="stopped"):
        export.replace(failing_df.selectExpr("string(id)"))
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_feature_files(spark, export.path)
    export.replace(spark.range(7, 8).selectExpr("string(id)"))
    with pytest.raises(PySparkException, match="stopped"):
        export.replace(failing_df.selectExpr("string(id)"))
    assert collect_sorted_tuples(spark.read.text(export.path)) == [("7",)]


def test_files_added_to_export_are_read_and_not_overwritten(spark, folder):
    export = Workspace(spark, folder).features
    lines_df = spark.range(1).selectExpr("'exported'")
    export.replace(lines_df)
    Path(export.path, "otter_1.jpg.json").write_text("added")
    with pytest.raises(FileExistsError, match="otter_1"):
        export.replace(lines_df)
    assert collect_sorted_tuples(read_feature_files(spark, export.path), "body") == [
        ("added",),
        ("exported",),
    ]


def test_archived_commits_remain_visible_and_idempotent(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "RECENT_COMMITS", 2)
    table = AtomicTable(spark, folder)
    for batch_id in (0, 1, 2, 3, 4, 0):
        table.append(spark.range(batch_id, batch_id + 1), f"batch_{batch_id}")
    assert collect_sorted_tuples(table.read()) == list(zip(range(5)))
    assert len(list(Path(folder, "_commits").glob("[0-9]*"))) == 2


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "FOLDER_BYTES", 0)
    keyed_table = KeyedTable(
        AtomicTable(spark, folder), lambda df: df.distinct(), max_pending=1
    )
    for size in (100_000, 1, 2, 3, 4):
        keyed_table.upsert(spark.range(size))
    assert (
        keyed_table.table.superseded_folders() == []
        and keyed_table.read().count() == 100_000
    )


def test_table_can_be_overwritten_from_its_own_snapshot(spark, folder):
    table = AtomicTable(spark, folder)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(snapshot_df.select((col("id") + 5).alias("id")))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(0,), (1,)], [(5,), (6,)])
    assert table.superseded_folders() == old_folders


def test_append_missing_uses_null_safe_key_matching(spark, folder):
    table = AtomicTable(spark, folder)
    for rows in ([("a", None)], [("a", None), ("a", 1)]):
        table.append_missing(
            otters.frame(spark, rows, "path string, pos int"), ("path", "pos")
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", None)]


def test_upsert_is_idempotent_per_label_after_compaction(spark, folder):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    counts = KeyedTable(AtomicTable(spark, folder), sum_by_id, max_pending=2)
    for label in ("a", "b", "c-1", "d", "a", "c-1"):
        counts.upsert(spark.range(2).withColumn("n", lit(1).cast("bigint")), label)
    assert collect_sorted_tuples(counts.read()) == [(0, 4), (1, 4)]
    assert len(counts.table.folders()) == 2
