"""Tests for scratch paths, partition sizing, broadcast limits and input prefetching."""

import itertools
import time
from threading import Event
from types import SimpleNamespace

import pytest

from hingeline import runtime
from hingeline.operators.blocks import tasks_per_pass
from hingeline.runtime import (
    broadcast_if_small,
    new_scratch_path,
    get_num_partitions,
    spread,
)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a fake cluster session that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context, chosen=checkpoint_dirs)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "sweep")
    second = new_scratch_path(session, "sweep")
    assert first.startswith("hdfs:///shared/sweep-") and first != second
    assert set(session.chosen) == {"hdfs:///shared/"}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "sweep")


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    many_partitions_df = spark.range(100, numPartitions=50)
    single_partition_df = spark.range(100, numPartitions=1)
    assert spread(many_partitions_df) is many_partitions_df
    assert (
        get_num_partitions(spread(single_partition_df))
        == spark.sparkContext.defaultParallelism
    )
    assert get_num_partitions(spread(single_partition_df, min_partitions=9)) == 9


def test_broadcasts_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 3 * runtime.ROW_BYTES)
    small_df = spark.range(3)
    oversized_df = spark.range(4)
    assert broadcast_if_small(oversized_df) is oversized_df
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(small_df).collect() == small_df.collect()


@pytest.mark.parametrize(
    ("partitions", "tasks"), [(0, 1), (3, 3), (32, 4), (33, 8), (800, 100)]
)
def test_tasks_per_pass_rounds_to_full_waves_on_four_cores(spark, partitions, tasks):
    assert tasks_per_pass(spark.range(1), partitions) == tasks


def test_prefetches_input_in_order_while_output_is_stalled(monkeypatch):
    monkeypatch.setattr(runtime, "STALL_SECONDS", 0.01)
    input_exhausted = Event()

    def generate_batches():
        yield from range(5)
        input_exhausted.set()

    outputs = runtime.read_on_when_stalled(
        lambda batches: (10 * n for n in batches), generate_batches()
    )
    assert next(outputs) == 0 and input_exhausted.wait(10)
    assert list(outputs) == [10, 20, 30, 40]


def test_prefetch_is_bounded(monkeypatch):
    monkeypatch.setattr(runtime, "STALL_SECONDS", 0.001)
    unbounded_input = itertools.count()
    outputs = runtime.read_on_when_stalled(iter, unbounded_input)
    next(outputs)
    time.sleep(0.2)
    outputs.close()
    assert next(unbounded_input) <= 1 + runtime.MAX_BATCHES_AHEAD


def test_prefetch_error_propagates_to_task(monkeypatch):
    monkeypatch.setattr(runtime, "STALL_SECONDS", 0.01)
    failure_reached = Event()

    def generate_batches():
        yield 1
        failure_reached.set()
        raise ConnectionError

    outputs = runtime.read_on_when_stalled(iter, generate_batches())
    assert next(outputs) == 1 and failure_reached.wait(10)
    with pytest.raises(ConnectionError):
        next(outputs)
