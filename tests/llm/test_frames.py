import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from hingeline.llm.components import connected_components
from hingeline.llm.frames import (
    lookup_join,
    with_running_total,
    salted_join,
    materialize,
    tile_buckets,
    uniform,
)
from hingeline.llm.text import text_hash, join_documents
from hingeline.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    frame,
    reference_connected_components,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    remainder = col("id") % 3
    return spark.range(900).withColumn(
        "k", when(remainder == 0, 0).when(remainder == 1, col("id"))
    )


@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_joins_on_hot_and_null_keys_match_null_safe_join(spark, skewed, join, how):
    pairs = [(0, "hot"), (0, "twice"), (None, "null"), (4, "cold"), (5, "unused")]
    lookup = create_local_df(
        spark, [{"k": k, "v": v} for k, v in pairs], "k long, v string"
    )
    expected = skewed.join(lookup, skewed.k.eqNullSafe(lookup.k), how)
    columns = ("id",) if how == "semi" else ("id", "v")
    assert to_sorted_tuples(
        join(skewed, lookup, ["k"], "id", how), *columns
    ) == to_sorted_tuples(expected, *columns)


def test_running_totals_match_window_function(skewed):
    position = F.round(10 * uniform("test", "id") - 5, 1)
    amount = col("id") % 7
    window = Window.partitionBy("k")
    expected = skewed.withColumns(
        {
            "before": F.sum(amount).over(window.orderBy(position, "id")) - amount,
            "total": F.sum(amount).over(window),
        }
    )
    actual = with_running_total(skewed, ["k"], position, amount, ["id"])
    assert to_sorted_tuples(actual, *expected.columns) == to_sorted_tuples(
        expected, *expected.columns
    )


def test_tiles_are_bounded_and_cover_each_bucket_pair_once(skewed):
    tiles = defaultdict(list)
    for row in tile_buckets(skewed, ["k"], "id", slice_rows=40).collect():
        tiles[row.k, row.low_slice, row.high_slice].append(row)
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for (_, low, high), members in tiles.items()
        for left, right in combinations(members, 2)
        if {left.slice, right.slice} == {low, high}
    )
    assert max(map(len, tiles.values())) < 120
    assert len(pair_counts) == 300 * 299 and set(pair_counts.values()) == {1}


def test_clique_is_tiled_against_all_non_members_but_not_itself(skewed):
    hot_key_df = skewed.where("k = 0").withColumn("clique", when(col("id") >= 30, 7))
    tiles = tile_buckets(hot_key_df, ["k"], "id", slice_rows=40, clique="clique")
    assert to_sorted_tuples(tiles.where("clique = 7"), "id") == to_sorted_tuples(
        hot_key_df.where("clique = 7"), "id"
    )
    non_member_counts = tiles.groupBy("low_slice", "high_slice").agg(
        count_if(isnull("clique"))
    )
    assert {row[2] for row in non_member_counts.collect()} == {10}


def test_join_documents_shuffles_documents_once(spark, tmp_path):
    frame(spark, EDGE_CASE_DOCUMENTS).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    document_keys = materialize(
        documents.select("doc_id", text_hash()).distinct()
    ).hint("merge")
    joined = join_documents(document_keys, documents, distinct=True)
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert joined.count() == len(EDGE_CASE_DOCUMENTS) - 1


def test_connected_components_handles_long_path_stars_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(200), 200)
    stars = [(999, leaf) for leaf in range(500, 700)] + [
        (-1, leaf) for leaf in range(700, 900)
    ]
    edges = [*zip(path, path[1:]), *stars, (1000, 1000), (1001, 1002), (1002, 1001)]
    rows = [{"node": src, "other": dst} for src, dst in [*edges, (None, 3)]]
    actual = connected_components(create_local_df(spark, rows, "node long, other long"))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
