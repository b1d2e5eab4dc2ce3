import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import create_map, lit

from hingeline.llm import queries
from hingeline.llm.sharding import assign_shards, link_exact_duplicates, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    frame,
    generate_text,
    to_sorted_tuples,
)

LINKS_SCHEMA = "doc_id long, neighbour long"


def validate_and_get_shards(assignment, documents: list[dict], n_shards: int) -> dict:
    """Validate sizes, checksums, balance and slots, then return the shard for each doc_id."""
    rows = assignment.collect()
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in documents]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in contents]
    assert to_sorted_tuples(rows, "doc_id", "size", "text_crc32") == sorted(
        expected, key=repr
    )
    assert {row.shard for row in rows} <= set(range(n_shards))
    target_size = sum(row.size for row in rows) / n_shards
    max_doc_size = max(row.size for row in rows)
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            sum(row.size for row in shard_rows)
            <= target_size + max(0.03 * target_size, max_doc_size) + 2
        )
    return {row.doc_id: row.shard for row in rows}


def count_shards_per_text(shards: dict, documents: list[dict]) -> dict:
    shards_by_text = defaultdict(set)
    for row in documents:
        shards_by_text[row["text"]].add(shards[row["doc_id"]])
    return {text: len(shard_ids) for text, shard_ids in shards_by_text.items()}


def test_query_balances_shards_and_colocates_duplicates(spark, data_dir, given):
    documents = given("documents")
    shards = validate_and_get_shards(
        queries.balanced_shards(spark, data_dir), documents, 40
    )
    shard_counts = count_shards_per_text(shards, documents)
    assert len(set(shards.values())) == 40
    assert sum(shard_counts.values()) - len(shard_counts) <= 0.1 * (
        len(documents) - len(shard_counts)
    )


def test_splits_oversized_group_and_colocates_most_small_groups(spark, no_broadcasts):
    rows = [
        document(i, generate_text(0 if i < 300 else i % 560, 30)) for i in range(900)
    ]
    documents = frame(spark, rows)
    shards = validate_and_get_shards(
        assign_shards(documents, link_exact_duplicates(documents), 8), rows, 8
    )
    shard_counts = count_shards_per_text(shards, rows)
    assert shard_counts.pop(generate_text(0, 30)) >= 3
    assert sum(count > 1 for count in shard_counts.values()) <= 4


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(0)
    rows = [document(i, f"text {i:04}") for i in range(800)]
    pairs = [
        (i, i // 20 * 20 + rng.randrange(20)) for i in range(800) for _ in range(6)
    ]
    links = frame(
        spark, [{"doc_id": a, "neighbour": b} for a, b in pairs], LINKS_SCHEMA
    )
    shards = validate_and_get_shards(
        assign_shards(frame(spark, rows), links, 4, max_steps=8), rows, 4
    )
    # With random assignment, 71% of these links would cross shards.
    assert sum(shards[a] != shards[b] for a, b in pairs) / len(pairs) < 0.25


def test_assigns_and_writes_shards_for_edge_case_documents_and_links(spark, tmp_path):
    documents = frame(spark, EDGE_CASE_DOCUMENTS)
    pairs = [(3, 4), (4, 3), (3, 3), (77, 3), (5, 12345), (None, 1)]
    links = frame(
        spark, [{"doc_id": a, "neighbour": b} for a, b in pairs], LINKS_SCHEMA
    )
    assignment = assign_shards(documents, links, 3)
    shards = validate_and_get_shards(assignment, EDGE_CASE_DOCUMENTS, 3)
    assert shards[3] == shards[4]

    write_shards(documents, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "shard", "slot")
    assert written.select("document.*").columns == documents.columns
    assert to_sorted_tuples(
        written.select("*", "document.doc_id"), *columns
    ) == to_sorted_tuples(assignment, *columns)


def test_rows_with_duplicate_id_and_text_are_each_written_once(
    spark, tmp_path, no_broadcasts
):
    rows = [
        document(doc_id, "the same", source)
        for doc_id in (1, None)
        for source in [*"aaaaaabc", None]
    ]
    documents = frame(spark, rows).withColumn("tags", create_map(lit("from"), "source"))
    assignment = assign_shards(documents, frame(spark, [], LINKS_SCHEMA), 3)
    write_shards(documents, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "source")
    assert to_sorted_tuples(written.select("document.*"), *columns) == to_sorted_tuples(
        rows, *columns
    )
    assert len(set(to_sorted_tuples(written, "shard", "slot"))) == len(rows)


def test_empty_input(spark):
    empty_df = frame(spark, [])
    assert assign_shards(empty_df, link_exact_duplicates(empty_df), 4).collect() == []
