from collections import Counter

import pytest

import corpus_pipeline
from hingeline.llm.frames import materialize
from hingeline.llm.simhash import simhash_components
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, to_sorted_tuples


def get_stage_outputs(spark, documents, data_dir) -> list:
    outputs = [documents]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == documents.dtypes for output in outputs[:-1])
    return outputs[1:]


def test_every_stage_takes_effect_and_high_quality_documents_pass_filters(
    spark, data_dir, given
):
    outputs = get_stage_outputs(spark, frame(spark, given("documents")), data_dir)
    cleaned, classified, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in output.collect()) for output in outputs
    )
    good_ids, bad_ids = (
        {r["doc_id"] for r in given("labels") if r["quality"] == q} for q in (1, 0)
    )

    assert len(given("documents")) > len(cleaned)
    assert set(cleaned) > set(classified) > set(deduplicated) > set(mixed)
    assert outputs[0].where("n_chars != length(text)").isEmpty()
    assert len(good_ids & set(classified)) >= 0.9 * len(good_ids)
    assert len(bad_ids & set(classified)) <= 0.05 * len(bad_ids)
    assert simhash_components(outputs[2]).where("not kept").isEmpty()
    assert 1 < max(mixed.values()) <= 3 and encoded == mixed

    columns = ("doc_id", "n_tokens", "ids_sha256")
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), *columns
    ) == to_sorted_tuples(outputs[-1], *columns)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_all_stages_handle_empty_and_edge_case_input(spark, data_dir, rows):
    *_, mixed, encoded = get_stage_outputs(spark, frame(spark, rows), data_dir)
    assert to_sorted_tuples(encoded, "doc_id") == to_sorted_tuples(mixed, "doc_id")
    assert encoded.isEmpty() == (not rows)
