"""Check that each query with reference SQL matches the DuckDB result for that SQL."""

from importlib import import_module

import pytest

from hingeline.operators import curves
from hingeline.queries import evaluation, evaluation_sql
from tests.support.data import assert_same_rows

AREAS = "images features experiments models evaluation multiclass runs streams".split()


def collect_sql_query_cases(*areas: str) -> list:
    cases = []
    for area in areas:
        query_module = import_module(f"hingeline.queries.{area}")
        for name, sql in vars(import_module(f"hingeline.queries.{area}_sql")).items():
            query = getattr(query_module, name.lower(), None)
            if name.isupper() and callable(query):
                cases.append(pytest.param(query, sql, id=query.__name__))
    return cases


@pytest.mark.parametrize(("query", "sql"), collect_sql_query_cases(*AREAS))
def test_query_matches_sql(spark, data, query, sql):
    assert_same_rows(query(spark, data.dir), data.sql(sql))


@pytest.mark.parametrize(
    ("query", "sql"), collect_sql_query_cases("evaluation", "multiclass")
)
def test_query_matches_sql_when_models_exceed_broadcast_limit(
    spark, awkward, tiny_budget, query, sql
):
    assert_same_rows(query(spark, awkward.dir), awkward.sql(sql))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.roc_auc_per_model, evaluation_sql.ROC_AUC_PER_MODEL),
        (evaluation.threshold_tuning, evaluation_sql.THRESHOLD_TUNING),
    ],
    ids=["roc_area", "threshold"],
)
def test_query_matches_sql_when_tied_margins_span_tasks(
    spark, awkward, monkeypatch, query, sql
):
    monkeypatch.setattr(curves, "MARGINS_PER_WALK", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_same_rows(query(spark, awkward.dir), awkward.sql(sql))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
