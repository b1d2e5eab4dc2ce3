import duckdb
import pytest

from hingeline.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query, sql, table",
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL, "pages"),
        (
            queries.embedding_duplicates,
            queries_sql.EMBEDDING_DUPLICATES_SQL,
            "embeddings",
        ),
    ],
    ids=["urls", "embeddings"],
)
def test_query_matches_sql(spark, data_dir, query, sql, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    actual = query(spark, data_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
