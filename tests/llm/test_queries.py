import os

import duckdb
import pytest

from sensorcast.llm import queries, queries_sql
from sensorcast.llm.__main__ import main
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "query, sql, table, sample",
    [
        (
            queries.document_duplicates,
            queries_sql.DOCUMENT_DUPLICATES,
            "documents",
            "sf0.01",
        ),
        (
            queries.embedding_duplicates,
            queries_sql.EMBEDDING_DUPLICATES,
            "embeddings",
            "sf0.1",
        ),
    ],
    ids=["documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, query, sql, table, sample):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = query(spark, data_dir)
        assert (result_df.columns, collect_sorted_tuples(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_cli_writes_query_result(spark, small_sample_dir, tmp_path):
    main(["page_texts", small_sample_dir, f"{tmp_path}/texts"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/texts")
    ) == collect_sorted_tuples(queries.page_texts(spark, small_sample_dir))
