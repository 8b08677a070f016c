"""Tests that the exact reports match their equivalent DuckDB SQL queries."""

import duckdb
import pytest

from poiledger.llm import queries, queries_sql
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    ODD_TEXTS,
    create_documents_df,
    random_text,
    write_corpus,
)
from tests.support.frames import assert_rows_equal, create_df, collect_tuples

REPORTS = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def corpus(spark, sample_dir, sample_texts, tmp_path_factory) -> str:
    """Write the sample corpus plus exact duplicates, a near-duplicate, and edge-case texts and benchmark items."""
    duplicate_text = random_text(1, 150)
    texts = [
        *sample_texts.values(),
        *ODD_TEXTS * 2,
        duplicate_text,
        duplicate_text,
        f"{duplicate_text} more",
        duplicate_text.upper(),
    ]
    items_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    edge_case_items_df = create_df(
        spark,
        [(None, "12 345"), (-1, "One, two!"), (-2, None), (-3, "")],
        BENCHMARK_SCHEMA,
    )
    benchmark_df = items_df.union(
        edge_case_items_df.selectExpr("string(item_id)", "text")
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        corpus_dir,
        documents=create_documents_df(spark, texts),
        benchmark=benchmark_df,
    )


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, corpus, report):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet/*.parquet'"
            )
        expected = conn.sql(REPORTS[report]).to_arrow_table()
    result_df = report(spark, corpus)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_tuples(expected))
