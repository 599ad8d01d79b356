"""Tests that queries on the sample corpus match their reference SQL or results computed directly from the tables."""

from __future__ import annotations

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from beatbook.llm import queries, queries_sql
from tests.helpers import bag
from tests.llm.helpers import assert_matches_sql

QUERY_SQL_PAIRS = [
    (queries.warc_round_trip, queries_sql.ARCHIVED_PAYLOADS_SQL),
    (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL),
    (queries.secret_findings, queries_sql.SECRET_COUNTS_SQL),
    (queries.source_mix, queries_sql.SOURCE_SIZES_SQL),
    (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
    (queries.deduplicated_substrings, queries_sql.DEDUPLICATED_SUBSTRINGS_SQL),
]


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, settings, sample_corpus, query, sql):
    with settings(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    ):
        assert_matches_sql(query(spark, sample_corpus), sample_corpus, sql)


def test_deduplicated_lines_match_reference_sql(spark, small_corpus):
    assert_matches_sql(
        queries.deduplicated_lines(spark, small_corpus),
        small_corpus,
        queries_sql.DEDUPLICATED_LINES_SQL,
    )


def test_main_texts_match_article_elements_of_sample_pages(spark, large_corpus):
    def extract_article_text(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    pages = pq.read_table(f"{large_corpus}/pages.parquet").to_pylist()
    result_df = queries.main_texts(spark, large_corpus).select("page_id", "url", "text")
    assert bag(result_df) == bag(
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    )
