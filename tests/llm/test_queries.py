"""Tests for the predefined corpus queries on the sample tables."""

import html
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm import queries, sql
from shoptrail.llm.queries import read_corpus
from tests.support import rows, sort_rows

REFERENCE_SQL = {
    "quality_rules": sql.QUALITY_RULES_SQL,
    "exact_dedup": sql.EXACT_DEDUP_SQL,
    "near_dedup": sql.NEAR_DEDUP_SQL,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        cursor = conn.execute(REFERENCE_SQL[name])
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == columns
    assert rows(result_df) == sort_rows(expected)


def test_quality_rules_match_labels(spark, sample_dir):
    quality_df = queries.quality_rules(spark, sample_dir).filter("NOT base_failed")
    quality_df = quality_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    assert (
        quality_df.filter("kept = (quality = 1)").count() >= 0.99 * quality_df.count()
    )


def test_html_extraction_returns_article_text(spark, sample_dir):
    def extract_article(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = rows(read_corpus(spark, sample_dir, "pages"), "page_id", "html")
    extracted = rows(queries.html_extraction(spark, sample_dir), "page_id", "text")
    assert extracted == [(page_id, extract_article(page)) for page_id, page in pages]


def test_toxicity_on_held_out_labels(spark, sample_dir):
    scored_df = queries.toxicity(spark, sample_dir).filter("held_out")
    labels_df = read_corpus(spark, sample_dir, "labels")
    pairs = rows(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    assert pairs.count((1, 1)) >= 2 * pairs.count((1, 0))
    assert pairs.count((0, 1)) <= 0.03 * pairs.count((0, 0))


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    pairs = rows(
        predictions_df.join(read_corpus(spark, sample_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert sum(label == predicted for label, predicted in pairs) >= 0.98 * len(pairs)


def test_license_scan_flags_exactly_the_documents_with_notices(spark, sample_dir):
    has_notice = col("text").rlike("(?i)(licensed|released) under|all rights reserved")
    detected_df = queries.license_scan(spark, sample_dir).filter("license IS NOT NULL")
    assert rows(detected_df, "doc_id") == rows(
        read_corpus(spark, sample_dir).filter(has_notice), "doc_id"
    )


def test_source_mixing_meets_targets_within_tolerance(spark, sample_dir):
    by_source = queries.source_mixing(spark, sample_dir).groupBy("source", "target")
    for _, target, sampled_size, max_doc_size in rows(
        by_source.agg(F.sum("taken"), F.max("size"))
    ):
        assert abs(sampled_size - target) <= (max_doc_size + 1) / 2


def test_token_queries_preserve_token_and_document_counts(spark, sample_dir):
    pieces_df = queries.mixture_packing(spark, sample_dir)
    lengths = rows(pieces_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in lengths)
    records = rows(
        queries.token_records(spark, sample_dir), "doc_id", "start", "n_tokens"
    )
    assert [start + n for _, start, n in records[:-1]] == [
        start for _, start, _ in records[1:]
    ]
    assert len(lengths) == len(records) == read_corpus(spark, sample_dir).count()
