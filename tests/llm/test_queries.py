"""Tests for the named corpus queries on the sample tables."""

import hashlib
import html
import re
import zlib

import pytest

from chatgauge.llm import queries, queries_sql
from chatgauge.llm.frames import read_corpus_table
from chatgauge.llm.suffix_tree import GrowthConfig, score_documents, train_suffix_tree
from tests.compare import assert_matches_sql
from tests.llm.test_simhash import reference_components, reference_fingerprint


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    result_df = queries.benchmark_overlap(spark, sample)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, sample)
    assert not result_df.where("contaminated").isEmpty()


def test_url_verdicts_match_reference_sql(spark, sample):
    assert assert_matches_sql(
        queries.url_verdicts(spark, sample), queries_sql.URL_VERDICTS, sample
    )


def test_quality_counts_match_reference_sql_without_shuffle(spark, sample):
    result_df = queries.quality_verdicts(spark, sample)
    assert_matches_sql(
        result_df.drop("kept", "content_share"), queries_sql.QUALITY_COUNTS, sample
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_word_frequency_scores_match_reference_sql(spark, sample):
    docs_df = read_corpus_table(spark, sample, "documents")
    result_df = score_documents(
        docs_df, train_suffix_tree(docs_df, GrowthConfig(max_depth=0))
    )
    assert assert_matches_sql(
        result_df.drop("score"), queries_sql.WORD_FREQUENCY_SCORES, sample
    )


def test_language_model_uses_training_split_and_beats_baseline_on_held_out_split(
    spark, sample
):
    rows = queries.language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_near_duplicate_groups_match_all_pairs_reference(spark, sample, texts):
    rows = queries.near_duplicate_groups(spark, sample).collect()
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    components = reference_components(set(fingerprints.values()))
    for row in rows:
        component = components[fingerprints[row.doc_id]]
        assert row.component_id == min(
            doc_id for doc_id in fingerprints if fingerprints[doc_id] in component
        )
        assert (
            row.fingerprint
            == f"{reference_fingerprint(texts[row.doc_id]) % 2**64:016x}"
        )


def test_page_texts_match_article_elements(spark, sample):
    pages_df = read_corpus_table(spark, sample, "pages")
    for row in (
        queries.page_texts(spark, sample)
        .join(pages_df, ["page_id", "url"], "right")
        .collect()
    ):
        blocks = re.split(
            "<.*?>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        expected_text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        assert (row.text, row.n_chars) == (expected_text, len(expected_text))


def test_formatted_conversations_include_every_turn(spark, sample):
    formatted_df = queries.formatted_conversations(spark, sample)
    n_turns = read_corpus_table(spark, sample, "conversations").count()
    assert sum(row.text.count("</turn>") for row in formatted_df.collect()) == n_turns
    assert "Python" not in get_executed_plan(formatted_df)
