"""Every query with reference SQL gives the rows DuckDB gives over the same tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys). Queries whose defaults match nothing in the data are also run
with parameters that do match, so their logic is exercised.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, data_dir, duck_views
from wordloom.plans import catalogue, frequency, lines, matrix, news, ngrams, pairs, sentiment, token_store
from wordloom.streaming import jobs as streaming

CASES = [
    (frequency.term_frequency, frequency.TERM_FREQUENCY_SQL),
    (frequency.zipf_fit, frequency.ZIPF_FIT_SQL),
    (frequency.zipf_curve, frequency.ZIPF_CURVE_SQL),
    (frequency.term_frequency_histogram, frequency.TERM_FREQUENCY_HISTOGRAM_SQL),
    (frequency.tf_idf_by_book, frequency.TF_IDF_BY_BOOK_SQL),
    (frequency.top_tf_idf_per_book, frequency.TOP_TF_IDF_PER_BOOK_SQL),
    (frequency.top_tf_idf_overall, frequency.TOP_TF_IDF_OVERALL_SQL),
    (frequency.similar_works, frequency.SIMILAR_WORKS_SQL),
    (token_store.refresh_token_store, token_store.REFRESH_TOKEN_STORE_SQL),
    (frequency.tf_idf_by_author, frequency.TF_IDF_BY_AUTHOR_SQL),
    (frequency.tf_idf_without_noise, frequency.TF_IDF_WITHOUT_NOISE_SQL),
    (frequency.word_cloud_weights, frequency.WORD_CLOUD_WEIGHTS_SQL),
    (lines.corpus_lines, lines.CORPUS_LINES_SQL),
    (lines.line_words, lines.LINE_WORDS_SQL),
    (lines.line_sections, lines.LINE_SECTIONS_SQL),
    (sentiment.sentiment_lexicons, sentiment.SENTIMENT_LEXICONS_SQL),
    (sentiment.stop_word_list, sentiment.STOP_WORD_LIST_SQL),
    (ngrams.bigram_network_vertices, ngrams.BIGRAM_NETWORK_VERTICES_SQL),
    (pairs.correlation_network_vertices, pairs.CORRELATION_NETWORK_VERTICES_SQL),
    (news.current_articles, news.CURRENT_ARTICLES_SQL),
    (matrix.matrix_tf_idf, matrix.MATRIX_TF_IDF_SQL),
    (lines.ingest_book_lines, lines.INGEST_BOOK_LINES_SQL),
    (lines.corpus_by_ids, lines.CORPUS_BY_IDS_SQL),
    (lines.search_lines, lines.SEARCH_LINES_SQL),
    (lines.search_indexed_lines, lines.SEARCH_INDEXED_LINES_SQL),
    (lines.annotated_tokens, lines.ANNOTATED_TOKENS_SQL),
    (lines.sentence_tokens, lines.SENTENCE_TOKENS_SQL),
    (lines.chapter_segments, lines.CHAPTER_SEGMENTS_SQL),
    (lines.chapters_per_book, lines.CHAPTERS_PER_BOOK_SQL),
    (lines.ngram_tokens, lines.NGRAM_TOKENS_SQL),
    (sentiment.load_sentiment_lexicon, sentiment.LOAD_SENTIMENT_LEXICON_SQL),
    (sentiment.custom_stop_words, sentiment.CUSTOM_STOP_WORDS_SQL),
    (sentiment.sentiment_arc, sentiment.SENTIMENT_ARC_SQL),
    (sentiment.scored_sentiment_arc, sentiment.SCORED_SENTIMENT_ARC_SQL),
    (sentiment.compare_lexicons, sentiment.COMPARE_LEXICONS_SQL),
    (sentiment.emotion_word_counts, sentiment.EMOTION_WORD_COUNTS_SQL),
    (sentiment.sentiment_word_counts, sentiment.SENTIMENT_WORD_COUNTS_SQL),
    (sentiment.top_sentiment_words, sentiment.TOP_SENTIMENT_WORDS_SQL),
    (sentiment.sentiment_cross_tab, sentiment.SENTIMENT_CROSS_TAB_SQL),
    (sentiment.comparison_cloud_weights, sentiment.COMPARISON_CLOUD_WEIGHTS_SQL),
    (sentiment.most_negative_chapter, sentiment.MOST_NEGATIVE_CHAPTER_SQL),
    (ngrams.count_bigrams, ngrams.COUNT_BIGRAMS_SQL),
    (ngrams.bigram_counts, ngrams.BIGRAM_COUNTS_SQL),
    (ngrams.trigram_counts, ngrams.TRIGRAM_COUNTS_SQL),
    (ngrams.words_before, ngrams.WORDS_BEFORE_SQL),
    (ngrams.bigram_tf_idf, ngrams.BIGRAM_TF_IDF_SQL),
    (ngrams.words_after, ngrams.WORDS_AFTER_SQL),
    (ngrams.negation_contribution, ngrams.NEGATION_CONTRIBUTION_SQL),
    (ngrams.negated_words, ngrams.NEGATED_WORDS_SQL),
    (ngrams.bigram_network, ngrams.BIGRAM_NETWORK_SQL),
    (ngrams.clean_bigram_network, ngrams.CLEAN_BIGRAM_NETWORK_SQL),
    (ngrams.bigram_word_components, ngrams.BIGRAM_WORD_COMPONENTS_SQL),
    (pairs.cooccurring_words, pairs.COOCCURRING_WORDS_SQL),
    (pairs.pairwise_section_counts, pairs.PAIRWISE_SECTION_COUNTS_SQL),
    (pairs.pairwise_phi_words, pairs.PAIRWISE_PHI_SQL),
    (pairs.correlated_words, pairs.CORRELATED_WORDS_SQL),
    (pairs.correlation_network, pairs.CORRELATION_NETWORK_SQL),
    (matrix.news_matrix_rows, matrix.NEWS_MATRIX_ROWS_SQL),
    (matrix.speech_matrix_rows, matrix.SPEECH_MATRIX_ROWS_SQL),
    (matrix.matrix_vocabulary, matrix.MATRIX_VOCABULARY_SQL),
    (matrix.vocabulary_tail, matrix.VOCABULARY_TAIL_SQL),
    (matrix.sparse_document_vectors, matrix.SPARSE_DOCUMENT_VECTORS_SQL),
    (matrix.document_term_map, matrix.DOCUMENT_TERM_MAP_SQL),
    (matrix.matrix_shape, matrix.MATRIX_SHAPE_SQL),
    (matrix.matrix_sentiment, matrix.MATRIX_SENTIMENT_SQL),
    (matrix.matrix_sentiment_levels, matrix.MATRIX_SENTIMENT_LEVELS_SQL),
    (matrix.speech_tf_idf, matrix.SPEECH_TF_IDF_SQL),
    (matrix.term_trend_by_year, matrix.TERM_TREND_BY_YEAR_SQL),
    (news.upsert_articles, news.UPSERT_ARTICLES_SQL),
    (news.corpus_word_counts, news.CORPUS_WORD_COUNTS_SQL),
    (news.corpus_tf_idf, news.CORPUS_TF_IDF_SQL),
    (news.corpus_document, news.CORPUS_DOCUMENT_SQL),
    (news.corpus_to_matrix, news.CORPUS_TO_MATRIX_SQL),
    (news.article_feature_vectors, news.ARTICLE_FEATURE_VECTORS_SQL),
    (catalogue.subject_tf_idf_levels, catalogue.SUBJECT_TF_IDF_LEVELS_SQL),
    (catalogue.work_profiles, catalogue.WORK_PROFILES_SQL),
    (news.article_bigrams, news.ARTICLE_BIGRAMS_SQL),
    (news.article_segments, news.ARTICLE_SEGMENTS_SQL),
    (news.article_topic_tf_idf, news.ARTICLE_TOPIC_TF_IDF_SQL),
    (ngrams.bigram_sentiment_shift, ngrams.BIGRAM_SENTIMENT_SHIFT_SQL),
    (sentiment.sentence_sentiment, sentiment.SENTENCE_SENTIMENT_SQL),
    (sentiment.chapter_word_share, sentiment.CHAPTER_WORD_SHARE_SQL),
    (matrix.matrix_to_rows, matrix.MATRIX_TO_ROWS_SQL),
    (matrix.speech_top_tf_idf, matrix.SPEECH_TOP_TF_IDF_SQL),
    (matrix.speech_term_slopes, matrix.SPEECH_TERM_SLOPES_SQL),
    (streaming.streaming_word_counts, streaming.STREAMING_WORD_COUNTS_SQL),
    (streaming.streaming_sentiment_by_hour, streaming.STREAMING_SENTIMENT_BY_HOUR_SQL),
    (streaming.streaming_article_term_counts, streaming.STREAMING_ARTICLE_TERM_COUNTS_SQL),
]

# Defaults that legitimately match nothing in the invented tables.
MAY_BE_EMPTY = {
    "search_lines",
    "matrix_sentiment",
    "matrix_sentiment_levels",
    "term_trend_by_year",
    "words_before",
    "clean_bigram_network",
    "bigram_network",
    "negation_contribution",
    "bigram_word_components",
    "bigram_network_vertices",
}

SCALES = ["sf0.001", "odd"]


def _root(scale: str) -> str:
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root


@pytest.fixture(scope="module")
def views():
    cache = {}

    def get(scale):
        if scale not in cache:
            cache[scale] = duck_views(_root(scale))
        return cache[scale]

    return get


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, views, scale, query, sql):
    df = query(spark, _root(scale))
    assert_same(df, views(scale), sql, allow_empty=query.__name__ in MAY_BE_EMPTY)


@pytest.mark.parametrize("scale", SCALES)
def test_search_lines_with_matching_pattern(spark, views, scale):
    df = lines.search_lines(spark, _root(scale), pattern=r"Chapter \d")
    assert_same(df, views(scale), lines.SEARCH_LINES_SQL.replace("'eq\\.'", r"'Chapter \d'"))


@pytest.mark.parametrize("scale", SCALES)
def test_matrix_sentiment_with_low_threshold(spark, views, scale):
    for query, sql in (
        (matrix.matrix_sentiment, matrix.MATRIX_SENTIMENT_SQL),
        (matrix.matrix_sentiment_levels, matrix.MATRIX_SENTIMENT_LEVELS_SQL),
    ):
        df = query(spark, _root(scale), min_n=3)
        assert_same(df, views(scale), sql.replace(">= 200", ">= 3"))


@pytest.mark.parametrize("scale", SCALES)
def test_term_trend_with_present_terms(spark, views, scale):
    terms = ("the", "of", "liberty", "and")
    df = matrix.term_trend_by_year(spark, _root(scale), terms=terms)
    sql = matrix.TERM_TREND_BY_YEAR_SQL.replace(
        "'god', 'america', 'foreign', 'union', 'constitution', 'freedom'",
        ", ".join(f"'{t}'" for t in terms),
    )
    assert_same(df, views(scale), sql)
