"""Every job against its brute-force SQL statement, on the tiny and odd tables.

The odd tables repeat rows and keys and carry NULLs, which the jobs must
count exactly like the reference statements do.
"""

import os

import pytest

from moodlens.plans import jobs
from moodlens.plans import reference_sql as sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows

CASES = [
    ("tokenize", sql.TOKENS),
    ("emoticon_label", sql.EMOTICON_LABELS),
    ("lexicon_hits", sql.LEXICON_HITS),
    ("lexicon_score", sql.LEXICON_SCORES),
    ("training_hits", sql.TRAINING_HITS),
    ("attach_word_freq", sql.ATTACHED_FREQUENCIES),
    ("bayes_scores", sql.BAYES_SCORES),
    ("classify_lexicon", sql.SIGN_LABELS),
    ("classify_hybrid", sql.HYBRID_LABELS),
    ("classify_agreement", sql.AGREEMENT_LABELS),
    ("assign_region", sql.REGION_SLOTS),
    ("load_lexicon", sql.LEXICON_ENTRIES),
    ("load_word_freq", sql.WORD_FREQUENCIES),
    ("model_priors", sql.MODEL_PRIORS),
    ("class_priors", sql.CLASS_PRIORS),
    ("emoticon_class_counts", sql.EMOTICON_CLASS_COUNTS),
    ("learn_word_freq", sql.LEARNED_FREQUENCIES),
    ("sentiment_counts", sql.SENTIMENT_COUNTS),
    ("sentiment_by_region", sql.SENTIMENT_BY_REGION),
    ("sentiment_by_region_slot", sql.SENTIMENT_BY_REGION_SLOT),
    ("write_region_counts", sql.REGION_COUNT_LINES),
    ("sum_counts", sql.SENTIMENT_BY_REGION_SLOT),
    ("hybrid_sentiment_counts", sql.HYBRID_COUNTS),
    ("agreement_counts", sql.AGREEMENT_COUNTS),
    ("agreement_counts_by_model", sql.AGREEMENT_COUNTS_BY_MODEL),
    ("agreement_by_region_slot", sql.AGREEMENT_BY_REGION_SLOT),
    ("daily_sentiment", sql.DAILY_SENTIMENT),
    ("sentiment_gap", sql.SENTIMENT_GAP),
    ("sentiment_trend", sql.SENTIMENT_TREND),
    ("daily_sentiment_report", sql.DAILY_SENTIMENT_REPORT),
    ("daily_sentiment_by_region", sql.DAILY_SENTIMENT_BY_REGION),
    ("region_gap", sql.REGION_GAP),
    ("daily_agreement_sentiment", sql.DAILY_AGREEMENT),
    ("daily_emoticon_class_counts", sql.DAILY_EMOTICON_CLASS_COUNTS),
    ("top_keywords", sql.TOP_KEYWORDS),
    ("top_keywords_by_day", sql.TOP_KEYWORDS_BY_DAY),
    ("score_histogram", sql.SCORE_HISTOGRAM),
    ("lexicon_word_counts", sql.LEXICON_WORD_COUNTS),
    ("word_influence", sql.WORD_INFLUENCE),
    ("emoticon_lexicon_crosstab", sql.EMOTICON_LEXICON_CROSSTAB),
    ("rule_crosstab", sql.RULE_CROSSTAB),
    ("upsert_daily_counts", sql.UPSERTED_DAILY_COUNTS),
    ("train_and_classify", sql.TRAINED_HYBRID_LABELS),
    ("train_and_count", sql.TRAINED_AGREEMENT_COUNTS),
    ("unique_sentiment_counts", sql.UNIQUE_SENTIMENT_COUNTS),
    ("sentiment_by_language", sql.SENTIMENT_BY_LANGUAGE),
    ("author_sentiment_summary", sql.AUTHOR_SENTIMENT_SUMMARY),
    ("hourly_sentiment", sql.HOURLY_SENTIMENT),
]


def folders():
    names = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        names.append("odd")
    return names


@pytest.fixture(scope="module", params=folders())
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, folder, name, statement):
    got = rows(getattr(jobs, name)(spark, folder))
    expected = duck(folder).execute(statement).fetchall()
    assert_same_rows(got, expected)


JOIN_PLAN_CASES = [c for c in CASES if c[0] in {
    "lexicon_hits", "lexicon_score", "training_hits", "attach_word_freq", "bayes_scores", "classify_hybrid",
    "agreement_counts_by_model", "learn_word_freq", "sentiment_counts", "top_keywords", "lexicon_word_counts",
    "word_influence", "train_and_classify", "unique_sentiment_counts"}]


@pytest.mark.parametrize("name,statement", JOIN_PLAN_CASES, ids=[c[0] for c in JOIN_PLAN_CASES])
def test_join_plans_match_reference(spark, folder, name, statement, monkeypatch):
    """Word lists past the inline bound use join plans; force them with a bound of 0."""
    from moodlens.functions import constants
    monkeypatch.setattr(constants, "MAX_INLINE_ENTRIES", 0)
    got = rows(getattr(jobs, name)(spark, folder))
    expected = duck(folder).execute(statement).fetchall()
    assert_same_rows(got, expected)
