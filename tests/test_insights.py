"""The learning and follow-up jobs against their brute-force SQL, on the tiny and odd tables."""

import os

import pytest

from moodlens.operators import naive_bayes
from moodlens.plans import insights
from moodlens.plans import insights_sql as sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows
from tests.test_reference_sql import folders

CASES = [
    ("naive_bayes_sentiment", sql.NAIVE_BAYES_LABELS),
    ("tweet_word_influence", sql.TWEET_WORD_INFLUENCE),
    ("lexicon_candidates", sql.LEXICON_CANDIDATES),
    ("held_out_evaluation", sql.HELD_OUT_EVALUATION),
    ("store_tweets_by_day", sql.STORED_TWEETS),
    ("author_sessions", sql.AUTHOR_SESSIONS),
    ("author_opinion_change", sql.AUTHOR_OPINION_CHANGE),
    ("keyword_phrases", sql.KEYWORD_PHRASES),
    ("lexicon_entry_impact", sql.LEXICON_ENTRY_IMPACT),
    ("market_share_correlation", sql.MARKET_SHARE_CORRELATION),
]


@pytest.fixture(scope="module", params=folders())
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, folder, name, statement):
    got = rows(getattr(insights, name)(spark, folder))
    assert_same_rows(got, duck(folder).execute(statement).fetchall(), tol=1e-8)


# ---------------------------------------------------------------- Naive Bayes


TWEETS = "tweet_id bigint, text string"


def test_a_saved_model_scores_later_tweets(spark, tmp_path):
    train = spark.createDataFrame([(1, "fine day :)"), (2, "bad day :("), (3, "fine :D"), (4, "no mark")], TWEETS)
    naive_bayes.learn(train, f"{tmp_path}/model")
    model = naive_bayes.load(spark, f"{tmp_path}/model")
    later = spark.createDataFrame([(5, "fine"), (6, "bad bad"), (7, None), (8, "unknown"), (8, "unknown")], TWEETS)
    odds = [r.log_odds for r in naive_bayes.log_odds(later, model, ["tweet_id"]).orderBy("tweet_id").collect()]
    assert odds[0] > odds[2] > odds[1] and odds[2] == odds[3] == odds[4]


def test_equal_tweets_get_equal_scores(spark, tiny_dir):
    model_tweets = spark.read.parquet(f"{tiny_dir}/tweets_raw.parquet")
    from moodlens.session import new_folder
    model = naive_bayes.learn(model_tweets, new_folder(spark, "model"))
    copies = model_tweets.unionByName(model_tweets).repartition(13).select("text")
    scores = {}
    for r in naive_bayes.log_odds(copies, model, ["text"]).collect():
        assert scores.setdefault(r.text, r.log_odds) == r.log_odds


@pytest.mark.parametrize("texts", [[], ["no marks"], ["only good :)"]])
def test_without_both_classes_there_are_no_log_odds(spark, tmp_path, texts):
    tweets = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], TWEETS)
    model = naive_bayes.learn(tweets, f"{tmp_path}/model")
    assert [r.log_odds for r in naive_bayes.log_odds(tweets, model, ["tweet_id"]).collect()] == [None] * len(texts)
