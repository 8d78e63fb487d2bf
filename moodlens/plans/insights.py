"""Jobs that learn from the stored tweets or follow their authors, regions and firms over time.

As in ``moodlens.plans.jobs``, each job takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators import authors, evaluation, market, naive_bayes, phrases, reports, shifts
from moodlens.operators.batches import day_range, pending_days
from moodlens.operators.scoring import sign_labels
from moodlens.plans import jobs
from moodlens.plans.jobs import KEYS
from moodlens.plans.warehouse import Warehouse
from moodlens.sources.sinks import materialize
from moodlens.sources.tables import MARKET_SHARES
from moodlens.sources.tweet_store import TweetStore

# The release that the captures surround: the day on which later tweets begin.
RELEASE_DAY = dt.date(2026, 3, 12)


def _before(column: str, day: dt.date) -> F.Column:
    """True before the UTC day begins, as a range that a parquet scan can prune on."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return F.col(column) < F.timestamp_seconds(F.lit(int(start.timestamp())))


# ---------------------------------------------------------------- learned words


def naive_bayes_sentiment(spark: SparkSession, folder: str, model_out: str | None = None) -> DataFrame:
    """Learns and saves a Naive Bayes model, and labels every tweet where it agrees with the lexicon score.

    ``naive_bayes.load`` reads the model from ``model_out`` again, to score later tweets.
    """
    wh = Warehouse(spark, folder)
    model = naive_bayes.learn(wh.tweets, model_out or wh.output("naive-bayes"))
    return naive_bayes.classify(wh.tweets, wh.lexicon, model, KEYS).select(*KEYS, "score", "log_odds", "label")


def tweet_word_influence(spark: SparkSession, folder: str) -> DataFrame:
    """For every tweet, which words make it positive or negative, and by what percentage."""
    wh = Warehouse(spark, folder)
    model = naive_bayes.learn(wh.tweets, wh.output("naive-bayes"))
    return naive_bayes.word_influence_by_tweet(wh.tweets, model, KEYS)


def lexicon_candidates(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """Words missing from the word lists that lean most clearly to positive or negative tweets."""
    wh = Warehouse(spark, folder)
    return naive_bayes.lexicon_candidates(wh.tweets, wh.lexicon, top)


def held_out_evaluation(spark: SparkSession, folder: str, first_test_day: dt.date = RELEASE_DAY) -> DataFrame:
    """How well each labelling rule, learned from earlier days, finds the emoticon labels of later days."""
    wh = Warehouse(spark, folder)
    return evaluation.held_out_evaluation(wh.tweets, wh.lexicon, _before("created_at", first_test_day), wh.output("held-out"))


# ---------------------------------------------------------------- stored tweets


def store_tweets_by_day(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merges every new capture day, in order, into a table of one row per tweet that is split by posting day.

    The table is kept in ``store``; ``TweetStore(spark, store).read(day)`` reads one posting day.
    Days that are in it already are skipped and not read.
    """
    wh = Warehouse(spark, folder)
    kept = TweetStore(spark, store or wh.output("tweet-store"))
    for day in pending_days(wh.tweets, "captured_at", map(dt.date.fromisoformat, kept.batches)):
        kept.merge(day.isoformat(), wh.tweets.where(day_range("captured_at", day)))
    stored = kept.read()
    if stored is None:
        return wh.tweets.withColumn("day", F.to_date("created_at")).limit(0)
    return stored.select(*wh.tweets.columns, "day")


# ---------------------------------------------------------------- authors


def _unique_labelled(wh: Warehouse) -> DataFrame:
    """(tweet_id, user_id, created_at, label): one row per tweet, from its latest capture."""
    # Labels come first, so that no text is shuffled.
    labelled = sign_labels(wh.tweets.select("tweet_id", "user_id", "created_at", "captured_at", "text"), wh.lexicon)
    return reports.latest_captures(labelled.drop("text")).drop("captured_at")


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's tweets split into sessions, with the change of sentiment within each."""
    return authors.author_sessions(_unique_labelled(Warehouse(spark, folder)))


def author_opinion_change(spark: SparkSession, folder: str, release: dt.date = RELEASE_DAY) -> DataFrame:
    """How many authors held each opinion before the release and each opinion after it."""
    return authors.opinion_changes(_unique_labelled(Warehouse(spark, folder)), _before("created_at", release))


# ---------------------------------------------------------------- words and times


def keyword_phrases(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The two-word phrases around opinion words that belong together most clearly, per side."""
    wh = Warehouse(spark, folder)
    return phrases.keyword_phrases(wh.tweets, wh.lexicon, top)


def lexicon_entry_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For every word-list entry, how many tweets would change their label without it."""
    wh = Warehouse(spark, folder)
    return reports.lexicon_entry_impact(wh.tweets.select("text"), wh.lexicon)


def sentiment_shift_points(spark: SparkSession, folder: str) -> DataFrame:
    """The hours at which sentiment shifts lastingly, over all tweets and per region."""
    wh = Warehouse(spark, folder)
    return shifts.sentiment_shift_points(sign_labels(wh.tweets.select("created_at", "region", "text"), wh.lexicon))


# ---------------------------------------------------------------- market shares


def market_share_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each firm's market share follows the sentiment gap, on the same day and up to three days later."""
    return market.share_correlation(Warehouse(spark, folder).table(MARKET_SHARES), jobs.sentiment_gap(spark, folder))


def market_share_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Every unreported market share predicted from the firm's history and the daily sentiment gap."""
    wh = Warehouse(spark, folder)
    # The forecast reads the few daily gaps several times.
    gaps = materialize(jobs.sentiment_gap(spark, folder), wh.output("daily-gaps"))
    return market.predict_shares(wh.table(MARKET_SHARES), gaps)
