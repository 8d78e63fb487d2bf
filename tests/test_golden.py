"""Twelve short tweets with exact expected values, trained and scored on themselves.

The texts are made up for the test. Each case is checked twice: with the word
lists inlined into the plan and with the join plan used for large lists.
"""

import math

import pytest
from pyspark.sql import functions as F

from moodlens.operators import reports, scoring, training
from moodlens.operators.counts import count_by
from moodlens.operators.tokens import lexicon_hits, tokenize, training_hits
from moodlens.sources.lexicon import load_lexicon

POSITIVE_WORDS = ["good", "love", "a+", "zippy", "envious"]
NEGATIVE_WORDS = ["bad", "expensive", "awful", "envious"]

# id, text, emoticon label, score, label, Bayes pos, Bayes neg, agreement label
CASES = [
    (1, "love it good good :)", "positive", 3, "positive", 1 / 48, 1 / 6, "neutral"),
    (2, "bad and expensive :(", "negative", -2, "negative", 1 / 3, 1 / 24, "neutral"),
    (3, "good but bad", "neutral", 0, "neutral", 1 / 6, 1 / 12, "neutral"),
    (4, "Good good! #good :-)", "positive", 0, "neutral", 1 / 3, 1 / 6, "neutral"),
    (5, "bad :( :)", "positive", -1, "negative", 1 / 3, 1 / 12, "neutral"),
    (6, "envious :-(", "negative", 0, "neutral", 1 / 6, 1 / 6, "neutral"),
    (7, "envious a+ re:Day", "positive", 1, "positive", 1 / 24, 1 / 6, "neutral"),
    (8, "", "neutral", 0, "neutral", 1 / 3, 1 / 6, "neutral"),
    (9, "good  bad  bad ", "neutral", -1, "negative", 1 / 6, 1 / 24, "neutral"),
    (10, "good\tlove :d", "neutral", 0, "neutral", 1 / 3, 1 / 6, "neutral"),
    (11, "zippy", "neutral", 1, "positive", 1 / 3, 1 / 6, "positive"),
    (12, "love a+ awful awful awful", "neutral", -1, "negative", 1 / 48, 1 / 6, "negative"),
]


@pytest.fixture(scope="module")
def tweets(spark):
    return spark.createDataFrame([(c[0], c[1]) for c in CASES], "tweet_id BIGINT, text STRING")


@pytest.fixture(scope="module", params=["inline", "join"])
def lexicon(request, spark):
    lines = [("positive", w) for w in POSITIVE_WORDS] + [("negative", w) for w in NEGATIVE_WORDS]
    df = spark.createDataFrame(lines, "list_name STRING, line STRING")
    return load_lexicon(df, max_inline=50_000 if request.param == "inline" else 0)


def by_id(df, *cols):
    return {r.tweet_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_emoticon_labels(tweets):
    got = by_id(training.emoticon_label(tweets), "emoticon_label")
    assert got == {c[0]: (c[2],) for c in CASES}


def test_scores_and_labels(tweets, lexicon):
    got = by_id(scoring.classify_lexicon(tweets, lexicon), "score", "label")
    assert got == {c[0]: (c[3], c[4]) for c in CASES}


def test_class_counts_and_frequencies(tweets, lexicon):
    counts = {r.label: r.n for r in training.emoticon_class_counts(tweets).collect()}
    assert counts == {"positive": 4, "negative": 2, "neutral": 6}
    freq = {r.word: r.freq for r in training.learn_word_freq(tweets, lexicon).collect()}
    assert freq == {"good": 2, "envious": 2, "love": 1, "a+": 1, "bad": 1, "expensive": 1}
    assert training_hits(tweets, lexicon, keys=["tweet_id"]).count() == sum(freq.values())


def test_bayes_scores_and_rules(tweets, lexicon):
    model = training.learn_model(tweets, lexicon)
    assert (model.n_pos, model.n_neg, model.n_total) == (4, 2, 12)
    hybrid = by_id(scoring.classify_hybrid(tweets, lexicon, model), "log_pos", "log_neg", "label")
    for case in CASES:
        log_pos, log_neg, label = hybrid[case[0]]
        assert math.exp(log_pos) == pytest.approx(case[5], rel=1e-12)
        assert math.exp(log_neg) == pytest.approx(case[6], rel=1e-12)
        assert label == case[4]
    agreement = by_id(scoring.classify_agreement(tweets, lexicon, model), "label")
    assert agreement == {c[0]: (c[7],) for c in CASES}


def test_sentiment_counts(tweets, lexicon):
    counts = {r.label: r.n for r in count_by(scoring.sign_labels(tweets, lexicon), ["label"]).collect()}
    assert counts == {"positive": 3, "negative": 4, "neutral": 5}


def test_zero_and_missing_frequencies(spark, lexicon):
    tweets = spark.createDataFrame([(1, "good zippy"), (2, "bad bad")], "tweet_id BIGINT, text STRING")
    freq = spark.createDataFrame([("good", 0), ("bad", 3)], "word STRING, freq BIGINT")
    model = scoring.BayesModel(freq, n_pos=10, n_neg=5, n_total=100)
    got = by_id(scoring.bayes_scores(tweets, lexicon, model), "log_pos", "log_neg")
    assert got[1][0] == float("-inf")
    assert got[1][1] == pytest.approx(math.log(0.05))
    assert got[2][1] == pytest.approx(math.log(0.05) + 2 * math.log(3 / 5))
    hybrid = by_id(scoring.classify_hybrid(tweets, lexicon, model), "bayes_agrees")
    assert hybrid[1] == (False,)


def test_many_factors_do_not_underflow(spark, lexicon):
    tweets = spark.createDataFrame([(1, " ".join(["good"] * 100))], "tweet_id BIGINT, text STRING")
    freq = spark.createDataFrame([("good", 1)], "word STRING, freq BIGINT")
    model = scoring.BayesModel(freq, n_pos=43_957, n_neg=16_853, n_total=11_912_679)
    log_pos = scoring.bayes_scores(tweets, lexicon, model).first().log_pos
    assert math.isfinite(log_pos)
    assert log_pos == pytest.approx(math.log(43_957 / 11_912_679) + 100 * math.log(1 / 43_957))


def test_class_without_training_tweets(spark, lexicon):
    tweets = spark.createDataFrame([(1, "bad")], "tweet_id BIGINT, text STRING")
    freq = spark.createDataFrame([("bad", 3)], "word STRING, freq BIGINT")
    model = scoring.BayesModel(freq, n_pos=10, n_neg=0, n_total=100)
    row = scoring.classify_hybrid(tweets, lexicon, model).first()
    assert row.log_neg == float("-inf") and row.bayes_agrees is False


def test_null_text_is_neutral(spark, lexicon):
    tweets = spark.createDataFrame([(1, None)], "tweet_id BIGINT, text STRING")
    row = scoring.classify_lexicon(tweets, lexicon).first()
    assert (row.score, row.label) == (0, "neutral")
    assert tokenize(tweets, ["tweet_id"]).count() == 0


def test_tokens_keep_positions_and_join_back(spark):
    text = "  a  b c "
    tweets = spark.createDataFrame([(1, text)], "tweet_id BIGINT, text STRING")
    got = [(r.pos, r.word) for r in tokenize(tweets, ["tweet_id"]).orderBy("pos").collect()]
    assert got == [(2, "a"), (4, "b"), (5, "c")]
    pieces = [""] * len(text.split(" "))
    for pos, word in got:
        pieces[pos] = word
    assert " ".join(pieces) == text


def test_word_on_both_lists_hits_twice(tweets, lexicon):
    hits = lexicon_hits(tweets.where(F.col("tweet_id") == 6), lexicon, keys=["tweet_id"])
    assert sorted((r.word, r.polarity) for r in hits.collect()) == [("envious", "negative"),
                                                                      ("envious", "positive")]


def test_top_keywords_rank_ties_by_word(tweets, lexicon):
    top = {(r.label, r.rank): (r.word, r.n) for r in reports.top_keywords(tweets, lexicon, k=10).collect()}
    assert top[("positive", 1)] == ("good", 2)
    assert top[("positive", 2)] == ("a+", 1)
    assert [top[("negative", i)] for i in (1, 2, 3)] == [("bad", 4), ("awful", 3), ("expensive", 1)]


def test_counts_under_each_rule_and_cross_corpus_training(spark, tweets, lexicon):
    from moodlens.operators.counts import sentiment_counts
    model = training.learn_model(tweets, lexicon)
    got = {rule: {r.label: r.n for r in sentiment_counts(tweets, lexicon, rule, model).collect()}
           for rule in scoring.RULES}
    assert got["lexicon"] == got["hybrid"] == {"positive": 3, "negative": 4, "neutral": 5}
    assert got["agreement"] == {"positive": 1, "negative": 1, "neutral": 10}
    scored = training.train_and_classify(tweets, tweets.where("tweet_id IN (11, 12)"), lexicon)
    assert {r.tweet_id: r.bayes_agrees for r in scored.collect()} == {11: True, 12: True}


def test_saved_frequency_files_load_back(spark, tweets, lexicon, tmp_path):
    from moodlens.sources.sinks import write_key_count_lines
    from moodlens.sources.word_freq import read_word_freq_files
    freq = training.learn_word_freq(tweets, lexicon)
    path = str(tmp_path / f"freq-{id(lexicon)}")
    write_key_count_lines(freq, ["word"], path, count_col="freq")
    assert sorted(map(tuple, read_word_freq_files(spark, path).collect())) == sorted(map(tuple, freq.collect()))
