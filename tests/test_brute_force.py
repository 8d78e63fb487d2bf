"""Scores, labels, training and Bayes scores against a plain-Python version.

The texts are generated for the test from a seeded mix of list words, look-alike
words, emoticons, separators and other characters.
"""

import math
import random
from collections import Counter

import pytest

from moodlens.operators import scoring, training
from moodlens.sources.lexicon import load_lexicon

POSITIVE = ["good", "a+", "well-made", "Nice", "both"]
NEGATIVE = ["bad", "awful", "both", "cr\r"]
PIECES = POSITIVE + NEGATIVE + ["Good", "good!", "#bad", "goodbad", "x", "😀", "ｇｏｏｄ", ":)", ":-)", ":D",
                                 ":(", ":-(", ":d", ";)", "re:D", "tab\tgood", "line\nbad", "", "é"]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\n"]


def generated_texts(n=400, seed=7):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        k = rng.randint(0, 12)
        text = "".join(rng.choice(PIECES) + rng.choice(SEPARATORS) for _ in range(k))
        texts.append(None if rng.random() < 0.03 else text)
    return texts


def emoticon(text):
    if text is None:
        return "neutral"
    if any(e in text for e in (":)", ":-)", ":D")):
        return "positive"
    if any(e in text for e in (":(", ":-(")):
        return "negative"
    return "neutral"


def tokens(text):
    return [t for t in (text or "").split(" ") if t != ""]


@pytest.fixture(scope="module", params=["inline", "join"])
def lexicon(request, spark):
    lines = [("positive", w) for w in POSITIVE] + [("negative", w) for w in NEGATIVE]
    return load_lexicon(spark.createDataFrame(lines, "list_name STRING, line STRING"),
                        max_inline=50_000 if request.param == "inline" else 0)


@pytest.fixture(scope="module")
def tweets(spark):
    return spark.createDataFrame(list(enumerate(generated_texts())), "tweet_id BIGINT, text STRING")


def test_scores_match(tweets, lexicon):
    texts = dict(enumerate(generated_texts()))
    got = {r.tweet_id: (r.pos_hits, r.neg_hits, r.label) for r in scoring.classify_lexicon(tweets, lexicon).collect()}
    for i, text in texts.items():
        p = sum(t in POSITIVE for t in tokens(text))
        n = sum(t in NEGATIVE for t in tokens(text))
        label = "positive" if p > n else "negative" if p < n else "neutral"
        assert got[i] == (p, n, label), (i, text)


def test_training_and_bayes_match(tweets, lexicon):
    texts = generated_texts()
    classes = Counter(emoticon(t) for t in texts)
    freq = Counter()
    for text in texts:
        own = {"positive": POSITIVE, "negative": NEGATIVE}.get(emoticon(text), [])
        freq.update(t for t in tokens(text) if t in own)
    model = training.learn_model(tweets, lexicon)
    assert (model.n_pos, model.n_neg, model.n_total) == (classes["positive"], classes["negative"], len(texts))
    assert {r.word: r.freq for r in model.freq.collect()} == dict(freq)
    got = {r.tweet_id: (r.log_pos, r.log_neg) for r in scoring.bayes_scores(tweets, lexicon, model).collect()}
    for i, text in enumerate(texts):
        for k, (words, n_c) in enumerate(((POSITIVE, model.n_pos), (NEGATIVE, model.n_neg))):
            factors = [freq[t] for t in tokens(text) if t in words and t in freq]
            if n_c == 0 or any(f == 0 for f in factors):
                expected = float("-inf")
            else:
                expected = math.log(n_c / len(texts)) + sum(math.log(f / n_c) for f in factors)
            assert got[i][k] == pytest.approx(expected, rel=1e-12, abs=1e-12), (i, text)
