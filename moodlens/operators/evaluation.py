"""How well the labelling rules find the emoticon labels of tweets they have not learned from.

Training and test tweets are parted by posting time, since copies and re-captures of one tweet
would otherwise stand on both sides and flatter the rules that learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import NEUTRAL, POLARITIES
from moodlens.functions.text import emoticon_label
from moodlens.operators import naive_bayes
from moodlens.operators.scoring import agreement_label, classify_hybrid, prepare_model
from moodlens.operators.training import learn_model
from moodlens.sources.lexicon import Lexicon

RULES = ("lexicon", "agreement", "naive_bayes")


def held_out_evaluation(tweets: DataFrame, lexicon: Lexicon, is_training: Column, path: str) -> DataFrame:
    """(rule, label, n_actual, n_predicted, n_correct, precision, recall, f1), always six rows.

    Rows where ``is_training`` holds teach the agreement rule and the Naive Bayes model, which are
    saved under the new folder ``path``. All others with a positive or negative emoticon label are
    the test. Repeated rows count again.
    """
    train = tweets.where(is_training).select("text")
    test = tweets.where(~is_training).select("text", emoticon_label("text").alias("truth")).where(F.col("truth") != NEUTRAL)
    model = learn_model(train, lexicon, freq_path=f"{path}/word_freq", priors_path=f"{path}/priors")
    hybrid = classify_hybrid(test, lexicon, model, inline=prepare_model(model, lexicon))
    bayes = naive_bayes.learn(train, f"{path}/naive_bayes")
    keep = ["truth", "score", "label", "bayes_agrees"]
    labelled = naive_bayes.log_odds(hybrid.select(*keep, "text"), bayes, keep).select(
        "truth", F.col("label").alias("lexicon"), agreement_label(F.col("label"), F.col("bayes_agrees")).alias("agreement"),
        naive_bayes.agreed_label(F.col("score"), F.col("log_odds")).alias("naive_bayes"))

    # One global aggregate has a row even without test tweets.
    pairs = [(rule, label) for rule in RULES for label in POLARITIES]
    counts = labelled.agg(
        *[F.count_if(F.col("truth") == label).alias(f"actual_{label}") for label in POLARITIES],
        *[F.count_if(F.col(rule) == label).alias(f"predicted_{rule}_{label}") for rule, label in pairs],
        *[F.count_if((F.col(rule) == label) & (F.col("truth") == label)).alias(f"correct_{rule}_{label}") for rule, label in pairs])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(label).alias("label"), F.col(f"actual_{label}").alias("n_actual"),
                              F.col(f"predicted_{rule}_{label}").alias("n_predicted"),
                              F.col(f"correct_{rule}_{label}").alias("n_correct")) for rule, label in pairs])
    return counts.select(F.inline(rows)).withColumns({
        "precision": F.try_divide(F.col("n_correct").cast("double"), F.col("n_predicted")),
        "recall": F.try_divide(F.col("n_correct").cast("double"), F.col("n_actual")),
        "f1": F.try_divide(2.0 * F.col("n_correct"), F.col("n_actual") + F.col("n_predicted"))})
