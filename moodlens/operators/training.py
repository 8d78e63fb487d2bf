"""Training: emoticon labels, class counts and priors, word frequencies.

Training data is labelled by emoticons: positive when the text contains
``:)``, ``:-)`` or ``:D`` anywhere (also inside a word such as ``re:D``),
else negative when it contains ``:(`` or ``:-(``, else neutral. The class
counts give the priors; the word frequencies count, per word, its occurrences
as a positive entry in positive tweets plus as a negative entry in negative
tweets. Each is an aggregation with partial (map-side) combining, and
``training_counts`` computes both in one scan; the frequency table is bounded
by the size of the lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodlens.functions.text import emoticon_label as emoticon_label_col
from moodlens.operators.scoring import BayesModel, classify_hybrid, hit_words, prepare_model
from moodlens.operators.tokens import training_hits
from moodlens.session import new_folder
from moodlens.sources import sinks
from moodlens.sources.lexicon import Lexicon


def emoticon_label(tweets: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``emoticon_label`` to every row."""
    return tweets.withColumn("emoticon_label", emoticon_label_col(text_col))


def emoticon_class_counts(tweets: DataFrame, text_col: str = "text") -> DataFrame:
    """(label, n): rows per emoticon label, for labels with at least one row."""
    return (tweets.select(emoticon_label_col(text_col).alias("label"))
            .groupBy("label").agg(F.count("*").alias("n")))


def class_priors(class_counts: DataFrame) -> DataFrame:
    """One row n_pos, n_neg, n_total, prior_pos, prior_neg from (label, n) counts.

    ``n_total`` includes neutral rows, so the priors need not sum to 1.
    """
    agg = class_counts.agg(
        F.coalesce(F.sum(F.when(F.col("label") == POSITIVE, F.col("n"))), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum(F.when(F.col("label") == NEGATIVE, F.col("n"))), F.lit(0)).cast("bigint").alias("n_neg"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"))
    return agg.select("n_pos", "n_neg", "n_total",
                      F.try_divide(F.col("n_pos").cast("double"), F.col("n_total")).alias("prior_pos"),
                      F.try_divide(F.col("n_neg").cast("double"), F.col("n_total")).alias("prior_neg"))


def learn_word_freq(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """(word, freq): training-hit occurrences per word, words with freq >= 1.

    A word on both lists gets one row summing both kinds of hits. With an
    inlined lexicon only the hit tokens of non-neutral rows are exploded.
    """
    if not lexicon.inline:
        return training_hits(tweets, lexicon, keys=(), text_col=text_col).groupBy("word").agg(
            F.count("*").alias("freq"))
    label = emoticon_label_col(text_col)
    hits = (tweets.select(text_col, label.alias("_emo"))
            .where(F.col("_emo") != F.lit(NEUTRAL))
            .select(F.explode(F.when(F.col("_emo") == POSITIVE, hit_words(lexicon, POSITIVE, text_col))
                              .otherwise(hit_words(lexicon, NEGATIVE, text_col))).alias("word")))
    return hits.groupBy("word").agg(F.count("*").alias("freq"))


def training_counts(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """(kind, key, n) from one scan: class counts and word frequencies together.

    Each row contributes ('class', its emoticon label) and, for a positive or
    negative row, ('word', w) for each token equal to an entry of its own
    list. One aggregation then gives both parts of the model, so training
    reads the corpus once.
    """
    label = emoticon_label_col(text_col)
    words = (F.when(label == POSITIVE, hit_words(lexicon, POSITIVE, text_col))
             .when(label == NEGATIVE, hit_words(lexicon, NEGATIVE, text_col))
             .otherwise(F.array().cast("array<string>")))
    items = F.concat(F.array(F.struct(F.lit("class").alias("kind"), label.alias("key"))),
                     F.transform(words, lambda w: F.struct(F.lit("word").alias("kind"), w.alias("key"))))
    return (tweets.select(F.explode(items).alias("item")).select("item.*")
            .groupBy("kind", "key").agg(F.count("*").alias("n")))


def learn_model(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text",
                freq_path: str | None = None, priors_path: str | None = None) -> BayesModel:
    """Learns priors and frequencies from ``tweets``; optionally saves both.

    With an inlined lexicon both come from one scan (``training_counts``),
    stored once as a small table. The class counts come back to the driver as
    one row; the frequency table is stored as parquet when ``freq_path`` is
    given, so scoring reads the saved model rather than recomputing training.
    """
    spark = tweets.sparkSession
    if lexicon.inline:
        counts_path = f"{freq_path}-counts" if freq_path else new_folder(spark, "training-counts")
        counts = sinks.materialize(training_counts(tweets, lexicon, text_col), counts_path)
        priors = class_priors(counts.where(F.col("kind") == "class").select(F.col("key").alias("label"), "n"))
        freq = counts.where(F.col("kind") == "word").select(F.col("key").alias("word"), F.col("n").alias("freq"))
    else:
        priors = class_priors(emoticon_class_counts(tweets, text_col))
        freq = learn_word_freq(tweets, lexicon, text_col)
    if priors_path:
        priors = sinks.materialize(priors, priors_path)
    row = priors.collect()[0]
    if freq_path:
        freq = sinks.materialize(freq, freq_path)
    return BayesModel(freq, int(row.n_pos), int(row.n_neg), int(row.n_total))


def train_and_classify(train: DataFrame, tweets: DataFrame, lexicon: Lexicon, text_col: str = "text",
                       model_path: str | None = None) -> DataFrame:
    """Learns a model from ``train`` and scores ``tweets`` with it under the hybrid rule.

    The model (class counts and frequencies) is saved under ``model_path``
    when given, otherwise in a fresh folder of the shared working folder.
    """
    base = model_path or new_folder(tweets.sparkSession, "learned-model")
    model = learn_model(train, lexicon, text_col, freq_path=f"{base}/word_freq", priors_path=f"{base}/priors")
    return classify_hybrid(tweets, lexicon, model, text_col, inline=prepare_model(model, lexicon))
