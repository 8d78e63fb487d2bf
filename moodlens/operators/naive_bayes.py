"""A Naive Bayes model over the whole vocabulary of emoticon-labelled tweets.

Unlike the scores in ``moodlens.operators.scoring``, every word of a training tweet counts, in
both classes, with one added to each count::

    P(w|c)   = (occurrences of w in class c + 1) / (all word occurrences in c + different words)
    log_odds = ln(N_pos / N_neg) + the sum of ln(P(w|pos) / P(w|neg)) over the tweet's words

Words are the tokens of the text, matched exactly. Tokens that hold one of the emoticons are left
out, since these gave the labels. Words that no training tweet has are skipped. Without positive or
without negative training tweets, log odds are NULL.

The model is a stored table with a row per word, which may hold far more words than a plan or a
driver should. Scoring therefore explodes the tweets into tokens and joins them to it; Spark
broadcasts the table where it is small. A tweet's tokens are summed where they were read, before
they are shuffled, in a way that does not depend on the order: equal tweets always get equal scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import BAYES_MARGIN, NEGATIVE, NEUTRAL, POSITIVE
from moodlens.functions.sums import from_units, in_units
from moodlens.functions.text import NEGATIVE_EMOTICONS, POSITIVE_EMOTICONS, emoticon_label, tokens
from moodlens.operators.scoring import lexicon_score
from moodlens.session import new_folder
from moodlens.sources.lexicon import Lexicon
from moodlens.sources.sinks import materialize


def words(text: str | Column) -> Column:
    """The tokens of a text that hold none of the emoticons."""
    def plain(token: Column) -> Column:
        keep = token != F.lit("")
        for emoticon in POSITIVE_EMOTICONS + NEGATIVE_EMOTICONS:
            keep = keep & ~token.contains(emoticon)
        return keep
    return F.filter(tokens(text), plain)


def training_rows(tweets: DataFrame, text_col: str = "text") -> DataFrame:
    """(label, words) of the tweets whose emoticons make them positive or negative."""
    return (tweets.select(text_col, emoticon_label(text_col).alias("label"))
            .where(F.col("label") != NEUTRAL).select("label", words(text_col).alias("words")))


def _class_counts(labelled: DataFrame, words: Column, pos: str, neg: str) -> DataFrame:
    """(word, pos, neg): how often each item of ``words`` occurs in either class."""
    return (labelled.select("label", F.explode(words).alias("word")).groupBy("word")
            .agg(F.count_if(F.col("label") == POSITIVE).alias(pos), F.count_if(F.col("label") == NEGATIVE).alias(neg)))


@dataclass(frozen=True)
class NaiveBayes:
    """A stored model: (word, n_pos, n_neg, weight) and the numbers of training tweets per class."""

    words: DataFrame
    pos_tweets: int
    neg_tweets: int

    @property
    def prior(self) -> Column:
        """ln(N_pos / N_neg), or NULL if either is 0."""
        if not self.pos_tweets or not self.neg_tweets:
            return F.lit(None).cast("double")
        return F.log(F.lit(self.pos_tweets / self.neg_tweets))


def learn(tweets: DataFrame, path: str, text_col: str = "text") -> NaiveBayes:
    """Learns from all labelled tweets in one scan and saves the model in the new folder ``path``."""
    # Each tweet also gives one null word, which counts the tweets of its class.
    counted = _class_counts(training_rows(tweets, text_col), F.concat(F.array(F.lit(None).cast("string")), "words"),
                            "n_pos", "n_neg")
    counts = materialize(counted, f"{path}/counts")
    vocabulary = counts.where("word IS NOT NULL")
    size = vocabulary.agg(F.count("*").alias("v"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_pos", "n_neg")]).first()

    def probability(column: str, total: int) -> Column:
        return (F.col(column) + 1) / F.lit(float(total + size.v))

    weights = vocabulary.withColumn("weight", F.log(probability("n_pos", size.n_pos) / probability("n_neg", size.n_neg)))
    weights.write.mode("errorifexists").parquet(f"{path}/words")
    return load(tweets.sparkSession, path)


def load(spark: SparkSession, path: str) -> NaiveBayes:
    """A model that ``learn`` saved."""
    tweets = spark.read.parquet(f"{path}/counts").where("word IS NULL").first()
    return NaiveBayes(spark.read.parquet(f"{path}/words"), tweets.n_pos if tweets else 0, tweets.n_neg if tweets else 0)


def _tokens_of_rows(tweets: DataFrame, keep: Sequence[str], text_col: str) -> DataFrame:
    """One row per word of each tweet, and one without a word for tweets that have none."""
    return (tweets.select(*keep, F.monotonically_increasing_id().alias("_row"), words(text_col).alias("_words"))
            .select("_row", *keep, F.explode_outer("_words").alias("word")))


def log_odds(tweets: DataFrame, model: NaiveBayes, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """(keep..., log_odds) of every row. Keep narrow columns only: each word carries them."""
    summed = (_tokens_of_rows(tweets, keep, text_col).join(model.words.select("word", "weight"), "word", "left")
              .groupBy("_row", *keep).agg(F.sum(in_units(F.col("weight"))).alias("_units")))
    return summed.select(*keep, (model.prior + from_units(F.coalesce("_units", F.lit(0)))).alias("log_odds"))


def agreed_label(score: Column, odds: Column) -> Column:
    """A side only where the lexicon score and the log odds both point to it."""
    return (F.when((score > 0) & (odds > BAYES_MARGIN), F.lit(POSITIVE))
            .when((score < 0) & (odds < -BAYES_MARGIN), F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL)))


def classify(tweets: DataFrame, lexicon: Lexicon, model: NaiveBayes, keep: Sequence[str],
             text_col: str = "text") -> DataFrame:
    """(keep..., score, log_odds, label) of every row, repeated rows and NULL texts included."""
    scored = lexicon_score(tweets.select(*keep, text_col), lexicon, text_col)
    return (log_odds(scored, model, [*keep, "score"], text_col)
            .withColumn("label", agreed_label(F.col("score"), F.col("log_odds"))))


def word_influence_by_tweet(tweets: DataFrame, model: NaiveBayes, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """(keep..., word, n, weight, influence_pct): what each training word adds to a tweet's log odds.

    ``weight`` counts all ``n`` occurrences; ``influence_pct`` is its share of the tweet's absolute
    weights. A tweet's words stay in one task, so a repeated row has percentages of its own.
    """
    counted = (_tokens_of_rows(tweets, keep, text_col).where("word IS NOT NULL").repartition("_row")
               .groupBy("_row", *keep, "word").agg(F.count("*").alias("n"))
               .join(model.words.select("word", F.col("weight").alias("_one")), "word")
               .withColumn("weight", F.col("n") * F.col("_one")))
    total = from_units(F.sum(in_units(F.abs("weight"))).over(Window.partitionBy("_row")))
    return counted.withColumn("influence_pct", F.try_divide(100 * F.abs("weight"), total)).select(
        *keep, "word", "n", "weight", "influence_pct")


def lexicon_candidates(tweets: DataFrame, lexicon: Lexicon, top: int = 100, text_col: str = "text") -> DataFrame:
    """(polarity, rank, word, pos_tweets, neg_tweets, z): unlisted words that lean to one side most clearly.

    ``z`` compares the shares of positive and of negative training tweets that hold the word, by a
    two-proportion test with pooled variance. Ties in ``z`` go by word.
    """
    # The null word counts all tweets of a class.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("words"))
    counts = materialize(_class_counts(training_rows(tweets, text_col), marked, "pos_tweets", "neg_tweets"),
                         new_folder(tweets.sparkSession, "word-tweets"))
    totals = counts.where("word IS NULL").first()
    n_pos, n_neg = (float(totals.pos_tweets), float(totals.neg_tweets)) if totals else (0.0, 0.0)
    if not n_pos or not n_neg:
        counts, n_pos, n_neg = counts.limit(0), 1.0, 1.0
    unlisted = counts.where("word IS NOT NULL").join(lexicon.entries.select("word"), "word", "left_anti")
    pooled = (F.col("pos_tweets") + F.col("neg_tweets")) / F.lit(n_pos + n_neg)
    spread = F.sqrt(pooled * (1 - pooled) * F.lit(1 / n_pos + 1 / n_neg))
    z = F.try_divide(F.col("pos_tweets") / F.lit(n_pos) - F.col("neg_tweets") / F.lit(n_neg), spread)
    scored = (unlisted.withColumn("z", z).where("z != 0")
              .withColumn("polarity", F.when(F.col("z") > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))))
    order = Window.partitionBy("polarity").orderBy(F.desc(F.abs("z")), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("polarity", "rank", "word", "pos_tweets", "neg_tweets", "z"))
