"""Token-level tables: tokens, lexicon hits, training hits and their frequencies.

Each output row is one token occurrence, so these are narrow explode-and-join
plans: the tweets are exploded on the map side and joined to the small word
tables by a broadcast hash join (when the size check passed), with no
shuffle of the tweets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import NEUTRAL
from moodlens.functions.text import emoticon_label, pieces
from moodlens.sources.lexicon import Lexicon

DEFAULT_KEYS = ("tweet_id", "captured_at")


def tokenize(tweets: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, text_col: str = "text") -> DataFrame:
    """One row per non-empty space-separated piece: keys..., pos, word.

    ``pos`` is the 0-based index among all pieces, counted before empty pieces
    are dropped. NULL and empty text give no rows.
    """
    return (tweets
            .select(*keys, F.posexplode(pieces(text_col)).alias("pos", "word"))
            .where(F.col("word") != F.lit("")))


def lexicon_hits(tweets: DataFrame, lexicon: Lexicon, keys: Sequence[str] = DEFAULT_KEYS,
                 text_col: str = "text") -> DataFrame:
    """One row per token occurrence and matching list: keys..., pos, word, polarity.

    Matching is exact string equality; a word on both lists gives two rows.
    """
    return (tokenize(tweets, keys, text_col)
            .join(lexicon.join_side(), "word")
            .select(*keys, "pos", "word", "polarity"))


def training_hits(tweets: DataFrame, lexicon: Lexicon, keys: Sequence[str] = DEFAULT_KEYS,
                  text_col: str = "text") -> DataFrame:
    """Lexicon hits whose polarity equals the tweet's emoticon label.

    Neutral tweets, usually the great majority, are filtered out before the
    text is split.
    """
    labelled = (tweets.select(*keys, text_col, emoticon_label(text_col).alias("polarity"))
                .where(F.col("polarity") != F.lit(NEUTRAL)))
    return (labelled
            .select(*keys, "polarity", F.posexplode(pieces(text_col)).alias("pos", "word"))
            .where(F.col("word") != F.lit(""))
            .join(lexicon.join_side(), ["word", "polarity"])
            .select(*keys, "pos", "word", "polarity"))


def attach_word_freq(hits: DataFrame, freq: DataFrame, broadcast_freq: bool = True) -> DataFrame:
    """Adds each hit's trained frequency, NULL when the model lacks the word.

    NULL and 0 differ: a NULL hit is skipped by the Bayes scores, a 0 makes
    its class impossible.
    """
    side = freq.select("word", "freq")
    return hits.join(F.broadcast(side) if broadcast_freq else side, "word", "left").select(*hits.columns, "freq")
