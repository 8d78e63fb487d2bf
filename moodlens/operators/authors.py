"""What authors think over time: sessions of tweets, and opinions before and after a day.

An author can hold any share of all tweets, so no author's tweets are gathered in one task. They are
sorted over all tasks by author and time; an author who fills many slices of that order is counted in each
slice, and a small table with a row per author and slice tells each slice what came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

SESSION_GAP_SECONDS = 30 * 60
NO_TWEETS = "none"


def author_sessions(tweets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each author from (user_id, tweet_id, created_at, label), one row per tweet.

    A tweet starts a session if the author's previous one is ``gap_seconds`` or more behind it, or if there is
    none. Returns user_id, session_start, session_end, n_tweets, positive, negative, first_label, last_label
    and label_changes, the tweets whose label differs from that of the tweet before them in the session.
    """
    spark, order = tweets.sparkSession, ["user_id", "created_at", "tweet_id"]
    ordered = tweets.select(*order, "label").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), new_folder(spark, "author-order"))
    rows = rows.withColumn("_slice", F.shiftright("_id", 33)).withColumn("_tweet", F.struct("created_at", "label"))

    slices = Window.partitionBy("user_id").orderBy("_slice")
    ends = (rows.groupBy("user_id", "_slice").agg(F.max_by("_tweet", "_id").alias("_end"))
            .select("user_id", "_slice", F.lag("_end").over(slices).alias("_before")))
    here = Window.partitionBy("user_id", "_slice").orderBy("_id")
    previous = F.coalesce(F.lag("_tweet").over(here), "_before")
    apart = F.unix_micros("created_at") - F.unix_micros("_previous.created_at") >= gap_seconds * 1_000_000
    # A session is named by its first tweet; in a slice that begins within a session, its first part has no name yet.
    named = (rows.join(ends, ["user_id", "_slice"]).withColumn("_previous", previous)
             .withColumn("_starts", F.col("_previous").isNull() | apart)
             .withColumn("_session", F.last(F.when(F.col("_starts"), F.col("_id")), ignorenulls=True).over(here)))
    changed = ~F.col("_starts") & (F.col("label") != F.col("_previous.label"))
    place = F.struct("_id", "created_at", "label")
    parts = materialize(named.groupBy("user_id", "_slice", "_session").agg(
        F.min(place).alias("_first"), F.max(place).alias("_last"), F.count("*").alias("n_tweets"),
        *[F.count_if(F.col("label") == label).alias(label) for label in (POSITIVE, NEGATIVE)],
        F.count_if(changed).alias("label_changes")), new_folder(spark, "session-parts"))

    latest = (parts.groupBy("user_id", "_slice").agg(F.max("_session").alias("_latest"))
              .select("user_id", "_slice", F.last("_latest", ignorenulls=True).over(
                  slices.rowsBetween(Window.unboundedPreceding, -1)).alias("_open")))
    continued = (parts.where("_session IS NULL").drop("_session").join(latest, ["user_id", "_slice"])
                 .withColumnRenamed("_open", "_session").select(parts.columns))
    sums = [F.sum(c).alias(c) for c in ("n_tweets", POSITIVE, NEGATIVE, "label_changes")]
    whole = (parts.where("_session IS NOT NULL").union(continued).groupBy("user_id", "_session")
             .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), *sums))
    return whole.select("user_id", F.col("_first.created_at").alias("session_start"), F.col("_last.created_at").alias("session_end"),
                        "n_tweets", POSITIVE, NEGATIVE, F.col("_first.label").alias("first_label"),
                        F.col("_last.label").alias("last_label"), "label_changes")


def opinion_changes(tweets: DataFrame, is_before: Column) -> DataFrame:
    """(opinion_before, opinion_after, authors) from (user_id, label), one row per tweet.

    An opinion is the label that an author gives more often, ``neutral`` at equal numbers and ``none``
    without tweets in that period.
    """
    def opinion(period: Column) -> Column:
        lead = (F.count_if(period & (F.col("label") == POSITIVE)) - F.count_if(period & (F.col("label") == NEGATIVE)))
        return (F.when(F.count_if(period) == 0, F.lit(NO_TWEETS)).when(lead > 0, F.lit(POSITIVE))
                .when(lead < 0, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL)))

    before = F.col("_before")
    return (tweets.withColumn("_before", is_before).groupBy("user_id")
            .agg(opinion(before).alias("opinion_before"), opinion(~before).alias("opinion_after"))
            .groupBy("opinion_before", "opinion_after").agg(F.count("*").alias("authors")))
