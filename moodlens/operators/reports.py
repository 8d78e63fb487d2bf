"""Reports over labelled tweets: daily series, gaps, trends, regions, keywords.

All reports aggregate first and only then apply windows, so every window runs
over a small table (one row per day, or per label and word) no matter how
many tweets went in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodlens.functions.text import emoticon_label as emoticon_label_col
from moodlens.functions.text import utc_date
from moodlens.operators.counts import label_columns
from moodlens.operators.scoring import classify_lexicon, hit_words, own_polarity_hits, with_hits
from moodlens.operators.tokens import tokenize
from moodlens.sources.lexicon import Lexicon


def with_day(df: DataFrame, time_col: str = "created_at", name: str = "day") -> DataFrame:
    """Adds the UTC date of ``time_col``."""
    return df.withColumn(name, utc_date(time_col))


def daily_sentiment(classified: DataFrame, time_col: str = "created_at") -> DataFrame:
    """(day, neutral, negative, positive): labelled rows per UTC posting day."""
    return label_columns(with_day(classified, time_col), ["day"])


def gap_pct(positive: Column, negative: Column) -> Column:
    """100 * (positive - negative) / (positive + negative); NULL when both are 0."""
    return F.try_divide((positive - negative).cast("double") * F.lit(100.0), (positive + negative).cast("double"))


def leader(positive: Column, negative: Column) -> Column:
    return (F.when(positive > negative, F.lit(POSITIVE))
            .when(positive < negative, F.lit(NEGATIVE))
            .otherwise(F.lit("tie")))


def sentiment_gap(daily: DataFrame) -> DataFrame:
    """Adds gap_pct (signed) and abs_gap_pct (rounded half away from zero)."""
    gap = gap_pct(F.col(POSITIVE), F.col(NEGATIVE))
    return (daily.withColumn("gap_pct", gap)
            .withColumn("abs_gap_pct", F.round(F.abs(F.col("gap_pct")), 0).cast("bigint")))


def sentiment_trend(gap: DataFrame, order_col: str = "day") -> DataFrame:
    """Adds gap_change since the previous row in day order, and the leader.

    The window has no partition key on purpose: its input is one row per
    observed day, already aggregated.
    """
    w = Window.orderBy(order_col)
    return (gap.withColumn("gap_change", F.col("gap_pct") - F.lag("gap_pct").over(w))
            .withColumn("leader", leader(F.col(POSITIVE), F.col(NEGATIVE))))


def daily_sentiment_report(classified: DataFrame, time_col: str = "created_at") -> DataFrame:
    """The published daily table: counts, gap, its change and the leading side."""
    report = sentiment_trend(sentiment_gap(daily_sentiment(classified, time_col)))
    return report.select("day", NEUTRAL, NEGATIVE, POSITIVE, "gap_pct", "abs_gap_pct", "gap_change", "leader")


def region_gap(classified: DataFrame, region_col: str = "region") -> DataFrame:
    """Per region as stored (NULL is one group): counts, gap_pct and leader."""
    counts = label_columns(classified, [region_col])
    return counts.select(region_col, NEUTRAL, NEGATIVE, POSITIVE,
                         gap_pct(F.col(POSITIVE), F.col(NEGATIVE)).alias("gap_pct"),
                         leader(F.col(POSITIVE), F.col(NEGATIVE)).alias("leader"))


def score_histogram(scored: DataFrame) -> DataFrame:
    """(score, n): rows per lexicon score value."""
    return scored.groupBy("score").agg(F.count("*").alias("n"))


def keyword_hits(tweets: DataFrame, lexicon: Lexicon, group_cols: Sequence[str] = (),
                 text_col: str = "text") -> DataFrame:
    """(group..., label, word): one row per own-polarity entry occurrence.

    Positive-labelled rows yield their positive-entry tokens and negative rows
    their negative-entry tokens; neutral rows yield nothing.
    """
    if lexicon.inline:
        # Neutral rows explode to nothing; a filter on the label here would be
        # pushed below the projection and compute the hits twice.
        labelled = with_hits(tweets, lexicon, text_col)
        return labelled.select(*group_cols, "label", F.explode(own_polarity_hits("label")).alias("word"))
    labelled = classify_lexicon(tweets, lexicon, text_col).where(F.col("label") != F.lit(NEUTRAL))
    return (tokenize(labelled, [*group_cols, "label"], text_col)
            .join(lexicon.entries.withColumnRenamed("polarity", "label"), ["word", "label"])
            .select(*group_cols, "label", "word"))


def keyword_counts(tweets: DataFrame, lexicon: Lexicon, group_cols: Sequence[str] = (),
                   text_col: str = "text") -> DataFrame:
    """(group..., label, word, n): own-polarity entry occurrences per label."""
    hits = keyword_hits(tweets, lexicon, group_cols, text_col)
    return hits.groupBy(*group_cols, "label", "word").agg(F.count("*").alias("n"))


def rank_top(counts: DataFrame, partition_cols: Sequence[str], k: int, count_col: str = "n") -> DataFrame:
    """Keeps the k highest counts per partition, ranked 1.. by count then word."""
    w = Window.partitionBy(*partition_cols).orderBy(F.col(count_col).desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_keywords(tweets: DataFrame, lexicon: Lexicon, k: int = 10, text_col: str = "text") -> DataFrame:
    """(label, word, n, rank): the k most frequent own-polarity entries per label."""
    return rank_top(keyword_counts(tweets, lexicon, (), text_col), ["label"], k).select("label", "word", "n", "rank")


def top_keywords_by_day(tweets: DataFrame, lexicon: Lexicon, k: int = 5, time_col: str = "created_at",
                        text_col: str = "text") -> DataFrame:
    """(day, label, word, n, rank): the keyword report per UTC posting day."""
    counts = keyword_counts(with_day(tweets, time_col), lexicon, ["day"], text_col)
    return rank_top(counts, ["day", "label"], k).select("day", "label", "word", "n", "rank")


def lexicon_word_counts(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """(word, polarity, n, tweets): occurrences and rows containing each entry."""
    if not lexicon.inline:
        keyed = tweets.withColumn("_rowkey", F.monotonically_increasing_id())
        hits = tokenize(keyed, ["_rowkey"], text_col).join(lexicon.entries, "word")
        return hits.groupBy("word", "polarity").agg(F.count("*").alias("n"),
                                                    F.count_distinct("_rowkey").alias("tweets"))
    def occurrences(pol: str) -> Column:
        words = hit_words(lexicon, pol, text_col)

        def entry(w: Column) -> Column:
            return F.struct(w.alias("word"), F.lit(pol).alias("polarity"),
                            F.size(F.filter(words, lambda x: x == w)).cast("bigint").alias("occ"))
        return F.transform(F.array_distinct(words), entry)

    per_list = [occurrences(POSITIVE), occurrences(NEGATIVE)]
    rows = tweets.select(F.explode(F.concat(*per_list)).alias("h")).select("h.*")
    return rows.groupBy("word", "polarity").agg(F.sum("occ").cast("bigint").alias("n"),
                                                F.count("*").alias("tweets"))


def word_influence(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """(word, pos_tweets, neg_tweets, pos_share) over emoticon-labelled tweets.

    A word counts once per tweet that contains it; words are the distinct
    entries of either list, and neutral tweets are ignored.
    """
    labelled = (tweets.select(text_col, emoticon_label_col(text_col).alias("_emo"))
                .where(F.col("_emo") != F.lit(NEUTRAL)))
    if lexicon.inline:
        words = F.expr(f"array_distinct(filter(split(coalesce(`{text_col}`, ''), ' ', -1), "
                       f"t -> {lexicon.any_member_sql('t')}))")
        present = labelled.select("_emo", F.explode(words).alias("word"))
    else:
        keyed = labelled.withColumn("_rowkey", F.monotonically_increasing_id())
        present = (tokenize(keyed, ["_rowkey", "_emo"], text_col).select("_rowkey", "_emo", "word").distinct()
                   .join(lexicon.entries.select("word").distinct(), "word"))
    counts = present.groupBy("word").agg(F.count_if(F.col("_emo") == POSITIVE).alias("pos_tweets"),
                                         F.count_if(F.col("_emo") == NEGATIVE).alias("neg_tweets"))
    return counts.withColumn("pos_share", F.try_divide(F.col("pos_tweets").cast("double"),
                                                       F.col("pos_tweets") + F.col("neg_tweets")))


def latest_captures(tweets: DataFrame, id_col: str = "tweet_id", time_col: str = "captured_at") -> DataFrame:
    """One row per tweet id: its latest capture.

    Re-captures of a tweet repeat its values, so any capture would do; the
    latest one is picked so that the result is deterministic. This is a
    shuffle keyed by the tweet id, which repeats only a few times per id.
    """
    cols = [c for c in tweets.columns if c != id_col]
    latest = tweets.groupBy(id_col).agg(F.max_by(F.struct(*cols), F.col(time_col)).alias("_row"))
    return latest.select(id_col, "_row.*")


def capture_delays(tweets: DataFrame, hours_after_close: int = 24, accuracy: int = 10_000) -> DataFrame:
    """Per UTC posting day: rows, delay percentiles and rows captured past the cutoff.

    The delay is captured_at - created_at in seconds; percentiles are
    approximate (relative rank error about 1/accuracy), the maximum and the
    counts are exact.
    """
    delay = (F.unix_micros("captured_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    close = (F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)) + 1) * F.lit(86_400_000_000)
    late = F.unix_micros("captured_at") > close + F.lit(hours_after_close * 3_600_000_000)
    day = with_day(tweets.select("created_at", "captured_at")).withColumns({"delay": delay, "late": late})
    pct = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (day.groupBy("day")
            .agg(F.count("*").alias("n"), pct.alias("_p"), F.max("delay").alias("max_delay_s"),
                 F.count_if("late").alias("late_rows"))
            .select("day", "n", F.col("_p")[0].alias("p50_delay_s"), F.col("_p")[1].alias("p95_delay_s"),
                    F.col("_p")[2].alias("p99_delay_s"), "max_delay_s", "late_rows"))


def lexicon_entry_impact(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """(word, polarity, n_rows, n_changed, n_reversed) per list entry: what its removal would do to the labels.

    Only list words leave the tweets, and a tweet's words stay in one task, where they give its score. Entries
    that never occur have zeros. A word on both lists has two entries, each removed alone.
    """
    hits = (tokenize(tweets.withColumn("_row", F.monotonically_increasing_id()), ["_row"], text_col)
            .join(lexicon.join_side(), "word").repartition("_row").groupBy("_row", "word", "polarity").agg(F.count("*").alias("_n")))
    effect = F.when(F.col("polarity") == POSITIVE, F.col("_n")).otherwise(-F.col("_n"))
    scored = hits.withColumn("_effect", effect).withColumn("_score", F.sum("_effect").over(Window.partitionBy("_row")))
    before, after = F.signum("_score"), F.signum(F.col("_score") - F.col("_effect"))
    counts = scored.groupBy("word", "polarity").agg(F.count("*").alias("n_rows"), F.count_if(before != after).alias("n_changed"),
                                                    F.count_if(before * after < 0).alias("n_reversed"))
    return (lexicon.entries.join(counts, ["word", "polarity"], "left")
            .select("word", "polarity", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ("n_rows", "n_changed", "n_reversed")]))
