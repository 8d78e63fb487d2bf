"""Two-word phrases that belong together in positive and in negative tweets.

A pair is a token and the next token of its tweet. Whether its words meet more often than chance is
told by the G-test of a 2x2 table over all pairs of the label: starting with the first word or not,
against ending with the second or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import POLARITIES
from moodlens.functions.text import tokens
from moodlens.operators.scoring import sign_labels
from moodlens.session import new_folder
from moodlens.sources.lexicon import Lexicon
from moodlens.sources.sinks import materialize


def g_statistic(both: Column, row: Column, column: Column, total: Column) -> Column:
    """The G-test statistic of a 2x2 table from one cell, its row's and its column's sum, and the total."""
    def term(count: Column, across: Column, down: Column) -> Column:
        count, across, down = (c.cast("double") for c in (count, across, down))
        return F.when(count > 0, count * F.log(count * total.cast("double") / (across * down))).otherwise(0.0)
    return 2 * (term(both, row, column) + term(row - both, row, total - column)
                + term(column - both, total - row, column)
                + term(total - row - column + both, total - row, total - column))


def keyword_phrases(tweets: DataFrame, lexicon: Lexicon, top: int = 100, text_col: str = "text") -> DataFrame:
    """(label, rank, first_word, second_word, n, g): the clearest pairs with a list word of the label's side.

    A pair counts once per tweet that has it; repeated rows count again. Pairs rank by ``g``, rounded to
    three decimals, then by their words.
    """
    labelled = sign_labels(tweets.select(text_col), lexicon, text_col).where(F.col("label").isin(*POLARITIES))
    words = labelled.select("label", tokens(text_col).alias("_w")).where(F.size("_w") > 1)
    following = F.arrays_zip(F.slice("_w", F.lit(1), F.size("_w") - 1).alias("first_word"),
                             F.slice("_w", F.lit(2), F.size("_w") - 1).alias("second_word"))
    pairs = (words.select("label", F.inline(F.array_distinct(following)).alias("first_word", "second_word"))
             .groupBy("label", "first_word", "second_word").agg(F.count("*").alias("n")))
    pairs = materialize(pairs, new_folder(tweets.sparkSession, "word-pairs"))

    firsts = pairs.groupBy("label", "first_word").agg(F.sum("n").alias("_row"))
    seconds = pairs.groupBy("label", "second_word").agg(F.sum("n").alias("_column"))
    totals = pairs.groupBy("label").agg(F.sum("n").alias("_total"))
    entries = lexicon.entries.select(F.col("polarity").alias("label"), "word")
    # Few pairs hold a list word; only these need their words' totals.
    listed = [pairs.join(entries.withColumnRenamed("word", side), ["label", side], "left_semi").select(pairs.columns)
              for side in ("first_word", "second_word")]
    chosen = listed[0].union(listed[1]).distinct()
    n, row, column, total = (F.col(c) for c in ("n", "_row", "_column", "_total"))
    scored = (chosen.join(firsts, ["label", "first_word"]).join(seconds, ["label", "second_word"]).join(F.broadcast(totals), "label")
              .where(n.cast("double") * total > row.cast("double") * column)
              .withColumn("g", g_statistic(n, row, column, total)))
    order = Window.partitionBy("label").orderBy(F.desc(F.round("g", 3)), "first_word", "second_word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("label", "rank", "first_word", "second_word", "n", "g"))
