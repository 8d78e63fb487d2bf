"""Inputs that once lost or misplaced rows: changed file splits, shuffled tweets, odd line ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moodlens.operators import regions, scoring
from moodlens.operators.batches import CountStore
from moodlens.sources.lexicon import load_lexicon
from moodlens.sources.text_lines import read_text_lines, scan_text_lines
from moodlens.sources.word_freq import load_word_freq, rejected_word_freq_lines


def test_lines_survive_a_change_of_file_splits(spark, tmp_path):
    (tmp_path / "a+b.txt").write_text("".join(f"line {i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        lines = scan_text_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(("a+b.txt", i + 1, f"line {i}") for i in range(20_000))
    assert read_text_lines(spark, str(tmp_path)).count() == 20_000


def test_join_plan_scores_shuffled_tweets(spark):
    lines = spark.createDataFrame([("positive", "good"), ("negative", "bad")], "list_name string, line string")
    tweets = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 3 == 0, "good good").when(
        F.col("id") % 3 == 1, "bad").otherwise("x").alias("text")).union(spark.createDataFrame([(0, "good good")], "id bigint, text string"))
    scored = scoring.lexicon_score(tweets.distinct(), load_lexicon(lines, max_inline=1)).collect()
    assert {r.id: r.score for r in scored} == {i: (2, -1, 0)[i % 3] for i in range(3000)}


def test_counts_followed_by_line_ends_are_rejected(spark):
    rows = [(1, 1, "a 5\r"), (1, 2, "b 5\u0085"), (1, 3, "c 5 "), (1, 4, "d 7")]
    lines = spark.createDataFrame(rows, "model_id bigint, line_no int, line string")
    assert [tuple(r) for r in load_word_freq(lines).collect()] == [(1, "d", 7)]
    assert rejected_word_freq_lines(lines).count() == 3


def test_spellings_of_one_region_count_a_tweet_once(spark):
    slots = spark.createDataFrame([(0, "North Hill"), (1, "north  hill")], "slot int, region string")
    tweets = spark.createDataFrame([("NORTH HILL", "positive")], "region string, label string")
    assert [tuple(r) for r in regions.origin_region_counts(tweets, slots).collect()] == [("North Hill", "positive", 1)]


def test_an_older_batch_leaves_the_last_batch(spark, tmp_path):
    counts = spark.createDataFrame([("positive", 2)], "label string, n bigint")
    for day in (9, 4):
        CountStore(spark, str(tmp_path), ["label"]).apply(dt.date(2026, 3, day), counts)
    assert [tuple(r) for r in CountStore(spark, str(tmp_path), ["label"]).table().collect()] == [
        ("positive", 4, dt.date(2026, 3, 9))]
