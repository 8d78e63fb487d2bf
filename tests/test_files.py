"""Text file formats: capture folders, frequency files and count lines."""

import math
import os
import time

import pytest
from pyspark.errors import AnalysisException

from moodlens.operators.scoring import BayesModel, bayes_scores, lexicon_score
from moodlens.sources.lexicon import load_lexicon, load_lexicon_files
from moodlens.sources.sinks import materialize, read_lines, write_key_count_lines
from moodlens.sources.text_lines import scan_text_lines
from moodlens.sources.word_freq import load_word_freq, rejected_word_freq_lines, word_freq_from_text_lines


def write(root, name, data: bytes):
    path = os.path.join(root, *name.split("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_scan_text_lines_rules(spark, tmp_path):
    root = str(tmp_path / "capture")
    write(root, "day/a.txt", "\ufeffa\r\n\nb\rc \nd".encode("utf-8"))
    write(root, "day/empty.txt", b"")
    write(root, "day/one-blank.txt", b"\n")
    write(root, "day/final.txt", b"x\r\n")
    write(root, "day/_h", b"hidden\n")
    write(root, "day/.h", b"hidden\n")
    write(root, "_temporary/attempt/part.txt", b"hidden\n")
    got = sorted(tuple(r) for r in scan_text_lines(spark, root).collect())
    assert got == [("day/a.txt", 1, "a"), ("day/a.txt", 2, ""), ("day/a.txt", 3, "b"),
                   ("day/a.txt", 4, "c "), ("day/a.txt", 5, "d"),
                   ("day/final.txt", 1, "x"), ("day/one-blank.txt", 1, "")]


def test_word_freq_line_formats(spark):
    lines = spark.createDataFrame(
        [(1, 1, "good 5"), (1, 2, "nice 5 extra"), (1, 3, "fine\t5"), (1, 4, "ok \t5"), (1, 5, "bare"),
         (1, 6, "bare2 "), (1, 7, ""), (1, 8, "   "), (1, 9, "dup 5"), (1, 10, "dup 2"),
         (1, 11, "bad x"), (1, 12, "neg -4"), (1, 13, "frac 2.5"), (1, 14, "mixed 12a"),
         (1, 15, "Good 7"), (2, 1, "good 9")],
        "model_id BIGINT, line_no INT, line STRING")
    got = {(r.model_id, r.word): r.freq for r in load_word_freq(lines).collect()}
    assert got == {(1, "good"): 5, (1, "nice"): 5, (1, "fine"): 5, (1, "ok"): 5, (1, "bare"): 0,
                   (1, "bare2"): 0, (1, "dup"): 2, (1, "Good"): 7, (2, "good"): 9}
    rejected = sorted(r.line_no for r in rejected_word_freq_lines(lines).collect())
    assert rejected == [11, 12, 13, 14]


def test_rejected_repeat_does_not_override(spark):
    lines = spark.createDataFrame([(1, 1, "w 3"), (1, 2, "w x")], "model_id BIGINT, line_no INT, line STRING")
    assert [(r.word, r.freq) for r in load_word_freq(lines).collect()] == [("w", 3)]


def test_count_lines_round_trip(spark, tmp_path):
    freq = spark.createDataFrame([("good", 5), ("a+", 1), ("zero-x", 12)], "word STRING, freq BIGINT")
    path = str(tmp_path / "freq")
    write_key_count_lines(freq, ["word"], path, count_col="freq")
    assert sorted(r.line for r in read_lines(spark, path).collect()) == ["a+\t1", "good\t5", "zero-x\t12"]
    back = {r.word: r.freq for r in word_freq_from_text_lines(scan_text_lines(spark, path)).collect()}
    assert back == {"good": 5, "a+": 1, "zero-x": 12}
    with pytest.raises(AnalysisException):
        write_key_count_lines(freq, ["word"], path, count_col="freq")


def test_composite_keys_and_null(spark, tmp_path):
    counts = spark.createDataFrame([("New Place", "positive", 3), (None, "neutral", 2)],
                                   "region STRING, label STRING, n BIGINT")
    path = str(tmp_path / "regions")
    write_key_count_lines(counts, ["region", "label"], path)
    assert sorted(r.line for r in read_lines(spark, path).collect()) == ["New Place-positive\t3",
                                                                       "\\N-neutral\t2"]


def test_lexicon_entries_kept_exactly(spark):
    lines = spark.createDataFrame(
        [("positive", "good"), ("positive", "good"), ("positive", "good "), ("positive", "Good"),
         ("positive", "good\r"), ("positive", ""), ("positive", " \t"), ("negative", ";; comment"),
         ("negative", "good")], "list_name STRING, line STRING")
    lex = load_lexicon(lines)
    assert sorted(tuple(r) for r in lex.entries.collect()) == sorted(
        [("good", "positive"), ("good ", "positive"), ("Good", "positive"), ("good\r", "positive"),
         (";; comment", "negative"), ("good", "negative")])
    assert "good\r" in lex.positive


def test_missing_list_fails(spark, tmp_path):
    only_pos = spark.createDataFrame([("positive", "good")], "list_name STRING, line STRING")
    with pytest.raises(ValueError):
        load_lexicon(only_pos)
    pos = tmp_path / "pos.txt"
    pos.write_text("good\n")
    with pytest.raises(AnalysisException):
        load_lexicon_files(spark, str(pos), str(tmp_path / "missing.txt"))


@pytest.mark.parametrize("raw_literals", ["false", "true"])
def test_odd_literals_survive_inlining(spark, raw_literals):
    words = ["it's", "back\\slash", "tab\tin", "cr\r", "quote\"", "emoji😀", "ｆｕｌｌ", "a+", "%_", "sep\u0001x"]
    key = "spark.sql.parser.escapedStringLiterals"
    old = spark.conf.get(key)
    spark.conf.set(key, raw_literals)
    try:
        check_inlined_words(spark, words)
    finally:
        spark.conf.set(key, old)


def check_inlined_words(spark, words):
    lines = spark.createDataFrame([("positive", w) for w in words] + [("negative", "bad")],
                                  "list_name STRING, line STRING")
    lex = load_lexicon(lines)
    assert lex.inline
    tweets = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "tweet_id BIGINT, text STRING")
    scores = [r.pos_hits for r in lexicon_score(tweets, lex).collect()]
    assert scores == [1] * len(words)
    freq = spark.createDataFrame([(w, 2) for w in words], "word STRING, freq BIGINT")
    model = BayesModel(freq, n_pos=4, n_neg=1, n_total=10)
    logs = [r.log_pos for r in bayes_scores(tweets, lex, model).orderBy("tweet_id").collect()]
    assert logs == pytest.approx([math.log(4 / 10) + math.log(2 / 4)] * len(words), rel=1e-12)


def test_line_numbers_across_many_splits(spark, tmp_path):
    root = str(tmp_path / "split")
    body = "".join(f"line {i}\r\n" if i % 3 else f"line {i}\n" for i in range(500))
    write(root, "big.txt", ("﻿" + body).encode("utf-8"))
    write(root, "small.txt", b"one\ntwo")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = sorted((r.file_name, r.line_no, r.line) for r in scan_text_lines(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = sorted([("big.txt", i + 1, f"line {i}") for i in range(500)]
                      + [("small.txt", 1, "one"), ("small.txt", 2, "two")])
    assert got == expected


def test_lines_of_file_bodies(spark):
    from moodlens.sources.text_lines import lines_of_files
    files = spark.createDataFrame([("a", "﻿x\r\ny\rz\n"), ("b", ""), ("c", "\n")], "file_name STRING, body STRING")
    got = sorted(tuple(r) for r in lines_of_files(files).collect())
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("c", 1, "")]


def test_published_counts_refuse_an_existing_folder(spark, tiny_dir, tmp_path):
    from moodlens.plans import jobs
    out = str(tmp_path / "counts")
    counts = {r.label: r.n for r in jobs.sentiment_counts(spark, tiny_dir, out=out).collect()}
    lines = sorted(r.line for r in read_lines(spark, out).collect())
    assert lines == sorted(f"{label}\t{n}" for label, n in counts.items())
    with pytest.raises(AnalysisException):
        jobs.sentiment_counts(spark, tiny_dir, out=out)


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> int:
        files = disk.getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()) if "shuffle_" in files.apply(i).getName())

    before = shuffled()
    assert materialize(spark.range(500_000).repartition(3, "id"), f"{tmp_path}/table").count() == 500_000
    # Files are removed in the background.
    for _ in range(50):
        if shuffled() < before + 100_000:
            break
        time.sleep(0.2)
    assert shuffled() < before + 100_000
