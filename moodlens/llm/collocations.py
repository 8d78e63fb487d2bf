"""Phrases whose words belong together, per language.

A text's pieces end at ``. , ; : ! ?`` and line breaks; words are what spaces and tabs part, with A to Z
in lower case. Only the longest windows are counted: each word leads one window of itself and
the next three words, padded where the piece ends. A ROLLUP then drops the last words one by one
and sums, which gives the count of every shorter phrase, since a phrase occurs as often as
windows begin with it. No text is exploded once per phrase length.

Two steps keep the windows small without changing a result. Words become numbers, the most
frequent ones the smallest. And a window is padded from the first word on that occurs too rarely
for any phrase with it to qualify.

A phrase of l words occurring ``a`` times is cut after each of its words; with the counts ``l`` and
``r`` of the parts its score is ``floor(2000000 * a / (l + r))``, and the lowest one counts. A phrase
goes if a longer one contains it and occurs at least 0.8 times as often.

Null texts count as empty, a null language as ``und``. Repeated rows count each time. Ties go to
the smaller cut, then to the phrase that comes first by its bytes. Very long texts are read whole.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.words import slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

LONGEST = 4
MIN_COUNT = 30
# The most frequent words, up to this many, have small numbers; every task holds the list (some 40 MB at most).
MAX_NUMBERED = 2_000_000
# Bytes of text whose equal windows are counted together before they leave a task.
WINDOW_BYTES = 8 << 20
UNDETERMINED = "und"
WORD_COLUMNS = [f"w{i + 1}" for i in range(LONGEST)]
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
# Words whose number is a hash have this bit.
HASHED = -(1 << 63)

_kind = np.zeros(256, np.uint8)
_kind[list(BLANKS)] = 1
_kind[list(BREAKS)] = 2


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts in order, each word's text, and a number that grows with each piece."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends -= ends[0]
    kind = _kind[data]
    # Every separator is one byte, so words can be cut out of UTF-8 as it is.
    in_word = np.concatenate([[False], kind == 0, [False]])
    new_text = np.zeros(len(data) + 1, bool)
    new_text[ends] = True
    starts = np.flatnonzero(in_word[1:] & (new_text | ~in_word[:-1]))
    stops = np.flatnonzero(in_word[:-1] & (new_text | ~in_word[1:]))
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0]))
    owner = np.searchsorted(ends, starts, side="right") - 1
    return words, owner, np.cumsum(kind == 2, dtype=np.int64)[starts] + owner


def keyed_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct ``language<line break>word`` of a batch, their index at each word, and the words' pieces."""
    words, owner, pieces = words_of(batch.column("text"))
    words = words.dictionary_encode()
    lang = batch.column("lang").dictionary_encode()
    n = max(len(words.dictionary), 1)
    code, distinct = pd.factorize(lang.indices.to_numpy(zero_copy_only=False).astype(np.int64)[owner] * n
                                  + words.indices.to_numpy(zero_copy_only=False))
    keys = pc.binary_join_element_wise(lang.dictionary.take(pa.array(distinct // n)),
                                       words.dictionary.take(pa.array(distinct % n)), "\n")
    return keys, code, pieces


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, code, _ = keyed_words(batch)
        yield pa.RecordBatch.from_arrays([keys, pa.array(np.bincount(code, minlength=len(keys)))], ["key", "n"])


def _windows(batches: Iterator[pa.RecordBatch], numbered: pa.Array, complete: bool) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each slice with their counts. 0 pads a window."""
    for batch in slices(batches, size=WINDOW_BYTES):
        keys, code, pieces = keyed_words(batch)
        numbers = pc.fill_null(pc.add(pc.index_in(keys, value_set=numbered).cast(pa.int64()), 1), 0).to_numpy(zero_copy_only=False)
        if not complete:
            rest = np.flatnonzero(numbers == 0)
            hashes = [xxhash.xxh64_intdigest(k.encode(), seed=42) for k in keys.take(pa.array(rest)).to_pylist()]
            numbers = numbers.copy()
            numbers[rest] = np.array(hashes, np.uint64).astype(np.int64) | HASHED
        lead = [numbers[code]]
        for ahead in range(1, LONGEST):
            following = np.zeros_like(lead[0])
            same = np.flatnonzero(pieces[ahead:] == pieces[:-ahead])
            following[same] = lead[0][same + ahead]
            following[lead[-1] == 0] = 0
            lead.append(following)
        rows = np.array(lead)[:, lead[0] != 0]
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[:rows.shape[1]])
        counts = np.diff(np.append(first, rows.shape[1]))
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:, first]), pa.array(counts)], [*WORD_COLUMNS, "n"])


def _numbered_words(words: DataFrame, min_count: int, max_numbered: int) -> tuple[pa.Array, bool, DataFrame]:
    """The words with small numbers, whether these are all that matter, and a table of all words that do."""
    spark, least = words.sparkSession, min_count
    frequent = words.where(F.col("n") >= min_count)
    while frequent.where(F.col("n") >= least).count() > max_numbered:
        least *= 2
    top = frequent.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    keys = pa.concat_arrays(top["key"].cast(pa.string()).chunks) if len(top) else pa.array([], pa.string())
    table = spark.createDataFrame(pa.table({"key": keys, "number": pa.array(np.arange(1, len(keys) + 1))}),
                                  "key string, number bigint")
    rest = frequent.where(F.col("n") < least).select("key", F.xxhash64("key").bitwiseOR(F.lit(HASHED)).alias("number"))
    return keys, least == min_count, materialize(table.unionByName(rest), new_folder(spark, "numbered-words"))


def phrase_counts(docs: DataFrame, numbered: pa.Array, complete: bool, min_count: int) -> DataFrame:
    """(phrase, n): every phrase of up to four words, as their numbers, that occurs ``min_count`` times."""
    counted = docs.mapInArrow(partial(_windows, numbered=numbered, complete=complete),
                              ", ".join(f"{c} bigint" for c in [*WORD_COLUMNS, "n"]))
    # Windows that begin alike meet in one task and are sorted there. It pads each of them after its longest
    # frequent beginning, so that few different ones are left to the ROLLUP.
    longest = (counted.repartition("w1", "w2").groupBy(*WORD_COLUMNS).agg(F.sum("n").alias("n"))
               .sortWithinPartitions("w1", "w2", "w3")
               .withColumn("_three", F.sum("n").over(Window.partitionBy("w1", "w2", "w3")))
               .withColumn("_two", F.sum("n").over(Window.partitionBy("w1", "w2"))))
    padded = longest.select("w1", "n", *[F.when(F.col(known) >= min_count, F.col(c)).otherwise(0).alias(c)
                                         for c, known in (("w2", "_two"), ("w3", "_three"), ("w4", "n"))])
    counts = padded.rollup(*WORD_COLUMNS).agg(F.sum("n").alias("n"))
    # The last word that the ROLLUP kept. A phrase that ends in padding is counted as a shorter one.
    last = F.coalesce(*reversed(WORD_COLUMNS))
    return counts.where((F.col("n") >= min_count) & (last != 0)).select(
        F.array_compact(F.array(*WORD_COLUMNS)).alias("phrase"), "n")


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) of all phrases of two words or more that no longer one replaces."""
    long = phrases.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    parts = long.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    parts = parts.select("phrase", "a", "k", F.slice("phrase", 1, F.col("k")).alias("_left"),
                         F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("_right"))
    parts = (parts.join(phrases.select(F.col("phrase").alias("_left"), F.col("n").alias("l")), "_left")
             .join(phrases.select(F.col("phrase").alias("_right"), F.col("n").alias("r")), "_right"))
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    best = (parts.withColumn("score", score).groupBy("phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")))
    within = (long.where(F.size("phrase") > 2)
              .select("phrase", "a", F.explode(F.sequence(F.lit(2), F.size("phrase") - 1)).alias("_size"))
              .select("phrase", "a", "_size", F.explode(F.sequence(F.lit(1), F.size("phrase") - F.col("_size") + 1)).alias("_from"))
              .groupBy(F.slice("phrase", F.col("_from"), F.col("_size")).alias("phrase")).agg(F.max("a").alias("_longer")))
    replaced = F.expr("CAST(_longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * 80")
    return (best.join(within, "phrase", "left").where(~F.coalesce(replaced, F.lit(False)))
            .select("phrase", "a", "_cut.l", "_cut.r", "_cut.score"))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, max_numbered: int = MAX_NUMBERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``docs`` (lang, text).

    ``n`` is the number of words of the language. Ranks go by score, then ``a``, both descending, then phrase.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    words = materialize(docs.mapInArrow(_count_words, "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n")),
                        new_folder(spark, "word-counts"))
    # A word holds no line break, so the last one ends the language.
    lang, word = F.regexp_extract("key", "(?s)^(.*)\n", 1), F.substring_index("key", "\n", -1)
    totals = words.groupBy(lang.alias("lang")).agg(F.sum("n").alias("n"))
    keys, complete, numbers = _numbered_words(words, min_count, max_numbered)
    phrases = materialize(phrase_counts(docs, keys, complete, min_count), new_folder(spark, "phrase-counts"))
    spelled = (scored_phrases(phrases).select("*", F.posexplode("phrase").alias("_at", "number"))
               .join(numbers.select("number", lang.alias("lang"), word.alias("_word")), "number")
               .groupBy("phrase", "a", "l", "r", "score", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("_at", "_word"))).alias("_words"))
               .select("lang", F.array_join("_words._word", " ").alias("phrase"), "a", "l", "r", "score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
