"""Fixed-size summaries for corpora too large for exact per-key state.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): the
  state per group is a few kilobytes whatever the number of authors, and
  repeated rows never change an estimate.
* Keyword counts use a count-min sketch built from built-in expressions:
  every hit adds 1 to one cell in each of ``depth`` hashed rows of ``width``
  cells. The sketch is a table of at most labels x depth x width cells, merges
  by plain sums (partial aggregation per task), and estimates a word's count
  as the minimum of its cells: never below the true count, and above it by
  more than e/width of the label's total with probability at most exp(-depth).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.operators.reports import keyword_hits, rank_top
from moodlens.sources.lexicon import Lexicon

# Relative standard deviation of the distinct-count estimates.
DISTINCT_RSD = 0.01
# Count-min sketch shape: error above the true count <= e/8192 (~0.00033) of
# the label's total, except with probability exp(-8) (~0.0003) per estimate.
SKETCH_DEPTH = 8
SKETCH_WIDTH = 8192


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value_col: str, name: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """(keys..., name): estimated distinct values of ``value_col`` per key."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value_col, rsd).cast("double").alias(name))


def _cells(word: F.Column, depth: int, width: int) -> F.Column:
    """Array of (row, cell) pairs a word maps to, one per sketch row."""
    return F.transform(F.sequence(F.lit(0), F.lit(depth - 1)),
                       lambda i: F.struct(i.alias("row"), F.pmod(F.xxhash64(word, i), F.lit(width)).alias("cell")))


def keyword_sketch(hits: DataFrame, depth: int = SKETCH_DEPTH, width: int = SKETCH_WIDTH) -> DataFrame:
    """(label, row, cell, n): the count-min sketch of (label, word, w) hit rows.

    ``w`` is the number of occurrences a row stands for.
    """
    cells = hits.select("label", "w", F.explode(_cells(F.col("word"), depth, width)).alias("c")) \
        .select("label", "w", "c.*")
    return cells.groupBy("label", "row", "cell").agg(F.sum("w").alias("n"))


def approx_top_keywords(tweets: DataFrame, lexicon: Lexicon, k: int = 10, text_col: str = "text",
                        depth: int = SKETCH_DEPTH, width: int = SKETCH_WIDTH) -> DataFrame:
    """(label, rank, word, n_est): top-k own-polarity keywords from a sketch.

    The candidates are the entries of each label's own list; each gets the
    minimum of its sketch cells, and the k largest estimates are ranked.
    """
    hits = keyword_hits(tweets, lexicon, (), text_col).withColumn("w", F.lit(1))
    sketch = keyword_sketch(hits, depth, width)
    candidates = lexicon.entries.select("word", F.col("polarity").alias("label"))
    probes = candidates.select("label", "word", F.explode(_cells(F.col("word"), depth, width)).alias("c")) \
        .select("label", "word", "c.*")
    estimates = (probes.join(sketch, ["label", "row", "cell"], "left")
                 .groupBy("label", "word").agg(F.min(F.coalesce("n", F.lit(0))).alias("n_est"))
                 .where(F.col("n_est") > 0))
    return rank_top(estimates, ["label"], k, "n_est").select(
        "label", F.col("rank").cast("int").alias("rank"), "word", F.col("n_est").cast("bigint").alias("n_est"))
