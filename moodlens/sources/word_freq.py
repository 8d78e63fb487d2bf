"""Word-frequency files: parsing, rejected lines, and stored model priors.

A frequency line is a word, white space, then an occurrence count. Fields are
maximal runs of characters other than space and tab, so ``word 5``,
``word<space><tab>5`` and ``word<tab>5`` all read as (word, 5). A bare word
counts 0, further fields are ignored, and blank lines are skipped. A second
field that is not a plain non-negative integer rejects the line; rejected
lines are listed instead of stopping the load. When a word repeats, the
accepted line that comes last wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.sources.text_lines import scan_text_lines

# A count: ASCII digits only, at most 18 of them, so it always fits a BIGINT.
COUNT_PATTERN = r"^[0-9]{1,18}\z"
FIELD_PATTERN = r"[^ \t]+"


def _fields(df: DataFrame, line_col: str) -> DataFrame:
    return df.withColumn("_fields", F.regexp_extract_all(F.col(line_col), F.lit(FIELD_PATTERN), 0))


def _accepted_flag() -> F.Column:
    return (F.size("_fields") < 2) | F.get(F.col("_fields"), 1).rlike(COUNT_PATTERN)


def word_freq_lines(lines: DataFrame, scope_cols: Sequence[str], order_cols: Sequence[str],
                    line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parses frequency lines into (scope..., word, freq) and rejected lines.

    ``scope_cols`` name one model (one file set); ``order_cols`` give the line
    order used to pick the last repeat of a word.
    """
    parsed = _fields(lines, line_col).where(F.size("_fields") >= 1)
    accepted = parsed.where(_accepted_flag())
    rejected = (parsed.where(~_accepted_flag())
                .select(*scope_cols, *order_cols, line_col))
    freq_col = F.when(F.size("_fields") >= 2, F.get(F.col("_fields"), 1).cast("bigint")).otherwise(F.lit(0))
    order = F.struct(*[F.col(c) for c in order_cols])
    freq = (accepted
            .select(*scope_cols, F.get(F.col("_fields"), 0).alias("word"), freq_col.alias("freq"),
                    order.alias("_order"))
            .groupBy(*scope_cols, "word")
            .agg(F.max_by("freq", "_order").alias("freq")))
    return freq, rejected


def load_word_freq(model_lines: DataFrame) -> DataFrame:
    """(model_id, word, freq) from stored model lines (model_id, line_no, line)."""
    return word_freq_lines(model_lines, ["model_id"], ["line_no"])[0]


def rejected_word_freq_lines(model_lines: DataFrame) -> DataFrame:
    """(model_id, line_no, line) of model lines that were not accepted."""
    return word_freq_lines(model_lines, ["model_id"], ["line_no"])[1]


def word_freq_from_text_lines(lines: DataFrame) -> DataFrame:
    """(word, freq) from the lines of a folder of frequency files.

    ``lines`` is the output of ``scan_text_lines``: (file_name, line_no, line).
    Across files, the last line in (file_name, line_no) order wins.
    """
    return word_freq_lines(lines, [], ["file_name", "line_no"])[0]


def model_priors(model_runs: DataFrame, freq: DataFrame) -> DataFrame:
    """Each stored model's class counts, priors and number of words.

    The priors need not sum to 1: ``n_total`` also counts neutral tweets.
    """
    words = freq.groupBy("model_id").agg(F.count("*").alias("n_words"))
    return (model_runs
            .join(words, "model_id", "left")
            .select("model_id", "n_pos", "n_neg", "n_total",
                    F.try_divide(F.col("n_pos").cast("double"), F.col("n_total")).alias("prior_pos"),
                    F.try_divide(F.col("n_neg").cast("double"), F.col("n_total")).alias("prior_neg"),
                    F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words")))


def read_word_freq_files(spark: SparkSession, folder: str) -> DataFrame:
    """(word, freq) from a folder of frequency files, such as a saved model."""
    return word_freq_from_text_lines(scan_text_lines(spark, folder))


def read_word_freq_file(spark: SparkSession, path: str) -> DataFrame:
    """(word, freq) from one frequency file, or from a folder of them."""
    return word_freq_from_text_lines(scan_text_lines(spark, path, root=path.rstrip("/").rpartition("/")[0]))
