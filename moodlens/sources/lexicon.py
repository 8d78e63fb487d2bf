"""Opinion word lists: loading and the two forms the jobs use them in.

An entry is a whole line of a list, kept exactly: no trimming, case folding or
Unicode normalisation, so ``word``, ``word `` and ``Word`` are separate
entries. Lines that are empty or only white space are dropped and repeats
collapse. A word may be on both lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.constants import MAX_INLINE_ENTRIES, in_set_sql, raw_literals
from moodlens.functions.labels import NEGATIVE, POLARITIES, POSITIVE

BLANK_LINE = r"^\s*$"


def lexicon_entries(lines: DataFrame, list_col: str = "list_name", line_col: str = "line") -> DataFrame:
    """Distinct (word, polarity) entries from lines tagged with their list."""
    return (lines
            .where(F.col(list_col).isin(*POLARITIES))
            .where(~F.col(line_col).rlike(BLANK_LINE))
            .select(F.col(line_col).alias("word"), F.col(list_col).alias("polarity"))
            .distinct())


def lexicon_lines_from_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """(list_name, line) rows from two word-list text files or folders.

    A missing path raises, as Spark's reader does.
    """
    pos = spark.read.text(positive_path).select(F.lit(POSITIVE).alias("list_name"), F.col("value").alias("line"))
    neg = spark.read.text(negative_path).select(F.lit(NEGATIVE).alias("list_name"), F.col("value").alias("line"))
    return pos.unionByName(neg)


@dataclass(frozen=True)
class Lexicon:
    """Lexicon entries plus, when small enough, the word sets inlined into plans."""

    entries: DataFrame
    positive: tuple[str, ...] | None
    negative: tuple[str, ...] | None

    @property
    def inline(self) -> bool:
        return self.positive is not None and self.negative is not None

    @property
    def spark(self) -> SparkSession:
        return self.entries.sparkSession

    def words(self, polarity: str) -> tuple[str, ...]:
        words = self.positive if polarity == POSITIVE else self.negative
        if words is None:
            raise ValueError("lexicon is too large to inline")
        return words

    def member_sql(self, var: str, polarity: str) -> str:
        """SQL test that ``var`` is an entry of the given list (an INSET)."""
        return in_set_sql(var, self.words(polarity), raw_literals(self.spark))

    def any_member_sql(self, var: str) -> str:
        return in_set_sql(var, set(self.words(POSITIVE)) | set(self.words(NEGATIVE)),
                          raw_literals(self.spark))

    def join_side(self) -> DataFrame:
        """Entries as a join side: broadcast when the size check passed."""
        return F.broadcast(self.entries) if self.inline else self.entries

    def swapped(self) -> "Lexicon":
        flipped = self.entries.select(
            "word",
            F.when(F.col("polarity") == POSITIVE, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE)).alias("polarity"))
        return Lexicon(flipped, self.negative, self.positive)


def load_lexicon(lines: DataFrame, list_col: str = "list_name", line_col: str = "line",
                 max_inline: int = MAX_INLINE_ENTRIES) -> Lexicon:
    """Builds a lexicon from tagged lines; fails if either list is missing.

    The entries are collected to the driver only when there are at most
    ``max_inline`` of them (checked with a bounded ``limit``); larger lexicons
    stay distributed and are used through joins.
    """
    entries = lexicon_entries(lines, list_col, line_col)
    sample = entries.limit(max_inline + 1).collect()
    found = {r.polarity for r in sample}
    if len(found) < len(POLARITIES):
        present = {r[0] for r in lines.where(F.col(list_col).isin(*POLARITIES))
                   .select(list_col).distinct().collect()}
        missing = [p for p in POLARITIES if p not in present]
        if missing:
            raise ValueError(f"word list missing: {', '.join(missing)}")
    if len(sample) > max_inline:
        return Lexicon(entries, None, None)
    pos = tuple(sorted(r.word for r in sample if r.polarity == POSITIVE))
    neg = tuple(sorted(r.word for r in sample if r.polarity == NEGATIVE))
    return Lexicon(entries, pos, neg)


def load_lexicon_files(spark: SparkSession, positive_path: str, negative_path: str,
                       max_inline: int = MAX_INLINE_ENTRIES) -> Lexicon:
    return load_lexicon(lexicon_lines_from_files(spark, positive_path, negative_path), max_inline=max_inline)
