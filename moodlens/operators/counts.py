"""Keyed counts and their merging.

Every count here is a ``groupBy`` with partial aggregation: each task first
combines its own rows, so a key holding a large share of all rows (a bot
account, a dominant region) shuffles one partial count per task, not its
rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import LABELS
from moodlens.operators.scoring import BayesModel, classify, sign_labels
from moodlens.sources.lexicon import Lexicon


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """(keys..., n): rows per key combination that occurs. NULL is a key value."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_counts(counts: DataFrame | Iterable[DataFrame], keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Merges count tables (one or several) into one count per key, keeping n > 0."""
    tables = [counts] if isinstance(counts, DataFrame) else list(counts)
    merged = tables[0].select(*keys, count_col)
    for t in tables[1:]:
        merged = merged.unionByName(t.select(*keys, count_col))
    return (merged.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
            .where(F.col(count_col) > 0))


def label_columns(df: DataFrame, keys: Sequence[str], label_col: str = "label",
                  labels: Sequence[str] = LABELS) -> DataFrame:
    """(keys..., one count column per label): rows per key and label, 0 when none."""
    return df.groupBy(*keys).agg(*[F.count_if(F.col(label_col) == F.lit(lab)).alias(lab) for lab in labels])


def sentiment_counts(tweets: DataFrame, lexicon: Lexicon, rule: str = "lexicon", model: BayesModel | None = None,
                     text_col: str = "text") -> DataFrame:
    """(label, n): tweets per label under the chosen rule (see ``scoring.classify``)."""
    if rule == "lexicon":
        return count_by(sign_labels(tweets, lexicon, text_col), ["label"])
    labelled = classify(tweets, lexicon, rule, model, text_col)
    return count_by(labelled.select("label"), ["label"])
