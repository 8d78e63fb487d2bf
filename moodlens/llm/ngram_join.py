"""Near-duplicate documents: a similarity join on word shingles with Bayesian pruning.

Two texts are linked if the Jaccard similarity of their shingle sets (see
``shingles``) is at least 0.8. Candidates share all MinHash values of a band. A pair's
MinHash values are then compared a few at a time: after each step, the pair is dropped
if the posterior probability that it reaches the threshold has fallen below a
tolerance. What remains is verified on the exact shingle sets.

Equal texts are handled once, so thousands of copies cost no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.groups import (broadcast_if_small, bucket_links, connected_components,
                                 verified_groups)
from moodlens.llm.shingles import mix, per_text, shingles
from moodlens.llm.words import slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

THRESHOLD = 0.8
# 21 bands of 6 values find a pair at the threshold with probability 0.998, and at 0.85 with 0.99995.
BANDS, BAND_WIDTH = 21, 6
HASHES = BANDS * BAND_WIDTH
# MinHash values that go with each band entry, one byte of each.
SKETCH = 32
# A pair is dropped once its probability of reaching the threshold is below this.
TOLERANCE = 1e-4
STEPS = (8, 16, 32, 64, HASHES)
NONE = np.uint32(0xFFFFFFFF)

MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``HASHES`` 32-bit MinHash values per text."""
    out = np.empty((len(counts), HASHES), np.uint32)
    for i, multiplier in enumerate(MULTIPLIERS):
        out[:, i] = per_text(np.minimum, (hashes * multiplier >> np.uint64(32)).astype(np.uint32), counts, NONE)
    return out


def text_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit id per text, equal for texts with the same shingles equally often."""
    total = per_text(np.add, hashes, counts, 0)
    return mix(total + mix(per_text(np.add, mix(hashes), counts, 0) + counts.astype(np.uint64))).view(np.int64)


@cache
def least_matches(compared: int, threshold: float = THRESHOLD, chance: float = 0.0) -> int:
    """The fewest equal values among ``compared`` with which a pair stays a candidate.

    With a uniform prior, the probability that the similarity is at least t after m of
    n values were equal is that of at most m successes in n + 1 trials of chance t.
    Unequal values agree with probability ``chance`` where only part of them is kept.
    """
    rate = threshold + (1 - threshold) * chance
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * rate ** m * (1 - rate) ** (compared + 1 - m)
        if below >= TOLERANCE:
            return m
    return compared


def sketches_alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rows of ``left`` that may still reach the threshold with their row of ``right``, or with its only one."""
    alive = np.arange(len(left))
    for n in (s for s in STEPS if s <= SKETCH):
        equal = (left[alive, :n] == (right[alive, :n] if right.ndim == 2 else right[:n])).sum(axis=1)
        alive = alive[equal >= least_matches(n, chance=1 / 256)]
    return np.isin(np.arange(len(left)), alive, assume_unique=True)


@dataclass
class ShingleMatcher:
    """Compares texts by MinHash values in steps, then by their exact shingle sets."""

    texts: list[str]

    def __post_init__(self) -> None:
        hashes, counts = shingles(pa.array(self.texts, pa.string()))
        self.signature = minhashes(hashes, counts)
        distinct, codes = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(counts)
        self.sets = [np.unique(codes[a:b]) for a, b in zip(ends - counts, ends)]
        self.marks = np.zeros(len(distinct), bool)

    def matches(self, item: int, others: np.ndarray, parts: np.ndarray) -> np.ndarray:
        alive = np.arange(len(others))
        before = 0
        equal = np.zeros(len(others), np.int64)
        for n in STEPS:
            equal[alive] += (self.signature[others[alive], before:n] == self.signature[item, before:n]).sum(axis=1)
            alive = alive[equal[alive] >= least_matches(n)]
            before = n
        found = np.zeros(len(others), bool)
        own = self.sets[item]
        self.marks[own] = True
        for k in alive:
            other = self.sets[others[k]]
            shared = int(np.count_nonzero(self.marks[other]))
            # At least 4 of 5 of the joint shingles are shared, in whole numbers.
            found[k] = shared >= THRESHOLD * (len(own) + len(other) - shared) - 1e-9
        self.marks[own] = False
        return found


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=3 << 20):
        hashes, counts = shingles(batch.column("text"))
        signature = minhashes(hashes, counts)
        bands = np.zeros((len(counts), BANDS), np.uint64)
        for i in range(BAND_WIDTH):
            bands = mix(bands + signature[:, i::BAND_WIDTH].astype(np.uint64) + np.arange(BANDS, dtype=np.uint64))
        sketch = signature[:, :SKETCH].astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(text_ids(hashes, counts)),
             pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()),
                                      pa.array(bands.reshape(-1).view(np.int64))),
             pa.array([s.tobytes() for s in sketch], pa.binary())],
            ["doc_id", "text_key", "text_id", "bands", "sketch"])


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Ids alone may repeat or be null, so a row is known by its id and its text."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def _classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_id, n_links, n_copies, kept) of every row; ``kept`` marks one text of each class."""
    spark = docs.sparkSession
    docs = _with_key(docs)
    signed = materialize(docs.mapInArrow(_sign, "doc_id bigint, text_key bigint, text_id bigint, bands array<bigint>, sketch binary"),
                         new_folder(spark, "signatures"))
    entries = (signed.select("text_id", "bands", "sketch").dropDuplicates(["text_id"])
               .select(F.col("text_id").alias("id"), "sketch", F.explode("bands").alias("bucket")))
    candidates = connected_components(bucket_links(entries, sketches_alike))
    # Rows without an id come last, so that they name a class only if no other member has one.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")

    def with_text(members: DataFrame) -> DataFrame:
        # One document for each text.
        chosen = materialize(
            signed.join(broadcast_if_small(members.select(F.col("id").alias("text_id"))), "text_id", "left_semi")
            .groupBy(F.col("text_id").alias("id")).agg(F.min(place).alias("at")).select("id", "at.doc_id", "at.text_key"),
            new_folder(spark, "chosen"))
        chosen = broadcast_if_small(chosen)
        texts = docs.join(chosen, _same_row(docs, chosen)).select("id", "text").dropDuplicates(["id"])
        return members.join(texts, "id")

    groups = materialize(verified_groups(candidates, with_text, ShingleMatcher, count_links=True),
                         new_folder(spark, "groups"))
    texts = signed.groupBy("text_id").agg(F.min(place).alias("first"), F.count("*").alias("n_copies")).join(
        groups.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "text_id", "first", "n_copies", F.coalesce("component", "text_id").alias("component"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
    texts = materialize(texts, new_folder(spark, "texts"))
    classes = texts.groupBy("component").agg(F.min("first").alias("class"))
    named = texts.join(classes, "component").select("text_id", "class", "n_links", "n_copies")
    return signed.select("doc_id", "text_key", "text_id").join(named, "text_id").select(
        "doc_id", "text_key", F.col("class.doc_id").alias("class_id"), "n_links", "n_copies", (place == F.col("class")).alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, n_copies) for every (doc_id, text) row.

    A class holds the documents that are connected by links; ``class_id`` is its
    smallest ``doc_id``. ``n_links`` is the number of other texts, different from the
    document's own, that are similar to it; ``n_copies`` the number of rows with the
    same shingles, itself included. Texts without words, null ones among them, are
    copies of each other. Repeated rows stay and count as copies; a null ``doc_id`` is
    kept and names a class only if no other member has an id.
    """
    return _classes(docs).select("doc_id", "class_id", "n_links", "n_copies")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, of which one stays for each class of near duplicates.

    It is the one with the smallest ``doc_id``. Different texts with the same ``doc_id`` are different
    documents, as are those without one. Of rows that repeat both id and text, one stays.
    """
    dropped = materialize(_classes(docs).where(~F.col("kept")).select("doc_id", "text_key").distinct(),
                          new_folder(docs.sparkSession, "near-duplicates"))
    dropped = broadcast_if_small(dropped)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return (rows.join(dropped, _same_row(rows, dropped), "left_anti").dropDuplicates(["doc_id", "text_key"])
            .select("row.*"))
