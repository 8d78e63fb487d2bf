"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once; the top bits of the hash choose a bin and the bin keeps
its smallest value. Empty bins copy a filled bin, chosen by a fixed sequence of probes
per bin (optimal densification), so that two texts fill a bin alike with a probability
equal to their similarity. Only the low-order byte of each bin is kept. Unequal values
share that byte once in 256 times, which ``likeness`` corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.shingles import mix, shingles
from moodlens.llm.words import slices

BINS = 256
CHANCE = 1 / 256
UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``BINS`` bytes per text, and whether the text has any words."""
    hashes, counts = shingles(texts)
    bins = np.full(len(counts) * BINS, UNFILLED)
    row = np.repeat(np.arange(len(counts)) * BINS, counts)
    np.minimum.at(bins, row + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64((1 << 56) - 1))
    filled = counts > 0
    source = bins.copy()
    empty = np.flatnonzero((bins == UNFILLED) & np.repeat(filled, BINS))
    probe = 0
    while len(empty):
        probe += 1
        goal = mix((empty % BINS).astype(np.uint64) + np.uint64(probe << 8)) % np.uint64(BINS)
        found = source[empty - empty % BINS + goal.astype(np.int64)]
        bins[empty] = found
        empty = empty[found == UNFILLED]
    return mix(bins).astype(np.uint8).reshape(-1, BINS), filled


def likeness(left: np.ndarray, left_filled: np.ndarray, right: np.ndarray, right_filled: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity row by row; 1 for two texts without words, 0 if only one has none."""
    equal = (left == right).mean(axis=1)
    near = np.clip((equal - CHANCE) / (1 - CHANCE), 0, 1)
    return np.where(left_filled & right_filled, near, (left_filled == right_filled).astype(float))


def _hex(prints: np.ndarray, filled: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes().hex() if f else "" for p, f in zip(prints, filled)], pa.string())


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _hex(*fingerprints(batch.column("text")))],
                                         ["doc_id", "fingerprint"])


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every (doc_id, text) row: hexadecimal, empty for a text without words.

    Equal texts have equal fingerprints; null counts as empty; repeated rows stay.
    """
    return docs.select("doc_id", "text").mapInArrow(_fingerprint, "doc_id bigint, fingerprint string")


def beside_next(docs: DataFrame) -> DataFrame:
    """Partitions (doc_id, text) rows so that each row is followed by the next in descending ``doc_id``.

    Rows are cut into ranges of ``doc_id``. The first row of each range also stands,
    marked ``guest``, at the end of the range before it (that of the highest ids at the
    end of the last), so no range needs another one's rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / (4 * parts) for i in range(1, 4 * parts)], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or []))
    key = F.coalesce("doc_id", F.lit(-2**63))
    # Range 0 holds the highest ids.
    span = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > key)) if cuts else F.lit(0)
    placed = docs.withColumn("span", span)
    heads = [(r.span, r.head) for r in placed.groupBy("span").agg(F.max(key).alias("head")).orderBy("span").collect()]
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(before, "head bigint, host int")
    both = placed.join(F.broadcast(guests), key == F.col("head"), "left").select(
        "doc_id", "text", F.explode(F.filter(F.array(
            F.struct(F.col("span").alias("span"), F.lit(False).alias("guest")),
            F.struct(F.col("host").alias("span"), F.lit(True).alias("guest"))), lambda s: s["span"].isNotNull())).alias("at"))
    return (both.select("doc_id", "text", "at.span", "at.guest").repartition(parts, "span")
            .sortWithinPartitions("span", "guest", F.desc("doc_id"), "text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in slices(batches):
        rows = pa.Table.from_batches([*([last] if last else []), batch]).combine_chunks().to_batches()[0]
        last = rows.slice(len(rows) - 1)
        if len(rows) < 2:
            continue
        texts = rows.column("text").to_pylist()
        cut = [len(t) // 3 for t in texts]
        edited = [t[:len(t) - n] + after[:n] for t, n, after in zip(texts, cut, texts[1:])]
        prints, filled = fingerprints(rows.column("text"))
        new, new_filled = fingerprints(pa.array(edited, pa.string()))
        out = pa.RecordBatch.from_arrays(
            [rows.column("doc_id").slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited]),
             _hex(prints[:-1], filled[:-1]), _hex(new, new_filled),
             pa.array(likeness(prints[:-1], filled[:-1], new, new_filled)),
             pa.array(likeness(prints[:-1], filled[:-1], prints[1:], filled[1:]))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        yield out.filter(pa.array(~rows.column("guest").slice(0, len(edited)).to_numpy(zero_copy_only=False)))


def edit_response(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit: each text against itself with its last third replaced.

    The replacement is the start of the next document in descending ``doc_id`` (after
    the last, the first). Returns doc_id, n_chars, edited_sha256, both fingerprints,
    and the likeness of the text's fingerprint to the edited text's (``near_edited``)
    and to the next document's (``near_next``). Null texts count as empty; rows that
    repeat a ``doc_id`` follow each other in the order of their texts; a null
    ``doc_id`` comes last. A single row is followed by itself.
    """
    return beside_next(docs).mapInArrow(
        _compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")
