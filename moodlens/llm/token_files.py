"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Ids are replaced by their rank in the corpus (0 for the most frequent), so that
common tokens take one byte. A document's ranks are stored in 1 to 4 bytes each;
the lengths, two bits per id, stand apart in control bytes, four ids to a byte. A
lookup table over the control bytes gives all lengths at once, so numpy decodes a
whole batch without a loop over ids.

A store is a folder with two Parquet tables: ``ranks`` (rank, id) and ``tokens``,
whose files hold the documents in ascending ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.llm.tokenizer import encode_texts
from moodlens.llm.words import ranges, slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

END_ID = 2
# Ids are at most this large, so the rank table, the only thing collected, has a known bound.
MAX_VOCABULARY = 1 << 20

# For every control byte, the byte lengths (1 to 4) of its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document, ``counts`` giving its number of values."""
    values = values.astype("<u4")
    most = int(values.max(initial=0))
    width = 1 + (most > 0xFF) + (most > 0xFFFF) + (most > 0xFFFFFF)
    # Whether each value needs its second, third and fourth byte.
    taken = np.ones((len(values), width), bool)
    for byte in range(1, width):
        np.greater_equal(values, 1 << 8 * byte, out=taken[:, byte])
    data = np.compress(taken.reshape(-1), values.view(np.uint8).reshape(-1, 4)[:, :width].reshape(-1))
    extra = taken[:, 1:].sum(axis=1, dtype=np.uint8) if width > 2 else taken[:, -1].view(np.uint8) * np.uint8(width - 1)
    groups = -(-counts // 4)
    first = np.cumsum(groups) - groups
    slot = ranges(first * 4, counts)
    codes = np.zeros(int(groups.sum()) * 4, np.uint8)
    codes[slot] = extra
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    ends = np.concatenate([[0], np.cumsum(counts)])
    data_ends = ends + np.concatenate([[0], np.cumsum(extra, dtype=np.int64)])[ends]
    return ([control[a:a + n].tobytes() for a, n in zip(first, groups)],
            [data[a:b].tobytes() for a, b in zip(data_ends[:-1], data_ends[1:])])


def unpack(control: list[bytes], data: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The values of all documents in order."""
    groups = -(-counts // 4)
    lengths = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].reshape(-1)
    lengths = lengths[ranges((np.cumsum(groups) - groups) * 4, counts)]
    data = np.frombuffer(b"".join(data), np.uint8)
    first = np.cumsum(lengths, dtype=np.int64) - lengths
    out = data[first].astype("<u4")
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        out[longer] |= data[first[longer] + byte].astype("<u4") << 8 * byte
    return out


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The documents' ids, and at the end of each task one row with the number of times it saw each id."""
    names, total = ["doc_id", "n_tokens", "ids", "seen"], np.zeros(0, "<i8")
    for batch in slices(batches):
        ids, counts = encode_texts(batch.column("text"), path)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        seen = np.bincount(ids, minlength=len(total))
        seen[:len(total)] += total
        total = seen
        counts = counts + 1
        ends = np.cumsum(counts)
        small = ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()),
             pa.array([small[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary()),
             pa.nulls(len(batch), pa.binary())], names)
    yield pa.RecordBatch.from_arrays([pa.array([None], kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
                                     + [pa.array([total.astype("<i8").tobytes()], pa.binary())], names)


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the stored rows, which hold two or four bytes each, and the number per row."""
    counts = batch.column("n_tokens").to_numpy()
    raw = batch.column("ids").to_pylist()
    parts = [np.frombuffer(r, "<u2" if len(r) == 2 * n else "<u4") for r, n in zip(raw, counts)]
    return (np.concatenate(parts).astype(np.uint32) if parts else np.zeros(0, np.uint32)), counts


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for seen in batch.column("seen").to_pylist():
            total = np.frombuffer(seen, "<i8")
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])


def _pack_rows(batches: Iterator[pa.RecordBatch], rank_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    shard, before = TaskContext.get().partitionId(), 0
    for batch in slices(batches, "ids"):
        ids, counts = _ids(batch)
        control, data = pack(rank_of[ids], counts)
        starts = before + np.cumsum(counts) - counts
        before += int(counts.sum())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.full(len(counts), shard), pa.int64()),
             pa.array(starts, pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
            ["doc_id", "n_tokens", "shard", "start_in_shard", "control", "data"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encodes (doc_id, text) rows, each closed by ``end_id``, into a new store at ``folder``.

    Null texts count as empty, so they hold the end id only; a null ``doc_id`` sorts
    first; rows that repeat a ``doc_id`` are all kept. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    stored = materialize(
        docs.select("doc_id", "text").mapInArrow(partial(_encode, path=tokenizer_path, end_id=end_id),
                                                 "doc_id bigint, n_tokens bigint, ids binary, seen binary"),
        new_folder(spark, "token-ids"))
    encoded = stored.where("seen IS NULL").drop("seen")
    counts = (stored.where("seen IS NOT NULL").select("seen").mapInArrow(_count_ids, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).collect())
    if len(counts) > MAX_VOCABULARY:
        raise ValueError(f"more than {MAX_VOCABULARY} distinct token ids")
    ranked = [r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))]
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    (spark.createDataFrame(list(enumerate(ranked)), "rank bigint, id bigint")
     .coalesce(1).write.parquet(f"{folder}/ranks"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids")
     .mapInArrow(partial(_pack_rows, rank_of=rank_of),
                 "doc_id bigint, n_tokens bigint, shard bigint, start_in_shard bigint, control binary, data binary")
     .write.parquet(f"{folder}/tokens"))


def _unpack_rows(batches: Iterator[pa.RecordBatch], id_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "data"):
        counts = batch.column("n_tokens").to_numpy()
        ids = id_of[unpack(batch.column("control").to_pylist(), batch.column("data").to_pylist(), counts)]
        ends = np.cumsum(counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
             pa.array([ids[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())],
            ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a store; ``ids`` are little-endian unsigned 32-bit integers.

    ``start`` is the number of ids of all documents before this one.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").collect()
    id_of = np.zeros(len(ranks), "<u4")
    for row in ranks:
        id_of[row.rank] = row.id
    tokens = spark.read.parquet(f"{folder}/tokens")
    # One row per file, so neither this window nor the broadcast grows with the documents in a file.
    shards = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
    placed = tokens.join(F.broadcast(shards.select("shard", "before")), "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "control", "data")
    return placed.mapInArrow(partial(_unpack_rows, id_of=id_of),
                             "doc_id bigint, start bigint, n_tokens bigint, ids binary")
