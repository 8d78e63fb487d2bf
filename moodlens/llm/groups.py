"""Groups of similar items: candidate links in buckets, connected components, verification.

Items carry a 64-bit id and a short sketch. Items that share a bucket are candidates.
Within a bucket only the links that join two so far separate parts are kept, so a bucket
of n items gives at most n - 1 links however alike they are. The connected parts of these
links are then verified on the items' texts. Parts are cut into blocks of bounded size and
every pair of blocks is compared, so a part of any size is covered in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.words import slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

# Items of one block; a task holds the texts of two blocks.
BLOCK = 1000
# Buckets of up to so many items are first searched for any alike pair, all at once.
NEIGHBOURS = 32
# Rows of two 64-bit columns that are broadcast at most: about 32 MB.
BROADCAST_ROWS = 1_000_000


class Matcher(Protocol):
    """Compares the texts it was made from."""

    def matches(self, item: int, others: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Which of the positions ``others`` are similar to position ``item``.

        ``parts`` names the connected part of each; where links aren't counted, one match per part will do.
        """


def broadcast_if_small(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table of one or two numbers per row for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(narrow) if narrow.count() <= rows else narrow


class Parts:
    """Disjoint sets over positions 0 .. n - 1, each named by its smallest position."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, item: int, others: np.ndarray) -> list[int]:
        """Joins the sets of ``others`` to that of ``item``; returns one position for each set joined."""
        own = self.of[item]
        names, first = np.unique(self.of[others], return_index=True)
        new = names != own
        if new.any():
            joined = np.append(names[new], own)
            self.of[np.isin(self.of, joined)] = joined.min()
        return others[first[new]].tolist()


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Runs of whole groups from rows sorted by ``keys``: a group never spans two of the tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        change = np.zeros(len(batch), bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= bool(held) and held[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(change)
        if len(cuts):
            ready = [*held, batch.slice(0, cuts[-1])]
            held = []
            if sum(map(len, ready)):
                yield pa.Table.from_batches(ready).combine_chunks()
            batch = batch.slice(cuts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where each group of a table sorted by ``keys`` starts, and the table's length."""
    change = np.ones(len(table), bool)
    change[1:] = False
    for key in keys:
        values = table.column(key).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(change), len(table))


def _links(batches: Iterator[pa.RecordBatch], alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
           ) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, ["bucket"]):
        bounds = group_bounds(table, ["bucket"])
        ids = table.column("id").to_numpy()
        raw = b"".join(table.column("sketch").to_pylist())
        sketches = np.frombuffer(raw, np.uint8).reshape(len(table), -1)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        sizes = np.diff(bounds)
        # Most small buckets hold no alike pair at all; all buckets are searched for one together.
        hit = sizes > NEIGHBOURS
        bucket = np.repeat(np.arange(len(sizes)), sizes)
        for ahead in range(1, min(NEIGHBOURS, int(sizes.max()))):
            at = np.flatnonzero(bucket[ahead:] == bucket[:-ahead])
            hit[bucket[at[alike(sketches[at], sketches[at + ahead])]]] = True
        for first, last in zip(bounds[:-1][hit], bounds[1:][hit]):
            group = sketches[first:last]
            parts = Parts(len(group))
            for i in range(1, len(group)):
                others = np.flatnonzero(alike(group[:i], group[i]))
                if len(others) and (joined := parts.join(i, others)):
                    left.append(np.full(len(joined), ids[first + i]))
                    right.append(ids[first + np.array(joined)])
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def bucket_links(rows: DataFrame, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b), a > b, that connect the alike items of every bucket.

    ``rows`` are (bucket, id, sketch), an id once per bucket; ``alike`` compares arrays of
    sketches row by row. A bucket's sketches, tens of bytes each, are held in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("bucket", "id", "sketch").repartition(parts, "bucket").sortWithinPartitions("bucket", "id")
            .mapInArrow(partial(_links, alike=alike), "a bigint, b bigint").where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (a, b); a component is named by its smallest id.

    Alternates two steps until nothing changes: every item passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of rounds
    grows with the logarithm of the longest chain. Each round is stored, so a lost
    executor costs at most one round.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = materialize(edges.where("a > b").distinct(), new_folder(spark, "links"))
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m")).select("b", F.least("b", "m").alias("m"))
        larger = edges.join(least, "b").select("a", F.col("m").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
        edges, new = stored(smaller.select("e.a", "e.b"))
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _verify(batches: Iterator[pa.RecordBatch], matcher: Callable[[list[str]], Matcher], count_links: bool
            ) -> Iterator[pa.RecordBatch]:
    keys = ["component", "low", "high"]
    for table in runs(slices(batches, size=2 << 20), keys):
        out: list[tuple[np.ndarray, ...]] = []
        ids, blocks = table.column("id").to_numpy(), table.column("block").to_numpy()
        texts = table.column("text").to_pylist()
        low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
        bounds = group_bounds(table, keys)
        for first, last in zip(bounds[:-1], bounds[1:]):
            own, block = ids[first:last], blocks[first:last]
            compare, parts = matcher(texts[first:last]), Parts(last - first)
            links = np.zeros(len(own), np.int64)
            for i in range(1, len(own)):
                # Pairs within a block are compared where it meets itself, and only there.
                others = np.arange(i) if low[first] == high[first] else np.flatnonzero(block[:i] != block[i])
                if not count_links:
                    others = others[parts.of[others] != parts.of[i]]
                if len(others):
                    others = others[compare.matches(i, others, parts.of[others])]
                if len(others):
                    links[i] += len(others)
                    links[others] += 1
                    parts.join(i, others)
            out.append((own, own[parts.of], links))
        columns = [np.concatenate(c) for c in zip(*out)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "parent", "links"])


def verified_groups(members: DataFrame, texts: Callable[[DataFrame], DataFrame],
                    matcher: Callable[[list[str]], Matcher], count_links: bool = False,
                    block: int = BLOCK) -> DataFrame:
    """(id, component, links) of all ids in ``members`` (id, component) after comparing their texts.

    ``texts`` adds a ``text`` to rows that have an ``id``. ``links`` is the number of
    similar items, counted only with ``count_links``; otherwise pairs that are already
    connected are not compared.
    """
    spark = members.sparkSession
    whole = Window.partitionBy("component")
    numbered = members.select(
        "id", "component",
        F.floor((F.row_number().over(whole.orderBy("id")) - 1) / block).cast("int").alias("block"),
        F.ceil(F.count("*").over(whole) / block).cast("int").alias("blocks"))
    tasks = texts(materialize(numbered, new_folder(spark, "members"))).select(
        "id", "component", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "id", "component", "block", "text", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        tasks.repartition(parts, "component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "block", "id")
        .mapInArrow(partial(_verify, matcher=matcher, count_links=count_links), "id bigint, parent bigint, links bigint"),
        new_folder(spark, "verified"))
    components = connected_components(found.where("id <> parent").select(F.col("id").alias("a"), F.col("parent").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return links.join(components, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "links")
