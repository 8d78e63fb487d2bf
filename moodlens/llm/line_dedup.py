"""Repeated lines across documents, found even when they differ a little.

Lines are normalised to lower-case words and cut into parts of about three words. The cuts
depend on the words around them alone, so an edit changes the parts it touches and no others.
Each part and each whole line has a SimHash. Similar lines have more parts than edits reach, so
by the pigeonhole principle they agree in the SimHash of some part: those are the blocks that
lines are joined on. Within a block, all lines of similar length and letters are compared, nearest
SimHashes first, and each link is verified by edit similarity before it connects lines; lines that are
connected already are not compared again. Of every connected group of lines, the occurrence with the smallest (doc_id, line number)
stays.

Lines without letters and digits, such as blank ones, always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from moodlens.llm.edits import edit_distances, edits_at_most, may_be_near, triple_table
from moodlens.llm.groups import broadcast_if_small, connected_components, group_bounds, runs
from moodlens.llm.shingles import mix, word_hashes
from moodlens.llm.words import WordCodes, normalise, ranges, slices, word_codes
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

MIN_SIMILARITY = 0.9
# Blocks per line: parts drawn by hash, long ones more often, since they are rarer. Lines of edit similarity 0.9
# share half of their parts or more if whole words differ, so all eight miss with a probability of 0.4 %.
DRAWN = 8
# Lines of few words have few parts, so their first and last half are blocks too.
HALVED_WORDS = 16
BLOCKS = [f"block{i}" for i in range(DRAWN + 2)]
# For each byte, its bits as the bytes of an integer.
BIT_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).reshape(-1)
LONG_WORD = 4
# How often the letters of 16 classes occur in a line, a byte each, if the line is no longer than this.
LETTERS = ["letters0", "letters1"]
COUNTED_CHARS = 255
# SimHashes of similar lines differ in about 8 of 64 bits and those of unrelated lines in 32, but those of a few words
# say little. Pairs of this few differing bits are tried first, since most of them are similar.
NEAR_BITS = 16
# In a block sorted by SimHash, each line is first compared with so many that follow. Larger blocks are also sorted
# by their SimHashes turned by each of ``TURNS`` bits, since near SimHashes may differ in the first bits.
WINDOW = 12
TURNS = (16, 32, 48)
# Of the smaller ids among these, so many nearest ones are tried first.
LINKS = 3
# Then all lines of a block are compared that are not connected yet. Larger blocks are cut into parts of about
# so many lines, and each pair of parts is compared in a task of its own.
PART = 10_000
GROUP = ["block", "low", "high"]
# Lines of up to so many characters are compared many at once; longer ones one by one, cut where they agree.
BANDED = 2000
# Pairs that are collected before they are compared.
COMPARED = 5000
# Rows of blocks that a task compares at once.
ROWS = 200_000


def majority_bits(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHashes: the bits that more than half of the hashes from ``starts[i]`` to before ``ends[i]`` have."""
    sizes = ends - starts
    out = np.zeros(len(starts), np.uint64)
    if not sizes.all():
        out[sizes > 0] = majority_bits(hashes, starts[sizes > 0], ends[sizes > 0])
        return out
    if not len(sizes):
        return out
    # Eight counters of one byte each share an integer, so no more than 255 hashes are added up at once.
    pieces = -(-sizes // 255)
    begin = ranges(np.zeros(len(starts), np.int64), pieces) * 255 + np.repeat(starts, pieces)
    spans = np.stack([begin, np.minimum(begin + 255, np.repeat(ends, pieces))], axis=1).reshape(-1)
    counters = np.vstack([BIT_BYTES[hashes.view(np.uint8)].reshape(-1, 8), np.zeros((1, 8), np.uint64)])
    ones = np.add.reduceat(counters, spans, axis=0)[::2].view(np.uint8)
    if len(ones) > len(starts):
        ones = np.add.reduceat(ones, np.cumsum(pieces) - pieces, axis=0, dtype=np.int32)
    return np.packbits(ones > (sizes // 2)[:, None], axis=1).view(np.uint64).reshape(-1)


def letter_counts(coded: WordCodes) -> np.ndarray:
    """For every line its number of characters of each class, as two integers of eight bytes. No line may be empty."""
    raw = [w.encode() for w in coded.words]
    data = np.frombuffer(b"".join(raw), np.uint8)
    word = np.repeat(np.arange(len(raw)), [len(w) for w in raw])
    # The first byte of a character tells its class.
    first = (data & 0xC0) != 0x80
    counts = np.bincount(word[first] * 16 + data[first] % 16, minlength=16 * len(raw)).astype(np.uint8).view(np.int64).reshape(-1, 2)
    return np.add.reduceat(counts[coded.codes], coded.starts[:-1])


def simhashes(coded: WordCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, SimHash, blocks) of every line: equal lines have equal ids; unused blocks are 0. No line may be empty."""
    n, starts, counts = len(coded), coded.starts[:-1], np.diff(coded.starts)
    hashes = word_hashes(coded.words)[coded.codes]
    line = np.repeat(np.arange(n), counts)
    place = (np.arange(len(line)) - starts[line]).astype(np.uint64)
    ids = mix(np.add.reduceat(mix(hashes + mix(place)), starts) + counts.astype(np.uint64))
    # A part ends at each word whose hash is smaller than those of both neighbours.
    smaller = np.append(hashes[:-1] < hashes[1:], False)
    ends = smaller & ~np.append(True, smaller[:-1])
    first = np.append(True, ends[:-1])
    first[starts] = True
    parts = np.flatnonzero(first)
    of_line = line[parts]
    # Short words are common ones, which unrelated lines share too.
    sizes = np.array([len(w) for w in coded.words])[coded.codes]
    long = np.append(0, np.cumsum(sizes >= LONG_WORD))
    whole = majority_bits(hashes[sizes >= LONG_WORD], long[starts], long[starts + counts])
    draws = mix(np.add.reduceat(hashes, parts))
    chars = np.add.reduceat(sizes, parts)
    order = np.lexsort((draws / chars.astype(float) ** 2, of_line))
    rank = np.arange(len(order)) - np.searchsorted(of_line, of_line[order])
    drawn = order[rank < DRAWN]
    blocks = np.zeros((n, len(BLOCKS)), np.uint64)
    blocks[of_line[drawn], rank[rank < DRAWN]] = mix(majority_bits(hashes, parts[drawn], np.append(parts[1:], len(line))[drawn]))
    short = np.flatnonzero((counts > 1) & (counts <= HALVED_WORDS))
    if len(short):
        half = (counts[short] + 1) // 2
        begin, end = starts[short], starts[short] + counts[short]
        for at, halves in enumerate((majority_bits(hashes, begin, begin + half), majority_bits(hashes, end - half, end)), DRAWN):
            blocks[short, at] = mix(halves + np.uint64(1))
    return ids.view(np.int64), whole.view(np.int64), blocks.view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=2 << 20):
        split = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        counts = pc.list_value_length(split).to_numpy()
        lines = normalise(split.flatten())
        kept = pc.binary_length(lines).to_numpy() > 0
        if not kept.any():
            continue
        lines = lines.filter(pa.array(kept))
        coded = word_codes(lines)
        ids, bits, blocks = simhashes(coded)
        rows = np.repeat(np.arange(len(counts)), counts)
        numbers = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows[kept])) for c in ("doc_id", "text_key")), pa.array(numbers[kept], pa.int32()),
             pa.array(ids), pc.utf8_length(lines), pa.array(bits), lines, *map(pa.array, letter_counts(coded).T.copy()),
             *map(pa.array, blocks.T.copy())],
            ["doc_id", "text_key", "line", "id", "size", "bits", "text", *LETTERS, *BLOCKS])


def most_edits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The edits that similar lines of these lengths may differ in; exactly a tenth counts."""
    return np.floor((1 - MIN_SIMILARITY) * np.maximum(left, right) + 1e-6)


def block_links(block: np.ndarray, ids: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First links (a, b), a > b, of each line to near others of its block with a smaller id; rows come sorted by block.

    They connect most similar lines; ``unconnected_pairs`` finds what they leave.
    """
    found = []

    def compare(rows: np.ndarray) -> None:
        for ahead in range(1, min(WINDOW + 1, len(rows))):
            left, right = rows[:-ahead], rows[ahead:]
            same = np.flatnonzero(block[left] == block[right])
            left, right = left[same], right[same]
            apart = np.bitwise_count(bits[left] ^ bits[right])
            near = (apart <= NEAR_BITS) & (np.abs(sizes[left] - sizes[right]) <= most_edits(sizes[left], sizes[right])) & (ids[left] != ids[right])
            left, right = left[near], right[near]
            swap = ids[left] < ids[right]
            found.append((np.where(swap, right, left), np.where(swap, left, right), apart[near]))

    compare(np.arange(len(ids)))
    _, at, counts = np.unique(block, return_inverse=True, return_counts=True)
    large = np.flatnonzero(counts[at] > WINDOW + 1)
    for turn in TURNS if len(large) else ():
        turned = bits[large] << np.uint64(turn) | bits[large] >> np.uint64(64 - turn)
        compare(large[np.lexsort((turned, block[large]))])
    if not found:
        return ids[:0], ids[:0]
    a, b, apart = map(np.concatenate, zip(*found))
    _, once = np.unique(a * len(ids) + b, return_index=True)
    a, b, apart = a[once], b[once], apart[once]
    order = np.lexsort((apart, a))
    a, b = a[order], b[order]
    nearest = np.arange(len(a)) - np.searchsorted(a, a) < LINKS
    return ids[a[nearest]], ids[b[nearest]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes rows sorted by block and SimHash, some at a time, each time with the last ones of the time before."""
    def linked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        block, ids, bits, sizes = (table.column(c).to_numpy() for c in ("block", "id", "bits", "size"))
        return pa.RecordBatch.from_arrays([*map(pa.array, block_links(block, ids, bits.view(np.uint64), sizes))], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            yield linked(held)
            held = [batch.slice(max(0, len(batch) - WINDOW))]
    if held:
        yield linked(held)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by block, those that share their block, and those at the ends of a batch, which may."""
    for batch in batches:
        block = batch.column("block").to_numpy()
        if len(block):
            same = block[1:] == block[:-1]
            yield batch.filter(pa.array(np.append(True, same) | np.append(same, True)))


def unconnected_pairs(group: np.ndarray, sizes: np.ndarray, letters: np.ndarray, components: np.ndarray
                      ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions in a group that may be similar and whose components differ.

    Rows come sorted by group and size, so that the lines to compare with follow each other. An edit changes
    two counts of letters by one at most, and only one if it changes the size, so lines whose ``letters`` differ more
    aren't similar.
    """
    keys = group.astype(np.int64) << 32
    ends = np.searchsorted(keys + sizes, keys + np.ceil(sizes / MIN_SIMILARITY).astype(np.int64) + 1, side="right")
    left, ahead = np.arange(len(group)), 0
    while len(left):
        ahead += 1
        left = left[left + ahead < ends[left]]
        near = left[components[left] != components[left + ahead]]
        most = most_edits(sizes[near], sizes[near + ahead])
        one, other = letters[near], letters[near + ahead]
        apart = (np.maximum(one, other) - np.minimum(one, other)).sum(axis=1)
        longer = sizes[near + ahead] - sizes[near]
        near = near[(longer <= most) & ((apart + longer <= 2 * most) | (sizes[near + ahead] > COUNTED_CHARS))]
        if len(near):
            yield near, near + ahead


def _unconnected(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Whole groups of rows sorted by ``GROUP`` and size, and the positions of their unconnected pairs."""
    for table in runs(batches, GROUP):
        bounds = group_bounds(table, GROUP)
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        sizes, components, part, low, high = (table.column(c).to_numpy() for c in ("size", "component", "part", "low", "high"))
        letters = np.stack([table.column(c).to_numpy() for c in LETTERS], axis=1).view(np.uint8)
        # Pairs within a part are compared where it meets itself, and only there.
        yield table, ((left[once], right[once]) for left, right in unconnected_pairs(group, sizes, letters, components)
                      for once in [(low[left] == high[left]) | (part[left] != part[right])])


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each line's unconnected pairs that with the fewest differing bits, as ids (a, b), a > b."""
    for table, pairs in _unconnected(batches):
        ids, bits = table.column("id").to_numpy(), table.column("bits").to_numpy().view(np.uint64)
        least, partner = np.full(len(ids), 65), np.arange(len(ids))
        for left, right in pairs:
            apart = np.bitwise_count(bits[left] ^ bits[right])
            for one, other in ((left, right), (right, left)):
                better = apart < least[one]
                least[one[better]], partner[one[better]] = apart[better], other[better]
        paired = np.flatnonzero(least <= 64)
        a, b = ids[paired], ids[partner[paired]]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are in any unconnected pair."""
    for table, pairs in _unconnected(batches):
        paired = np.zeros(len(table), bool)
        for left, right in pairs:
            paired[left] = paired[right] = True
        yield from table.filter(pa.array(paired)).to_batches()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The similar ones (a, b) of all unconnected pairs; those with a line that came without its text are not ``checked``."""
    def links(a: np.ndarray, b: np.ndarray, checked: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), pa.array(np.full(len(a), checked))],
                                          ["a", "b", "checked"])

    held: list[tuple[int, int, int, str, str]] = []

    def similar() -> pa.RecordBatch:
        a, b, most, left, right = zip(*held)
        held.clear()
        near = edit_distances(left, right, np.array(most)) <= np.array(most)
        return links(np.array(a)[near], np.array(b)[near], True)

    for table, pairs in _unconnected(batches):
        ids, sizes, texts = table.column("id").to_numpy(), table.column("size").to_numpy(), table.column("text").fill_null("").to_pylist()
        triples = np.concatenate([triple_table(texts[i:i + 500]).astype(np.uint16) for i in range(0, len(texts), 500)])
        for left, right in pairs:
            # The right one is the longer one.
            long = sizes[right] > BANDED
            if long.any():
                yield links(ids[left[long]], ids[right[long]], False)
                left, right = left[~long], right[~long]
            for i in range(0, len(left), 1000):
                one, other = left[i:i + 1000], right[i:i + 1000]
                most = most_edits(sizes[one], sizes[other])
                # Counts of at most ``BANDED`` add up to no more than that.
                shared = np.minimum(triples[one], triples[other]).sum(axis=1, dtype=np.uint16)
                maybe = shared >= sizes[other] - 2 - 3 * most
                one, other = one[maybe], other[maybe]
                held += zip(ids[one].tolist(), ids[other].tolist(), most[maybe].tolist(), [texts[i] for i in one], [texts[i] for i in other])
                if len(held) >= COMPARED:
                    yield similar()
    if held:
        yield similar()


@F.pandas_udf(BooleanType())
def are_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether lines have an edit similarity of ``MIN_SIMILARITY`` or more."""
    one, other = left.tolist(), right.tolist()
    lengths = np.maximum(left.str.len().to_numpy(), right.str.len().to_numpy()).astype(int)
    most = most_edits(lengths, lengths).astype(int)
    similar = may_be_near(one, other, most)
    short = np.flatnonzero(similar & (lengths <= BANDED))
    similar[short] = edit_distances([one[i] for i in short], [other[i] for i in short], most[short]) <= most[short]
    for i in np.flatnonzero(similar & (lengths > BANDED)):
        similar[i] = edits_at_most(one[i], other[i], int(most[i]))
    return pd.Series(similar)


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    """Each text without the lines at the given positions."""
    dropped = map(set, numbers)
    return pd.Series(["\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)
                      for t, gone in zip(texts, dropped)])


def verified(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The stored ``links`` (a, b) between ids whose ``texts`` (id, text) are similar."""
    pairs = (links.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"))
    return materialize(pairs.where(are_similar("left", "right")).select("a", "b"), new_folder(texts.sparkSession, "verified-links"))


def sharing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored (block, id, size, bits) of all lines that share a block, and their (id, text) with the counts of letters.

    Rows are dealt by range of (block, SimHash), so a block that holds many lines spreads over tasks. Most lines share
    no block, so texts and letters are only stored for those that do.
    """
    spark = lines.sparkSession
    entries = (lines.groupBy("id").agg(*[F.min(c).alias(c) for c in ["size", "bits", *BLOCKS]])
               .select("id", "size", "bits", F.explode(F.array_distinct(F.array(*BLOCKS))).alias("block")).where("block <> 0"))
    tasks = 1 + lines.count() * len(BLOCKS) // (2 * ROWS)
    shared = materialize(entries.repartitionByRange(tasks, "block", "bits").sortWithinPartitions("block", "bits", "id")
                         .mapInArrow(_shared, entries.schema), new_folder(spark, "shared-blocks"))
    ids = materialize(shared.select("id").distinct(), new_folder(spark, "shared-ids"))
    texts = lines.select("id", "text", *LETTERS).join(broadcast_if_small(ids), "id", "left_semi").dropDuplicates(["id"])
    return shared, materialize(texts, new_folder(spark, "line-texts"), "zstd")


def similar_groups(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, component) of all lines that are connected by similar lines sharing a block, from what ``sharing_lines`` stored.

    The nearest lines of each block are linked first, twice. All pairs that these links leave unconnected are compared after them,
    so a large group of near copies needs few comparisons and no similar pair of a block is missed. These are dealt by pairs of
    parts of a block.
    """
    spark = shared.sparkSession
    columns = ["id", "size", "bits"]
    first = materialize(shared.mapInArrow(_links, "a bigint, b bigint").distinct(), new_folder(spark, "line-links"))
    groups = materialize(connected_components(verified(first, texts)), new_folder(spark, "line-groups"))
    large = materialize(shared.groupBy("block").count().where(F.col("count") > PART), new_folder(spark, "large-blocks"))
    lettered = materialize(shared.join(texts.select("id", *LETTERS), "id"), new_folder(spark, "shared-letters"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def grouped() -> DataFrame:
        parts = (lettered.join(broadcast_if_small(groups), "id", "left").join(broadcast_if_small(large), "block", "left")
                 .select("block", *columns, *LETTERS, F.coalesce("component", "id").alias("component"),
                         F.coalesce(F.ceil(F.col("count") / PART), F.lit(1)).cast("int").alias("parts"))
                 .select("*", F.pmod("id", "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
                 .select("block", *columns, *LETTERS, "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
        return parts.repartition(tasks, *GROUP).sortWithinPartitions(*GROUP, "size", "id")

    nearest = materialize(grouped().mapInArrow(_nearest, "a bigint, b bigint").distinct(), new_folder(spark, "line-links"))
    groups = materialize(merged_groups(groups, verified(nearest, texts)), new_folder(spark, "line-groups"))
    rows = grouped()
    rows = materialize(rows.mapInArrow(_paired, rows.schema), new_folder(spark, "unconnected-lines"))
    # Texts come with their groups, not with each pair; those of long lines would need too much memory there.
    short = texts.select("id", "text").where(F.length("text") <= BANDED)
    found = materialize(rows.join(short, "id", "left").repartition(tasks, *GROUP).sortWithinPartitions(*GROUP, "size", "id")
                        .mapInArrow(_compared, "a bigint, b bigint, checked boolean").distinct(), new_folder(spark, "line-links"))
    links = found.where("checked").select("a", "b").union(verified(found.where("not checked").select("a", "b"), texts))
    return materialize(merged_groups(groups, links), new_folder(spark, "line-groups"))


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after joining those that the links (a, b) connect; other ids form groups of their own."""
    for end in ("a", "b"):
        named = broadcast_if_small(groups.select(F.col("id").alias(end), "component"))
        links = links.join(named, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = materialize(connected_components(links), new_folder(links.sparkSession, "merged-groups"))
    whole = broadcast_if_small(merged.select(F.col("id").alias("component"), F.col("component").alias("whole")))
    return (groups.join(whole, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))
            .union(merged.join(groups, "id", "left_anti").select("id", "component")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, lines): the positions, from 0, of each document's lines that another occurrence stands for.

    Ids may repeat with other texts, so ``text_key``, a hash of the text, tells which row is meant.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("doc_id is not null")
    folder = new_folder(spark, "lines")
    lines = materialize(docs.mapInArrow(_lines, "doc_id bigint, text_key bigint, line int, id bigint, size int, bits bigint, text string, "
                                        + ", ".join(f"{b} bigint" for b in LETTERS + BLOCKS)), folder, "zstd")
    shared, texts = sharing_lines(lines)
    places = materialize(lines.select("doc_id", "text_key", "line", "id"), new_folder(spark, "line-places"))
    # The texts of all lines are as large as the documents and not needed any more: an empty table takes their place.
    spark.range(0).write.mode("overwrite").parquet(folder)
    groups = similar_groups(shared, texts)
    grouped = places.join(broadcast_if_small(groups), "id", "left").select(
        "doc_id", "text_key", "line", F.coalesce("component", "id").alias("component"))
    repeated = materialize(grouped.groupBy("component").count().where("count > 1").select("component"), new_folder(spark, "repeated"))
    place = F.struct("doc_id", "text_key", "line")
    copies = grouped.join(broadcast_if_small(repeated), "component", "left_semi")
    kept = materialize(copies.groupBy("component").agg(F.min(place).alias("kept")), new_folder(spark, "kept-lines"))
    return (copies.join(broadcast_if_small(kept), "component").where(place != F.col("kept"))
            .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, each text without its repeated lines, and ``lines_dropped``.

    No document is removed, even if all its lines go. Null texts stay null. Rows that
    repeat id and text count as one document and lose the same lines; rows without a
    ``doc_id`` stay as they are. An existing column ``lines_dropped`` is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), F.xxhash64("text").alias("text_key"))
    gone = repeated_lines(docs).withColumnRenamed("doc_id", "key")
    text = F.when(F.col("lines").isNull() | F.col("row.text").isNull(), F.col("row.text")).otherwise(
        without_lines(F.coalesce("row.text", F.lit("")), F.coalesce("lines", F.array().cast("array<int>"))))
    return rows.join(gone, ["key", "text_key"], "left").select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_dropped"],
        F.coalesce(F.size("lines"), F.lit(0)).alias("lines_dropped"))
