"""Benchmark items that occur in documents, word for word or with a few edits.

An item may differ from a passage by one edit per 20 characters. Cut into one piece
more than this budget, at least one piece must occur unchanged (pigeonhole). All pieces
are searched at once; around each hit, the item is compared by edit distance.

Items of under 30 characters leave too little to compare once they are changed. They are found where
they stand word for word, from the beginning of a word to the end of one.

Items and texts are compared as lower-case words, without punctuation and line breaks. Texts of any
length are searched whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodlens.llm.edits import Pattern
from moodlens.llm.words import SLICE_BYTES, normalise, slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

CHARS_PER_EDIT = 20
# Shorter items are found word for word only.
MIN_CHARS = 30
# Items of fewer words, such as a plain yes, are reported, but no document is dropped for them.
MIN_WORDS = 3
# Items searched in one pass over the documents, in characters; larger benchmarks take more passes.
PASS_CHARS = 8_000_000


def plain_words(texts: pa.Array) -> pa.Array:
    """Normalised texts in which both small forms of the Greek sigma are one letter, as its capital is."""
    return pc.replace_substring(normalise(texts), "ς", "σ")


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece) for one piece more than the edits the item may have."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [i * len(item) // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class ItemSearch:
    """Finds benchmark items, given as (item_id, normalised text), in normalised texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.patterns: dict[int, Pattern] = {}
        where: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text) in enumerate(items):
            for offset, piece in pieces(text) if len(text) >= MIN_CHARS else [(0, f" {text} ")]:
                where[piece].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The items that occur in ``text``, each with its fewest edits."""
        if not self.items:
            return []
        starts: dict[int, set[int]] = defaultdict(set)
        text = f" {text} "
        for end, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                starts[number].add(end + 1 - length - offset)
        found = []
        for number, expected in starts.items():
            item_id, item = self.items[number]
            if len(item) < MIN_CHARS:
                found.append({"item_id": item_id, "edits": 0})
                continue
            budget = len(item) // CHARS_PER_EDIT
            pattern = self.patterns.setdefault(number, Pattern(item))
            best, compared = budget + 1, None
            for start in sorted(expected):
                # Hits whose matches would start close together are compared once, in one wider window.
                if compared is not None and start <= compared + budget:
                    continue
                compared = start
                window = text[max(0, start - budget):start + len(item) + 3 * budget]
                best = min(best, pattern.best_within(window)[0])
                if not best:
                    break
            if best <= budget:
                found.append({"item_id": item_id, "edits": best})
        return sorted(found, key=lambda f: (f["item_id"] is None, f["item_id"], f["edits"]))


def leaks_in(text: Column, items: list[tuple[int, str]]) -> Column:
    """The benchmark items found in a text: an array of (item_id, edits)."""
    @F.pandas_udf("array<struct<item_id: bigint, edits: int>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = ItemSearch(items)
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            yield pd.Series([search.find(t or "") for part in slices(iter([batch]), size=SLICE_BYTES)
                             for t in plain_words(part.column("text")).to_pylist()], dtype=object)
    return leaks(text)


def benchmark_passes(benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, normalised text), in lists of about ``pass_chars`` characters, collected one at a time."""
    @F.pandas_udf(StringType())
    def plain(texts: pd.Series) -> pd.Series:
        return plain_words(pa.array(texts, pa.string())).to_pandas()

    items = materialize(benchmark.select("item_id", plain("text").alias("text")).where("text <> ''").distinct(),
                        new_folder(benchmark.sparkSession, "benchmark-items"))
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars + 1
    for i in range(passes):
        yield [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item found in a document.

    ``edits`` is the fewest insertions, deletions and substitutions between the item
    and a passage of the text. Null items and those without a letter or digit match nothing, null texts
    hold nothing; repeated documents and items are reported each.
    """
    found = [materialize(docs.select("doc_id", F.explode(leaks_in(F.col("text"), items)).alias("leak")),
                         new_folder(docs.sparkSession, "leaks")) for items in benchmark_passes(benchmark)]
    return reduce(DataFrame.unionAll, found).select("doc_id", "leak.item_id", "leak.edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item of three words or more."""
    for items in benchmark_passes(benchmark):
        telling = [(item_id, text) for item_id, text in items if text.count(" ") + 1 >= MIN_WORDS]
        docs = materialize(docs.where(F.size(leaks_in(F.col("text"), telling)) == 0), new_folder(docs.sparkSession, "clean"))
    return docs
