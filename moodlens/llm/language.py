"""Language of documents, told by hyperdimensional profiles.

Every letter has a random vector of 1 and -1, drawn from its code point. Three letters in a
row make one vector: each letter's vector is shifted by its place, and the three are bound by
multiplying them. Any two such vectors are nearly at right angles, so the sum of a text's
vectors, its bundle, keeps how often each group of letters occurs. A language's profile is the
bundle of its training texts, each with equal weight, and a text gets the language whose
profile has the largest cosine with the text's own bundle.

Letters are compared in lower case; all else counts as a space, so word beginnings and ends
take part. Whole texts are read, in tiles of bounded size, since a bundle is a sum. A text that
is null, empty or without a letter gets ``und`` and the score 0. Equal texts get equal results.
If two languages are equally close, the one whose name comes first wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import slices

UNDETERMINED = "und"
DIMENSIONS = 1024
# A profile is learned from about this many texts of its language.
TEXTS_PER_LANGUAGE = 5_000
# More distinct names than this are no languages; profiles take 8 KB each in every task.
MAX_LANGUAGES = 10_000
# Letter groups counted at once, and vectors of different groups held at once.
TILE = 1 << 17
VECTORS = 1 << 13
NO_LETTERS = r"[^\p{L}\p{M}]+"


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of 1 and -1 for each code point, always the same."""
    rows = [np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, np.int8) for c in letters]
    return np.array(rows, np.int8).reshape(-1, DIMENSIONS) * 2 - 1


def bundles(texts: pa.Array) -> np.ndarray:
    """The sum of the letter groups' vectors of each text; all 0 without a letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    words = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), NO_LETTERS, " "), " ")
    padded = pc.binary_join_element_wise("", words, "", " ")
    owner = np.repeat(np.arange(len(texts)), pc.utf8_length(padded).to_numpy(zero_copy_only=False))
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    known = np.zeros(0x110000, bool)
    known[points] = True
    letters = np.flatnonzero(known)
    place = np.zeros(0x110000, np.int64)
    place[letters] = np.arange(len(letters))
    codes, n = place[points], len(letters)
    third = letter_vectors(letters)
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    # Groups of letters, without those that reach into the next text.
    at = np.flatnonzero(owner[:-2] == owner[2:]) if len(owner) > 2 else np.zeros(0, np.int64)
    for low in range(0, len(at), TILE):
        here = at[low:low + TILE]
        group, distinct = pd.factorize((codes[here] * n + codes[here + 1]) * n + codes[here + 2])
        start, stop = owner[here[0]], owner[here[-1]] + 1
        counts = np.bincount((owner[here] - start) * len(distinct) + group, minlength=(stop - start) * len(distinct))
        counts = counts.reshape(stop - start, -1).astype(np.float32)
        for i in range(0, len(distinct), VECTORS):
            part = distinct[i:i + VECTORS]
            bound = first[part // (n * n)] * second[part // n % n] * third[part % n]
            out[start:stop] += counts[:, i:i + VECTORS] @ bound.astype(np.float32)
    # Marks such as accents belong to letters, and mean nothing alone.
    out[pc.invert(pc.match_substring_regex(words, r"\p{L}")).to_numpy(zero_copy_only=False)] = 0
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


@dataclass
class LanguageProfiles:
    """Language names in order and their profiles, rows of length 1."""

    names: list[str]
    vectors: np.ndarray

    def closest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and its cosine, 0 to 1."""
        found = unit(bundles(texts))
        if not self.names:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        near = found @ self.vectors.T
        best = near.argmax(axis=1)
        empty = ~found.any(axis=1)
        names = np.where(empty, UNDETERMINED, np.array(self.names, object)[best])
        return names, np.where(empty, 0, np.clip(near[np.arange(len(best)), best], 0, 1)).astype(float)

    def predict(self, text: Column) -> Column:
        """A struct of the language ``name`` and the ``score``, its cosine."""
        @F.pandas_udf("name string, score double")
        def language(texts: pd.Series) -> pd.DataFrame:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            found = [pd.DataFrame(dict(zip(("name", "score"), self.closest(part.column("text")))))
                     for part in slices(iter([batch]))]
            return pd.concat(found) if found else pd.DataFrame({"name": [], "score": []})
        return language(text)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed unit bundles of each language within a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        vectors = unit(bundles(batch.column("text"))).astype(np.float64)
        names = np.array(batch.column("lang").to_pylist(), object)
        for name in set(names):
            sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                     ["lang", "vector"])


def train_profiles(docs: DataFrame, row_id: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Learns from the texts of ``docs`` with their ``lang``; rows without either are left out.

    About ``per_language`` texts of each language take part, drawn by a hash of ``row_id``.
    """
    docs = docs.select(F.col(row_id).alias("_id"), "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = docs.groupBy("lang").count()
    if len(known := sizes.limit(MAX_LANGUAGES + 1).collect()) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    share = docs.sparkSession.createDataFrame(
        [(r.lang, min(1.0, per_language / r["count"])) for r in known], "lang string, _share double")
    chosen = (docs.join(F.broadcast(share), "lang")
              .where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000))
    # The sample has a bounded number of rows, so a few tasks learn from it.
    rows = chosen.select("lang", "text").repartition(32).mapInArrow(_sums, "lang string, vector array<double>").collect()
    names = sorted({r.lang for r in rows})
    sums = np.zeros((len(names), DIMENSIONS))
    for r in sorted(rows, key=lambda r: (r.lang, r.vector)):
        sums[names.index(r.lang)] += r.vector
    return LanguageProfiles(names, unit(sums).astype(np.float32))
