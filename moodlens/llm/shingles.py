"""Hashed word shingles of many texts at once.

Words are the lower-cased, white-space separated parts of a text; a shingle is a run
of five of them. A text of one to four words has one shingle of all its words, a text
without words has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from moodlens.llm.words import ranges, word_codes

WIDTH = 5
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles in order, repeats included, and the number per text."""
    coded = word_codes(pc.utf8_lower(texts))
    kept = np.array([w != "" for w in coded.words], bool)[coded.codes]
    before = np.concatenate([[0], np.cumsum(kept)])
    starts = before[coded.starts]
    words = np.concatenate([word_hashes(coded.words)[coded.codes[kept]], np.zeros(width, np.uint64)])
    n_words = np.diff(starts)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    at = ranges(starts[:-1], counts)
    ends = np.repeat(starts[1:], counts)
    out = np.zeros(len(at), np.uint64)
    for i in range(width):
        out = out * STEP + np.where(at + i < ends, words[at + i], np.uint64(0))
    return mix(out), counts


def per_text(reduce: np.ufunc, values: np.ndarray, counts: np.ndarray, empty: int) -> np.ndarray:
    """``reduce`` over the values of each text, and ``empty`` for a text without any."""
    out = np.full(len(counts), empty, values.dtype)
    full = counts > 0
    if full.any():
        out[full] = reduce.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out
