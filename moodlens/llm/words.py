"""Texts as arrays of word codes: each distinct word of a batch becomes one Python string.

Invented or misspelt words aside, a text repeats its words, so work done once per
distinct word (tokenizing, hashing, weighting) and gathered back by code is far
cheaper than work per occurrence. Words are separated by Unicode white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from moodlens.llm.memory import enter_stage, return_freed

# Bytes of text handled at once inside a task.
SLICE_BYTES = 4 << 20

# White space as tokenizer patterns see it: the control characters U+001C to U+001F are not.
ODD_SEPARATORS = "[\x1c-\x1f]"
WHITE_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")


@dataclass(frozen=True)
class WordCodes:
    """Text i holds the words ``codes[starts[i]:starts[i + 1]]``, positions in ``words``.

    Empty strings may occur among the words, at white space around a text.
    """

    starts: np.ndarray
    codes: np.ndarray
    words: list[str]

    def __len__(self) -> int:
        return len(self.starts) - 1


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds about ``size`` bytes or list items of ``column`` at most, or one row."""
    enter_stage()
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last
    return_freed()


def word_codes(texts: pa.Array) -> WordCodes:
    """The words of every text; a null text has none."""
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring_regex(texts, ODD_SEPARATORS)).as_py():
        lists = pa.array([WHITE_SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    else:
        lists = pc.utf8_split_whitespace(texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return WordCodes(starts - starts[0], coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist())


def normalise(texts: pa.Array) -> pa.Array:
    """Lower-case words of letters and digits, one space apart."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+", " "), " ")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated positions start, start + 1, ... of every (start, length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordTable:
    """Arrays computed once per word and kept for later batches of the same Python worker.

    ``compute`` maps a list of new words to (values, lengths): the concatenated
    arrays and the length of each. Once the table holds ``limit`` words, it keeps those that
    came up most often, half of ``limit`` at most, and drops those that a single lookup had. This bounds
    its memory and changes no result. A worker keeps one table at a time: the first lookup in
    another one empties it.
    """

    in_use: WordTable | None = None

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.lookups = np.zeros(0, np.int64)
        self.values: np.ndarray | None = None

    def _keep_frequent(self) -> None:
        words, at = list(self.rows), np.fromiter(self.rows.values(), np.int64, len(self.rows))
        often = np.flatnonzero(self.lookups[at] > 1)
        often = often[np.argsort(-self.lookups[at[often]], kind="stable")[:self.limit // 2]]
        if not len(often):
            self._clear()
            return
        at = at[often]
        self.values = self.values[ranges(self.starts[at], self.lengths[at])]
        self.lengths, self.lookups = self.lengths[at], self.lookups[at]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.rows = {words[i]: row for row, i in enumerate(often.tolist())}

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(values, starts, lengths): the array of word i is ``values[starts[i]:starts[i] + lengths[i]]``."""
        if WordTable.in_use is not self:
            if WordTable.in_use is not None:
                WordTable.in_use._clear()
            WordTable.in_use = self
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > self.limit:
            self._keep_frequent()
            new = [w for w in words if w not in self.rows]
            if len(self.rows) + len(new) > self.limit:
                self._clear()
                new = words
        if new or self.values is None:
            values, lengths = self.compute(new)
            first = 0 if self.values is None else len(self.values)
            # A word may be given twice, so there can be more arrays than words.
            self.rows.update(zip(new, range(len(self.starts), len(self.starts) + len(new))))
            self.starts = np.concatenate([self.starts, first + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.lookups = np.concatenate([self.lookups, np.zeros(len(lengths), np.int64)])
            self.values = values if self.values is None else np.concatenate([self.values, values])
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        self.lookups[at] += 1
        return self.values, self.starts[at], self.lengths[at]
