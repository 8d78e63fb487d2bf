"""Restoring disguised words: a noisy-channel decoder over character lattices.

A disguised word such as ``1d!0t``, ``i.d.i.o.t`` or ``iiidiot`` is read as the output of
a channel that swaps letters for look-alikes, puts separators between them and repeats
them. Every character gives a few readings, each with a cost; Viterbi search finds the
readings that are cheapest together with a character trigram model of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import slices

# Letters that a look-alike may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = ".-_*~'` "
SWAP_COST, REPEAT_COST, SEPARATOR_COST = 1.0, 0.5, 0.5
# Of keeping a space between single letters as the end of a word.
BOUNDARY_COST = 4.5

# Symbols of the character model: the boundary of a word, a to z, and any other letter.
SYMBOLS = 28
OTHER = 27

# Punctuation around a word, which stands for no letter.
BEFORE, AFTER = ".,;:?\"'()[]{}", ".,;:?!\"'()[]{}"
# Anything but letters inside a word, or a letter twice in a row.
DISGUISED = regex.compile(r"\P{L}|(\p{L})\1")
LETTERS = regex.compile(r"\p{L}+")


def symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else OTHER


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS ** 3, np.int64)
    of = np.zeros(0x251, np.int32)
    of[[i for i in range(len(of)) if chr(i).isalpha()]] = OTHER
    of[97:123] = of[65:91] = np.arange(1, 27)
    # Counting takes about 30 bytes for every character.
    for batch in slices(batches, size=1 << 20):
        text = "\n".join(t or "" for t in batch.column("text").to_pylist())
        codes = of[np.minimum(np.frombuffer(f"\n\n{text}\n".encode("utf-32-le"), "<u4"), len(of) - 1)]
        total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character after two others, relative to an even choice, over all texts."""
    counts = np.full(SYMBOLS ** 3, 0.1)
    # At most SYMBOLS ** 3 rows reach the driver.
    for row in (docs.select("text").mapInArrow(_count_trigrams, "trigram bigint, n bigint")
                .groupBy("trigram").agg(F.sum("n").alias("n")).collect()):
        counts[row.trigram] += row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)) + np.log(SYMBOLS)


class Decoder:
    """Restores single words with a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def words(self, word: str) -> list[str]:
        """The letter runs of a lower-cased word, and the restored word if it may be disguised.

        Letters with spaces between them are read as one word, as several, and without the
        one-letter words they start with, such as ``a`` in ``a l o s e r``.
        """
        plain = LETTERS.findall(word)
        word = word.lstrip(BEFORE).rstrip(AFTER)
        if plain and DISGUISED.search(word):
            plain += LETTERS.findall(self.restore(word))
            if " " in word:
                plain += LETTERS.findall(self.restore(word, boundaries=True))
            while word[1:2] == " " and word[0].isalpha() and self.model[0][symbol(word[0])][0] > 0:
                word = word[2:]
                plain += LETTERS.findall(self.restore(word))
        return plain

    def restore(self, word: str, boundaries: bool = False) -> str:
        """The most likely word behind ``word``; with ``boundaries``, a space may end a word."""
        # For the last two symbols and the last character read: the best score and its path, as a linked list.
        states: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
        for char in word:
            following: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}

            def offer(key: tuple[int, int, str], score: float, path: tuple | None) -> None:
                if key not in following or following[key][0] < score:
                    following[key] = score, path

            readings = [(char, 0.0)] if char.isalpha() else [(c, SWAP_COST) for c in LOOK_ALIKES.get(char, "")]
            for (a, b, last), (score, path) in states.items():
                if char in SEPARATORS or not readings:
                    offer((a, b, last), score - SEPARATOR_COST, path)
                if boundaries and char == " ":
                    offer((b, 0, char), score - BOUNDARY_COST + self.model[a][b][0], (char, path))
                for letter, cost in readings:
                    if letter == last:
                        offer((a, b, last), score - cost - REPEAT_COST, path)
                    c = symbol(letter)
                    offer((b, c, letter), score - cost + self.model[a][b][c], (letter, path))
            states = following
        best = max(states.items(), key=lambda s: (s[1][0] + self.model[s[0][0]][s[0][1]][0], s[0]))
        letters, path = [], best[1][1]
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))
