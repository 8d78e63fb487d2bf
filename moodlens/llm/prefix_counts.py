"""Exact token counts at every prefix of a text, by dynamic programming.

The count at a prefix is the count at the start of the word it ends in, plus the
tokens of that word's first characters; the latter come from a table that holds each
distinct word once. One pass so gives the number of tokens of ``text[:k]`` for every
k, and questions such as "how long may the text be within a budget?" or "how many
tokens are left after a cut?" need no further encoding.

A long run without white space is solved by a second recurrence, over the encoding of
its own prefixes: the last piece of each follows from a shorter prefix, because two
neighbouring pieces stand in a byte-pair encoding exactly if they also do so alone. It
takes linear time however long the run is.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from moodlens.llm.tokenizer import load
from moodlens.llm.words import ODD_SEPARATORS, WordTable, ranges, slices, word_codes

WORD_END = "</w>"
# Longer runs use the recurrence over their own prefixes; shorter ones look each prefix up.
LONG_RUN = 40
# A worker keeps at most so many prefixes and piece pairs.
MAX_KEPT = 1_000_000

# Latin text, for which normalisation only lowers the case, character by character.
PLAIN = regex.compile("[\0-įı-ɏ]*").fullmatch


class PrefixCounter:
    """Counts tokens of word prefixes for a byte-level byte-pair tokenizer with word ends."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer: Tokenizer = load(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        if spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("prefix counts need a tokenizer with word ends")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.closed = self.tokenizer.model
        self.open = models.BPE(vocabulary, [tuple(m) for m in spec["model"]["merges"]])
        self.inner = {p for p in vocabulary if not p.endswith(WORD_END)}
        self.final = {p.removesuffix(WORD_END) for p in vocabulary if p.endswith(WORD_END)}
        self.begun = {p[:i] for p in self.inner | self.final for i in range(1, len(p) + 1)}
        # Byte-level text writes every byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.letters = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self.counts: dict[str, int] = {}
        self.neighbours: dict[tuple[str, str, bool], bool] = {}

    def _as_bytes(self, text: str) -> str:
        return text.encode("utf-8").decode("latin-1").translate(self.letters)

    def _joins(self, left: str, right: str, closed: bool) -> bool:
        key = left, right, closed
        if key not in self.neighbours:
            if len(self.neighbours) > MAX_KEPT:
                self.neighbours.clear()
            found = (self.closed if closed else self.open).tokenize(left + right)
            self.neighbours[key] = len(found) == 2 and found[0].value == left
        return self.neighbours[key]

    def long_run(self, run: str) -> list[int]:
        """Tokens of ``run[:k]`` taken as a word, for k = 1 .. len(run); ``run`` is byte-level text."""
        n, last, counts = [0] * (len(run) + 1), [""] * (len(run) + 1), [0] * (len(run) + 1)
        for i in range(len(run)):
            for j in range(i + 1, len(run) + 1):
                piece = run[i:j]
                if piece not in self.begun:
                    break
                if piece in self.inner and not last[j] and (i == 0 or self._joins(last[i], piece, False)):
                    n[j], last[j] = n[i] + 1, piece
                if piece in self.final and not counts[j] and (i == 0 or self._joins(last[i], piece, True)):
                    counts[j] = n[i] + 1
        return counts[1:]

    def _run(self, run: str) -> list[int]:
        """Tokens of every prefix, by characters, of one run that the pattern keeps together."""
        if len(run) > LONG_RUN:
            ends = np.cumsum([len(c.encode("utf-8")) for c in run])
            return np.array(self.long_run(self._as_bytes(run)))[ends - 1].tolist()
        out = []
        for k in range(1, len(run) + 1):
            part = run[:k]
            count = self.counts.get(part)
            if count is None:
                if len(self.counts) > MAX_KEPT:
                    self.counts.clear()
                parts = [part] if part[0] != "'" else self.pattern.findall(part)
                count = self.counts[part] = sum(len(self.closed.tokenize(self._as_bytes(p))) for p in parts)
            out.append(count)
        return out

    def _lowered(self, word: str) -> list[int]:
        before, out = 0, []
        for run in self.pattern.findall(word):
            out += [before + n for n in self._run(run)]
            before = out[-1]
        return out

    def word(self, word: str) -> list[int]:
        """Tokens of ``word[:k]`` for k = 1 .. len(word); the word has no white space."""
        if any(s in word for s in self.special):
            return self._with_special(word)
        if PLAIN(word):
            return self._lowered(word.lower())
        # Prefixes end at characters of the composed form; one that lowers to several ends after them all.
        lowered = [c.lower() for c in word]
        ends = np.cumsum([len(c) for c in lowered])
        return np.array(self._lowered("".join(lowered)))[ends - 1].tolist()

    def _with_special(self, word: str) -> list[int]:
        """Words that hold a special token's string: it is one token, once it is complete."""
        at, special = min((word.index(s), s) for s in self.special if s in word)
        head = self.word(word[:at]) if at else []
        runs = [m.start() for m in self.pattern.finditer(word[:at].lower())] if PLAIN(word[:at]) else []
        tail_from = runs[-1] if runs else 0
        base = head[tail_from - 1] if tail_from else 0
        partial_counts = [base + len(self.tokenizer.encode(word[tail_from:at + k], add_special_tokens=False))
                          for k in range(1, len(special))]
        done = (head[-1] if head else 0) + 1
        rest = word[at + len(special):]
        return [*head, *partial_counts, done, *([done + n for n in self.word(rest)] if rest else [])]

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.word(w) if w else [] for w in words]
        return (np.fromiter((n for f in found for n in f), np.int32),
                np.fromiter(map(len, found), np.int64, len(found)))


@lru_cache(maxsize=2)
def _prefix_table(path: str) -> WordTable:
    return WordTable(PrefixCounter(path).words, limit=400_000)


def _is_space() -> np.ndarray:
    table = np.zeros(0x3002, bool)
    table[[i for i in range(len(table)) if chr(i).isspace() and not regex.match(ODD_SEPARATORS, chr(i))]] = True
    return table


SPACE = _is_space()


def prefix_steps(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """How the count changes at every character of all texts, and the characters of each text."""
    coded = word_codes(texts)
    values, starts, lengths = _prefix_table(path).lookup(coded.words)
    # Changes within each word; the first is its whole count, since the words before it are complete.
    steps = np.diff(values, prepend=0)
    steps[starts[lengths > 0]] = values[starts[lengths > 0]]
    joined = "".join(texts.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.zeros(len(points), np.int32)
    out[~SPACE[np.minimum(points, len(SPACE) - 1)]] = steps[ranges(starts[coded.codes], lengths[coded.codes])]
    return out, np.fromiter((len(t) for t in texts.to_pylist()), np.int64, len(texts))


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text").to_pylist()
        texts = pa.array([unicodedata.normalize("NFC", t or "") for t in texts], pa.string())
        steps, chars = prefix_steps(texts, path)
        ends = np.cumsum(chars)
        before = np.concatenate([[0], np.cumsum(steps)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(before[ends] - before[ends - chars], pa.int64()),
             pa.array([zlib.compress(steps[a:b].astype("<i4").tobytes(), 1) for a, b in zip(ends - chars, ends)],
                      pa.binary())],
            ["doc_id", "n_bytes", "n_tokens", "prefix_counts"])


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, prefix_counts) for every (doc_id, text) row.

    ``prefix_counts`` holds the exact count at every prefix, for ``tokens_at`` and
    ``prefix_within``. Prefixes are cut between code points of the text in composed
    form (NFC). Null texts count as empty and have 0 tokens; repeated rows stay.
    """
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sized.mapInArrow(partial(_count, path=tokenizer_path),
                            "doc_id bigint, n_bytes bigint, n_tokens bigint, prefix_counts binary")


def counts_of(stored: bytes) -> np.ndarray:
    """Tokens of ``text[:k]`` for k = 0 .. the text's length."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(zlib.decompress(stored), "<i4"))])


def tokens_at(prefix_counts: Column, length: Column) -> Column:
    """Tokens of the text cut after ``length`` characters."""
    @F.pandas_udf("bigint")
    def count(stored: pd.Series, cut: pd.Series) -> pd.Series:
        return pd.Series([int((c := counts_of(s))[min(max(k, 0), len(c) - 1)]) for s, k in zip(stored, cut)])
    return count(prefix_counts, length)


def prefix_within(prefix_counts: Column, budget: Column) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens."""
    @F.pandas_udf("bigint")
    def longest(stored: pd.Series, most: pd.Series) -> pd.Series:
        return pd.Series([int(np.flatnonzero(counts_of(s) <= max(m, 0))[-1]) for s, m in zip(stored, most)])
    return longest(prefix_counts, budget)
