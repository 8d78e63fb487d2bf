"""Token ids of whole texts from a ``tokenizers`` JSON file, encoding every distinct word once.

This holds for tokenizers whose pre-tokenizer drops white space, such as byte-pair
encodings with word ends: no token spans two words, so the ids of a text are those
of its words in order.
"""

from __future__ import annotations

import os
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from moodlens.llm.words import WordTable, ranges, word_codes

# Distinct words encoded as one text.
WORDS_PER_TEXT = 256


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and the number of ids of each word."""
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    parts = [words[i:i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
    for part, coded in zip(parts, tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)):
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        at = np.fromiter(map(itemgetter(0), coded.offsets), np.int64, len(coded))
        ids.append(np.array(coded.ids, np.int32))
        counts.append(np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(part)))
    return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=2)
def _token_table(path: str) -> WordTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = load(path)
    return WordTable(lambda words: encode_words(tokenizer, words))


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and the number of ids of each text. Null counts as empty."""
    coded = word_codes(texts)
    values, starts, lengths = _token_table(path).lookup(coded.words)
    per_word = lengths[coded.codes]
    before = np.concatenate([[0], np.cumsum(per_word)])
    return values[ranges(starts[coded.codes], per_word)], np.diff(before[coded.starts])
