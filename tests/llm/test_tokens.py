"""Token files, prefix counts and piece ids against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from moodlens.llm import pieces, prefix_counts, token_files
from moodlens.llm.tokenizer import load, tokenizer_path
from moodlens.llm.words import WordTable

# Made up for the test: special strings, odd white space, scripts without spaces.
TEXTS = ["", None, "a", "Don't they'RE 'tis x'", "ab<|endoftext|>cd !!<|startoftext|>x", "<|endof", "é İstanbul ΣΑΣ ²½x",
         "中文没有空格" * 12, "a\x1cb\x1fc d", "  x ​ y\n\n\tz ", "=" * 90 + "a1b2", "\U0001f916\U0001f44d\U0001f3fd'll",
         "the same text", "the same text", "word " * 400]
SCHEMA = "doc_id bigint, text string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7 % 50, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("word_bpe_49k.json")


def test_token_files_round_trip(spark, docs, path, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/store", path)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/store").collect(), key=lambda r: r.doc_id)
    tokenizer, start = load(path), 0
    for row, (doc_id, text) in zip(got, sorted((i * 7 % 50, t or "") for i, t in enumerate(TEXTS))):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert len(got) == len(TEXTS)


def test_token_files_of_no_documents(spark, path, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/store", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/store").count() == 0


def test_packed_values_of_every_length():
    values, counts = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5]), np.array([0, 4, 0, 5])
    assert token_files.unpack(*token_files.pack(values, counts), counts).tolist() == values.tolist()


def test_every_prefix_has_the_librarys_count(docs, path):
    import unicodedata
    tokenizer = load(path)
    for row in prefix_counts.prefix_token_counts(docs, path).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = unicodedata.normalize("NFC", row.text or "")
        counts = prefix_counts.counts_of(row.prefix_counts)
        want = [len(e) for e in tokenizer.encode_batch([text[:k] for k in range(len(text) + 1)], add_special_tokens=False)]
        assert counts.tolist() == want and row.n_tokens == want[-1] and row.n_bytes == len((row.text or "").encode())


def test_longest_prefix_within_a_budget(spark, path):
    from pyspark.sql import functions as F
    counted = prefix_counts.prefix_token_counts(spark.createDataFrame([(1, "one two three")], "doc_id bigint, text string"), path)
    row = counted.select(prefix_counts.prefix_within(F.col("prefix_counts"), F.lit(2)).alias("most"),
                         prefix_counts.tokens_at(F.col("prefix_counts"), F.lit(7)).alias("at")).first()
    assert row.most >= len("one two ") and row.at == 2


@pytest.mark.parametrize("chunk", [7, 100, 1 << 15])
def test_piece_ids_equal_the_librarys_wherever_texts_are_cut(spark, chunk):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(5)
    texts = [*TEXTS, "x" * 50, " " * 40, "".join(rng.choice("abcdefgh") for _ in range(900)),
             "".join(rng.choice("ab 中x\n") for _ in range(900))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in pieces.decode_pieces(pieces.encode_pieces(docs, path, chunk=chunk), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (list(got[i].piece_ids), got[i].text) == (model.encode(text or ""), text or "")


def test_word_table_keeps_frequent_words():
    """A full table forgets words that came up once, not those that keep coming."""
    computed = []

    def lengths(words):
        computed.extend(words)
        return np.array([len(w) for w in words]), np.ones(len(words), np.int64)

    table = WordTable(lengths, limit=10)
    for i in range(20):
        words = ["the", "of", *(f"{'x' * i}{j}" for j in range(4))]
        values, starts, _ = table.lookup(words)
        assert values[starts].tolist() == [len(w) for w in words]
        assert len(table.rows) <= 10
    assert computed.count("the") == computed.count("of") == 1
    many = [f"word{i}" for i in range(30)]
    values, starts, _ = table.lookup(many)
    assert values[starts].tolist() == [len(w) for w in many]
