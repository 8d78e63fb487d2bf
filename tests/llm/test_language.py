"""Language profiles against a plain bundle, and on texts held out of the training."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodlens.llm import language

# Made-up languages: words of their own syllables.
SYLLABLES = {"aa": ["ba", "lo", "mi", "ten"], "bb": ["krü", "scht", "ogg", "ein"], "中": ["中文", "没有", "空格"]}


def text(name: str, rng: random.Random, n: int = 40) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[name], k=3)) for _ in range(n))


def plain_bundle(value: str) -> np.ndarray:
    """The sum over all groups of three letters, one by one."""
    letters = " " + " ".join("".join(c if c.isalpha() else " " for c in value.lower()).split()) + " "
    out = np.zeros(language.DIMENSIONS)
    for a, b, c in zip(letters, letters[1:], letters[2:]):
        x, y, z = (language.letter_vectors(np.array([ord(v)]))[0].astype(int) for v in (a, b, c))
        out += np.roll(x, 2) * np.roll(y, 1) * z
    return out if letters.strip() else 0 * out


@pytest.mark.parametrize("tile", [3, 1 << 17])
def test_bundles_equal_the_plain_sum(monkeypatch, tile):
    monkeypatch.setattr(language, "TILE", tile)
    monkeypatch.setattr(language, "VECTORS", 5)
    texts = ["Ab, cd!", "", None, "x", "12 34", "ÄB c\n\nd " * 3, "中文没有", "b-b"]
    want = np.array([plain_bundle(t or "") for t in texts])
    assert np.array_equal(language.bundles(pa.array(texts, pa.string())), want)


def test_no_texts():
    assert language.bundles(pa.array([], pa.string())).shape == (0, language.DIMENSIONS)


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(i, name, text(name, rng), 0.5) for i, name in enumerate(list(SYLLABLES) * 30)]
    docs = spark.createDataFrame([*rows, (None, "aa", "x", 0.1), (900, None, "y", 0.1), (901, "aa", None, 0.1)],
                                 "doc_id bigint, lang string, text string, score double")
    profiles = language.train_profiles(docs.where("doc_id < 45 OR doc_id >= 900 OR doc_id IS NULL"))
    found = docs.select("doc_id", "lang", "text", profiles.predict(F.col("text")).alias("p")).where("doc_id >= 45").collect()
    assert profiles.names == ["aa", "bb", "中"]
    for r in found:
        assert 0 <= r.p.score <= 1
        if r.text is None:
            assert (r.p.name, r.p.score) == ("und", 0)
        elif r.lang:
            assert r.p.name == r.lang and r.p.score > 0.8


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, "aa", "bami"), (2, "bb", "kreinogg")], "doc_id bigint, lang string, text string")
    profiles = language.train_profiles(docs)
    odd = spark.createDataFrame([("", ), (None, ), ("12 \u0301!", ), ("bami " * 300_000, ), ("BAMI", ), ("BAMI", )], "text string")
    found = [tuple(r.p) for r in odd.select(profiles.predict(F.col("text")).alias("p")).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and [name for name, _ in found[3:]] == ["aa"] * 3 and found[4] == found[5]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    profiles = language.train_profiles(docs)
    assert docs.select(profiles.predict(F.col("text"))).count() == 0
    one = spark.createDataFrame([("abc", )], "text string").select(profiles.predict(F.col("text")).alias("p")).first()
    assert tuple(one.p) == ("und", 0.0)


def test_few_texts_of_a_large_language_are_drawn(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'aa' AS lang", "'bami' AS text")
    assert language.train_profiles(docs, per_language=50).names == ["aa"]
