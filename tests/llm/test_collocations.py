"""Collocations against a brute-force count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from moodlens.llm.collocations import collocations

SCHEMA = "doc_id bigint, lang string, text string, n int, phrase string"


def brute_force(rows: list[tuple], top: int, least: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["New", "new", "york", "é", "Ä", "of", "the", "the", "the", "city", "x y", "rare%d"]
    rows = [(rng.choice(["en", "en", "en", None, "l\nx"]), "".join(
        (w % rng.randrange(999) if "%" in w else w) + rng.choice([" "] * 9 + ["\t", "  ", ", ", ".", "\n", "\r\n"])
        for w in rng.choices(words, k=rng.randrange(60)))) for _ in range(150)]
    return rows + [("en", "the big apple core " * 40), ("en", None), ("fr", ""), (None, " ,. "), ("en", "one"), ("fr", "à la carte")]


@pytest.mark.parametrize("numbered", [2_000_000, 3])
def test_equals_brute_force(spark, numbered):
    rows = made_up(numbered)
    docs = spark.createDataFrame([(i, *r, 1, "clash") for i, r in enumerate(rows)], SCHEMA)
    got = sorted(tuple(r) for r in collocations(docs, top=40, min_count=5, max_numbered=numbered).collect())
    assert got and got == brute_force(rows, 40, 5)


def test_counts_past_64_bits(spark):
    from moodlens.llm.collocations import scored_phrases
    huge = 10**17
    phrases = spark.createDataFrame([([1], huge), ([2], huge), ([1, 2], huge - 1)], "phrase array<bigint>, n bigint")
    assert [tuple(r) for r in scored_phrases(phrases).collect()] == [([1, 2], huge - 1, huge, huge, 999_999)]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
