"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from moodlens.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of the nodes, and for each node its siblings as one text."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at - at % 3
            paths[i] += "".join(nodes[j] for j in range(first, min(first + 3, len(nodes))) if j != at)
            places[i] = at // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    """(part, id, leaf, subroot, root, digest of the siblings) of every (part, id, text)."""
    parts = {}
    for part, row_id, text in rows:
        parts.setdefault(part, []).append((row_id is not None, row_id or 0, leaf(part, row_id, text), row_id))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    built = [tree([x[2] for x in sorted(parts[p], key=lambda x: x[:3])]) for p in order]
    root, above = tree([subroot for subroot, _ in built])
    return [(p, x[3], x[2], subroot, root, digest(path + up)) for p, (subroot, paths), up in zip(order, built, above)
            for x, path in zip(sorted(parts[p], key=lambda x: x[:3]), paths)]


def actual(spark, rows: list[tuple]) -> list[tuple]:
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "part string, id bigint, text string, path string, _n int")
    frame = frame.withColumn("leaf", manifest.record_digest([F.col(c) for c in ("part", "id", "text")]))
    found = manifest.with_proofs(frame.select("part", "id", "leaf", "_n"), "part", "id", "leaf")
    assert found.where(manifest.folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    return [tuple(r) for r in found.select("part", "id", "leaf", "subroot", "root", manifest.path_digest(F.col("path"))).collect()]


def key(row: tuple) -> tuple:
    return tuple((v is not None, v or 0) if i == 1 else (v or "") for i, v in enumerate(row))


@pytest.mark.parametrize("apart", [1, 2, 5])
def test_proofs_equal_a_plain_version(spark, monkeypatch, apart):
    monkeypatch.setattr(manifest, "LEVELS_APART", apart)
    rng = random.Random(apart)
    rows = [(None, 1, "alone"), ("é", 2, None), ("é", 1, ""), ("z", None, "x"), ("z", None, "x"), ("z", 5, "long " * 9000),
            ("z", 5, "other text"), ("", 3, "a\nb")]
    rows += [("hot", rng.randrange(400), f"text {i % 50}") for i in range(300)] + [(f"s{i}", i, "t") for i in range(8)]
    assert sorted(actual(spark, rows), key=key) == sorted(expected(rows), key=key)


@pytest.mark.parametrize("rows", [[("a", 1, "x")], [("a", i, "x") for i in range(3)], [("a", i, "x") for i in range(4)]])
def test_small_trees(spark, rows):
    assert sorted(actual(spark, rows), key=key) == sorted(expected(rows), key=key)


def test_no_rows(spark):
    assert actual(spark, []) == []


def test_a_changed_text_does_not_verify(spark):
    frame = spark.createDataFrame([("a", i, f"line\n{i}") for i in range(10)], "part string, id bigint, text string")
    digests = {name: manifest.record_digest([F.col("id"), text]) for name, text in
               (("leaf", F.col("text")), ("changed", F.replace("text", F.lit("\n"))))}
    found = manifest.with_proofs(frame.select("part", "id", *[d.alias(n) for n, d in digests.items()]), "part", "id", "leaf")
    assert found.where(manifest.folded(F.col("changed"), F.col("path")) == F.col("root")).count() == 0
