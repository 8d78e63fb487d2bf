"""Near duplicates, repeated lines, fingerprints and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest
from moodlens.llm import decontaminate, fingerprints, line_dedup, ngram_join
from moodlens.llm.edits import Pattern, edit_distance, edit_distances, edits_at_most
from moodlens.session import shared_dir

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def words(n: int) -> list[str]:
    return [RNG.choice(WORDS) for _ in range(n)]


def changed(text: list[str], edits: int) -> list[str]:
    text = text.copy()
    for _ in range(edits):
        text[RNG.randrange(len(text))] = "zz"
    return text


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    bases = [words(RNG.choice([3, 30, 120, 400])) for _ in range(25)]
    near = [changed(b, RNG.randint(1, 6)) for b in bases for _ in range(3)]
    return [" ".join(t) for t in bases + near + bases[:8]] + ["", None, "one"]


def shingle_set(text: str | None) -> frozenset:
    w = (text or "").lower().split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(min(len(w), 1), len(w) - 4)))


def test_classes_and_links_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id bigint, text string, text_id int")
    got = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    sets = [shingle_set(t) for t in texts]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(sets[i], sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {i: got[i].class_id for i in got} == dict(enumerate(label))
    for i, own in enumerate(sets):
        assert got[i].n_links == sum(alike(own, s) for s in set(sets) - {own})
    kept = ngram_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label)


def test_one_occurrence_of_each_line_stays(spark):
    line, other = " ".join(words(60)), " ".join(words(60))
    near = line.replace(" ", "  ", 1).upper() + "!"
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"short\n{near}"), (3, None), (4, ""), (5, other), (5, other), (None, line)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lines string")
    got = sorted((r.doc_id or 0, r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(docs).collect() if r.doc_id != 3)
    assert got == [(0, line, 0), (1, f"{line}\nshort\n{other}", 0), (2, "", 2), (4, "", 0), (5, "", 1), (5, "", 1)]


def test_short_lines_count_like_long_ones(spark):
    rows = [(1, "All rights reserved.\n\nOnce more"), (2, "a\nall rights reserved\n\n--"), (3, "ALL RIGHTS RESERVED\n\n--\nonce more\n--")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "a\n\n--", 3: "\n--\n--"}


def test_lines_with_changed_words_are_found_as_by_brute_force(spark):
    rng = random.Random(8)
    lines = []
    for size in (8, 15, 25, 40, 80, 150) * 8:
        base = [rng.choice(WORDS) for _ in range(size)]
        lines.append(" ".join(base))
        for edits in (1, max(1, size // 20), max(1, size // 12)):
            near = base.copy()
            for at in rng.sample(range(size), edits):
                near[at] = rng.choice(WORDS)
            lines.append(" ".join(near))
    label = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            most = 0.1 * max(len(a), len(b))
            if label[i] != label[j] and abs(len(a) - len(b)) <= most and edit_distance(a, b) <= most:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    got = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    want = {i for i, first in enumerate(label) if i != first}
    assert len(want) > 100 and got <= want and len(got) >= 0.99 * len(want)


def test_all_similar_lines_with_a_common_beginning_are_found(spark):
    """400 lines share their first half, so that similar ones are far apart among them."""
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lines = []
    for _ in range(200):
        one, two = ("".join(rng.choices(letters, k=8)) for _ in range(2))
        lines += [f"common beginning {one} {two}", f"common beginning {one} {two[:-1]}{rng.choice('0123456789')}"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    got = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert got == set(range(1, 400, 2))


def test_similar_lines_of_one_long_word_are_found(spark):
    """A changed letter gives the only long word of a line another hash, so the SimHashes of such lines are far apart."""
    rng = random.Random(5)
    lines = []
    for _ in range(40):
        word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20))
        lines += [f"so {word}", f"so {word[:-1]}{rng.choice('0123456789')}"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    got = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert got == set(range(1, 80, 2))


def test_edit_distances():
    def plain(a: str, b: str, free: bool) -> int:
        row = [0] * (len(b) + 1) if free else list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row) if free else row[-1]
    for _ in range(500):
        a, b = ("".join(RNG.choice("abc") for _ in range(RNG.randint(0, 12))) for _ in range(2))
        assert all(edits_at_most(a, b, n) == (plain(a, b, False) <= n) for n in range(9))
        assert edit_distance(a, b) == plain(a, b, False) and Pattern(a).best_within(b)[0] == plain(a, b, True)


def test_distances_of_many_pairs_equal_those_of_single_ones():
    rng = random.Random(2)
    left = ["".join(rng.choices("abcé中\U0001f916 ", k=rng.randrange(size))) for size in (2, 64, 66, 200) for _ in range(100)]
    right = [t[:9] + "q" + t[12:] if i % 2 else t[::-1] + "ab" for i, t in enumerate(left)]
    assert edit_distances(left, right).tolist() == [edit_distance(a, b) for a, b in zip(left, right)]
    assert edit_distances([], []).tolist() == []


def test_edit_distances_up_to_a_limit():
    """Distances within the limit are exact, also of long texts that shift against each other; others exceed it."""
    draw = random.Random(5)
    left = ["".join(draw.choices("abcdefgh ", k=draw.randint(150, 700))) for _ in range(600)]
    right = []
    for text in left:
        edits, at = draw.randint(0, len(text) // 5), draw.randint(0, len(text))
        right.append(draw.choice([text[:at] + "x" * edits + text[at:], text[:at] + text[at + edits:],
                                  text[edits:] + "y" * edits, "".join(draw.choices("abcdefgh ", k=len(text)))]))
    most = [max(len(a), len(b)) // 10 for a, b in zip(left, right)]
    true = [edit_distance(a, b) for a, b in zip(left, right)]
    assert 100 < sum(t <= m for t, m in zip(true, most)) < 500
    found = edit_distances(left, right, most).tolist()
    assert [min(f, m + 1) for f, m in zip(found, most)] == [min(t, m + 1) for t, m in zip(true, most)]


def test_texts_of_lines_that_share_nothing_do_not_stay_on_disk(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, "".join(rng.choices("abcdefghijk lmnop", k=4000))) for i in range(300)], "doc_id bigint, text string")
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    line_dedup.repeated_lines(docs)
    assert stored() - before < 300_000


def test_leaks_within_the_edit_budget_are_found(spark):
    item = " ".join(words(40))
    edited = item[:50] + "q" + item[51:120] + item[121:]
    rows = [(1, f"{' '.join(words(50))} {item.upper()}. {' '.join(words(9))}"), (2, f"x {edited} y"), (3, " ".join(words(80))), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "the")], "item_id bigint, text string")
    assert sorted(map(tuple, decontaminate.benchmark_leaks(docs, benchmark).collect())) == [(1, 7, 0), (2, 7, 2)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_likeness_follows_similarity(spark, texts):
    rows = [(i, t or "") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprints.edit_response(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    errors = []
    for i, text in rows:
        after, cut = rows[i - 1][1], len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        a, b = shingle_set(text), shingle_set(edited)
        errors.append(abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)))
    assert sum(errors) / len(errors) < 0.05


def test_short_items_and_capitals_are_found(spark):
    rows = [(1, "Quiz: what is the capital of PERU?"), (2, "What is the capital of Peruvia"), (3, "ΟΔΟΣ ΣΟΦΙΑΣ ΚΑΙ ΑΛΛΟΣ ΔΡΟΜΟΣ ΕΔΩ"),
            (4, "yes, of course"), (5, "x" * 300_000 + " what is the capital of peru")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "Οδος Σοφιας και αλλος δρομος εδω"), (3, "Yes!"), (4, "?")],
                                      "item_id bigint, text string")
    assert sorted(map(tuple, decontaminate.benchmark_leaks(docs, benchmark).collect())) == [(1, 1, 0), (3, 2, 0), (4, 3, 0), (5, 1, 0)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {2, 4}


def test_leaks_equal_brute_force(spark):
    """Every item is compared with every part of every text."""
    rng = random.Random(11)
    items = [" ".join(rng.choices(WORDS, k=rng.randrange(2, 25))) for _ in range(20)]
    texts = []
    for item in items * 3:
        edited = list(item)
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(len(edited))] = rng.choice("xyz")
        texts.append(" ".join([*rng.choices(WORDS, k=9), "".join(edited), *rng.choices(WORDS, k=9)]))
    want = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            if len(item) >= decontaminate.MIN_CHARS:
                edits = Pattern(item).best_within(text)[0]
                if edits <= len(item) // decontaminate.CHARS_PER_EDIT:
                    want.add((i, j, edits))
            elif f" {item} " in f" {text} ":
                want.add((i, j, 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert len(want) > 20 and set(map(tuple, decontaminate.benchmark_leaks(docs, benchmark).collect())) == want


def test_repeated_and_missing_ids_keep_their_texts(spark):
    base, other = words(60), " ".join(words(60))
    near = " ".join(changed(base, 1))
    rows = [(1, " ".join(base)), (1, other), (1, other), (None, near), (2, None), (2, "a\nb"), (None, "alone in the world"), (3, near)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, text_key string")
    got = {(r.doc_id, r.class_id, r.n_links, r.n_copies) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {(1, 1, 1, 1), (1, 1, 0, 2), (None, 1, 1, 2), (3, 1, 1, 2), (2, 2, 0, 1), (None, None, 0, 1)}
    kept = ngram_join.keep_one_of_each_class(docs)
    key = lambda r: (r[0] or 0, r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted(
        [(1, rows[0][1]), (1, other), (2, None), (2, "a\nb"), (None, "alone in the world")], key=key)
    assert kept.columns == docs.columns


def test_lines_of_repeated_ids(spark):
    line = " ".join(words(30))
    rows = [(1, f"{line}\nfirst"), (1, f"second\n{line}"), (1, None), (2, line), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = sorted(r.text or "" for r in line_dedup.drop_repeated_lines(docs).collect())
    assert len(texts) == 5 and sum(t.count(line) for t in texts) == 1 and any("first" in t for t in texts) and any("second" in t for t in texts)


def test_lines_of_empty_tables_and_very_long_lines(spark):
    long = "na " * 50_000 + " ".join(words(40_000))
    docs = spark.createDataFrame([(1, long), (2, f"{long} end"), (3, None), (4, "\n \n")], "doc_id bigint, text string")
    got = {r.doc_id: r.lines_dropped for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
