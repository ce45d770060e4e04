"""Exact copies, near duplicates and components against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import components, exact_dedup, near_duplicates

DOCS = "doc_id bigint, text string, number string, row int"
SPACE = r"[\x20\x09-\x0D]+"


def made_up_texts(seed):
    """Random texts, many of them altered copies of others, and odd rows."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(r.choices(words, k=r.choice([1, 2, 3, 8, 12, 30, 90, 200]))) for _ in range(25)]
    for _ in range(90):
        copy = r.choice(texts).split(" ")
        for _ in range(r.choice([0, 0, 1, 1, 2, 4])):
            copy[r.randrange(len(copy))] = r.choice(words)
        texts.append((" " if r.random() < 0.8 else "\n\t").join(copy))
    return texts + [None, "", "  \n", "W1 w2", "w1 W2", "ä ö ü é", "x" * 50_000]


def rows_of(texts):
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    return [(i, t, "clash", 7) for i, t in zip(ids, texts)]


def test_fingerprints_combine():
    data = bytes(random.Random(3).choices(range(256), k=20_000))
    for cut in (0, 1, 4096, 9999, 20_000):
        assert exact_dedup.fingerprint(data) == exact_dedup.combine(
            exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:]), len(data) - cut)


def expected_copies(rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


@pytest.mark.parametrize("weak", [False, True])
def test_copies_equal_brute_force(spark, weak):
    """With fingerprints that nearly always collide, the comparison still tells texts apart."""
    def collide(text: pa.Array) -> pa.Array:
        found = exact_dedup.text_marks(text)
        return pa.StructArray.from_arrays(
            [found.field(0), *(pa.array([0] * len(text), pa.int64()) for _ in range(3)), found.field(4)],
            ["n_chars", "n_bytes", "first", "second", "sha256"])

    rows = rows_of(made_up_texts(4)[::9 if weak else 1])
    marks = collide if weak else exact_dedup.text_marks
    found = exact_dedup.copies(spark.createDataFrame(rows, DOCS), marks=marks).selectExpr(
        "row.doc_id", "keep.key", "group_size", "marks.sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected_copies(rows)


def test_repeated_and_null_keys_leave_one_copy(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (None, "ab", "y", 2), (None, None, "z", 3), (4, None, "z", 3)], DOCS)
    assert sorted(exact_dedup.drop_copies(docs).collect()) == [(1, "a b", "x", 1), (4, None, "z", 3)]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def grams(text, width):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def brute_components(rows, width, percent):
    sets = [(i, grams(t, width)) for i, t, *_ in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


@pytest.mark.parametrize("width,percent,seed,block", [(3, 90, 1, 2000), (5, 80, 2, 2000), (1, 60, 3, 4)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent, seed, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = rows_of(made_up_texts(seed))
    docs, joined = near_duplicates.groups(spark.createDataFrame(rows, DOCS), width, percent)
    root = {r["node"]: r["root"] for r in joined.collect()}
    found = docs.selectExpr("row.doc_id", "number", "size").collect()
    smallest = {}
    for r in found:
        k = root.get(r["number"], r["number"])
        smallest[k] = min(smallest.get(k, r["doc_id"]), r["doc_id"])
    assert {r["doc_id"]: (r["size"], smallest[root.get(r["number"], r["number"])]) for r in found} == brute_components(rows, width, percent)


def test_near_duplicates_keep_columns_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(None, text, "a", 1), (3, text + " x", "b", 2), (2, text, "c", 3), (2, text, "c", 3), (5, None, "d", 4), (6, "", "e", 5)], DOCS)
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == [2, 5, 6] and kept[0].asDict().keys() == {"doc_id", "text", "number", "row"}
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(300, 301), (301, 300), (5, 5)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in components.components(links).collect()}
    assert found == {i: 1 for i in range(2, 201)} | {301: 300}


def test_links_of_a_large_group_stay_few(spark):
    """Texts that drift apart step by step: similar to their neighbours, half similar to the others."""
    sets = [near_duplicates.ngram_set(" ".join(f"w{k}" for k in range(i, i + 200)), 1) for i in range(0, 300, 4)]
    rows = [(1, n, n, len(s), near_duplicates.bitmap(s)) for n, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "tile bigint, number bigint, root bigint, size bigint, bits binary")
    assert near_duplicates.suggested(members, 80).count() == len(sets) - 1


def test_unrelated_short_sets_share_no_tile():
    r, edges = random.Random(8), near_duplicates.band_edges(80)
    seen = [near_duplicates.tiles(near_duplicates.ngram_set(" ".join(str(r.random()) for _ in range(12)), 5), 80, edges) for _ in range(5000)]
    assert np.unique(np.concatenate(seen), return_counts=True)[1].max() == 1


def test_sets_of_a_pair_are_compared_once(spark, monkeypatch):
    """Made-up long texts that share most words but are not similar enough, though their bitmaps allow it."""
    r = random.Random(6)
    word = lambda: f"w{r.randrange(10**9)}"
    base = [word() for _ in range(6_000)]
    texts = [" ".join(base[:4_800] + [word() for _ in range(1_200)]) for _ in range(4)] + [" ".join(base), " ".join(base[:-9])]
    asked, linked = [], near_duplicates.linked
    monkeypatch.setattr(near_duplicates, "linked", lambda rows, pairs, percent: asked.append([tuple(x) for x in pairs.collect()]) or linked(rows, pairs, percent))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = near_duplicates.drop_near_duplicates(docs, width=3, percent=80)
    assert sorted(x.doc_id for x in kept.collect()) == [0, 1, 2, 3, 4]
    pairs = [p for some in asked for p in some]
    assert len(asked) == 3 and len(pairs) > 1 and len(pairs) == len(set(pairs))
