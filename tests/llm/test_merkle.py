"""The manifest against a plain tree over all rows, on small rows that the test makes up."""

import random
from hashlib import sha256

from eventide.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree int, height string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def way(level, place):
    """Root of a tree and the siblings on the way to it, level by level."""
    out = []
    while len(level) > 1:
        first = place - place % 16
        out.append((level[first:place], level[place + 1:first + 16]))
        level, place = [h(level[i:i + 16]) for i in range(0, len(level), 16)], place // 16
    return level[0], out


def brute_force(rows, changed):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        trees.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    names = sorted(trees)
    subroots = [way([leaf(r) for r in trees[n]], 0)[0] for n in names]
    root = way(subroots, 0)[0]
    out = []
    for i, name in enumerate(names):
        leaves = [leaf(r) for r in trees[name]]
        for j, row in enumerate(trees[name]):
            path = way(leaves, j)[1] + way(subroots, i)[1]
            digest = leaf(changed(row))
            for left, right in path:
                digest = h([*left, digest, *right])
            out.append((row[0], leaves[j], subroots[i], root, h(d for left, right in path for d in left + right), digest))
    return out


def result(spark, rows, changed):
    both = [(r[1], r[0], leaf(r), leaf(changed(r)) if changed(r) != r else None) for r in rows]
    return merkle.manifest(spark.createDataFrame(both, "source string, key bigint, leaf string, replaced string"))


def test_manifest_equals_a_plain_tree(spark):
    r = random.Random(2)
    sizes = {"hot": 4200, "a": 1, "ä": 2, "B": 16, None: 17, "": 257} | {f"s{i}": 1 for i in range(30)}
    rows = [(i, s, r.choice(["de", None]), i % 7, r.choice(["Text", "", None, "ö" * 500])) for s, n in sizes.items() for i in r.sample(range(10_000), n)]
    rows += [(None, "a", None, None, None), rows[0], rows[0]]
    r.shuffle(rows)
    change = lambda row: (*row[:4], row[4].lower()) if row[4] and (row[0] or 0) % 3 == 0 else row
    found = [tuple(x) for x in result(spark, rows, change).collect()]
    order = lambda x: str(x)
    assert sorted(found, key=order) == sorted(brute_force(rows, change), key=order)


def test_single_row_and_empty_table(spark):
    row = (5, None, "de", 4, "Text")
    assert [tuple(x) for x in result(spark, [row], lambda r: r).collect()] == [(5, *[leaf(row)] * 3, h([]), leaf(row))]
    assert merkle.manifest(spark.createDataFrame([], "source string, key bigint, leaf string, replaced string")).count() == 0


def test_documents_with_lost_capitals_are_found(spark, tables):
    rows = [(i, f"s{i % 3}", None, 4, ["Text", "text", None, ""][i % 4], 1, "clash") for i in range(200)]
    found = merkle.document_manifest(spark, tables(documents=spark.createDataFrame(rows, DOCS))).collect()
    assert len(found) == 200 and {r["leaf"] for r in found} == {leaf(r) for r in rows}
    lost = {r["doc_id"] for r in found if not r["verified"]}
    assert lost and lost == {r["doc_id"] for r in found if r["root"] != r["folded_root"]} and all(i % 4 == 0 for i in lost)
