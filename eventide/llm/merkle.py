"""Merkle manifest: a tree of hashes that tells whether, and where, a dataset changed.

Every row is a leaf. The rows of one source form a tree, and the roots of these trees form
another, whose root stands for the whole dataset. A parent is the SHA-256 of its children's
digests, written as hexadecimal text, so every child fills one block of the hash exactly.

While a task hashes a parent, it keeps a copy of the hash's state before each child. To see
what a changed row does to the root, it resumes that state with the new digest and the siblings
to its right only. Tasks build three levels at a time, 4,096 nodes each, whatever a source's
size; a row meets the levels above as the path of its block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import sized, stored
from eventide.session import read_table

# Nodes under one parent, and levels that one task builds.
RUN = 16
LEVELS = 3
SPAN = RUN ** LEVELS

NODE = "tree string, at bigint, height int, digest string"
PATH = "tree string, at bigint, path array<string>, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: every value with its length in bytes before it, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parents(digests: list[bytes]) -> list[bytes]:
    """The digests of the next level."""
    return [sha256(b"".join(digests[i:i + RUN])).hexdigest().encode() for i in range(0, len(digests), RUN)]


def levels_of(table: pa.Table) -> list[list[bytes]]:
    """The levels of one block, its sorted nodes first and its single top last."""
    levels = [[d.encode() for d in table["digest"].to_pylist()]]
    for _ in range(min(LEVELS, table["height"][0].as_py())):
        levels.append(parents(levels[-1]))
    return levels


def siblings(levels: list[list[bytes]], place: int) -> list[bytes]:
    """For each level of a block, the digests left and right of a node's ancestor, parted by a dot."""
    out = []
    for level in levels[:-1]:
        first = place - place % RUN
        out.append(b"".join(level[first:place]) + b"." + b"".join(level[place + 1:first + RUN]))
        place //= RUN
    return out


def states(level: list[bytes]) -> list[tuple]:
    """For each child of a level, its parent's hash state before it and the siblings to its right."""
    out = []
    for first in range(0, len(level), RUN):
        state, run = sha256(), level[first:first + RUN]
        for i, child in enumerate(run):
            out.append((state.copy(), b"".join(run[i + 1:])))
            state.update(child)
    return out


def resumed(state, digest: bytes, right: bytes) -> bytes:
    """The parent's digest after one of its children became ``digest``."""
    state = state.copy()
    state.update(digest)
    state.update(right)
    return state.hexdigest().encode()


def in_places(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """``rows`` stored with their ``tree``, their place ``at`` in its order, and the tree's ``height``.

    The rows are sorted over all tasks, and each task's part of a tree starts after the parts
    before it, so that a large tree isn't numbered by one task.
    """
    placed = stored(rows.withColumn("tree", tree).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("place", 33).alias("part")
    counts = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(whole)
    # A tree of n leaves has as many levels as n - 1 has hexadecimal digits.
    parts = stored(counts.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("first"),
                                 F.when(size > 1, F.length(F.hex(size - 1))).otherwise(0).alias("height")), "parts")
    return placed.withColumn("part", part).join(sized(parts), ["tree", "part"]).withColumn(
        "at", F.col("place") - F.col("first")).drop("part", "place", "first")


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / SPAN))


def grown(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes from the given ones up to the roots, one for every three levels."""
    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels = levels_of(table)
        height = table["height"][0].as_py() - len(levels) + 1
        return pa.table({"tree": table["tree"][:1], "at": table["block"][:1], "height": pa.array([height], pa.int32()),
                         "digest": [levels[-1][0].decode()]})

    tables, height = [nodes], nodes.agg(F.max("height")).first()[0] or 0
    while height > 0:
        narrow = in_blocks(tables[-1]).select("tree", "at", "height", "digest", "block")
        tables.append(stored(narrow.groupBy("tree", "block").applyInArrow(top, NODE), "nodes"))
        height -= LEVELS
    return tables


def met(nodes: DataFrame, above: DataFrame, body, schema: str) -> DataFrame:
    """``body`` of each block of nodes, sorted, and the path that leads from the block to the root."""
    above = above.toDF(*above.columns)  # both may come from one table
    return in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "at")).applyInArrow(
        lambda block, path: body(block.sort_by("at"), path), schema)


def repeated(above: pa.Table, column: str, times: int) -> pa.Array:
    return pa.array(above[column].to_pylist() * times, pa.string())


def descended(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of the nodes of the first table, given those of the table above the last one."""
    def longer(block: pa.Table, above: pa.Table) -> pa.Table:
        levels, outer, n = levels_of(block), above["path"][0].as_py(), len(block)
        paths = [[s.decode() for s in siblings(levels, i)] + outer for i in range(n)]
        return pa.table({"tree": block["tree"], "at": block["at"], "path": pa.array(paths, pa.list_(pa.string())),
                         "subroot": repeated(above, "subroot", n), "root": repeated(above, "root", n)})

    for nodes in reversed(tables):
        above = stored(met(nodes, above, longer, PATH), "paths")
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """What the tree says about every leaf, and about its replacement.

    ``leaves`` has ``source``, ``key``, ``leaf`` (the row's digest) and ``replaced`` (the digest
    of the row as found later, or null where it is unchanged). A source's leaves are ordered by
    key, null first, then by digest, so repeated keys and rows are fine. The null source is a
    source of its own. Without rows the result is empty.

    Returns ``key``, ``leaf``, ``subroot`` (root of the source's tree), ``root``,
    ``proof_sha256`` (hash of all siblings on the way to the root) and ``folded_root`` (the
    root that the replacement, or else the leaf, leads to).
    """
    kind = leaves.schema["key"].dataType.simpleString()
    digests = leaves.select("source", "key", F.col("leaf").alias("digest"), "replaced")
    # The null source comes before all texts.
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    nodes = in_places(digests, tree, ["key", "digest"]).drop("source")
    tables = grown(nodes)

    # The trees' roots are the leaves of the tree above them.
    subroots = tables[-1].select(F.col("tree").alias("name"), "digest")
    upper = grown(in_places(subroots, F.lit(""), ["name"]))
    top = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def folded(block: pa.Table, above: pa.Table) -> pa.Table:
        levels, outer = levels_of(block), [s.encode().split(b".") for s in above["path"][0].as_py()]
        inner = [states(level) for level in levels[:-1]]
        beyond = [(sha256(left), right) for left, right in outer]
        others = b"".join(left + right for left, right in outer)
        proofs, roots = [], []
        for i, changed in enumerate(block["replaced"].to_pylist()):
            proofs.append(sha256(b"".join(siblings(levels, i)).replace(b".", b"") + others).hexdigest())
            digest, place = changed.encode() if changed else levels[0][i], i
            for level in inner:
                digest, place = resumed(level[place][0], digest, level[place][1]), place // RUN
            for state, right in beyond:
                digest = resumed(state, digest, right)
            roots.append(digest.decode())
        return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": repeated(above, "subroot", len(block)),
                         "root": repeated(above, "root", len(block)),
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})

    paths = descended(upper[:-1], top).select("at", "path", "root")
    above = upper[0].select("at", "name", "digest").join(paths.toDF(*paths.columns), "at").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    return met(nodes, descended(tables[1:-1], above), folded,
               f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked against a copy in which some texts lost their capitals."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in docs.columns]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    picked = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("source", F.col("doc_id").alias("key"), row_digest(*fields).alias("leaf"),
                         F.when(picked, row_digest(*fields[:-1], small)).alias("replaced"))
    return manifest(stored(leaves, "digests")).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
