"""Near duplicates: an exact join of documents on the Jaccard similarity of their word n-grams.

A document is the set of its distinct n-grams, hashed. Sets are banded by size, because
similar sets have similar sizes. Within a band the hash range is cut into tiles. Two sets
over the threshold differ in so few n-grams that most tiles are the same in both; each set
therefore only has to show a fixed number of its fullest tiles for every similar pair to
share one. Sets that share a tile are compared: the bit counts of their hashed bitmaps bound
the overlap from above, and the sorted hashes of the rest are intersected exactly.

Of the sets that share a tile, each is first compared with the smallest one. Where that
doesn't join all of them, those still apart are compared with one another, in blocks. Such a
comparison returns only links between components, fewer than it has sets, however many of them
are similar. Those that the bitmaps suggest are checked exactly. Pairs that the bitmaps allow and
whose components are still apart afterwards, because a suggestion failed, are checked one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.tables import packed, sized, stored, without
from eventide.session import read_table

# Each band's largest size over its smallest. A set near its band's end shows tiles in the next one too.
BAND = 2.0
# Bits of the bitmaps.
BITS = 1024
# Sets in one block where all sets of a shared tile are compared.
BLOCK = 8_000
# Bytes of text that are hashed at a time.
SLICE = 4 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of a text in UTF-8, with A-Z in lower case."""
    gap = BLANK[data]
    start = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    end = np.flatnonzero(~gap & np.concatenate([gap[1:], [True]])) + 1
    out, word = np.empty(len(start), dtype=np.uint64), 0
    while word < len(start):
        upto = max(int(np.searchsorted(end, start[word] + SLICE)), word + 1)
        low, high = start[word], end[upto - 1]
        powers = np.cumprod(np.full(int((end[word:upto] - start[word:upto]).max()), BASE))
        place = np.arange(low, high) - np.repeat(start[word:upto], np.diff(np.append(start[word:upto], high)))
        values = np.where(gap[low:high], np.uint64(0), BYTES[LOWER[data[low:high]]] * powers[np.minimum(place, len(powers) - 1)])
        out[word:upto] = np.add.reduceat(values, start[word:upto] - low)
        word = upto
    return mixed(out)


def ngram_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams; a shorter text is one n-gram, none without words."""
    words = word_hashes(np.frombuffer(text.encode(), dtype=np.uint8)) if text else np.zeros(0, np.uint64)
    size = min(width, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = mixed(total * BASE + words[i:len(words) - size + 1 + i])
    return np.unique(total)


def differing(a: int, b: int, percent: int) -> int:
    """Most n-grams in which sets of these sizes differ when their similarity is at least ``percent``."""
    return (100 - percent) * (a + b) // (100 + percent)


def band_edges(percent: int) -> np.ndarray:
    """Smallest size of each band."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


def tiles(grams: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """Hashes of the tiles that a set shows, in its own band and in the next if a similar set can lie there.

    The fullest tiles come first, in an order that depends on their content alone. Two sets
    that differ in at most k n-grams share one of their first k + 1 tiles in that order. Empty
    tiles would bring unrelated short sets together. A set that has to show one shows its first
    k + 1 n-grams instead: two such sets share the first n-gram that they have in common.
    """
    size = len(grams)
    if not size:
        return np.zeros(0, np.int64)
    largest = size * 100 // percent
    content = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams))])
    out = []
    band = int(np.searchsorted(edges, size, side="right")) - 1
    while edges[band] <= largest:
        top = int(edges[band + 1]) - 1
        shown = differing(size, min(largest, top), percent) + 1
        number = differing(top, top * 100 // percent, percent) + 1
        number += max(1, number // 5)
        tile = ((grams >> np.uint64(32)) * np.uint64(number)) >> np.uint64(32)
        cut = np.searchsorted(tile, np.arange(number + 1, dtype=np.uint64))
        key = mixed(content[cut[1:]] - content[cut[:-1]] + mixed(np.arange(number, dtype=np.uint64) + np.uint64(band << 32)))
        rank = (np.minimum(np.diff(cut), 65535).astype(np.uint64) << np.uint64(48)) | (key >> np.uint64(16))
        fullest = np.argpartition(rank, number - shown)[number - shown:] if shown < number else np.arange(number)
        filled = fullest[np.diff(cut)[fullest] > 0]
        out.append(key[filled])
        if len(filled) < len(fullest):
            out.append(mixed(grams[:shown] + mixed(np.array([band + 1], dtype=np.uint64))))
        band += 1
    return (np.concatenate(out) >> np.uint64(16)).view(np.int64)  # 48 bits travel lighter, and tell apart enough


def bitmap(grams: np.ndarray) -> bytes:
    """Bits that tell for each remainder whether an odd number of n-grams has it."""
    odd = np.bincount((grams % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def bounded(a_bits: np.ndarray, b_bits: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs can reach the threshold: every differing bit is a differing n-gram."""
    apart = np.bitwise_count(a_bits ^ b_bits).sum(axis=-1, dtype=np.int64)
    return apart <= (100 - percent) * (a_size + b_size) // (100 + percent)


def bits_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, BITS // 64)


def allowed(rows: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (``a``, ``b``) of row numbers that can reach the threshold by their bitmaps."""
    def check(a_bits: pa.Array, b_bits: pa.Array, a_size: pa.Array, b_size: pa.Array) -> pa.Array:
        return pa.array(bounded(bits_of(a_bits), bits_of(b_bits), a_size.to_numpy(), b_size.to_numpy(), percent), pa.bool_())

    sets = lambda c: rows.select(F.col("number").alias(c), F.col("bits").alias(f"{c}_bits"), F.col("size").alias(f"{c}_size"))
    return sets("b").join(sized(pairs), "b").join(sets("a"), "a").where(
        F.arrow_udf(check, "boolean")("a_bits", "b_bits", "a_size", "b_size")).select("a", "b")


def linked(rows: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (``a``, ``b``) of row numbers whose sets reach the threshold."""
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        lists = [x.flatten().to_numpy().view(np.uint64) for x in (a, b)]
        ends = [np.concatenate([[0], np.cumsum(x.value_lengths().to_numpy())]) for x in (a, b)]
        return pa.array([similar(*(x[e[i]:e[i + 1]] for x, e in zip(lists, ends)), percent) for i in range(len(a))], pa.bool_())

    sets = lambda c: rows.select(F.col("number").alias(c), F.col("grams").alias(f"{c}_grams"))
    firsts = stored(pairs.select("a").distinct(), "firsts")
    return sets("b").join(sized(pairs), "b").join(sets("a").join(sized(firsts), "a", "left_semi"), "a").where(
        F.arrow_udf(check, "boolean")("a_grams", "b_grams")).select("a", "b")


def meetings(table: pa.Table, percent: int) -> Iterator[tuple]:
    """Each set of a block with those of other components that its bitmap allows a link with.

    Yields the set's place, the others' places and the components; the caller may join some of
    these on the way, and links inside a joined one are not looked for.
    """
    size, number, side = (table[c].to_numpy() for c in ("size", "number", "side"))
    root, bits, right = table["root"].to_numpy().copy(), bits_of(table["bits"].combine_chunks()), np.flatnonzero(side >= 1)
    for i in np.flatnonzero(side <= 1):
        others = right[(root[right] != root[i]) & ((side[right] != side[i]) | (number[right] > number[i]))]
        others = others[bounded(bits[i], bits[others], size[i], size[others], percent)]
        if len(others):
            yield i, others, root


def in_blocks(members: DataFrame, crossed: bool):
    """Sets that share a tile, grouped into blocks, or into pairs of blocks if ``crossed``.

    Only a tile with more members than a block holds is met more than once.
    """
    blocks = members.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int")
    # side: 0 and 2 are the two blocks of a pair, 1 is a block compared with itself
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1) if crossed else F.array("own"), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high"),
        F.when(F.col("own") < other, 0).when(F.col("own") == other, 1).otherwise(2).alias("side")))
    dealt = members.join(blocks, "tile").withColumn("own", own).withColumn("meet", F.explode(meets))
    return dealt.select(*members.columns, "meet.low", "meet.high", "meet.side").groupBy("tile", "low", "high")


def pairs_of(number: pa.ChunkedArray, found: list[tuple[int, int]]) -> pa.Table:
    places = np.array(found, dtype=np.int64).reshape(-1, 2)
    both = np.sort(number.to_numpy()[places], axis=1)
    return pa.table({"a": both[:, 0], "b": both[:, 1]})


def suggested(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that would join the components of each block if their bitmaps are right."""
    def suggest(table: pa.Table) -> pa.Table:
        found = []
        for i, others, root in meetings(table, percent):
            new, first = np.unique(root[others], return_index=True)
            found += [(i, j) for j in others[first]]
            root[np.isin(root, new)] = root[i]
        return pairs_of(table["number"], found)

    return in_blocks(members, crossed=False).applyInArrow(suggest, "a bigint, b bigint").distinct()


def possible(members: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of different components that share a tile and whose bitmaps allow a link."""
    def meet(table: pa.Table) -> pa.Table:
        return pairs_of(table["number"], [(i, j) for i, others, _ in meetings(table, percent) for j in others])

    return in_blocks(members, crossed=True).applyInArrow(meet, "a bigint, b bigint").distinct()


def apart(members: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of tiles that still hold different components, with their ``root``, ``size`` and ``bits``."""
    rest = members.join(joined.withColumnRenamed("node", "number"), "number", "left").select(
        "tile", "number", F.coalesce("root", "number").alias("root"))
    tiles = rest.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.sum(F.xxhash64("number").cast("decimal(38,0)")).alias("who")).where("low < high")
    tiles = stored(tiles.groupBy("who").agg(F.min("tile").alias("tile")).select("tile"), "apart")  # the same sets once
    return rest.join(sized(tiles), "tile", "left_semi").join(sets.select("number", "size", "bits"), "number")


def groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` and the components of their near duplicates.

    The first table has each row, packed as ``row``, with its ``number`` and the ``size`` of
    its set; the second has ``node`` and ``root`` (row numbers) for rows with a near duplicate.
    Texts that are null, empty or without words are linked with nothing.
    """
    edges = band_edges(percent)

    def describe(texts: pa.Array) -> pa.Array:
        sets = [ngram_set(t.as_py() or "", width) for t in texts]
        shown = [tiles(s, percent, edges) for s in sets]
        ends = pa.array(np.cumsum([0, *map(len, shown)]).astype(np.int32))
        return pa.StructArray.from_arrays([
            pa.array(list(map(len, sets)), pa.int64()), pa.array([bitmap(s) for s in sets], pa.binary()),
            pa.array([int(mixed(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
            pa.array([int((s * BASE).sum().view(np.int64) ^ len(s)) if len(s) else 0 for s in sets], pa.int64()),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *shown])))],
            ["size", "bits", "one", "two", "tiles"])

    def hashed(texts: pa.Array) -> pa.Array:
        sets = [ngram_set(t.as_py() or "", width).view(np.int64) for t in texts]
        ends = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))

    kind = "struct<size:bigint,bits:binary,one:bigint,two:bigint,tiles:array<bigint>>"
    rows = stored(packed(docs, F.arrow_udf(describe, kind)(docs[text]).alias("set"), F.monotonically_increasing_id().alias("number"))
                  .select("row", "number", "set.*"), "sets", "zstd")

    # Equal sets: all but the first are linked with it and take no further part.
    equal = rows.where("size > 0").groupBy("one", "two", "size").agg(F.min("number").alias("a"), F.count("*").alias("n")).where("n > 1")
    twins = stored(rows.select("number", "one", "two", "size").join(sized(stored(equal, "equal")), ["one", "two", "size"]).where(
        "number <> a").select("a", F.col("number").alias("b")), "twins")
    shown = without(rows.select("number", F.explode("tiles").alias("tile")), twins.select(F.col("b").alias("number")), "number")
    shared = stored(shown.groupBy("tile").count().where("count > 1").select("tile"), "tiles")
    members = stored(shown.join(shared, "tile", "left_semi").select("tile", "number"), "members")
    firsts = members.groupBy("tile").agg(F.min("number").alias("a"))
    pairs = stored(members.join(firsts, "tile").where("a <> number").select("a", F.col("number").alias("b")).distinct(), "pairs")

    asked = stored(members.select("number").distinct(), "asked")
    sets = stored(rows.join(sized(asked), "number", "left_semi").select(
        "number", "size", "bits", F.arrow_udf(hashed, "array<bigint>")(F.col(f"row.`{text}`")).alias("grams")), "grams")
    compared = stored(allowed(sets, pairs, percent), "allowed")
    links = stored(linked(sets, compared, percent), "links").union(twins)
    joined = components(links)
    for candidates in (suggested, possible):
        # A pair that was compared and is still apart is not similar. Its sets don't travel again.
        fresh = stored(candidates(apart(members, joined, sets), percent).join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = compared.union(fresh)
        more = stored(linked(sets, fresh, percent), "links")
        if not more.isEmpty():
            links = links.union(more)
            joined = components(links)
    return rows.select("row", "number", "size"), joined


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest key, null last."""
    rows, joined = groups(docs, width, percent, text)
    known = rows.select("number", F.col(f"row.`{key}`").alias("key")).join(joined.withColumnRenamed("node", "number"), "number", "left")
    known = stored(known.select("number", "key", F.coalesce("root", "number").alias("root")), "groups")
    many = joined.select("root").distinct()
    first = known.join(many, "root").groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "number")).alias("first"))
    dropped = stored(known.join(first, "root").where("number <> first.number").select("number"), "dropped")
    return without(rows, dropped, "number").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its three-word n-grams and the smallest document linked to it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows, joined = groups(docs, width=3, percent=90)
    known = rows.select(F.col("row.doc_id").alias("doc_id"), "number", "size").join(
        joined.withColumnRenamed("node", "number"), "number", "left").withColumn("root", F.coalesce("root", "number"))
    known = stored(known, "groups")
    smallest = known.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return known.join(smallest, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
