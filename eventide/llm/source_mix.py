"""Mix overlapping sources to target weights by a min-cost flow.

Documents are aggregated by the set of sources they belong to. A flow routes each set's
words to the sources' quotas; taking a document again costs more each time, so repeats are
spread before they pile up. The flow runs over sets and sources, never documents. Each set
then takes whole documents in the order of a seeded hash until its share is reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import SPACE, beside, packed, sized, stored
from eventide.session import read_table

# Weights of the sources in the order of their names, repeated when there are more sources.
WEIGHTS = (5, 2, 1)
REPEATS = 3
SEED = 17
# Slices of the hash order in which a set's words are summed before single rows are looked at.
SLICES = 4096


def n_words(text):
    """Number of words in a text column: the pieces between white space, less empty ends."""
    ends = sum((F.substring(text, at, 1).rlike(SPACE).cast("int") for at in (1, -1)), F.lit(0))
    return F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(
        F.size(F.split(text, SPACE + "+", -1)) - ends).cast("bigint")


def quotas(sizes: dict, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> dict:
    """Words wanted of each source: its weight's share of all words, at most ``repeats`` times its size.

    What a full source can't take is shared out again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = float(sum(sizes.values())), {}, list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > repeats * sizes[s]]
        for s in full or open_:
            target[s] = float(repeats * sizes[s]) if full else weight[s] * unit
            left -= target[s] if full else 0
        open_ = [s for s in open_ if s not in target]
    return target


def route(sizes: dict[tuple, int], targets: dict, repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take of each set of sources: as many as the quotas allow, with the fewest repeats.

    Each round lets every set give its size once more, up to ``repeats`` times, and fills the
    quotas as far as that allows. Later rounds take nothing back from a set, so no repetition is
    used where a lower one would do. A round sends words along all shortest paths at once.
    """
    ends: list[list[int]] = []
    to: list[int] = []  # where an edge leads; the edge back stands beside each
    room: list[int] = []

    def node() -> int:
        ends.append([])
        return len(ends) - 1

    def link(a: int, b: int, most: int) -> int:
        for start, end, free in ((a, b, most), (b, a, 0)):
            ends[start].append(len(to))
            to.append(end)
            room.append(free)
        return len(to) - 2

    start, goal = node(), node()
    wanted = {s: node() for s in targets}
    for s, n in wanted.items():
        link(n, goal, round(targets[s]))
    gates = {}
    for names, size in sizes.items():
        n = node()
        gates[names] = link(start, n, 0)
        for s in names:
            link(n, wanted[s], repeats * size)

    def levels() -> list[int]:
        """Number of edges from the start to each node, -1 where no room is left on the way."""
        level, queue = [-1] * len(ends), deque([start])
        level[start] = 0
        while queue:
            a = queue.popleft()
            for e in ends[a]:
                if room[e] > 0 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        return level

    for _ in range(repeats):
        for names, e in gates.items():
            room[e] += sizes[names]
        while (level := levels())[goal] >= 0:
            tried, path, at = [0] * len(ends), [], start
            while True:
                if at == goal:
                    amount = min(room[e] for e in path)
                    for e in path:
                        room[e] -= amount
                        room[e ^ 1] += amount
                    path, at = [], start
                elif tried[at] < len(ends[at]):
                    e = ends[at][tried[at]]
                    if room[e] > 0 and level[to[e]] == level[at] + 1:
                        path.append(e)
                        at = to[e]
                    else:
                        tried[at] += 1
                elif path:
                    at = to[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break
    return {names: room[e ^ 1] for names, e in gates.items()}


def mix(docs: DataFrame, sources, text: str = "text", key: str = "doc_id", weights: Sequence[float] = WEIGHTS,
        repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with ``sources``, ``size`` in words and ``copies`` taken.

    ``sources`` is an array column of the sources a document belongs to; a null in it is a
    source of its own, and a document without any belongs to that one. ``targets`` holds each
    source's size and quota. Rows without words take no copy, and an empty table gives an
    empty one. The same rows, weights and seed give the same choice.
    """
    names = F.when(F.size(F.coalesce(sources, F.array())) > 0, F.array_sort(F.array_distinct(sources)))
    rows = stored(packed(docs, F.coalesce(names, F.array(F.lit(None).cast("string"))).alias("sources"),
                         n_words(docs[text]).alias("size"),
                         F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("draw"),
                         F.monotonically_increasing_id().alias("number")), "sizes")
    sums = rows.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    sets = {tuple(r["sources"]): r["words"] for r in sums}
    sizes: dict = {}
    for members, words in sets.items():
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    targets = quotas(sizes, weights, repeats)
    flow = route(sets, targets, repeats)
    plan = rows.sparkSession.createDataFrame(
        [(list(s), flow[s] // words if words else 0, flow[s] % words if words else 0,
          [(n, sizes[n], targets[n]) for n in s]) for s, words in sets.items()],
        "sources array<string>, whole bigint, rest bigint, targets array<struct<source:string,size:bigint,target:double>>")

    # Words before each slice of the hash order, then before each row of the slice in which the rest ends.
    slice_ = F.shiftrightunsigned("draw", 64 - SLICES.bit_length() + 1).alias("slice")
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("slice")) - F.col("words")
    slices = rows.groupBy("sources", slice_).agg(F.sum("size").alias("words")).select(
        "sources", "slice", "words", before.alias("before")).join(sized(plan), "sources")
    slices = stored(slices, "slices")
    cut = slices.where("before < rest and before + words > rest").select("sources", "slice", "before", "rest")
    order = Window.partitionBy("sources", "slice").orderBy("draw", "number")
    last = rows.select("sources", slice_, "draw", "number", "size").join(sized(cut), ["sources", "slice"]).select(
        "number", (F.col("before") + F.sum("size").over(order) - F.col("size") / 2 <= F.col("rest")).alias("again"))
    full = slices.select("sources", "slice", "whole", "targets", (F.col("before") + F.col("words") <= F.col("rest")).alias("all"))
    chosen = rows.withColumn("slice", slice_).join(sized(full), ["sources", "slice"]).join(
        sized(stored(last.where("again").select("number", "again"), "last")), "number", "left")
    again = (F.col("all") | F.coalesce("again", F.lit(False))).cast("bigint")
    return chosen.select("row", "sources", "size", "targets",
                         F.when(F.col("size") > 0, F.col("whole") + again).otherwise(0).alias("copies"))


def mixed(docs: DataFrame, source: str = "source", **options) -> DataFrame:
    """The mixture itself: ``docs`` with each row as often as it is taken, all columns as they were."""
    taken = mix(docs, F.array(docs[source]), **options)
    return taken.select("row", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mixture takes of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs, F.array("source")).select(*beside(
        ["doc_id"], size=F.col("size"), source_size=F.col("targets")[0]["size"],
        target=F.col("targets")[0]["target"], taken=F.col("copies") * F.col("size")))
