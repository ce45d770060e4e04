"""Top-N among time intervals that cover a point, for many points at once.

Given versions of many entities, each valid on ``[start, end)`` of an integer axis (e.g.
log positions), and query points, find per query the N best intervals covering its
point. A direct join compares every point with every interval of its group. Instead the
axis is cut into a binary hierarchy of aligned blocks: each interval is split into at
most two blocks per level (its canonical cover), each block keeps only its own best N
intervals, and a point looks at the one block per level that contains it. The best N of
those candidates are the answer. Work grows with ``(intervals + points) * levels`` and
every step is an equi-join or a partial top-N, so no group or block is scanned whole by
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def levels_for(span: int) -> int:
    """Number of levels for coordinates in ``[0, span)``."""
    return max(1, int(span - 1).bit_length())


def canonical_blocks(intervals: DataFrame, start: str, end: str, levels: int) -> DataFrame:
    """One row per (interval, block) of the canonical cover: adds ``_lvl`` and ``_blk``."""
    d = intervals.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    lo = F.expr(f"shiftright(`{start}` + shiftleft(1L, _lvl) - 1, _lvl)")
    hi = F.expr(f"shiftright(`{end}`, _lvl)")
    plo = F.expr(f"shiftright(`{start}` + shiftleft(1L, _lvl + 1) - 1, _lvl + 1)")
    phi = F.expr(f"shiftright(`{end}`, _lvl + 1)")
    d = d.withColumns({"_lo": lo, "_hi": hi, "_plo": plo, "_phi": phi})
    d = d.withColumn("_blk", F.explode(F.array_distinct(F.array(F.col("_lo"), F.col("_hi") - 1))))
    parent = F.expr("shiftright(_blk, 1)")
    inside = (F.col("_blk") >= F.col("_lo")) & (F.col("_blk") < F.col("_hi"))
    parent_inside = (parent >= F.col("_plo")) & (parent < F.col("_phi"))
    return d.where(inside & ~parent_inside).drop("_lo", "_hi", "_plo", "_phi")


def stab_top_n(intervals: DataFrame, points: DataFrame, group: list[str], start: str, end: str,
               point: str, order: list[Column], n: int, levels: int, payload: list[str],
               query_id: list[str]) -> DataFrame:
    """Per query (``query_id`` columns of ``points``), the best ``n`` intervals of the same
    ``group`` with ``start <= point < end`` by ``order``, ranked ``rn`` 1..n.

    Returns ``query_id``, ``rn`` and ``payload`` columns (``payload`` and ``order`` refer to
    interval columns). ``group`` values are matched null-safely.
    """
    cols = list(dict.fromkeys([*group, start, end, *payload]))
    blocks = canonical_blocks(intervals.select(*cols), start, end, levels)
    wb = Window.partitionBy(*group, "_lvl", "_blk").orderBy(*order)
    best = blocks.withColumn("_r", F.row_number().over(wb)).where(F.col("_r") <= n)
    best = best.select(*[F.col(g).alias("_b_" + g) for g in group], F.col("_lvl").alias("_b_lvl"),
                       F.col("_blk").alias("_b_blk"), *payload)
    q = points.select(*query_id, *[F.col(g).alias("_q_" + g) for g in group], point)
    q = q.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    q = q.withColumn("_blk", F.expr(f"shiftright(`{point}`, _lvl)"))
    # Blocks near the top are shared by many points; adaptive execution splits such a
    # skewed join partition across tasks (each point still takes at most n rows per level).
    cond = [F.col("_q_" + g).eqNullSafe(F.col("_b_" + g)) for g in group]
    cond += [F.col("_lvl") == F.col("_b_lvl"), F.col("_blk") == F.col("_b_blk")]
    # Both sides grow with the data (points x levels, blocks x top n): shuffle both rather
    # than broadcast either.
    cand = q.join(best.hint("shuffle_hash"), _and(cond), "inner")
    wq = Window.partitionBy(*query_id).orderBy(*order)
    ranked = cand.withColumn("rn", F.row_number().over(wq)).where(F.col("rn") <= n)
    return ranked.select(*query_id, "rn", *payload)


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
