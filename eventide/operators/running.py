"""Running (prefix) aggregates in arrival order, split so no key or order lands on one task.

A running value "over all earlier rows" is a window with an unbounded preceding frame.
Written directly, a global order is a window without a partition (one task for the whole
table) and a per-key order puts a hot key's rows in one task. Here the order itself is cut:

1. the rows are range-partitioned and sorted by all order columns and stored once, each with
   its place in the order. A partition is a chunk; since every order column takes part, many
   rows with one time, or one stray time far from the others, don't unbalance the chunks;
2. each (key, chunk) is aggregated, and a window over at most one row per chunk gives the
   value that every (key, chunk) starts from;
3. that value joins the chunk's rows as one extra row at their head, so a single window per
   (key, chunk) yields the exact running value.

The plan is the same at every size; the number of chunks follows the shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

# monotonically_increasing_id keeps the partition number above the lower 33 bits.
_ROW_BITS = 33


def in_order(df: DataFrame, order: list[Column], chunks: int | None = None) -> DataFrame:
    """``df`` stored in ``order``: adds ``_at`` (place in the order) and ``_chunk``."""
    ranges = [*order] if chunks is None else [chunks, *order]
    placed = (df.repartitionByRange(*ranges).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()))
    return cut_lineage(placed, "ordered").withColumn("_chunk", F.shiftright("_at", _ROW_BITS))


def _aggregate(how: str, value: str) -> Column:
    # As a window function and, with "last" by place, as a plain aggregate.
    return {"sum": F.sum, "count": F.sum, "max": F.max,
            "last": lambda c: F.last(c, ignorenulls=True)}[how](value)


def running_aggregate(df: DataFrame, aggs: list[tuple[Column, str, str]], order: list[Column],
                      keys: list[str] | None = None, inclusive: bool = True,
                      chunks: int | None = None) -> DataFrame:
    """Add running aggregates over the rows with the same ``keys`` that come before this
    one in ``order`` (and this one when ``inclusive``).

    ``aggs`` lists (value, how, output column); ``how`` is sum, count, max or last (the last
    non-NULL value; in a descending order that is the next one). A NULL key is a group of its
    own. All columns of ``df`` are stored on the way, so select the needed ones first.
    ``chunks`` fixes the number of chunks.
    """
    part = [*(keys or []), "_chunk"]
    values = {f"_val{i}": F.when(v.isNotNull(), F.lit(1)) if how == "count" else v
              for i, (v, how, _) in enumerate(aggs)}
    rows = in_order(df.withColumns(values), order, chunks)
    totals = rows.groupBy(*part).agg(*[
        (F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_at"))) if how == "last" else _aggregate(how, v)).alias(v)
        for v, (_, how, _) in zip(values, aggs)])
    earlier = Window.partitionBy(*part[:-1]).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    heads = totals.select(*part, F.lit(-1).cast("long").alias("_at"), *[
        _aggregate(how, v).over(earlier).alias(v) for v, (_, how, _) in zip(values, aggs)])
    so_far = Window.partitionBy(*part).orderBy("_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = {}
    for v, (_, how, name) in zip(values, aggs):
        running = _aggregate(how, v).over(so_far)
        out[name] = F.coalesce(running, F.lit(0)) if how == "count" else running
    return (rows.unionByName(heads, allowMissingColumns=True).withColumns(out)
            .where(F.col("_at") >= 0).drop("_at", "_chunk", *values))
