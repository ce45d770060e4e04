"""Replay a change log record by record: how the totals of groups and their ranking move.

The log is never replayed as a whole. Every record gives signed deltas (the old row out, the new
one in), running sums of these give each group's totals as versions with a span of log positions,
and the ranking is replayed in short slices of the log, all at the same time.

Rows and totals from before the records can be given, so that a log may be replayed in parts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable
from itertools import groupby, zip_longest
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.exact import EXACT, exact, rest
from eventide.operators.intervals import levels_for, stab_top_n
from eventide.operators.running import running_aggregate
from eventide.sources.changelog import once_per_lsn, row_key

TOTALS = ["cnt", "nn", "amt", "wide", "rest"]
# Versions that one slice of the log has when it is replayed.
SLICE = 10_000


def row_images(changes: DataFrame, key: str) -> DataFrame:
    """Each record's row after it: lsn, _key, _alive (false for a delete) and _img."""
    c = once_per_lsn(changes).withColumn("_key", row_key(key)).where(F.col("_key").isNotNull())
    return c.select("lsn", "_key", (F.col("op") != "d").alias("_alive"), F.when(F.col("op") != "d", F.col("after")).alias("_img"))


def row_deltas(images: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Rows that leave (``sign`` -1) and enter (+1) the table at each record: lsn, sign, row.

    ``held`` has the images, as ``row_images`` gives them, of rows from before the records.
    """
    known = images.withColumn("_new", F.lit(True))
    if held is not None:
        known = known.unionByName(held.withColumn("_new", F.lit(False)))
    image = F.struct(F.col("_alive").alias("alive"), F.col("_img").alias("img"))
    steps = running_aggregate(known, [(image, "last", "_prev")], [F.col("lsn")], keys=["_key"], inclusive=False).where("_new")
    out = steps.where("_prev.alive").select("lsn", F.lit(-1).alias("sign"), F.col("_prev.img").alias("row"))
    return out.unionByName(steps.where("_alive").select("lsn", F.lit(1).alias("sign"), F.col("_img").alias("row")))


def total_versions(deltas: DataFrame, keys: list[str], value: str, carried: DataFrame | None = None) -> DataFrame:
    """Totals of ``value`` per group of ``keys`` after each log position that changes them.

    Returns keys, lsn, next_lsn (NULL if last), cnt (rows), nn (non-NULL values), amt (their exact
    sum) and, of the values that no decimal holds, wide (their number) and rest (their sum).
    ``carried`` has the totals from before the records, with lsn.
    """
    v = F.col(f"row.{value}")
    signed = lambda part: F.when(F.col("sign") > 0, part).otherwise(-part)
    one = F.col("sign").cast("long")
    moved = deltas.groupBy(*[F.col(f"row.{k}").alias(k) for k in keys], "lsn").agg(
        F.sum(one).alias("cnt"), F.coalesce(F.sum(F.when(v.isNotNull(), one)), F.lit(0).cast("long")).alias("nn"),
        F.coalesce(F.sum(signed(exact(v))), F.lit(0)).cast(EXACT).alias("amt"),
        F.coalesce(F.sum(F.when(rest(v).isNotNull(), one)), F.lit(0).cast("long")).alias("wide"),
        F.coalesce(F.sum(signed(rest(v))), F.lit(0.0)).alias("rest"))
    if carried is not None:
        moved = moved.unionByName(carried.select(*keys, "lsn", *TOTALS))
    parts = moved.select(*keys, "lsn", *[F.col(t).alias("_d" + t) for t in TOTALS])
    versions = running_aggregate(parts, [(F.col("_d" + t), "sum", t) for t in TOTALS], [F.col("lsn")], keys=keys)
    versions = running_aggregate(versions.select(*keys, "lsn", *TOTALS), [(F.col("lsn"), "last", "next_lsn")],
                                 [F.col("lsn").desc()], keys=keys, inclusive=False)
    return versions.select(*keys, "lsn", "next_lsn", *TOTALS)


def total() -> Column:
    """A version's total as a double; NULL without a non-NULL value."""
    return F.when(F.col("nn") > 0, F.col("amt").cast("double") + F.when(F.col("wide") > 0, F.col("rest")).otherwise(0.0))


def ranking_changes(versions: DataFrame, group: str, payload: list[str], order: list[Column], n: int,
                    after: int | None = None) -> DataFrame:
    """Change rows of the best ``n`` versions per ``group``, record by record.

    Compares the ranking before and after each log position (of those above ``after``). A rank
    that appears gives ``+I``, one that vanishes ``-D`` with the old row, and one whose
    ``payload`` changes ``-U`` with the old and ``+U`` with the new row. Returns ``_seq``, ``_op``,
    ``group``, ``rn`` and the payload. ``versions`` is read several times: store it before.

    The log is cut into slices of about ``SLICE`` versions, each replayed by itself. A slice gets
    the versions that begin or end in it and, of those that stand all through it, the best ``n``.
    """
    parts = versions.count() // SLICE + 1
    shares = [i / parts for i in range(1, parts)]
    cuts = versions.agg(F.percentile_approx("lsn", shares, max(10_000, 20 * parts))).first()[0] if shares else []
    find = _slice_finder(sorted(set(cuts)))
    live = versions.where("cnt > 0").select(group, *payload, "lsn", "next_lsn", find("lsn").alias("_first"),
                                            find(F.coalesce("next_lsn", "lsn")).alias("_ends"))
    live = live.withColumn("_last", F.when(F.col("next_lsn").isNull(), F.lit(parts)).otherwise(F.col("_ends")))
    never = F.lit(None).cast("long")
    visit = lambda part, begin, end: F.struct(F.col(part).alias("_slice"), begin.alias("_begin"), end.alias("_end"))
    begun, ended = F.col("lsn"), F.col("next_lsn")
    visits = (F.when(F.col("_first") == F.col("_last"), F.array(visit("_first", begun, ended)))
              .when(ended.isNull(), F.array(visit("_first", begun, never)))
              .otherwise(F.array(visit("_first", begun, never), visit("_last", never, ended))))
    moving = live.select(F.explode(visits).alias("v"), group, *payload).select("v.*", group, *payload)
    points = moving.select("_slice", group).distinct().withColumn("_at", F.col("_slice"))
    through = live.where("_last > _first + 1").withColumn("_first", F.col("_first") + 1)
    standing = stab_top_n(through, points, group=[group], start="_first", end="_last", order=order, n=n, levels=levels_for(parts + 1),
                          payload=payload, query_id=["_slice", group], point="_at").drop("rn")
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    rows = moving.unionByName(standing, allowMissingColumns=True).withColumn("_place", place)
    image = T.StructType([T.StructField(p, versions.schema[p].dataType) for p in payload])
    found = T.StructType([T.StructField("_seq", T.LongType()), T.StructField(group, versions.schema[group].dataType),
                          T.StructField("rn", T.LongType()), T.StructField("old", image), T.StructField("new", image)])
    both = rows.groupBy("_slice").applyInArrow(lambda part: _replay_slice(part, group, payload, n), found)
    both = both if after is None else both.where(F.col("_seq") > after)
    row = lambda op, side: F.struct(F.lit(op).alias("_op"), F.col(side).alias("row"))
    changes = (F.when(F.col("old").isNull(), F.array(row("+I", "new"))).when(F.col("new").isNull(), F.array(row("-D", "old")))
               .when(~F.col("old").eqNullSafe(F.col("new")), F.array(row("-U", "old"), row("+U", "new"))))
    return both.select("_seq", group, "rn", F.explode(changes).alias("c")).select(
        "_seq", "c._op", group, "rn", *[F.col(f"c.row.{p}").alias(p) for p in payload])


def _slice_finder(cuts: list[int]) -> Callable[..., Column]:
    """The slice of a log position: how many ``cuts`` lie below it."""
    @F.pandas_udf("long")
    def find(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(cuts, "int64"), position))

    return find


def _replay_slice(rows: pa.Table, group: str, payload: list[str], n: int) -> pa.Table:
    """Ranks whose row changes within one slice, with the old and the new row.

    ``_place`` is a row's place in the rank order, ``_begin`` and ``_end`` are NULL where the row
    stands before or after the slice.
    """
    rows = rows.sort_by("_place").combine_chunks()
    groups = rows[group].combine_chunks().dictionary_encode("encode").indices.to_pylist()
    ranked, steps = defaultdict(list), []
    for i, (who, begin, end) in enumerate(zip(groups, rows["_begin"].to_pylist(), rows["_end"].to_pylist())):
        if begin is None:
            ranked[who].append(i)
        else:
            steps.append((begin, who, i, True))
        if end is not None:
            steps.append((end, who, i, False))
    moved = []
    for (seq, who), record in groupby(sorted(steps), itemgetter(0, 1)):
        now = ranked[who]
        before = now[:n]
        for _, _, i, enters in record:
            if enters:
                insort(now, i)
            else:
                del now[bisect_left(now, i)]
        moved += [(seq, rn, old, new) for rn, (old, new) in enumerate(zip_longest(before, now[:n]), 1) if old != new]
    seqs, ranks, old, new = zip(*moved) if moved else ((), (), (), ())

    def images(at: tuple) -> pa.Array:
        found = rows.select(payload).take(pa.array(at, "int64"))
        return pa.StructArray.from_arrays([c.combine_chunks() for c in found.columns], names=payload,
                                          mask=pa.array([i is None for i in at], "bool"))

    either = pa.array([b if a is None else a for a, b in zip(old, new)], "int64")
    return pa.table({"_seq": pa.array(seqs, "int64"), group: rows[group].take(either), "rn": pa.array(ranks, "int64"),
                     "old": images(old), "new": images(new)})
