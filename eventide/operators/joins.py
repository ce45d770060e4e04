"""Joins of keyed streams: window joins, band (interval) joins and the as-of join.

All joins have an equality key, so Spark chooses hash, sort-merge or broadcast from
runtime sizes (adaptive execution also splits a skewed key's partition). Time conditions
are turned into extra equality keys where possible:

* window joins add the window start to the key;
* band joins (``left time`` within a fixed distance of ``right time``) add a time bucket
  whose width is the band, fanning each right row out to the (at most two) buckets a
  match can sit in, so a hot key is compared only against rows near it in time;
* the as-of join unions facts and versions and carries the last version forward with a
  chunked running aggregate (see ``running``), so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.running import running_aggregate
from eventide.operators.windows import window_start, shift


def prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    """Rename columns ``c`` to ``<prefix>c``."""
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def with_epoch_window(df: DataFrame, ms_col: str, size_ms: int, start: str = "window_start",
                      end: str = "window_end") -> DataFrame:
    """Attach the epoch-aligned tumbling window of an epoch-milliseconds column."""
    ts = F.timestamp_millis(F.col(ms_col))
    s = window_start(ts, size_ms * 1000)
    return df.withColumns({start: s, end: shift(s, size_ms * 1000)})


def window_join(left: DataFrame, right: DataFrame, key: str, time_ms: str, size_ms: int,
                how: str, cols: list[str]) -> DataFrame:
    """Join rows of the same key inside the same tumbling window.

    ``how`` is inner, left, right or full. Output: window_start, window_end, l_<cols>,
    r_<cols>; for padded rows the window is that of the row present.
    """
    lw = with_epoch_window(prefixed(left, "l_", cols), "l_" + time_ms, size_ms, "l_ws", "l_we")
    rw = with_epoch_window(prefixed(right, "r_", cols), "r_" + time_ms, size_ms, "r_ws", "r_we")
    cond = (F.col("l_ws") == F.col("r_ws")) & (F.col("l_" + key) == F.col("r_" + key))
    j = lw.join(rw, cond, {"inner": "inner", "left": "left", "right": "right", "full": "full"}[how])
    return j.select(F.coalesce("l_ws", "r_ws").alias("window_start"),
                    F.coalesce("l_we", "r_we").alias("window_end"),
                    *[F.col("l_" + c) for c in cols], *[F.col("r_" + c) for c in cols])


def window_semi_join(left: DataFrame, right: DataFrame, key: str, time_ms: str, size_ms: int,
                     cols: list[str]) -> DataFrame:
    """Left rows whose key occurs among the right keys of the same window (once each)."""
    lw = with_epoch_window(left, time_ms, size_ms)
    rk = with_epoch_window(right, time_ms, size_ms).select("window_start", F.col(key).alias("_rk")) \
        .where(F.col("_rk").isNotNull())
    j = lw.join(rk, (lw["window_start"] == rk["window_start"]) & (lw[key] == rk["_rk"]), "left_semi")
    return j.select("window_start", "window_end", *cols)


def window_not_in_join(left: DataFrame, right: DataFrame, key: str, time_ms: str, size_ms: int,
                       cols: list[str]) -> DataFrame:
    """Left rows whose key is NOT IN the right keys of the same window (SQL NULL rules).

    A window without right rows keeps every left row. Otherwise a left row stays only if
    its key is non-NULL, unequal to every right key there, and no right key there is NULL.
    Computed as an anti join on (window, key) plus a per-window summary of the right side,
    so the NULL rule never turns into a join on the window alone.
    """
    lw = with_epoch_window(left, time_ms, size_ms)
    rw = with_epoch_window(right, time_ms, size_ms)
    rkeys = rw.where(F.col(key).isNotNull()).select("window_start", F.col(key).alias("_rk"))
    rsum = rw.groupBy("window_start").agg(F.max(F.col(key).isNull()).alias("_rnull")) \
        .withColumnRenamed("window_start", "_rws")
    cand = lw.join(rkeys, (lw["window_start"] == rkeys["window_start"]) & (lw[key] == rkeys["_rk"]),
                   "left_anti")
    j = cand.join(rsum, cand["window_start"] == rsum["_rws"], "left")
    keep = F.col("_rws").isNull() | (F.col(key).isNotNull() & ~F.col("_rnull"))
    return j.where(keep).select("window_start", "window_end", *cols)


def band_join(left: DataFrame, right: DataFrame, l_key: str, r_key: str, l_time: str,
              r_time: str, lower: int, upper: int, strict: bool = False) -> DataFrame:
    """Inner equi-join on the keys where ``r_time + lower <= l_time <= r_time + upper``.

    With ``strict`` both ends are exclusive. Times are integers (e.g. epoch ms). The left
    side gets a bucket ``floor(time / width)`` with ``width = upper - lower``; each right
    row is fanned out to the two buckets its band touches, so each pair meets exactly once
    and a hot key is only compared with rows near it in time. Column names of the two
    sides must differ.
    """
    width = max(1, upper - lower)
    lb = left.withColumn("_lb", F.floor(F.col(l_time) / F.lit(width)))
    r_lo = F.floor((F.col(r_time) + F.lit(lower)) / F.lit(width))
    r_hi = F.floor((F.col(r_time) + F.lit(upper)) / F.lit(width))
    rb = right.withColumn("_rb", F.explode(F.sequence(r_lo, r_hi)))
    lt, rt = F.col(l_time), F.col(r_time)
    if strict:
        band = (lt > rt + F.lit(lower)) & (lt < rt + F.lit(upper))
    else:
        band = (lt >= rt + F.lit(lower)) & (lt <= rt + F.lit(upper))
    cond = (F.col(l_key) == F.col(r_key)) & (F.col("_lb") == F.col("_rb")) & band
    return lb.join(rb, cond, "inner").drop("_lb", "_rb")


def asof_join(facts: DataFrame, versions: DataFrame, key: str, fact_time: Column,
              version_time: Column, version_order: Column, payload: Column,
              out: str = "version", chunks: int | None = None) -> DataFrame:
    """Attach to each fact the payload of the latest version of its key at or before its time.

    Versions at the same time as a fact count (start inclusive); among versions with equal
    time the higher ``version_order`` wins. ``payload`` is a struct; a version that ends the
    key (a delete) should carry a payload marking that. Facts whose key is NULL or has no
    version in force get NULL. Times are timestamps.
    """
    fcols = facts.columns
    f = facts.withColumns({"_t": F.unix_micros(fact_time), "_kind": F.lit(1), "_vo": F.lit(None).cast("long"),
                           "_pl": F.lit(None).cast(versions.select(payload.alias("p")).schema["p"].dataType)})
    v = versions.select(F.col(key).alias(key), F.unix_micros(version_time).alias("_t"),
                        F.lit(0).alias("_kind"), version_order.cast("long").alias("_vo"),
                        payload.alias("_pl"))
    keyed_f = f.where(F.col(key).isNotNull())
    stacked = keyed_f.unionByName(v, allowMissingColumns=True)
    r = running_aggregate(stacked, [(F.col("_pl"), "last", out)], [F.col("_t"), F.col("_kind"), F.col("_vo")],
                          keys=[key], chunks=chunks)
    matched = r.where(F.col("_kind") == 1).select(*fcols, out)
    unkeyed = f.where(F.col(key).isNull()).select(*fcols, F.col("_pl").alias(out))
    return matched.unionByName(unkeyed)
