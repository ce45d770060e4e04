"""Event-time windows: tumbling, sliding (hop) and cumulating, plus late-row filtering.

Windows are aligned to the epoch and half open, ``[start, end)``. Tumbling windows are
plain arithmetic on the event time. Sliding and cumulating windows are built from
per-step partial aggregates, so a row is never copied once per window it belongs to:
rows are first reduced to one row per (key, step), and only those step rows are
fanned out to the windows that contain the step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def micros(amount: int, unit: str) -> int:
    """A duration in microseconds."""
    return amount * MICROS[unit]


def window_start(ts: Column, size_us: int) -> Column:
    """Start of the epoch-aligned window of ``size_us`` microseconds containing ``ts``."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(size_us)))


def add_tumble(df: DataFrame, ts: str, size_us: int, start: str = "window_start",
               end: str = "window_end") -> DataFrame:
    """Attach the tumbling window ``[start, end)`` of ``ts``."""
    s = window_start(F.col(ts), size_us)
    return df.withColumns({start: s, end: shift(s, size_us)})


def shift(ts: Column, delta_us: int) -> Column:
    """``ts`` moved by a number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(delta_us))


def hop_from_steps(steps: DataFrame, step_col: str, slide_us: int, size_us: int) -> DataFrame:
    """Fan each step row (a ``slide``-aligned slot start) out to the sliding windows holding it.

    ``size`` must be a multiple of ``slide``. Adds ``window_start`` and ``window_end``.
    """
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    k = size_us // slide_us
    u = F.unix_micros(F.col(step_col))
    starts = F.sequence(u - F.lit((k - 1) * slide_us), u, F.lit(slide_us))
    out = steps.withColumn("_ws", F.explode(starts))
    return out.withColumns({
        "window_start": F.timestamp_micros(F.col("_ws")),
        "window_end": F.timestamp_micros(F.col("_ws") + F.lit(size_us)),
    }).drop("_ws")


def cumulate_from_steps(step_sums: DataFrame, step_col: str, value_col: str, step_us: int,
                        max_us: int, keys: list[str] | None = None) -> DataFrame:
    """Cumulating windows from per-step sums.

    ``step_sums`` has one row per (keys, step start) with the step's total in ``value_col``.
    Each period of ``max_us`` (epoch aligned) yields windows ``[period start, end)`` for
    every step end from the first step with rows up to the period end; a window's value is
    the sum of the period's steps before its end. Steps with no rows still get a window.
    """
    keys = list(keys or [])
    u = F.unix_micros(F.col(step_col))
    d = step_sums.withColumns({"_p": u - F.pmod(u, F.lit(max_us)), "_s": u})
    w = Window.partitionBy(*keys, "_p").orderBy("_s")
    d = d.withColumns({
        "_run": F.sum(value_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_next": F.lead("_s").over(w),
    })
    # Window ends that see exactly this step's running total: from its own end up to the
    # next non-empty step's start, or the period end for the last step.
    last_end = F.coalesce(F.col("_next"), F.col("_p") + F.lit(max_us))
    ends = F.sequence(F.col("_s") + F.lit(step_us), last_end, F.lit(step_us))
    out = d.select(*keys, "_p", "_run", F.explode(ends).alias("_e"))
    return out.select(*keys,
                      F.timestamp_micros(F.col("_p")).alias("window_start"),
                      F.timestamp_micros(F.col("_e")).alias("window_end"),
                      F.col("_run").alias(value_col))


def drop_late(df: DataFrame, window_end: str, watermark: str) -> DataFrame:
    """Keep rows whose window closes after the watermark in force when they arrived."""
    return df.where(F.col(watermark).isNull() | (F.col(window_end) > F.col(watermark)))
