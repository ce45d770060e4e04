"""Event-time window aggregates as streams with watermarks.

A watermarked aggregate in append mode emits each window once, after the watermark
(largest event time seen minus the delay) passes the window end, and ignores rows that
arrive for windows already closed. Spark advances the watermark between micro-batches,
so a row is judged against the watermark of the previous batch; over a replay with one
row per batch this equals the per-row rule of the batch jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ranking import top_n
from eventide.operators.running import running_aggregate
from eventide.operators.windows import add_tumble, drop_late
from eventide.streaming.loads import stored_batch_ids


def tumbling_sums(events: DataFrame, time_col: str, value_col: str, size: str, delay: str,
                  keys: list[str] | None = None) -> DataFrame:
    """Sum and count of ``value_col`` per tumbling window (and keys), watermarked by ``delay``."""
    keys = list(keys or [])
    w = events.withWatermark(time_col, delay)
    agg = w.groupBy(F.window(time_col, size).alias("w"), *keys).agg(
        F.sum(value_col).alias("amt"), F.count(F.lit(1)).alias("cnt"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
                      "amt", "cnt")


def bid_window_sums_stream(bids: DataFrame, size: str = "2 minutes", delay: str = "1 second") -> DataFrame:
    """Streaming form of the late-dropping tumbling bid sums (append mode)."""
    s = tumbling_sums(bids, "bidtime", "price_dec", size, delay)
    return s.select("window_start", "window_end", F.col("amt").cast("double").alias("price_amt"),
                    F.col("cnt").alias("bid_cnt"))


def supplier_window_sums_stream(bids: DataFrame, size: str = "10 minutes", delay: str = "1 second") -> DataFrame:
    """Per-window supplier totals over kept bids; each closed window arrives in one micro-batch."""
    return tumbling_sums(bids, "bidtime", "price_dec", size, delay, ["supplier_id"])


def rank_closed_windows(batch: DataFrame, n: int = 2) -> DataFrame:
    """Rank the suppliers of the windows a micro-batch closed (``foreachBatch`` body)."""
    r = top_n(batch, ["window_start"], [F.col("amt").desc(), F.col("supplier_id").asc()], n)
    return r.select("window_start", "window_end", F.col("rn").cast("long").alias("rn"), "supplier_id",
                    F.col("amt").cast("double").alias("price_amt"), F.col("cnt").alias("bid_cnt"))


def start_top_suppliers_stream(bids: DataFrame, target: str, checkpoint: str, n: int = 2,
                               size: str = "10 minutes", delay: str = "1 second",
                               available_now: bool = True):
    """Rank each ten-minute window's suppliers once, when the watermark closes the window.

    The watermarked per-(window, supplier) sums run in append mode, so a micro-batch holds
    all suppliers of every window it closes; ``foreachBatch`` ranks those windows and
    writes the ranks under the batch id (a replay rewrites the same files).
    """
    import os

    def step(batch: DataFrame, batch_id: int) -> None:
        rank_closed_windows(batch, n).write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    w = (supplier_window_sums_stream(bids, size, delay).writeStream.outputMode("append").foreachBatch(step)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_cumulating_stream(events: DataFrame, time_col: str, value_col: str, target: str, state: str,
                            checkpoint: str, step: str = "2 minutes", step_us: int = 120_000_000,
                            period_us: int = 86_400_000_000, delay: str = "1 second",
                            available_now: bool = True):
    """Cumulating windows (from each period start, every ``step``) as a stream.

    Closed step sums arrive once (append mode). Each micro-batch adds them to a per-period
    state (running total and last emitted window end) and emits the windows whose values
    are final: up to the newest closed step in the latest period, and up to the period end
    for earlier periods. Ends without new rows still get a window. State and output are
    written per batch id (a replay rewrites the same files).
    """
    import os

    from eventide.streaming.loads import stored_batch_ids

    closed = tumbling_sums(events, time_col, value_col, step, delay)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        u = F.unix_micros("window_start")
        steps = batch.select((u - F.pmod(u, F.lit(period_us))).alias("p"), u.alias("s"),
                             F.unix_micros("window_end").alias("e"), F.col("amt"))
        earlier = [b for b in stored_batch_ids(spark, state) if b < batch_id]
        prev = spark.read.parquet(os.path.join(state, f"batch_id={earlier[-1]}")) if earlier else \
            spark.createDataFrame([], "p long, total decimal(38,18), last_end long")
        newest = steps.agg(F.max("p")).first()[0]
        if newest is None:
            prev.write.mode("overwrite").parquet(os.path.join(state, f"batch_id={batch_id}"))
            return
        per = steps.groupBy("p").agg(F.min("e").alias("first_end"), F.max("e").alias("max_end"),
                                     F.sum("amt").alias("new_amt"))
        days = per.join(prev, "p", "full").withColumns({
            "start_end": F.coalesce(F.col("last_end") + F.lit(step_us), F.col("first_end")),
            "limit": F.when(F.col("p") < F.lit(newest), F.col("p") + F.lit(period_us))
                      .otherwise(F.greatest(F.col("max_end"), F.col("last_end"))),
            "base": F.coalesce(F.col("total"), F.lit(0).cast("decimal(38,18)")),
        })
        ends = days.where(F.col("start_end") <= F.col("limit")).select(
            "p", "base", F.explode(F.sequence("start_end", "limit", F.lit(step_us))).alias("end"))
        new = steps.select(F.col("p").alias("_sp"), "s", "amt")
        vals = (ends.join(new, (F.col("p") == F.col("_sp")) & (F.col("s") < F.col("end")), "left")
                .groupBy("p", "end", "base").agg(F.sum("amt").alias("add")))
        out = vals.select(F.timestamp_micros("p").alias("window_start"), F.timestamp_micros("end").alias("window_end"),
                          (F.col("base") + F.coalesce(F.col("add"), F.lit(0))).cast("double").alias("price_amt"))
        out.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))
        new_state = days.select("p", (F.col("base") + F.coalesce(F.col("new_amt"), F.lit(0)))
                                .cast("decimal(38,18)").alias("total"),
                                F.greatest(F.col("limit"), F.col("last_end")).alias("last_end"))
        new_state.write.mode("overwrite").parquet(os.path.join(state, f"batch_id={batch_id}"))

    w = closed.writeStream.outputMode("append").foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def event_minute_counts_stream(envelope: DataFrame, delay: str = "1 second") -> DataFrame:
    """Page events per event id and one-minute window from a topic stream (append mode).

    Redelivered records are dropped by record id before decoding; each window is emitted
    once, when the watermark on event time passes its end, and later rows for it are dropped.
    """
    from eventide.sources.topic import RECORD_ID, decode_page_events

    d = decode_page_events(envelope.dropDuplicates(RECORD_ID), dedupe=False)
    d = d.where(F.col("ok") & F.col("rt").isNotNull())
    w = d.withWatermark("rt", delay).groupBy(F.window("rt", "1 minute").alias("w"), "event_id") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_id", "cnt")


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    earlier = [b for b in stored_batch_ids(spark, path) if b < batch_id]
    return spark.read.parquet(os.path.join(path, f"batch_id={earlier[-1]}")) if earlier else None


def start_strict_windows(rows: DataFrame, time: str, order: list[str], size_us: int, delay_us: int, keys: list[str],
                         sums: dict[str, Column], target: str, checkpoint: str) -> StreamingQuery:
    """Sums per tumbling window and ``keys``, with the watermark applied row by row.

    A row's watermark is the largest ``time`` among the rows before it in ``order``, minus the
    delay, also when these came in earlier batches; the row is dropped when its window ends by
    then. Each window is emitted once, in the batch whose watermark passes its end. Batches must
    arrive in ``order``.

    A batch writes its windows with the mark ``closed``. Those still open are carried into the
    next batch; the largest time is kept beside them. A replayed batch replaces its own files.
    """
    windows, largest = os.path.join(target, "windows"), os.path.join(target, "largest")
    group = ["window_start", "window_end", *keys]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _latest_before(spark, largest, batch_id)
        seen = before.first()["largest"] if before is not None else None
        so_far = F.lit(seen).cast("long")
        needed = batch.select(time, *order, *keys, *[c.alias(name) for name, c in sums.items()])
        traced = running_aggregate(needed, [(F.unix_micros(time), "max", "_largest")], [F.col(c) for c in order], inclusive=False)
        now = traced.agg(F.greatest(F.max(F.unix_micros(time)), so_far).alias("largest")).first()["largest"]
        marked = traced.withColumn("_wm", F.timestamp_micros(F.greatest("_largest", so_far) - F.lit(delay_us)))
        kept = drop_late(add_tumble(marked, time, size_us), "window_end", "_wm").select(*group, *sums)
        carried = _latest_before(spark, windows, batch_id)
        if carried is not None:
            kept = kept.unionByName(carried.where("NOT closed").select(*group, *sums))
        types = {f.name: f.dataType for f in needed.schema}
        merged = kept.groupBy(*group).agg(*[F.sum(name).cast(types[name]).alias(name) for name in sums])
        closed = F.coalesce(F.unix_micros("window_end") <= F.lit(now).cast("long") - F.lit(delay_us), F.lit(False))
        merged.withColumn("closed", closed).write.mode("overwrite").parquet(os.path.join(windows, f"batch_id={batch_id}"))
        spark.createDataFrame([(now,)], "largest long").coalesce(1).write.mode("overwrite").parquet(os.path.join(largest, f"batch_id={batch_id}"))

    return rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_strict_windows(spark: SparkSession, target: str, still_open: bool = True) -> DataFrame:
    """Windows that ``start_strict_windows`` emitted and, if asked for, those open where the input ended."""
    path = os.path.join(target, "windows")
    last = max(stored_batch_ids(spark, path))
    found = spark.read.parquet(path)
    return found.where(F.col("closed") | (F.lit(still_open) & (F.col("batch_id") == last))).drop("closed", "batch_id")
