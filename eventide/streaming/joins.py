"""Stream-stream joins of the keyed feeds (``f0`` key, ``f1`` tag, ``f2`` epoch ms).

* ``time_bounded_join``: Spark's stream-stream inner join with a time-range condition and
  watermarks on both sides, so buffered rows are evicted once no future row can match
  (this bounds state for the interval join and the one-hour retention join);
* ``start_left_join_changelog``: an unbounded left join emitted as a change log. Spark rejects
  an outer stream-stream join without a time bound, so each micro-batch joins its rows with
  the stored rows of earlier ones: an unmatched left row is emitted at once padded with NULLs,
  and when the key's first right row arrives the padded rows are withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.loads import batch_folder_writer

_FEED = ["f0", "f1", "f2"]
FEED_SCHEMA = "f0 string, f1 string, f2 bigint"
JOINED_TYPES = {"l_f0": "string", "l_f1": "string", "l_f2": "bigint",
                "r_f0": "string", "r_f1": "string", "r_f2": "bigint"}
JOINED = list(JOINED_TYPES)


def time_bounded_join(left: DataFrame, right: DataFrame, lower_ms: int, upper_ms: int,
                      delay: str, strict: bool = False) -> DataFrame:
    """Inner join on f0 with ``r.f2 + lower <= l.f2 <= r.f2 + upper`` (exclusive if ``strict``).

    ``delay`` is the watermark delay on both sides; rows older than the watermark are
    no longer matched, and state older than the band is dropped.
    """
    lt = F.timestamp_millis("l_f2")
    rt = F.timestamp_millis("r_f2")
    lp = left.select(F.col("f0").alias("l_f0"), F.col("f1").alias("l_f1"), F.col("f2").alias("l_f2")) \
        .withColumn("l_t", lt).withWatermark("l_t", delay)
    rp = right.select(F.col("f0").alias("r_f0"), F.col("f1").alias("r_f1"), F.col("f2").alias("r_f2")) \
        .withColumn("r_t", rt).withWatermark("r_t", delay)
    lo = F.col("r_t") + F.expr(f"make_dt_interval(0, 0, 0, {lower_ms / 1000})")
    hi = F.col("r_t") + F.expr(f"make_dt_interval(0, 0, 0, {upper_ms / 1000})")
    band = (F.col("l_t") > lo) & (F.col("l_t") < hi) if strict else (F.col("l_t") >= lo) & (F.col("l_t") <= hi)
    j = lp.join(rp, (F.col("l_f0") == F.col("r_f0")) & band, "inner")
    return j.drop("l_t", "r_t")


def retained_join(left: DataFrame, right: DataFrame, hold_ms: int) -> DataFrame:
    """Inner join of two keyed streams whose rows are forgotten ``hold_ms`` after they arrived.

    ``f2`` is a row's time of arrival. Rows wait in Spark's join state, which drops them once the
    watermark, ``hold_ms`` behind the newest arrival, says that no row can meet them any more. The
    time, cut into pieces of ``hold_ms``, is part of the key, so the rows of a very common key wait
    in many places; each right row waits in three.
    """
    delay = f"{hold_ms} milliseconds"
    piece = lambda c: F.floor(F.col(c) / hold_ms)
    lp = left.select(*[F.col(c).alias("l_" + c) for c in _FEED]).withColumns(
        {"l_t": F.timestamp_millis("l_f2"), "l_piece": piece("l_f2")}).withWatermark("l_t", delay)
    rp = right.select(*[F.col(c).alias("r_" + c) for c in _FEED]).withColumns(
        {"r_t": F.timestamp_millis("r_f2"), "r_piece": F.explode(F.sequence(piece("r_f2") - 1, piece("r_f2") + 1))}).withWatermark("r_t", delay)
    hold = F.expr(f"make_dt_interval(0, 0, 0, {hold_ms / 1000})")
    near = (F.col("l_t") > F.col("r_t") - hold) & (F.col("l_t") < F.col("r_t") + hold)
    return lp.join(rp, (F.col("l_f0") == F.col("r_f0")) & (F.col("l_piece") == F.col("r_piece")) & near).select(*JOINED)


def start_left_join_changelog(left: DataFrame, right: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write the change log of the left join of two keyed streams on f0 under ``target``.

    An arriving left row gives its joined rows or, without a match so far, a row padded with
    NULLs; a key's first right row withdraws that key's padded rows (``-D``). ``_seq`` is the f2
    of the row whose arrival caused the change. Rows arrive by micro-batch, then f2, left first.

    Rows read so far are kept as a table, and each batch joins its new rows with it, so Spark
    can split a hot key over tasks. Both folders are written by batch id and only earlier
    batches are read back: a replayed batch replaces its own output.
    """
    feed, changes = os.path.join(target, "rows"), os.path.join(target, "changes")
    tagged = left.select(F.lit("L").alias("side"), *_FEED).unionByName(right.select(F.lit("R").alias("side"), *_FEED))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_folder_writer(feed)(batch, batch_id)
        seen = (batch.sparkSession.read.schema(f"side string, {FEED_SCHEMA}, batch_id long").parquet(feed)
                .where(F.col("batch_id") <= batch_id).withColumn("new", F.col("batch_id") == batch_id))
        batch_folder_writer(changes)(_left_join_changes(seen), batch_id)

    return (tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _left_join_changes(seen: DataFrame) -> DataFrame:
    """Changes that the rows marked ``new`` cause, given all rows seen so far."""
    lt = seen.where("side = 'L'").select(*[F.col(c).alias("l_" + c) for c in [*_FEED, "new"]])
    rt = seen.where("side = 'R'").select(*[F.col(c).alias("r_" + c) for c in [*_FEED, "new"]])
    same_key = F.col("l_f0") == F.col("r_f0")
    # New left rows meet all right rows; earlier left rows meet only the new right rows.
    pairs = (lt.where("l_new").join(rt, same_key)
             .unionByName(lt.where("NOT l_new").join(rt.where("r_new"), same_key)))
    arrival = (F.when(~F.col("r_new"), F.col("l_f2")).when(~F.col("l_new"), F.col("r_f2"))
               .otherwise(F.greatest("l_f2", "r_f2")))
    joined = pairs.select(arrival.alias("_seq"), F.lit("+I").alias("_op"), *JOINED)

    first = rt.where(F.col("r_f0").isNotNull()).groupBy("r_f0").agg(
        F.every("r_new").alias("first_is_new"), F.min("r_f2").alias("first_f2"))
    met = lt.join(first, same_key, "left")
    # The left row was there before its key's first right row, which came in this batch.
    waited = F.col("first_is_new") & (~F.col("l_new") | (F.col("l_f2") <= F.col("first_f2")))
    padding = [F.col(c) if c.startswith("l_") else F.lit(None).cast(t).alias(c) for c, t in JOINED_TYPES.items()]
    padded = met.where(F.col("l_new") & (F.col("r_f0").isNull() | waited)).select(
        F.col("l_f2").alias("_seq"), F.lit("+I").alias("_op"), *padding)
    withdrawn = met.where(waited).select(F.col("first_f2").alias("_seq"), F.lit("-D").alias("_op"), *padding)
    return joined.unionByName(padded).unionByName(withdrawn)


def read_changes(spark: SparkSession, target: str) -> DataFrame:
    """The change log written by ``start_left_join_changelog``."""
    return spark.read.parquet(os.path.join(target, "changes")).select("_seq", "_op", *JOINED)


def apply_changes(changes: DataFrame) -> DataFrame:
    """The rows that a left join's change log leaves, with multiplicity.

    Joined rows are never withdrawn, so only padded rows are grouped.
    """
    matched = F.col("r_f0").isNotNull()
    net = changes.where(~matched).groupBy(*JOINED).agg(
        F.sum(F.when(F.col("_op") == "+I", 1).otherwise(-1)).cast("int").alias("_n"))
    left_over = net.where("_n > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return changes.where(matched).select(*JOINED).unionByName(left_over.select(*JOINED))


def window_join_stream(left: DataFrame, right: DataFrame, size: str, delay: str, how: str) -> DataFrame:
    """Join rows of equal f0 in the same tumbling window of f2 as a stream.

    Both sides are watermarked on event time and joined on key and window, so buffered rows
    are evicted once the watermark passes their window; padded rows of an outer join are
    emitted then. ``how`` is inner, left, right or full.
    """
    def side(df: DataFrame, p: str) -> DataFrame:
        t = df.withColumn(p + "t", F.timestamp_millis("f2")).withWatermark(p + "t", delay)
        return t.select(F.window(p + "t", size).alias(p + "w"), F.col(p + "t"),
                        *[F.col(c).alias(p + c) for c in ("f0", "f1", "f2")])

    lw, rw = side(left, "l_"), side(right, "r_")
    kind = {"inner": "inner", "left": "left_outer", "right": "right_outer", "full": "full_outer"}[how]
    j = lw.join(rw, (F.col("l_w") == F.col("r_w")) & (F.col("l_f0") == F.col("r_f0")), kind)
    w = F.coalesce(F.col("l_w"), F.col("r_w"))
    return j.select(w["start"].alias("window_start"), w["end"].alias("window_end"),
                    "l_f0", "l_f1", "l_f2", "r_f0", "r_f1", "r_f2")
