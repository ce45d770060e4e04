"""Event-time temporal (as-of) join of a fact stream against a versioned table's change stream.

Spark has no streaming as-of join, so each micro-batch (``foreachBatch``) does it in batch:

1. new version records are appended to a versions table (under the batch id);
2. the versions' progress is the largest version time seen so far; facts strictly before
   it can be priced, because later version records start versions at or after it (a
   version stream that falls quiet should send heartbeat records to keep facts flowing);
3. those facts, plus facts held from earlier batches, are joined with
   ``operators.joins.asof_join`` against every version so far and written out; the rest
   are held as pending state.

Versions, pending facts and output are written per batch id with overwrite, and each batch
reads the state of the latest stored batch before it, so a replayed batch recomputes the
same files. The versions table grows with the version stream; for a long-running job,
compact it to the latest version per key plus versions newer than the oldest held fact.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import asof_join
from eventide.streaming.loads import stored_batch_ids


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> str | None:
    earlier = [b for b in stored_batch_ids(spark, path) if b < batch_id]
    return os.path.join(path, f"batch_id={earlier[-1]}") if earlier else None


def start_temporal_join(facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str,
                        version_order: str, payload: list[str], state_path: str, out_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the join of a fact stream with a version stream; results go to ``out_path``.

    ``facts`` and ``versions`` are streams with timestamp columns ``fact_time`` and
    ``version_time``; ``payload`` columns of the version in force are attached to each fact.
    """
    tagged = (facts.select(F.lit("f").alias("_kind"), F.to_json(F.struct(*facts.columns)).alias("_row"))
              .unionByName(versions.select(F.lit("v").alias("_kind"),
                                           F.to_json(F.struct(*versions.columns)).alias("_row"))))
    fact_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in facts.schema.fields)
    version_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in versions.schema.fields)
    vdir, pdir = os.path.join(state_path, "versions"), os.path.join(state_path, "pending")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_f = batch.where("_kind = 'f'").select(F.from_json("_row", fact_schema).alias("r")).select("r.*")
        new_v = batch.where("_kind = 'v'").select(F.from_json("_row", version_schema).alias("r")).select("r.*")
        new_v.write.mode("overwrite").parquet(os.path.join(vdir, f"batch_id={batch_id}"))
        all_v = spark.read.schema(version_schema + ", batch_id long").parquet(vdir) \
            .where(F.col("batch_id") <= batch_id).drop("batch_id")
        progress = all_v.agg(F.max(version_time)).first()[0]
        held = _latest_before(spark, pdir, batch_id)
        cand = new_f if held is None else new_f.unionByName(spark.read.schema(fact_schema).parquet(held))
        ready = F.lit(False) if progress is None else F.col(fact_time) < F.lit(progress)
        cand.where(~ready).write.mode("overwrite").parquet(os.path.join(pdir, f"batch_id={batch_id}"))
        joined = asof_join(cand.where(ready), all_v, key, F.col(fact_time), F.col(version_time),
                           F.col(version_order), F.struct(*payload), out="_v")
        (joined.select(*facts.columns, *[F.col(f"_v.{p}").alias(p) for p in payload])
         .write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}")))

    w = tagged.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def order_rate_stream_inputs(orders: DataFrame, rate_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shape order and rate-change streams for ``start_temporal_join`` (order time and
    version records with a delete flag)."""
    from eventide.sources.changelog import row_key

    f = orders.withColumn("t", F.timestamp_millis("order_time"))
    v = rate_changes.dropDuplicates(["lsn"]).select(
        row_key("currency").alias("currency"), "lsn", F.col("op_ts"), (F.col("op") == "d").alias("deleted"),
        F.when(F.col("op") != "d", F.col("after.rate")).alias("rate"))
    return f, v.where(F.col("currency").isNotNull())


def rate_of(payload_deleted: Column, payload_rate: Column) -> Column:
    """The rate in force: NULL after a delete."""
    return F.when(~payload_deleted, payload_rate)
