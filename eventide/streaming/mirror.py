"""Keyed tables kept equal to a change log, as streams writing keyed upsert logs.

* ``start_snapshot_mirror``: each micro-batch reduces its change records to the last change
  per key (by log position) and writes it as an upsert record, a delete as a tombstone.
  Read back ordered by log position, the log equals the table after the last change;
  replaying a batch rewrites the same records.
* ``start_ranked_mirror``: after each micro-batch the ranked result (e.g. the two highest
  totals per gender) is recomputed from the mirrored table and compared with the previous
  ranking; changed ranks are upserted and vacated ranks deleted, keyed by (group, rank).
  Simple, but each batch reads the whole mirrored table.
* ``start_ranked_totals``: the incremental form for "sum per group, then top N". A
  ``transformWithStateInPandas`` operator keyed by the row key keeps each row's current
  image and emits signed deltas (old image out, new image in); each micro-batch folds the
  deltas into a per-group totals table (one row per group, not per source row), ranks from
  the totals and upserts the changed ranks. State lives in the state store, partitioned by
  key; redelivered older changes are ignored by log position.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.sinks import upsert
from eventide.sources.changelog import row_key
from eventide.streaming.loads import stored_batch_ids

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def last_changes(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the latest change record of a batch: key, lsn, deleted flag and after image."""
    c = changes.withColumn("_key", row_key(key)).where(F.col("_key").isNotNull())
    last = c.groupBy("_key").agg(F.max_by(F.struct("op", "after", "lsn"), F.col("lsn")).alias("w"))
    return last.select(F.col("_key").alias(key), F.col("w.lsn").alias("lsn"), (F.col("w.op") == "d").alias("deleted"),
                       *[F.col(f"w.after.{f}").alias(f) for f in fields if f != key])


def start_snapshot_mirror(changes: DataFrame, key: str, fields: list[str], target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Mirror the table behind a change stream into a ``key``-keyed CSV upsert log."""
    values = [f for f in fields if f != key]

    def step(batch: DataFrame, batch_id: int) -> None:
        last = last_changes(batch, key, fields)
        records = upsert.upsert_records(last, [key], values, "csv", deleted=F.col("deleted"), seq=F.col("lsn"))
        upsert.write_batch(records, target, batch_id)

    w = changes.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_mirror(spark, target: str, key_schema: str, value_schema: str) -> DataFrame:
    """The mirrored table: latest change per key by log position, deletes applied."""
    return upsert.read_table(spark, target, key_schema, value_schema, "csv", order="seq")


def start_ranked_mirror(changes: DataFrame, key: str, fields: list[str], key_schema: str, value_schema: str,
                        rank: Callable[[DataFrame], DataFrame], rank_keys: list[str], rank_values: list[str],
                        rank_key_schema: str, rank_value_schema: str, mirror: str, ranked: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``rank(table)`` in an upsert log keyed by ``rank_keys``, deleting vacated ranks."""
    values = [f for f in fields if f != key]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = last_changes(batch, key, fields)
        upsert.write_batch(upsert.upsert_records(last, [key], values, "csv", deleted=F.col("deleted"),
                                                 seq=F.col("lsn")), mirror, batch_id)
        table = upsert.read_table(spark, mirror, key_schema, value_schema, "csv", order="seq")
        new = rank(table).select(*rank_keys, *rank_values)
        if any(b < batch_id for b in stored_batch_ids(spark, ranked)):
            prev = upsert.read_table(spark, ranked, rank_key_schema, rank_value_schema, "csv",
                                     before_batch=batch_id)
        else:
            prev = spark.createDataFrame([], f"{rank_key_schema}, {rank_value_schema}")
        # Upsert every current rank; delete ranks that are no longer filled.
        gone = prev.select(*rank_keys).join(new.select(*rank_keys), rank_keys, "left_anti")
        gone = gone.select(*rank_keys, *[F.lit(None).cast(new.schema[v].dataType).alias(v) for v in rank_values])
        rows = new.withColumn("_del", F.lit(False)).unionByName(gone.withColumn("_del", F.lit(True)))
        upsert.write_batch(upsert.upsert_records(rows, rank_keys, rank_values, "csv", deleted=F.col("_del")),
                           ranked, batch_id)

    w = changes.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


DELTA_SCHEMA = "gender string, name string, sign int, score double"


class ImageDeltas(StatefulProcessor):
    """Per key: keep the current image (lsn, alive, name, gender, score); emit signed deltas."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.image = handle.getValueState("image", "lsn long, alive boolean, name string, gender string, score double")

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True).sort_values("lsn", kind="stable")
        cur = self.image.get() if self.image.exists() else None
        out = []
        for lsn, deleted, name, gender, score in batch[["lsn", "deleted", "name", "gender", "score"]] \
                .itertuples(index=False, name=None):
            lsn = int(lsn)
            if cur is not None and lsn <= cur[0]:
                continue  # a redelivered older change
            if cur is not None and cur[1]:
                out.append((cur[3], cur[2], -1, cur[4]))
            if deleted:
                cur = (lsn, False, None, None, None)
            else:
                cur = (lsn, True, None if pd.isna(name) else str(name), None if pd.isna(gender) else str(gender),
                       None if pd.isna(score) else float(score))
                out.append((cur[3], cur[2], 1, cur[4]))
        if cur is not None:
            self.image.update(cur)
        yield pd.DataFrame(out, columns=["gender", "name", "sign", "score"]).astype({"sign": "int32"})

    def close(self) -> None:
        pass


def start_ranked_totals(changes: DataFrame, key: str, rank: Callable[[DataFrame], DataFrame],
                        rank_keys: list[str], rank_values: list[str], rank_key_schema: str,
                        rank_value_schema: str, totals: str, ranked: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``rank(totals)`` current in an upsert log keyed by ``rank_keys``.

    ``changes`` are score-style change records (lsn, op, before, after with name, gender,
    score). ``rank`` receives the totals table (gender, name, rows, nn, amt) with empty
    groups removed.
    """

    spark = changes.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    c = changes.withColumn("_key", row_key(key)).where(F.col("_key").isNotNull()).select(
        "_key", "lsn", (F.col("op") == "d").alias("deleted"),
        F.col("after.name").alias("name"), F.col("after.gender").alias("gender"), F.col("after.score").alias("score"))
    deltas = c.groupBy("_key").transformWithStateInPandas(
        statefulProcessor=ImageDeltas(), outputStructType=DELTA_SCHEMA, outputMode="Append", timeMode="None")
    totals_schema = "gender string, name string, rows long, nn long, amt decimal(38,18)"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        v = F.col("score").cast("decimal(38,18)")
        signed = F.when(F.col("sign") > 0, v).otherwise(-v)
        d = batch.groupBy("gender", "name").agg(
            F.sum("sign").alias("rows"), F.sum(F.when(v.isNotNull(), F.col("sign")).otherwise(0)).alias("nn"),
            F.coalesce(F.sum(signed), F.lit(0).cast("decimal(38,18)")).alias("amt"))
        earlier = [b for b in stored_batch_ids(spark, totals) if b < batch_id]
        prev = spark.read.parquet(os.path.join(totals, f"batch_id={earlier[-1]}")) if earlier else \
            spark.createDataFrame([], totals_schema)
        merged = prev.unionByName(d).groupBy("gender", "name").agg(
            F.sum("rows").alias("rows"), F.sum("nn").alias("nn"), F.sum("amt").cast("decimal(38,18)").alias("amt"))
        merged.where(F.col("rows") > 0).write.mode("overwrite").parquet(os.path.join(totals, f"batch_id={batch_id}"))
        now = rank(spark.read.parquet(os.path.join(totals, f"batch_id={batch_id}"))).select(*rank_keys, *rank_values)
        if any(b < batch_id for b in stored_batch_ids(spark, ranked)):
            before = upsert.read_table(spark, ranked, rank_key_schema, rank_value_schema, "csv",
                                       before_batch=batch_id)
        else:
            before = spark.createDataFrame([], f"{rank_key_schema}, {rank_value_schema}")
        gone = before.select(*rank_keys).join(now.select(*rank_keys), rank_keys, "left_anti")
        gone = gone.select(*rank_keys, *[F.lit(None).cast(now.schema[c].dataType).alias(c) for c in rank_values])
        rows = now.withColumn("_del", F.lit(False)).unionByName(gone.withColumn("_del", F.lit(True)))
        upsert.write_batch(upsert.upsert_records(rows, rank_keys, rank_values, "csv", deleted=F.col("_del")),
                           ranked, batch_id)

    w = deltas.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
