"""Streaming results kept current in keyed upsert outputs.

An aggregate in update mode emits, per micro-batch, the keys whose value changed; each
batch is written as upsert records under its batch id (a replayed batch overwrites its
own records), and reading the log back gives the latest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks import upsert
from eventide.sources.topic import RECORD_ID, person_msgs


def nick_user_counts_stream(envelope: DataFrame) -> DataFrame:
    """Distinct user ids per non-NULL nick over a person topic stream (update mode).

    Redelivered records are dropped by record id and repeated (nick, id) pairs by value,
    so replaying records already read changes nothing. Both de-duplications keep state per
    distinct record / pair; use the RocksDB state store for large topics.
    """
    p = person_msgs(envelope.dropDuplicates(RECORD_ID)).where(F.col("nick").isNotNull())
    pairs = p.select("nick", "id").dropDuplicates(["nick", "id"])
    return pairs.groupBy("nick").agg(F.count("id").alias("user_cnt"))


def start_upsert_stream(result: DataFrame, keys: list[str], values: list[str], fmt: str, target: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write an update-mode result as keyed upsert records, one folder per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(upsert.upsert_records(batch, keys, values, fmt), target, batch_id)

    w = (result.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()
