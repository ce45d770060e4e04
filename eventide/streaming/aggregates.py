"""User-defined aggregates kept current over a stream.

Each task folds its rows of a batch into one state per group; these are merged with the states
that the batch before left, and stored again. A batch that is replayed starts from the same
states and replaces its own. Only states are kept, so the table grows with the groups.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.candles import ArrowAggregate, merged_states, partial_states
from eventide.streaming.loads import stored_batch_ids


def start_aggregate(rows: DataFrame, keys: list[str], aggregate: ArrowAggregate, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the states of ``aggregate`` per ``keys``; a NULL key is a group of its own."""
    def step(batch: DataFrame, batch_id: int) -> None:
        states = partial_states(batch, keys, aggregate)
        earlier = [b for b in stored_batch_ids(batch.sparkSession, target) if b < batch_id]
        if earlier:
            states = states.unionByName(batch.sparkSession.read.parquet(os.path.join(target, f"batch_id={earlier[-1]}")))
        merged_states(states, keys, aggregate).write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_states(spark: SparkSession, target: str) -> DataFrame:
    """The states after the latest batch."""
    return spark.read.parquet(os.path.join(target, f"batch_id={max(stored_batch_ids(spark, target))}"))
